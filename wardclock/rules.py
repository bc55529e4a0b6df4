"""Configurable business rules and their defaults."""

import sys
from dataclasses import dataclass, replace

FINITE_RANGE = (-sys.float_info.max, sys.float_info.max)


@dataclass(frozen=True)
class Rules:
    """Valid ranges, targets and quality thresholds. All bounds are inclusive."""

    hours_range: tuple[float, float] = (0, 72)
    percent_range: tuple[float, float] = (0, 100)

    low_urgency_target_hrs: float = 4.0
    admitted_target_hrs: float = 8.0

    min_fact_rows: int = 100
    min_mart_rows: int = 50
    max_null_hours_pct: float = 5.0

    # Replacements applied in order to title-cased hospital names to lowercase minor words and normalize spellings.
    display_fixes: tuple[tuple[str, str], ...] = (
        ("Of ", "of "),
        ("And ", "and "),
        ("St. Michael'S", "St. Michael's"),
        ("St Michaels", "St. Michael's"),
    )

    @property
    def valid_ranges(self) -> dict[str, tuple[float, float]]:
        """The valid range of each numeric column."""
        return {
            "avg_hours": self.hours_range,
            "patient_volume": FINITE_RANGE,
            "pct_within_target": self.percent_range,
            "target_hours": FINITE_RANGE,
        }

    def without_ranges(self) -> "Rules":
        """Return a copy of the rules that accepts any finite value for hours and percentages."""
        return replace(self, hours_range=FINITE_RANGE, percent_range=FINITE_RANGE)


DEFAULT_RULES = Rules()
