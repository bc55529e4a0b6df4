"""Step-by-step port of the legacy statistics job, for teams that still reconcile against its three datasets."""

from pyspark.sql import DataFrame

from wardclock.plans import legacy
from wardclock.sources.warehouse import Warehouse

TYPED = "ed_monthly"
DEDUPLICATED = "ed_monthly_dedup"
FLAGGED = "ed_monthly_flags"


def run_legacy_extract(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Publish the typed, deduplicated and flagged tables from a dump, and return the flagged table."""
    with warehouse.update() as update:
        typed_df = update.replace(TYPED, legacy.parse_dump_records(lines_df))
        deduplicated_df = update.replace(
            DEDUPLICATED, legacy.deduplicate_by_volume(typed_df)
        )
        update.replace(FLAGGED, legacy.with_legacy_over_target_flag(deduplicated_df))
    return warehouse.read(FLAGGED)
