"""Reporting period parsing for multiple date formats, and month arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    lpad,
    substring,
    trunc,
    try_to_date,
    when,
)

from wardclock.functions.columns import ColumnOrName, as_column
from wardclock.functions.text import matches

# The year range supported by BI tools that use nanosecond timestamps.
FIRST_DAY = date(1678, 1, 1)
LAST_DAY = date(2262, 12, 31)

_ISO_DATE_PATTERN = r"\d{4}(?:-\d\d?|-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d)?)?"

# Less common period formats, as (regex, date format) pairs.
# The first match is used, so a slash-separated date is day-first only if it can't be month-first.
_FALLBACK_FORMATS = (
    (r"\d{8}", "yyyyMMdd"),
    (r"\d{4}/\d\d", "yyyy/MM"),
    (r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    (r"(?:0?\d|1[0-2])/\d\d?/\d{4}", "M/d/yyyy"),
    (r"\d\d/\d\d?/\d{4}", "d/M/yyyy"),
    (r"[A-Za-z]{3} \d{4}", "MMM yyyy"),
    (r"[A-Za-z]{4,9} \d{4}", "MMMM yyyy"),
    (r"[A-Za-z]{3}-\d{4}", "MMM-yyyy"),
    (r"\d\d[A-Za-z]{3}\d{4}", "ddMMMyyyy"),
)


def parse_period(text: ColumnOrName) -> Column:
    """Parse trimmed text as a date, or null if invalid. A missing day or month defaults to 1; an explicit day is kept."""
    text = as_column(text)

    def make_month_start(year: Column, month: Column) -> Column:
        return concat(year, lit("-"), month).try_cast("date")

    # Fast path: nearly all rows use one of these three formats, and casting is faster than parsing with a date format.
    parsed_date = (
        when(matches(text, _ISO_DATE_PATTERN), text.try_cast("date"))
        .when(
            matches(text, r"\d{6}"),
            make_month_start(substring(text, 1, 4), substring(text, 5, 2)),
        )
        .when(
            matches(text, r"\d\d?[/-]\d{4}"),
            make_month_start(substring(text, -4, 4), left(text, length(text) - 5)),
        )
    )
    for regex, date_format in _FALLBACK_FORMATS:
        parsed_date = parsed_date.when(
            matches(text, regex), try_to_date(text, date_format)
        )
    return parsed_date


def valid_date_or_null(date_col: ColumnOrName) -> Column:
    """Replace dates outside the supported year range with null, which rejects placeholders such as '000101'."""
    date_col = as_column(date_col)
    return when(date_col.between(FIRST_DAY.isoformat(), LAST_DAY.isoformat()), date_col)


def month_code(date_col: ColumnOrName) -> Column:
    """Format the date as yyyyMM."""
    return lpad((F.year(date_col) * 100 + F.month(date_col)).cast("string"), 6, "0")


def month_label(date_col: ColumnOrName) -> Column:
    """Format the date as a month label for reports, such as 'Jul 2024'."""
    return F.date_format(date_col, "MMM yyyy")


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a consecutive integer index of calendar months, for range windows and gap detection."""
    return F.year(date_col) * 12 + F.month(date_col)
