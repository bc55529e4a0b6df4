"""Clean raw submissions: resolve hospital aliases, normalise text, and parse periods and numbers."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, last_day, lit, to_date, upper

from wardclock import schema
from wardclock.functions import numbers, periods, text
from wardclock.operators.lookup import lookup_join
from wardclock.operators.tuning import prevent_inlining
from wardclock.rules import DEFAULT_RULES, Rules
from wardclock.sources.scratch import materialize_if_large

HAS_HOSPITAL = "hospital_key != ''"

# Broadcast threshold for the labels, a small lookup table that does not grow with the data.
_MAX_LABEL_BYTES = 1 << 20


def clean(
    raw: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean the fields of every raw row, including rows without a hospital. Other columns pass through.

    Replaces `hospital_name` with `hospital_key` and adds `period_date`. Display names and labels
    can be derived from the keys, so they are deferred to the steps that need them.
    """
    return parse_fields(with_hospital_key(raw, aliases), rules)


def submissions(
    raw: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return cleaned rows with a non-empty hospital key."""
    return parse_fields(with_hospital_key(raw, aliases).filter(HAS_HOSPITAL), rules)


def count_submissions(raw: DataFrame, aliases: DataFrame, *fields: str) -> DataFrame:
    """Group submissions by raw hospital name and `fields` with a `count`, then clean each group once."""
    return submissions(
        materialize_if_large(raw.groupBy("hospital_name", *fields).count()), aliases
    )


def clean_distinct_values(
    raw: DataFrame, aliases: DataFrame, *fields: str
) -> DataFrame:
    """Clean each distinct raw combination of `fields` once, skipping rows without a hospital."""
    return parse_fields(
        with_hospital_flag(raw, aliases)
        .filter("has_hospital")
        .select(*fields)
        .distinct()
    )


def with_hospital_key(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace the raw `hospital_name` with `hospital_key` by normalising it and resolving one level of aliases."""
    return resolve_aliases(with_alias_key(df), aliases)


def with_alias_key(df: DataFrame) -> DataFrame:
    """Replace the raw `hospital_name` with `alias_key`, the normalised join key for the alias table."""
    return df.withColumn("alias_key", _alias_key()).drop("hospital_name")


def resolve_aliases(
    df: DataFrame, aliases: DataFrame, in_order: bool = False
) -> DataFrame:
    """Replace `alias_key` with its canonical `hospital_key`.

    `in_order` uses a sort-merge join, which keeps rows clustered by `alias_key`. Use it only if that key is not skewed.
    """
    joined = (
        df.join(aliases.hint("merge"), "alias_key", "left")
        if in_order
        else lookup_join(df, aliases, "alias_key")
    )
    key_expr = "coalesce(canonical_key, alias_key) AS hospital_key"
    return joined.selectExpr(key_expr, "* EXCEPT (alias_key, canonical_key)")


def add_alias_display_names(
    aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add a display name for every hospital in the alias table, without changing how names resolve.

    Title casing is the most expensive step. Precomputing it per alias entry means that it runs per row
    only for the few names missing from the table.
    """
    stack_expr = "stack(2, alias_key, canonical_key, canonical_key, NULL) AS (alias_key, canonical_key)"
    grouped = aliases.selectExpr(stack_expr).groupBy("alias_key")
    resolved = grouped.agg(
        coalesce(F.max("canonical_key"), "alias_key").alias("hospital_key")
    )
    return with_display_name(resolved, rules).withColumnRenamed(
        "hospital_key", "canonical_key"
    )


def with_hospital_flag(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `has_hospital`, leaving the raw columns unchanged. Joins only if an alias maps to or from the empty name."""
    if aliases.filter("alias_key = '' OR canonical_key = ''").isEmpty():
        return raw.withColumn("has_hospital", ~text.is_blank("hospital_name"))
    resolved = with_hospital_key(
        raw.selectExpr("hospital_name", "struct(*) AS received"), aliases
    )
    return resolved.select("received.*", expr(HAS_HOSPITAL).alias("has_hospital"))


def parse_fields(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean and parse the eight raw fields other than `hospital_name`, skipping any that are absent."""
    column_names = set(df.columns)
    if "reporting_period" in column_names:
        column_names.add("period_date")
    for step in _parsing_steps(rules):
        df = df.withColumns(
            {name: column for name, column in step.items() if name in column_names}
        )
    return df


def filter_indicators(raw: DataFrame, *codes: str) -> DataFrame:
    """Filter raw rows to the given indicator codes before any other cleaning or joins."""
    return raw.filter(upper(text.strip("indicator_code")).isin(*codes))


def filter_months_after(raw: DataFrame, month: str) -> DataFrame:
    """Filter raw rows to periods after `month` (yyyyMM) before any other cleaning or joins."""
    month_end = last_day(to_date(lit(month), "yyyyMM"))
    df = prevent_inlining(
        raw.withColumn("_period", text.strip("reporting_period")), "_period"
    )
    return df.filter(periods.parse_period("_period") > month_end).drop("_period")


def filter_valid_periods(df: DataFrame) -> DataFrame:
    """Keep cleaned rows whose period was parsed successfully."""
    return prevent_inlining(df, "period_date").filter("period_date IS NOT NULL")


def to_staging_rows(
    df: DataFrame, labels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Project cleaned rows to the twelve staging columns, preceded by any extra columns."""
    extra_cols = [column for column in df.columns if column not in schema.STAGING]
    return with_label(with_display_name(df, rules), labels).selectExpr(
        *extra_cols, *schema.STAGING
    )


def with_display_name(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Set `hospital_name` to the display form of `hospital_key` on cleaned rows where it is absent or null."""
    existing_cols = ["hospital_name"] if "hospital_name" in df.columns else []
    return df.withColumn(
        "hospital_name", coalesce(*existing_cols, _display_name(rules))
    )


def with_label(df: DataFrame, labels: DataFrame, how: str = "left") -> DataFrame:
    """Add `indicator_label`. Rows with an unknown code get null, or are dropped if `how` is 'inner'."""
    return lookup_join(
        df, labels, "indicator_code", how, broadcast_bytes=_MAX_LABEL_BYTES
    )


def rejected_rows(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that are ineligible for the fact table, each with its rejection `reason`."""
    check_input = raw.selectExpr(
        "hospital_name", "reporting_period", "struct(*) AS untouched"
    )
    return (
        prevent_inlining(
            parse_fields(with_hospital_flag(check_input, aliases)), "period_date"
        )
        .filter("NOT has_hospital OR period_date IS NULL")
        .selectExpr(
            "untouched.*", "if(has_hospital, 'bad_period', 'no_hospital') AS reason"
        )
    )


@cache
def _alias_key() -> Column:
    return text.normalise_name("hospital_name")


@cache
def _display_name(rules: Rules) -> Column:
    return text.display_name("hospital_key", rules.display_fixes)


@cache
def _parsing_steps(rules: Rules) -> list[dict[str, Column]]:
    # Each step references the previous step's columns many times, so each is a separate projection.
    # Range checks share a projection with their parsers: Spark compiles a common subexpression into a
    # separate method, which keeps the main method below the JVM's size limit for JIT compilation.
    text_cols = ("oh_region", "peer_group", "reporting_period", "indicator_code")
    return [
        {
            **{name: text.strip(name) for name in text_cols},
            "pct_within_target": numbers.remove_percent_signs("pct_within_target"),
        },
        {
            "oh_region": text.title_case("oh_region"),
            "indicator_code": upper("indicator_code"),
            "period_date": periods.valid_date_or_null(
                periods.parse_period("reporting_period")
            ),
            **{
                name: numbers.parse_decimal_in_range(name, bounds)
                for name, bounds in rules.valid_ranges.items()
            },
        },
        {
            "reporting_period": coalesce(
                periods.month_code("period_date"), "reporting_period"
            )
        },
    ]
