"""Build the star schema and the wide monthly mart from cleaned submissions or the stored staging table."""

import math
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    date_format,
    expr,
    inline,
    lit,
    month,
    nullif,
    struct,
    when,
    xxhash64,
    year,
)

from wardclock import schema
from wardclock.functions import periods
from wardclock.functions.columns import alias_columns, sum_columns
from wardclock.functions.numbers import null_to_zero
from wardclock.operators.shorthand import Shorthand
from wardclock.operators.tuning import repartition_by_key
from wardclock.plans.staging import (
    HAS_HOSPITAL,
    filter_valid_periods,
    parse_fields,
    resolve_aliases,
    with_alias_key,
    with_display_name,
    with_label,
)
from wardclock.rules import DEFAULT_RULES, Rules

# A hospital with more than this fraction of all rows is a hot key: too large for a single task.
_HOT_KEY_SHARE = 0.002


@cache
def precedence() -> Column:
    """Return the struct that ranks duplicate submissions, where the smallest value takes precedence.

    Submissions are ordered by volume descending, hours descending, then the other fields ascending. Null
    numbers are encoded as infinity so that they sort last. The struct contains all of a submission's values,
    so deduplication is a plain `min`, and partial aggregation collapses resubmissions before the shuffle.
    """
    null_sentinel = lit(math.inf)
    return struct(
        *alias_columns(
            fewer_patients=-null_to_zero("patient_volume"),
            fewer_hours=coalesce(-col("avg_hours"), null_sentinel),
            oh_region="oh_region",
            peer_group="peer_group",
            period_date="period_date",
            pct_within_target=coalesce("pct_within_target", null_sentinel),
            target_hours=coalesce("target_hours", null_sentinel),
            patient_volume=coalesce("patient_volume", null_sentinel),
        )
    )


@cache
def winning_values(best: str = "best") -> dict[str, Column]:
    """Return expressions that decode the submission's values from the `precedence` struct in column `best`."""

    def decode_nullable(field: str) -> Column:
        return nullif(f"{best}.{field}", lit(math.inf))

    return {
        **{
            name: col(f"{best}.{name}")
            for name in ("oh_region", "peer_group", "period_date")
        },
        "avg_hours": -decode_nullable("fewer_hours"),
        **{
            name: decode_nullable(name)
            for name in ("patient_volume", "pct_within_target", "target_hours")
        },
    }


def deduplicate_by_key(
    rows: DataFrame, per: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Keep the top-ranked submission per hospital, period, indicator and `per` columns, even if its date is null.

    Keyword arguments add aggregates over all submissions for the key. `hospital_name` is preserved if present.
    """
    # Spark uses a sort-based aggregate here, and a leading hash sorts faster than names with common prefixes.
    group_keys = [xxhash64("hospital_key").alias("_hash"), *schema.NATURAL_KEY, *per]
    if "hospital_name" in rows.columns:
        group_keys.append("hospital_name")
    aggregated = rows.groupBy(*group_keys).agg(
        *alias_columns(best=F.min(precedence()), **aggregates)
    )
    return aggregated.withColumns(winning_values()).drop("_hash", "best")


def select_best_submissions(
    rows: DataFrame, per: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Apply `deduplicate_by_key` and keep the rows with a non-null date, which qualify for the fact table."""
    return deduplicate_by_key(rows, per, **aggregates).filter("period_date IS NOT NULL")


def repartition_by_hospital(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Repartition rows by hospital, sizing the partitions by counting `source`, the stored table they come from."""
    encoder = Shorthand.of(source, (*schema.CATEGORY_COLUMNS, "reporting_period"))
    return encoder.expand(
        repartition_by_key(encoder.shorten(rows), source.count(), "hospital_key")
    )


def deduplicate_clustered_by_hospital(rows: DataFrame) -> DataFrame:
    """Apply `select_best_submissions`, keeping each hospital's rows contiguous within one partition.

    Names account for most of a row's size. Clustering them improves compression in this shuffle and downstream.
    """
    return select_best_submissions(
        repartition_by_hospital(_deduplicate_hot_keys(rows), rows)
    )


def clean_and_deduplicate(
    raw: DataFrame,
    aliases: DataFrame,
    rules: Rules = DEFAULT_RULES,
    per: Sequence[str] = (),
) -> DataFrame:
    """Clean raw rows and apply `select_best_submissions`, clustered as in `deduplicate_clustered_by_hospital`.

    The alias table grows with the number of hospitals, so it is not broadcast. The shuffle join on the alias key
    leaves the rows sorted, which keeps the second shuffle, by hospital, small. The month is derived from the
    date, so it is excluded from both shuffles. Later aggregations within a hospital, such as `mart`, need no shuffle.
    Both shuffles are followed by sorts, so their partition counts scale with the row count. Materialise the result
    inside `scaled_scan_partitions(raw)` so that the scan tasks before the first shuffle scale too.
    """
    row_count = raw.count()
    categories = parse_fields(raw.groupBy(*schema.CATEGORY_COLUMNS).count(), rules)
    encoder = Shorthand(categories, schema.CATEGORY_COLUMNS, schema.NUMBER_COLUMNS)
    parsed = parse_fields(with_alias_key(raw), rules).withColumnRenamed(
        "alias_key", "hospital_key"
    )
    deskewed = (
        _deduplicate_hot_keys(parsed, per)
        .withColumnRenamed("hospital_key", "alias_key")
        .drop("reporting_period")
    )
    join_inputs = (
        repartition_by_key(df, row_count, "alias_key")
        for df in (encoder.shorten(deskewed), aliases)
    )
    resolved = resolve_aliases(*join_inputs, in_order=True).filter(HAS_HOSPITAL)
    rows = encoder.expand(repartition_by_key(resolved, row_count, "hospital_key"))
    return select_best_submissions(
        rows.withColumn("reporting_period", periods.month_code("period_date")), per
    )


def over_target_flag(target_col: str = "target_hours") -> Column:
    """Return 1 if `avg_hours` exceeds `target_col`, and 0 if it does not or either value is null."""
    return when(col("avg_hours") > col(target_col), 1).otherwise(0)


def fact(best: DataFrame, labels: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Project deduplicated submissions onto the thirteen fact columns, followed by any extra input columns."""
    extra_columns = [column for column in best.columns if column not in schema.FACT]
    enriched = with_label(with_display_name(best, rules), labels)
    return enriched.withColumn("over_target_flag", over_target_flag()).selectExpr(
        *schema.FACT, *extra_columns
    )


@cache
def pivoted_measures() -> list[Column]:
    """Return aggregate expressions that pivot a group's indicator rows into the eleven mart measures."""
    is_code = {code: col("indicator_code") == code for code in schema.INDICATORS}
    sources = schema.MART_MEASURES.items()
    return [
        F.max(when(is_code[code], col(field))).alias(measure)
        for measure, (code, field) in sources
    ]


def mart(
    best: DataFrame, rules: Rules = DEFAULT_RULES, per: Sequence[str] = ()
) -> DataFrame:
    """Pivot deduplicated submissions or fact rows to one row per hospital, month and `per` columns.

    A month produces multiple rows if its indicators differ in region, peer group or day.
    """
    pivoted = best.groupBy(*schema.MART_KEY, "reporting_period", *per).agg(
        *pivoted_measures()
    )
    return with_display_name(pivoted, rules).selectExpr(*schema.MART, *per)


def aggregate_mart_groups(rows: DataFrame) -> DataFrame:
    """Collect each hospital-month's top-ranked dated submissions into `winners`, in one streaming-safe aggregation.

    The four mart indicators form one group. Any `other_code` populates no measure but can still produce a row
    for the month; each gets its own group so that the state per group stays bounded.
    """
    code = col("indicator_code")
    other_code = when(~code.isin(*schema.INDICATORS), code)
    candidate = struct(precedence().alias("best"), code)
    conditions = [
        *(code == indicator for indicator in schema.INDICATORS),
        other_code.isNotNull(),
    ]
    winners = array_compact(
        array(*(F.min(when(condition, candidate)) for condition in conditions))
    )
    return rows.groupBy(*schema.HOSPITAL_MONTH, other_code.alias("other_code")).agg(
        winners.alias("winners")
    )


def pivot_mart_groups(groups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pivot each group from `aggregate_mart_groups` into partial mart rows."""
    best = groups.select(
        *schema.HOSPITAL_MONTH, "other_code", inline("winners")
    ).withColumns(winning_values())
    return mart(best, rules, per=["other_code"])


def combine_mart_groups(pivoted: DataFrame) -> DataFrame:
    """Merge the partial rows from `pivot_mart_groups` into the final mart."""
    return pivoted.groupBy(*schema.HOSPITAL_PERIOD_FIELDS).agg(
        *(F.max(name).alias(name) for name in schema.MART_MEASURES)
    )


def dim_hospital(
    submission_counts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the hospital dimension: one row per hospital, with its most frequent (region, peer group) pair.

    Each input row represents `count` submissions. A pair with a blank value is chosen only if no complete
    pair exists, and ties go to the pair that sorts first.
    """
    sort_key = expr(
        "struct(oh_region = '' OR peer_group = '', -count, oh_region, peer_group)"
    )
    pair_counts = submission_counts.groupBy(
        "hospital_key", "oh_region", "peer_group"
    ).agg(*sum_columns("count"))
    hospitals = pair_counts.groupBy("hospital_key").agg(F.min(sort_key).alias("usual"))
    return with_display_name(hospitals, rules).select(
        "hospital_key", "hospital_name", "usual.oh_region", "usual.peer_group"
    )


def dim_period(rows: DataFrame) -> DataFrame:
    """Build the period dimension: one row per distinct date, so a month can have multiple rows."""
    period_date = col("period_date")
    return filter_valid_periods(rows.select(period_date).distinct()).select(
        *alias_columns(
            reporting_period=periods.month_code(period_date),
            period_date=period_date,
            report_year=year(period_date),
            report_month=month(period_date),
            year_month=date_format(period_date, "yyyy-MM"),
        )
    )


def dim_indicator(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the indicator dimension: one row per distinct (code, target) pair, including blank and unknown codes."""
    pairs = rows.select("indicator_code", "target_hours").distinct()
    return with_label(pairs, labels).select(*schema.LABELS, "target_hours")


def _deduplicate_hot_keys(rows: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Reduce skew by deduplicating the most frequent hospitals early, without changing the final deduplicated result.

    Only the hot keys are collected to the driver: at most 1 / `_HOT_KEY_SHARE`, regardless of the row count.
    """
    is_hot_key = col("hospital_key").isin(
        rows.freqItems(["hospital_key"], _HOT_KEY_SHARE).first()[0]
    )
    deduplicated = deduplicate_by_key(rows.filter(is_hot_key), per)
    return (
        rows.filter(~is_hot_key.eqNullSafe(True))
        .select(*deduplicated.columns)
        .union(deduplicated)
    )
