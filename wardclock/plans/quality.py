"""Pass/fail data-quality checks: on a whole refresh, per month, per hospital, and before any repair."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    format_string,
    inline,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from wardclock import schema
from wardclock.functions.columns import alias_columns, sum_columns
from wardclock.functions.numbers import null_to_zero, percent
from wardclock.functions.text import null_to_empty
from wardclock.operators.tuning import repartition_by_key
from wardclock.plans import staging, star
from wardclock.rules import DEFAULT_RULES, Rules

PASS, FAIL = "PASS", "FAIL"
OVERALL = "OVERALL"


def run_checks(
    staged_row_count: int,
    fact: DataFrame,
    mart: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the eight refresh checks, returning check_name, status and detail for each, plus an overall result.

    The checks make no assumptions about how the tables were built. `fact` should be materialized, as it is scanned
    twice: once to count values without shuffling rows, and once to shuffle only the keys by hospital to find duplicates.
    """
    fact_rows = col("row_count")
    mart_rows = col("mart_rows")
    null_pct = col("null_pct")
    staged_rows = lit(staged_row_count)

    def format_detail(label: str, value: Column) -> Column:
        return concat(lit(f"{label}="), value.cast("string"))

    def expect_zero(metric: str, label: str) -> tuple[Column, Column]:
        return col(metric) == 0, format_detail(label, col(metric))

    hours_bounds = "{:g} and {:g}".format(*rules.hours_range)
    percent_bounds = "{:g}-{:g}".format(*rules.percent_range)
    checks = {
        "row_count_fact": (
            fact_rows >= rules.min_fact_rows,
            format_detail(f"{schema.FACT_TABLE} rows", fact_rows),
        ),
        "row_count_mart": (
            mart_rows >= rules.min_mart_rows,
            format_detail(f"{schema.MART_TABLE} rows", mart_rows),
        ),
        "null_avg_hours_threshold": (
            null_pct <= rules.max_null_hours_pct,
            format_detail("null avg_hours pct", F.round(null_pct, 2)),
        ),
        "avg_hours_in_range": expect_zero(
            "bad_hours", f"out_of_range rows (not between {hours_bounds})"
        ),
        "no_duplicate_keys": expect_zero("repeated_keys", "duplicate natural keys"),
        "pct_within_target_range": expect_zero(
            "bad_percents", f"pct_within_target outside {percent_bounds}"
        ),
        "period_date_coverage": expect_zero("undated", "null period_date rows"),
        "staging_to_fact_dedupe": (
            fact_rows.between(1, staged_rows),
            format_string(
                "stg=%s fact=%s removed=%s",
                staged_rows,
                fact_rows,
                staged_rows - fact_rows,
            ),
        ),
    }
    checks[OVERALL] = (
        reduce(and_, (condition for condition, _ in checks.values())),
        lit(None).cast("string"),
    )
    key_counts = (
        repartition_by_key(fact, staged_row_count, "hospital_key")
        .groupBy(*schema.NATURAL_KEY)
        .count()
    )
    count_inputs = {"mart_rows": mart, "repeated_keys": key_counts.filter("count > 1")}
    row_counts = {
        name: df.select(count("*")).scalar() for name, df in count_inputs.items()
    }
    return _unpivot_checks(
        _with_null_pct(
            fact.agg(*alias_columns(**_quality_count_exprs(rules)))
        ).withColumns(row_counts),
        checks,
        "detail",
    )


def checks_before_repair(
    raw: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the row-level checks on submissions before out-of-range values and duplicates are removed.

    The fact table passes most checks by construction, so this shows how much repair the input needed.
    """

    def expect_at_most(metric: str, threshold: float) -> tuple[Column, Column]:
        return col(metric) <= threshold, col(metric)

    checks = {
        "row_count": (col("row_count") >= rules.min_fact_rows, col("row_count")),
        "null_avg_hours_threshold": expect_at_most(
            "null_pct", rules.max_null_hours_pct
        ),
        "avg_hours_in_range": expect_at_most("bad_hours", 0),
        "pct_within_target_range": expect_at_most("bad_percents", 0),
        "period_date_coverage": expect_at_most("undated", 0),
        "no_duplicate_keys": expect_at_most("repeated_keys", 0),
    }
    unrepaired = staging.submissions(raw, aliases, rules.without_ranges())
    return _unpivot_checks(_findings(unrepaired, rules), checks, "observed")


def checks_by_month(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report row counts and check the null threshold per month, since overall totals can mask a bad month."""
    staged_rows = F.sum("staged")
    fact_rows = F.sum("kept")
    monthly_metrics = (
        _count_outcomes(df, "reporting_period", *schema.MART_KEY)
        .groupBy("reporting_period")
        .agg(
            *alias_columns(
                staged_rows=staged_rows,
                fact_rows=fact_rows,
                mart_rows=count("*"),
                removed_rows=staged_rows - fact_rows,
                null_avg_pct=percent(F.sum("no_hours"), fact_rows),
            )
        )
    )
    return with_null_status(monthly_metrics, rules)


def hospital_scorecard(
    raw: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise data quality per hospital: distinct spellings and regions, dropped rows and the null hours rate."""
    with_raw_name = raw.withColumn("raw_name", null_to_empty("hospital_name"))
    hospital_stats = (
        staging.count_submissions(with_raw_name, aliases, "raw_name", "oh_region")
        .groupBy("hospital_key")
        .agg(
            *alias_columns(
                staged_rows=F.sum("count"),
                spellings=count_distinct("raw_name"),
                regions=count_distinct(nullif("oh_region", lit(""))),
            )
        )
    )
    outcomes = _count_outcomes(staging.submissions(raw, aliases, rules), "hospital_key")
    valid_rows = null_to_zero("staged")
    fact_rows = null_to_zero("kept")
    scorecard = hospital_stats.join(outcomes, "hospital_key", "left").select(
        *hospital_stats.columns,
        *alias_columns(
            undated_rows=col("staged_rows") - valid_rows,
            fact_rows=fact_rows,
            superseded_rows=valid_rows - fact_rows,
            null_avg_pct=percent("no_hours", fact_rows),
        ),
    )
    return with_null_status(scorecard, rules)


def with_null_status(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `status`: PASS if `null_avg_pct` is non-null and within the threshold, otherwise FAIL."""
    return df.withColumn(
        "status", _check_status(col("null_avg_pct") <= rules.max_null_hours_pct)
    )


def _check_status(condition: Column) -> Column:
    return when(condition, PASS).otherwise(FAIL)


def _unpivot_checks(
    metrics: DataFrame, checks: dict[str, tuple[Column, Column]], value_col: str
) -> DataFrame:
    check_structs = (
        struct(
            *alias_columns(
                check_name=lit(name),
                status=_check_status(condition),
                **{value_col: value},
            )
        )
        for name, (condition, value) in checks.items()
    )
    return metrics.select(inline(array(*check_structs)))


def _count_outcomes(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count valid-period rows (`staged`), deduplicated rows (`kept`) and kept rows with null hours (`no_hours`)."""
    best_submissions = star.select_best_submissions(df, staged=count("*"))
    return best_submissions.groupBy(*group_cols).agg(
        *sum_columns("staged"),
        *alias_columns(kept=count("*"), no_hours=count_if(isnull("avg_hours"))),
    )


def _quality_count_exprs(rules: Rules) -> dict[str, Column]:
    return {
        "row_count": count("*"),
        "no_hours": count_if(isnull("avg_hours")),
        "bad_hours": count_if(~col("avg_hours").between(*rules.hours_range)),
        "bad_percents": count_if(
            ~col("pct_within_target").between(*rules.percent_range)
        ),
        "undated": count_if(isnull("period_date")),
    }


def _findings(df: DataFrame, rules: Rules) -> DataFrame:
    """Compute `_quality_count_exprs` and `repeated_keys` in a single pass to avoid cleaning the input twice."""
    count_exprs = _quality_count_exprs(rules)
    sum_exprs = {name: null_to_zero(F.sum(name)) for name in count_exprs}
    key_counts = df.groupBy(*schema.NATURAL_KEY).agg(*alias_columns(**count_exprs))
    return _with_null_pct(
        key_counts.agg(
            *alias_columns(**sum_exprs, repeated_keys=count_if(col("row_count") > 1))
        )
    )


def _with_null_pct(counts: DataFrame) -> DataFrame:
    return counts.withColumn("null_pct", percent("no_hours", "row_count"))
