"""Datasets for the BI report: its four measures, its visuals, and the drill-through from the mart to the fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    grouping,
    isnotnull,
    row_number,
    try_divide,
    year,
)

from wardclock import schema
from wardclock.functions import measures
from wardclock.functions.columns import alias_columns, sum_columns
from wardclock.operators.ranking import with_row_numbers
from wardclock.operators.tuning import scaled_scan_partitions
from wardclock.plans import staging, star
from wardclock.reports.selection import select, aggregate_totals
from wardclock.rules import DEFAULT_RULES, Rules
from wardclock.sources.scratch import materialize


def measures_by(
    mart: DataFrame, group_cols: Sequence[str] = (), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the BI measures per group. Without `group_cols`, return the overall values for the headline cards."""
    return aggregate_totals(mart, *group_cols, rules=rules).select(
        *group_cols, "hospital_rows", *alias_columns(**_measure_exprs(rules))
    )


def measure_cube(mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cube the BI measures by region, peer group and year. The `by_` flags mark each row's grouping dimensions."""
    dimensions = {
        "by_region": "oh_region",
        "by_peer": "peer_group",
        "by_year": "report_year",
    }
    grouping_flags = {
        flag: grouping(dimension) == 0 for flag, dimension in dimensions.items()
    }
    return (
        aggregate_totals(
            mart.withColumn("report_year", year("period_date")),
            *dimensions.values(),
            rules=rules,
        )
        .cube(*dimensions.values())
        .agg(*alias_columns(**grouping_flags), *sum_columns(*measures.totals(rules)))
        .select(
            *dimensions,
            *dimensions.values(),
            "hospital_rows",
            *alias_columns(**_measure_exprs(rules)),
        )
    )


def wait_by_hospital(mart: DataFrame) -> DataFrame:
    """Rank hospitals by volume-weighted wait across all months, longest first, for the bar chart."""
    sort_order = [desc_nulls_last(F.round("avg_wait_hrs", 9)), asc("hospital_name")]
    return with_row_numbers(
        _weighted_wait_by(mart, "hospital_name"), sort_order, position=[]
    )


def wait_trend_by_region(mart: DataFrame) -> DataFrame:
    """Compute the volume-weighted wait per period and region for the line chart."""
    return _weighted_wait_by(mart, "period_date", "oh_region")


def admitted_stay_matrix(mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each hospital's admitted length of stay and its difference from the target in the latest period."""
    measure_exprs = _measure_exprs(rules)
    return aggregate_totals(select(mart), "hospital_name", "period_date").select(
        "hospital_name",
        "period_date",
        *alias_columns(
            avg_los_admitted_hrs=measures.mean_admitted_stay(),
            vs_target_hrs=measure_exprs["admitted_vs_target_hrs"],
            vs_target_blank_zero_hrs=measure_exprs["admitted_vs_target_blank_zero_hrs"],
        ),
    )


def definition_gaps(mart: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare the dashboard and BI report definitions of the weighted wait and over-target share KPIs."""
    return aggregate_totals(mart, "oh_region", "period_date", rules=rules).select(
        "oh_region",
        "period_date",
        *alias_columns(
            wait_complete_cases=measures.weighted_wait_complete_cases(),
            wait_all_volume=measures.weighted_wait_all_volume(),
            share_null_as_under=measures.over_target_share_null_as_under(),
            share_known=measures.over_target_share_non_null(),
        ),
    )


def over_target_rollup(best_submissions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each known indicator's over-target share by year and region, with subtotals."""
    rollup_cols = ("indicator_code", "report_year", "oh_region")
    count_exprs = {
        "fact_rows": count("*"),
        "judged_rows": count_if(isnotnull("avg_hours") & isnotnull("target_hours")),
        "over_target_rows": F.sum(star.over_target_flag()),
    }
    subtotals = (
        best_submissions.withColumn("report_year", year("period_date"))
        .groupBy(*rollup_cols)
        .agg(*alias_columns(**count_exprs))
        .groupingSets([rollup_cols[:1], rollup_cols[:2], rollup_cols], *rollup_cols)
        .agg(*sum_columns(*count_exprs))
    )
    share = try_divide("over_target_rows", "judged_rows")
    return staging.with_label(subtotals, labels, "inner").select(
        *schema.LABELS, *rollup_cols[1:], *count_exprs, share.alias("share_over_target")
    )


def drill_through(
    raw: DataFrame,
    aliases: DataFrame,
    labels: DataFrame,
    per_month: int = 12,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return all fact rows for the hospitals with the longest physician waits in each month.

    At most `per_month` hospitals are selected for each month of the valid years, so the selection is small
    enough to broadcast. For the other indicators, only matching submissions are cleaned and shuffled.
    Matching them requires only the aliases whose alias key or canonical key is a selected hospital.
    """
    rank_window = Window.partitionBy("reporting_period").orderBy(
        desc("avg_hours"), "hospital_key"
    )
    with scaled_scan_partitions(raw):
        top_waits = materialize(
            star.clean_and_deduplicate(
                staging.filter_indicators(raw, schema.PHYSICIAN_WAIT), aliases, rules
            )
            .filter("avg_hours IS NOT NULL")
            .select(
                *schema.HOSPITAL_MONTH,
                row_number().over(rank_window).alias("wait_rank"),
            )
            .filter(col("wait_rank") <= per_month)
        )
    selected_keys = broadcast(top_waits)
    exploded_aliases = aliases.withColumn(
        "hospital_key", explode(array(*schema.ALIASES))
    )
    matched_aliases = materialize(
        exploded_aliases.join(selected_keys, "hospital_key", "left_semi")
        .drop("hospital_key")
        .distinct()
    )
    matched_raw = staging.with_hospital_key(raw, matched_aliases).join(
        selected_keys, "hospital_key", "left_semi"
    )
    submissions = staging.filter_valid_periods(
        staging.parse_fields(matched_raw, rules)
    ).join(selected_keys, list(schema.HOSPITAL_MONTH))
    best_submissions = star.select_best_submissions(submissions, per=["wait_rank"])
    return star.fact(best_submissions, labels, rules).selectExpr(
        "wait_rank", *schema.FACT
    )


def _weighted_wait_by(mart: DataFrame, *group_cols: str) -> DataFrame:
    return aggregate_totals(mart, *group_cols).select(
        *group_cols, measures.weighted_wait_all_volume().alias("avg_wait_hrs")
    )


def _measure_exprs(rules: Rules) -> dict[str, Column]:
    return {
        "avg_wait_hrs": measures.weighted_wait_all_volume(),
        "share_over_4h": measures.over_target_share_non_null(),
        "pct_within_target": measures.mean_pct_within_target(),
        "admitted_vs_target_hrs": measures.mean_admitted_stay()
        - rules.admitted_target_hrs,
        "admitted_vs_target_blank_zero_hrs": measures.mean_admitted_stay_null_as_zero()
        - rules.admitted_target_hrs,
    }
