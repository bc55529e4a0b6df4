"""Reimplementation of the legacy statistics job, and reconciliation of its source and output with the new pipeline.

The legacy job does no cleaning: keys are sensitive to case and period format, '85%' is not parsed as a number,
ranges are not validated, and nulls sort below every number.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    substring,
    when,
)

from wardclock.functions import numbers
from wardclock.functions.columns import alias_columns, sum_columns
from wardclock.operators.lookup import lookup_join
from wardclock.plans import staging, star
from wardclock.rules import FINITE_RANGE, DEFAULT_RULES, Rules
from wardclock.schema import FIELD_WIDTHS, NATURAL_KEY, NUMBER_COLUMNS, RAW_COLUMNS
from wardclock.sources.fixed_width import cut_lines
from wardclock.sources.scratch import materialize, materialize_if_large

RAW_KEY = ("hospital_name", "reporting_period", "indicator_code")


def parse_dump_records(lines: DataFrame) -> DataFrame:
    """Parse fixed-width dump lines into `line_id`, five string columns and four numeric columns."""
    return cut_lines(lines).withColumns(
        {
            name: numbers.parse_decimal_in_range(name, FINITE_RANGE)
            for name in NUMBER_COLUMNS
        }
    )


def deduplicate_by_volume(records: DataFrame) -> DataFrame:
    """Keep the highest-volume record for each raw key, breaking ties by the earliest line in the dump."""
    values = struct(*(name for name in records.columns if name not in RAW_KEY))
    sort_key = struct(isnull("patient_volume"), -col("patient_volume"), "line_id")
    deduplicated = records.groupBy(*RAW_KEY).agg(min_by(values, sort_key).alias("kept"))
    return deduplicated.selectExpr(*RAW_KEY, "kept.*").selectExpr(*records.columns)


def with_legacy_over_target_flag(records: DataFrame) -> DataFrame:
    """Add `over_target_flag` using the legacy rule, where any non-null hours exceed a null target."""
    hours = col("avg_hours")
    target = col("target_hours")
    is_over_target = hours.isNotNull() & (target.isNull() | (hours > target))
    return records.withColumn("over_target_flag", is_over_target.cast("int"))


def migration_diff(
    lines: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return fact rows for which the legacy job, given the same dump, keeps duplicates or sets a different flag."""
    records = parse_dump_records(lines).drop(
        "oh_region", "peer_group", "pct_within_target"
    )
    legacy_flags = materialize_if_large(
        with_legacy_over_target_flag(deduplicate_by_volume(records)).select(
            *RAW_KEY, "over_target_flag"
        )
    )
    legacy_counts = (
        staging.submissions(legacy_flags, aliases, rules)
        .groupBy(*NATURAL_KEY)
        .agg(
            *alias_columns(
                legacy_rows=count("*"), legacy_flagged=F.sum("over_target_flag")
            )
        )
    )
    new_facts = star.select_best_submissions(
        staging.submissions(cut_lines(lines), aliases, rules)
    )
    return legacy_counts.join(
        new_facts.select(*NATURAL_KEY, star.over_target_flag().alias("new_flag")),
        list(NATURAL_KEY),
    ).filter("legacy_rows > 1 OR legacy_flagged != new_flag")


def reconcile_sources(
    export: DataFrame,
    lines: DataFrame,
    aliases: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return keys whose facts differ between the CSV export and the dump, for hospitals present in the dump.

    Facts for both sources are built together, partitioned by hospital, and compared without another shuffle.
    """
    compared_cols = {
        "avg_hours": "avg_hours",
        "volume": "patient_volume",
        "pct": "pct_within_target",
    }
    sources = {"csv": export, "dump": cut_lines(lines)}
    raw = DataFrame.union(
        *(
            df.select(*RAW_COLUMNS, lit(source).alias("side"))
            for source, df in sources.items()
        )
    )
    fact_exprs = {
        source: F.max(
            when(col("side") == source, struct(*alias_columns(**compared_cols)))
        )
        for source in sources
    }
    diff_type = (
        when(isnull("dump"), "only_csv")
        .when(isnull("csv"), "only_dump")
        .otherwise("differs")
    )
    flattened_cols = {
        f"{source}_{name}": f"{source}.{name}"
        for name in compared_cols
        for source in ("csv", "dump")
    }
    return (
        star.clean_and_deduplicate(raw, aliases, rules, per=["side"])
        .groupBy(*NATURAL_KEY)
        .agg(*alias_columns(**fact_exprs))
        .withColumn(
            "dump_facts", count("dump").over(Window.partitionBy("hospital_key"))
        )
        .filter("dump_facts > 0 AND csv IS DISTINCT FROM dump")
        .select(*NATURAL_KEY, *alias_columns(finding=diff_type, **flattened_cols))
    )


def names_lost_in_dump(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return hospitals whose names resolve to a different `dump_key` after fixed-width truncation.

    `hospitals_merged` counts the hospitals that map to that key. If it is 1, an alias entry can restore
    the original key. If it is higher, the keys collide and their submissions would be deduplicated together.
    """
    name_counts = materialize_if_large(
        raw.groupBy("hospital_name").agg(count("*").alias("row_count"))
    )
    truncated_name = substring("hospital_name", 1, FIELD_WIDTHS["hospital_name"])
    original = staging.with_hospital_key(
        name_counts.withColumn("as_cut", truncated_name), aliases
    ).filter(staging.HAS_HOSPITAL)
    truncated = original.selectExpr(
        "hospital_key AS own_key", "as_cut AS hospital_name", "row_count"
    )
    key_mappings = materialize(
        staging.with_hospital_key(truncated, aliases)
        .groupBy(*alias_columns(hospital_key="own_key", dump_key="hospital_key"))
        .agg(*sum_columns("row_count"))
    )
    hospital_counts = key_mappings.groupBy("dump_key").agg(
        count("*").alias("hospitals_merged")
    )
    mismatched = lookup_join(
        key_mappings.filter("hospital_key != dump_key"), hospital_counts, "dump_key"
    )
    return mismatched.select(*key_mappings.columns, "hospitals_merged")
