"""Data profiling: the frequency and cleaned form of each distinct raw value.

Values are counted first, so each distinct value is cleaned only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, when

from wardclock.functions import numbers, text
from wardclock.functions.columns import alias_columns
from wardclock.operators.lookup import lookup_join
from wardclock.plans.staging import parse_fields, with_display_name, with_label
from wardclock.rules import FINITE_RANGE, DEFAULT_RULES, Rules
from wardclock.schema import NUMBER_COLUMNS
from wardclock.sources.scratch import materialize_if_large


def name_resolution(
    raw: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each raw hospital name with its key, display name and `resolution`: alias, blank, canonical or unlisted."""
    name_counts = materialize_if_large(_value_counts(raw, "hospital_name"))
    normalised = name_counts.withColumn("alias_key", text.normalise_name("raw_text"))
    canonical_keys = aliases.selectExpr(
        "canonical_key AS alias_key", "true AS is_canonical"
    ).distinct()
    resolution = (
        when(isnotnull("canonical_key"), "alias")
        .when(col("alias_key") == "", "blank")
        .when(col("is_canonical"), "canonical")
        .otherwise("unlisted")
    )
    resolved = lookup_join(
        lookup_join(normalised, aliases, "alias_key"), canonical_keys, "alias_key"
    ).select(
        *alias_columns(
            raw_name="raw_text",
            hospital_key=coalesce("canonical_key", "alias_key"),
            resolution=resolution,
        ),
        "row_count",
    )
    return with_display_name(resolved, rules).select(
        "raw_name", "hospital_key", "hospital_name", "resolution", "row_count"
    )


def category_cleanup(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each raw region, peer group and indicator code with its standardised value, plus labels for codes."""
    values = _cleaned_values(raw, "oh_region", "peer_group", "indicator_code")
    code = when(col("field_name") == "indicator_code", col("cleaned"))
    return with_label(values.withColumn("indicator_code", code), labels).selectExpr(
        "field_name",
        "raw_text",
        "cleaned AS clean_text",
        "indicator_label",
        "row_count",
    )


def period_parsing(raw: DataFrame) -> DataFrame:
    """Return each raw period with its parsed date and month code. Unparseable periods keep their trimmed text."""
    return _cleaned_values(raw, "reporting_period").select(
        "raw_text", "period_date", "reporting_period", "row_count"
    )


def number_parsing(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each raw numeric value with its parsing `outcome`: blank, unreadable, out_of_range or ok."""
    is_percent = col("field_name") == "pct_within_target"
    numeric_text = when(is_percent, numbers.remove_percent_signs("raw_text")).otherwise(
        col("raw_text")
    )
    outcome = (
        when(isnotnull("cleaned"), "ok")
        .when(text.is_blank(numeric_text), "blank")
        .when(
            numbers.parse_decimal(numeric_text).between(*FINITE_RANGE), "out_of_range"
        )
        .otherwise("unreadable")
    )
    return _cleaned_values(raw, *NUMBER_COLUMNS, rules=rules).select(
        "field_name",
        "raw_text",
        *alias_columns(outcome=outcome, parsed_value="cleaned"),
        "row_count",
    )


def _cleaned_values(
    raw: DataFrame, *fields: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return value counts with a `cleaned` column, using the same steps that staging applies to each field."""
    value_counts = _value_counts(raw, *fields).withColumns(
        dict.fromkeys(fields, col("raw_text"))
    )
    cleaned_value = coalesce(
        *(when(col("field_name") == field, col(field)) for field in fields)
    )
    return parse_fields(value_counts, rules).withColumn("cleaned", cleaned_value)


def _value_counts(raw: DataFrame, *fields: str) -> DataFrame:
    return (
        raw.unpivot([], list(fields), "field_name", "raw_text")
        .groupBy("field_name", text.null_to_empty("raw_text").alias("raw_text"))
        .agg(count("*").alias("row_count"))
    )
