"""Record-level lineage: the outcome of each input record and the source of each fact row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when

from wardclock.functions.columns import alias_columns
from wardclock.operators.lookup import lookup_join
from wardclock.plans import staging, star
from wardclock.rules import DEFAULT_RULES, Rules
from wardclock.schema import NATURAL_KEY
from wardclock.sources.scratch import materialize


def record_outcomes(
    records: DataFrame, aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each raw record's cleaned key, its `outcome`, and the record kept for that key.

    Records must have `file_name` and `record_no`. The outcome is 'no_hospital', 'bad_period', 'kept' (the key's
    fact row), 'repeat' (same cleaned values as the kept record) or 'superseded'. Ties go to the lowest file name
    and record number. Records are cleaned once, and a hot key's resubmissions are never shuffled to a single task.
    """
    sort_key = struct(*alias_columns(said=star.precedence()), "file_name", "record_no")
    cleaned = materialize(
        staging.clean(records, aliases, rules).select(
            *NATURAL_KEY, sort_key.alias("claim")
        )
    )
    valid_records = cleaned.filter(staging.HAS_HOSPITAL).filter(
        "claim.said.period_date IS NOT NULL"
    )
    best_records = valid_records.groupBy(*NATURAL_KEY).agg(F.min("claim").alias("kept"))
    outcome = (
        when(~expr(staging.HAS_HOSPITAL), "no_hospital")
        .when(isnull("kept"), "bad_period")
        .when(col("claim") == col("kept"), "kept")
        .when(col("claim.said") == col("kept.said"), "repeat")
        .otherwise("superseded")
    )
    return lookup_join(cleaned, best_records, NATURAL_KEY).select(
        "claim.file_name",
        "claim.record_no",
        *NATURAL_KEY,
        *alias_columns(
            outcome=outcome, kept_file="kept.file_name", kept_record_no="kept.record_no"
        ),
    )
