"""Impute the percentage of low-urgency patients within target from their average length of stay."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, floor, isnotnull, isnull, lit, when

from wardclock.functions.columns import alias_columns
from wardclock.functions.numbers import clamp
from wardclock.models.history import first_test_month
from wardclock.rules import DEFAULT_RULES, Rules
from wardclock.schema import MART_KEY
from wardclock.sources.scratch import materialize_with_metrics

_HOURS = "avg_los_low_urgency_hrs"
_PERCENT = "pct_within_target_low"
_BINS_PER_HOUR = 20
_FALLBACK_PERCENT = 50.0


def impute_within_target(
    mart: DataFrame, test_months: int = 6, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return `predicted_pct` for rows with a missing percentage and, for evaluation, labelled rows in the test months.

    The isotonic regression assumes only that the percentage is non-increasing in hours. It is fitted to the
    means of three-minute bins from before the test months, so model size is independent of mart size.
    """
    rows_with_hours = mart.filter(isnotnull(_HOURS))
    is_training = isnotnull(_PERCENT) & (
        col("period_date") < first_test_month(mart, test_months)
    )
    training_bins, metrics = materialize_with_metrics(
        rows_with_hours.filter(is_training)
        .groupBy(floor(col(_HOURS) * _BINS_PER_HOUR).alias("band"))
        .agg(
            avg(_HOURS).alias(_HOURS),
            *alias_columns(label=avg(_PERCENT), weight=count("*")),
        ),
        bands=count("*"),
    )
    rows_to_score = rows_with_hours.filter(~is_training)
    if metrics["bands"]:
        model = IsotonicRegression(
            isotonic=False, featuresCol=_HOURS, weightCol="weight"
        ).fit(training_bins)
        predictions = model.transform(rows_to_score)
    else:
        predictions = rows_to_score.withColumn("prediction", lit(_FALLBACK_PERCENT))
    return predictions.select(
        *MART_KEY,
        when(isnull(_PERCENT), "imputed").otherwise("test").alias("role"),
        _HOURS,
        *alias_columns(
            actual_pct=_PERCENT, predicted_pct=clamp("prediction", *rules.percent_range)
        ),
    )
