"""Predict, one month ahead, whether a hospital will miss the low-urgency target."""

import logging
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count_if

from wardclock.models.classifier import logistic, with_probability
from wardclock.models.history import (
    first_test_month,
    estimate_seasonality,
    log_hours,
    clip_log_ratio,
)
from wardclock.plans.monthly import hospital_month_window, monthly_stays
from wardclock.rules import DEFAULT_RULES, Rules
from wardclock.sources.scratch import materialize_if_large, materialize_with_metrics

log = logging.getLogger(__name__)

# Logistic slope used when the training data has only one class: 10% above target gives odds of about 3 to 1.
_FALLBACK_SLOPE = 12


def over_target_risk(
    mart: DataFrame, test_months: int = 6, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the predicted `risk` and the actual `over_target` label for each hospital and test month.

    The features are seasonality and the hospital's mean deviation from the target over its previous three
    and twelve reports. Seasonality and model weights are fitted on data from before the test months.
    """
    stays = materialize_if_large(monthly_stays(mart))
    log_stay = log_hours("stay_hrs")
    target_hrs = rules.low_urgency_target_hrs
    is_training = col("month_start") < first_test_month(mart, test_months)
    is_over_target = col("stay_hrs") > target_hrs
    deviation = clip_log_ratio(
        log_stay - avg(log_stay).over(Window.partitionBy("hospital_key"))
    )
    seasonality = estimate_seasonality(
        stays.filter(is_training).withColumn("deviation", deviation)
    )

    def trailing_mean_excess(num_reports: int) -> Column:
        return avg("excess").over(hospital_month_window().rowsBetween(-num_reports, -1))

    examples, class_counts = materialize_with_metrics(
        stays.withColumns(
            {
                "season": seasonality,
                "excess": clip_log_ratio(log_stay - seasonality - math.log(target_hrs)),
            }
        )
        .withColumns(
            {
                "last_quarter": trailing_mean_excess(3),
                "last_year": trailing_mean_excess(12),
            }
        )
        .filter("last_quarter IS NOT NULL"),
        missed=count_if(is_training & is_over_target),
        met=count_if(is_training & ~is_over_target),
    )
    test_examples = examples.filter(~is_training)
    if all(class_counts.values()):
        features = [col(name) for name in ("last_quarter", "last_year", "season")]
        scored = with_probability(
            test_examples, examples.filter(is_training), features, is_over_target
        )
    else:
        log.warning(
            "The past has %(missed)d missed and %(met)d met months, so the risks are not learnt.",
            class_counts,
        )
        scored = test_examples.withColumn(
            "probability",
            logistic(_FALLBACK_SLOPE * (col("last_quarter") + seasonality)),
        )
    return scored.select(
        "hospital_key",
        "month_start",
        is_over_target.cast("int").alias("over_target"),
        col("probability").alias("risk"),
    )
