"""Logistic regression on a few bounded features, for binary classification."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, rint

_BINS_PER_UNIT = 50


def with_probability(
    df: DataFrame, training_df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    """Fit a model on `training_df`, which must contain both classes, and add the `probability` of `label` to `df`.

    Features are binned and rows aggregated into weighted examples, so the solver's iterations don't rescan the
    data. The coefficients are then applied as a column expression, so scoring needs neither vectors nor the model.
    """
    numeric_features = [feature.cast("double") for feature in features]
    binned_features = array(
        *(
            rint(feature * _BINS_PER_UNIT) / _BINS_PER_UNIT
            for feature in numeric_features
        )
    )
    examples = (
        training_df.groupBy(
            binned_features.alias("features"), label.cast("double").alias("label")
        )
        .count()
        .withColumn("features", array_to_vector(col("features")))
    )
    model = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
    ).fit(examples)
    terms = (
        feature * weight
        for feature, weight in zip(
            numeric_features, model.coefficients.toArray().tolist()
        )
    )
    return df.withColumn("probability", logistic(sum(terms, lit(model.intercept))))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
