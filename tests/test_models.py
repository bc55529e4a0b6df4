"""Test the exact models against dense least squares, and the predictive models on held-out months."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows
from tests.rows import make_df, mart_row, month
from wardclock import schema
from wardclock.models import effects, forecast, imputation, profiles, risk
from wardclock.sources.tables import Tables

WAIT = "avg_wait_physician_hrs"


@pytest.fixture(scope="module")
def published(spark, data_dir):
    return Tables(spark, str(data_dir / "sf0.01")).published_mart


@pytest.fixture(scope="module")
def patchy():
    """Two years of rows for 12 hospitals with gaps, nulls, zeros and split months, plus a non-overlapping hospital."""
    rng = random.Random(10)
    regions = [None, "", "North", "South"]

    def random_hours():
        return rng.choice([None, 0.0]) if rng.random() < 0.1 else rng.uniform(1, 7)

    rows = [
        mart_row(
            f"h{i}",
            month(offset).replace(day=day),
            random_hours(),
            10,
            random_hours(),
            regions[i % 4],
        )
        | {"peer_group": f"Kind {i % 3}", "pct_within_target_low": random_hours()}
        for i in range(12)
        for offset in range(24)
        for day, probability in ((1, 0.95), (15, 0.1))
        if rng.random() < probability
    ]
    return [*rows, mart_row("lone", month(-30), 3.0, region="Island")]


def test_hospital_month_effects_match_dense_solution(spark, patchy):
    waits = (
        pd.DataFrame(patchy)
        .groupby(["hospital_key", "reporting_period"], as_index=False)[WAIT]
        .max()
    )
    waits = waits[waits[WAIT] > 0].set_axis(["hospital", "month", WAIT], axis=1)
    design = pd.get_dummies(waits[["hospital", "month"]], dtype=float)
    penalty = np.diag(design.columns.str.startswith("hospital"))
    factors = np.exp(
        np.linalg.solve(design.T @ design + penalty, design.T @ np.log(waits[WAIT]))
    )
    expected = [
        (*term.split("_"), int(design[term].sum()), factor)
        for term, factor in zip(design, factors)
    ]
    assert_same_rows(
        effects.hospital_month_effects(make_df(spark, schema.MART, patchy)).collect(),
        expected,
    )


def test_wait_factors_match_dense_solution(spark, patchy):
    pdf = pd.DataFrame(
        [row | {"month": row["period_date"].month} for row in patchy]
    ).dropna(subset="oh_region")
    pdf, terms = pdf[pdf[WAIT] > 0], ["month", "oh_region", "peer_group"]
    design = pd.get_dummies(pdf[terms].astype(str), dtype=float)
    observed = np.log(pdf[WAIT])
    pdf = pdf.assign(
        observed=observed, fitted=design @ np.linalg.lstsq(design, observed)[0]
    )
    expected = [
        (*key, len(group), *np.exp(group[["observed", "fitted"]].mean()))
        for key, group in pdf.groupby(terms)
    ]
    assert_same_rows(
        effects.wait_factors(make_df(spark, schema.MART, patchy)).collect(), expected
    )


def test_hospital_month_effects_scale_to_thousands_of_months(spark):
    rng = random.Random(11)
    rows = [
        mart_row(f"h{i}", month(offset, 1700), rng.uniform(1, 7))
        for offset in range(5000)
        for i in rng.sample(range(300), 3)
    ]
    result = effects.hospital_month_effects(
        make_df(spark, schema.MART, rows)
    ).toPandas()
    log_effects = np.log(result.set_index("member").factor)
    waits = pd.DataFrame(rows)
    residuals = (
        np.log(waits[WAIT])
        - waits.hospital_key.map(log_effects)
        - waits.reporting_period.map(log_effects)
    )
    # At the optimum, each month's residuals sum to zero and each hospital's residuals sum to its own effect.
    assert (
        len(result) == 5300
        and residuals.groupby(waits.reporting_period).sum().abs().max() < 1e-8
    )
    assert (
        residuals.groupby(waits.hospital_key).sum() - log_effects
    ).abs().max() < 1e-8


def test_wait_factors_scale_to_thousands_of_regions(spark):
    rng = random.Random(12)
    rows = [
        mart_row(
            "ash",
            month(rng.randrange(12)),
            rng.uniform(1, 7),
            region=f"Region {i % 4500}",
        )
        | {"peer_group": f"Kind {rng.randrange(20)}"}
        for i in range(13_500)
    ]
    result = effects.wait_factors(make_df(spark, schema.MART, rows)).toPandas()
    residuals = result.hospital_rows * np.log(result.observed_hrs / result.expected_hrs)
    assert result.hospital_rows.sum() == len(rows)
    for term in ("month_of_year", "oh_region", "peer_group"):
        assert residuals.groupby(result[term]).sum().abs().max() < 1e-6


def test_forecast_outperforms_mean_baseline(published):
    backtest = forecast.backtest_waits(published).toPandas()
    mae = (
        backtest[["forecast_hrs", "baseline_hrs"]]
        .sub(backtest.actual_hrs, axis=0)
        .abs()
        .mean()
    )
    assert (
        backtest.actual_hrs.count() >= 1000
        and backtest.forecast_hrs.between(0, 72).all()
    )
    assert mae.forecast_hrs <= 0.93 * mae.baseline_hrs


def test_forecast_preserves_seasonality(spark):
    rows = [
        mart_row("ash", month(offset), 3.0 if offset % 12 == 1 else 2.0)
        for offset in range(36)
    ]
    rows += [mart_row("new", month(offset), 5.0) for offset in range(30, 36)]
    forecast_df = forecast.forecast_waits(
        make_df(spark, schema.MART, rows), horizon=3
    ).drop("baseline_hrs")
    assert_same_rows(
        forecast_df.collect(),
        [("ash", month(36), 2.0), ("ash", month(37), 3.0), ("ash", month(38), 2.0)],
    )


def test_risk_model_meets_auc_and_brier_score_thresholds(published):
    scored = risk.over_target_risk(published).toPandas()
    positives, negatives = (
        scored.risk[scored.over_target == label].to_numpy() for label in (1, 0)
    )
    assert len(scored) >= 1000 and scored.risk.between(0, 1).all()
    assert (positives[:, None] > negatives).mean() >= 0.93
    assert ((scored.risk - scored.over_target) ** 2).mean() <= 0.10


def test_risk_model_warns_and_still_scores_without_positive_labels(spark, caplog):
    rows = [mart_row("ash", month(offset), stay=2.0) for offset in range(9)]
    result = risk.over_target_risk(make_df(spark, schema.MART, rows)).collect()
    assert len(result) == 6 and all(0 <= row.risk < 0.1 for row in result)
    assert "not learnt" in caplog.text


def test_imputed_percentages_meet_mae_threshold(published):
    imputed = imputation.impute_within_target(published).toPandas()
    holdout = imputed[imputed.role == "test"]
    assert len(holdout) >= 1000 and imputed.predicted_pct.between(0, 100).all()
    assert (imputed.role == "imputed").equals(imputed.actual_pct.isna())
    assert (holdout.predicted_pct - holdout.actual_pct).abs().mean() <= 4


def test_imputation_defaults_to_fifty_percent_without_training_data(spark):
    rows = [
        mart_row("ash", stay=3.0),
        mart_row("elm", stay=3.0, pct_within_target_low=90.0),
        mart_row("oak"),
    ]
    imputed_df = imputation.impute_within_target(make_df(spark, schema.MART, rows))
    assert_same_rows(
        imputed_df.select("role", "predicted_pct").collect(),
        [("imputed", 50), ("test", 50)],
    )


@pytest.mark.parametrize(
    ("model", "measure", "unseen_months", "outcome"),
    [
        (forecast.backtest_waits, WAIT, 6, "actual_hrs"),
        (risk.over_target_risk, "avg_los_low_urgency_hrs", 1, "over_target"),
        (imputation.impute_within_target, "pct_within_target_low", 6, "actual_pct"),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, patchy, model, measure, unseen_months, outcome
):
    cutoff = month(24 - unseen_months)
    altered = [
        row | {measure: 50.0} if row["period_date"] >= cutoff and row[measure] else row
        for row in patchy
    ]
    assert_same_rows(
        *(
            model(make_df(spark, schema.MART, rows)).drop(outcome).collect()
            for rows in (patchy, altered)
        )
    )


def test_clusters_are_compact_and_report_distance_to_centroid(published):
    result = (
        profiles.cluster_hospitals(published)
        .toPandas()
        .set_index("hospital_key")
        .sort_index()
    )
    means = (
        published.toPandas()
        .groupby("hospital_key")[list(profiles.FEATURES)]
        .mean()
        .dropna()
    )
    points = (means - means.mean()) / means.std(ddof=0)
    distances = (
        (points.to_numpy()[:, None] - points.groupby(result.cluster).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert sorted(set(result.cluster)) == [0, 1, 2, 3, 4]
    assert result.sq_distance.to_numpy() == pytest.approx(
        distances[range(len(result)), result.cluster]
    )
    assert (
        result.sq_distance.mean() <= 2
        and (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    )


def test_identical_hospitals_share_a_cluster(spark):
    rows = [
        mart_row(key, **dict.fromkeys(profiles.FEATURES, 0.1))
        for key in ("ash", "elm", "oak")
    ]
    result_df = profiles.cluster_hospitals(
        make_df(spark, schema.MART, [*rows, mart_row("blank")])
    )
    assert_same_rows(
        result_df.collect(), [("ash", 0, 0.0), ("elm", 0, 0.0), ("oak", 0, 0.0)]
    )
