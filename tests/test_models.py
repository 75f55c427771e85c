"""Evaluate models on held-out data and check for look-ahead leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from dockstats.days import PRICE_CHANGE
from dockstats.operators.hourly import get_valid_station_hours, station_hours
from dockstats.operators.stations import current_stations
from dockstats.operators.status import readings
from dockstats.plans.models import clustering, effects, forecasting, imputation, outlook
from dockstats.sources import inputs
from tests.builders import raw_status, series, status_row, values
from tests.compare import assert_same_rows, run_sql


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def perturb_bike_counts(df, condition: str):
    perturbed_count = expr(
        f"IF({condition}, num_bikes_available + 3, num_bikes_available)"
    )
    return df.withColumn("num_bikes_available", perturbed_count)


def test_forecasts_cover_expected_hours_and_beat_persistence_baseline(spark, any_dir):
    forecasts = forecasting.forecast_bikes(spark, any_dir).toArrow()
    hours_sql = """SELECT now.station_id, now.period_start,
            now.avg_bikes_available AS actual_bikes, past.avg_bikes_available AS last_known_bikes
        FROM station_hours AS now JOIN station_hours AS past USING (station_id)
        WHERE past.period_start = now.period_start - INTERVAL 3 HOUR AND now.date >= '2023-04-08'
            AND actual_bikes + last_known_bikes IS NOT NULL"""
    assert_same_rows(
        forecasts.drop_columns("predicted_bikes"), run_sql(any_dir, hours_sql)
    )
    pdf = forecasts.to_pandas()
    assert np.isfinite(pdf.predicted_bikes).all() and (pdf.predicted_bikes >= 0).all()
    if len(pdf) >= 1000:
        baseline_rmse = rmse(pdf.actual_bikes - pdf.last_known_bikes)
        assert rmse(pdf.actual_bikes - pdf.predicted_bikes) <= 0.85 * baseline_rmse


def test_forecast_ignores_data_after_last_known_hour(spark, odd_dir):
    def get_midnight_forecasts(df):
        forecasts_df = forecasting.forecast_hours(
            get_valid_station_hours(df), date(2023, 4, 8)
        )
        return (
            forecasts_df.where("hour(period_start) = 0").drop("actual_bikes").toArrow()
        )

    status_df = inputs.raw_status(spark, odd_dir)
    expected = get_midnight_forecasts(status_df)
    assert expected.num_rows > 0
    perturbed_df = perturb_bike_counts(status_df, "date || hour > '2023-04-0721'")
    assert_same_rows(get_midnight_forecasts(perturbed_df), expected)


def test_stockout_risks_cover_expected_readings_and_beat_base_rate(spark, any_dir):
    risks = forecasting.stockout_risk(spark, any_dir).toArrow()
    outcomes_sql = """SELECT station_id, now.slot, now.bikes,
            coalesce(bool_or(soon.kind = 'empty'), false) AS went_empty
        FROM (FROM readings WHERE minute = 0 AND date >= '2023-04-08' AND bikes > 0) AS now
        JOIN readings AS soon USING (station_id)
        WHERE soon.slot > now.slot AND soon.slot <= now.slot + INTERVAL 1 HOUR
            AND soon.bikes IS NOT NULL
        GROUP BY ALL"""
    assert_same_rows(risks.drop_columns("risk"), run_sql(any_dir, outcomes_sql))
    pdf = risks.to_pandas()
    assert pdf.risk.between(0, 1).all()
    if pdf.went_empty.sum() >= 100:
        assert rmse(pdf.went_empty - pdf.risk) ** 2 <= 0.85 * np.var(pdf.went_empty)


def test_stockout_risk_ignores_data_after_its_slot(spark, odd_dir):
    def get_midnight_risks(df):
        risks_df = forecasting.predict_stockouts(readings(df), date(2023, 4, 8))
        return dict(values(risks_df.where("hour(slot) = 0"), "station_id", "risk"))

    status_df = inputs.raw_status(spark, odd_dir)
    expected = get_midnight_risks(status_df)
    perturbed_df = perturb_bike_counts(
        status_df, "date || hour || minute > '2023-04-080000'"
    )
    assert expected and get_midnight_risks(perturbed_df) == pytest.approx(
        expected, abs=1e-6
    )


def test_predictions_use_fallback_without_training_data():
    status_df = raw_status(*series(1, "2023-04-08 08:00", [1] * 18 + [9] * 6))
    forecasts_df = forecasting.forecast_hours(
        get_valid_station_hours(status_df), date(2023, 4, 8)
    )
    assert values(forecasts_df, "actual_bikes", "predicted_bikes") == [(9.0, 1.0)]
    risks_df = forecasting.predict_stockouts(readings(status_df), date(2023, 4, 8))
    risk_by_bikes = dict(values(risks_df, "bikes", "risk"))
    assert 0 < risk_by_bikes[9] < risk_by_bikes[1] < 1


def test_stockout_probabilities_match_hand_computed_markov_chain():
    # State 2 always transitions to 1; state 1 once each to 0, 2 and 7. State 7 has no transitions out.
    status_df = raw_status(*series(1, "2023-04-02 08:00", [2, 1, 0, 1, 2, 1, 7]))
    actual = values(
        outlook.compute_stockout_probabilities(readings(status_df)),
        "bikes",
        "steps",
        "empty_within_1h",
    )
    probability = pytest.approx(1 / 3 + 1 / 9 + 1 / 27)
    assert actual == [(1, 3, probability), (2, 2, probability)]


HOLDOUT_CONDITION = "(station_id::BIGINT + hour + 5 * day(date)) % 20 = 0"


def test_imputation_covers_missing_and_held_out_hours(spark, any_dir):
    estimates = imputation.impute_missing_hours(spark, any_dir).toArrow()
    hours_sql = f"""SELECT station_id, period_start, avg_bikes_available AS actual_bikes FROM (
            SELECT station_id,
                unnest(generate_series(min(period_start), max(period_start), INTERVAL 1 HOUR))
                    AS period_start
            FROM station_hours WHERE station_id + avg_bikes_available IS NOT NULL
            GROUP BY station_id
        ) LEFT JOIN station_hours USING (station_id, period_start)
        WHERE avg_bikes_available IS NULL OR {HOLDOUT_CONDITION}"""
    assert_same_rows(
        estimates.drop_columns("estimated_bikes"), run_sql(any_dir, hours_sql)
    )
    bikes = estimates["estimated_bikes"].to_numpy()
    assert np.isfinite(bikes).all() and (bikes >= 0).all()


def test_imputation_beats_station_mean_without_holdout_leakage(spark, sample_dir):
    hours_df = get_valid_station_hours(inputs.raw_status(spark, sample_dir))
    is_held_out = imputation.is_held_out()
    estimates = imputation.impute(hours_df, is_held_out).toArrow()
    masked_df = hours_df.withColumn(
        "bikes", when(is_held_out, 99.0).otherwise(col("bikes"))
    )
    masked_estimates_df = imputation.impute(masked_df, is_held_out).drop("actual_bikes")
    assert_same_rows(masked_estimates_df, estimates.drop_columns("actual_bikes"))

    means_sql = f"""SELECT station_id, avg(avg_bikes_available) AS usual
        FROM station_hours WHERE NOT {HOLDOUT_CONDITION} GROUP BY ALL"""
    pdf = (
        estimates.to_pandas().merge(run_sql(sample_dir, means_sql).to_pandas()).dropna()
    )
    assert len(pdf) >= 200
    baseline_rmse = rmse(pdf.actual_bikes - pdf.usual)
    assert rmse(pdf.actual_bikes - pdf.estimated_bikes) <= 0.3 * baseline_rmse


def test_clusters_converge_and_explain_most_variance(spark, sample_dir):
    profiles_sql = """SELECT station_id, list(fill ORDER BY hour) AS profile FROM (
            SELECT station_id, hour, avg(bikes / (bikes + docks)) AS fill FROM observations
            WHERE station_id IS NOT NULL AND usable AND isodow(date) <= 5 GROUP BY ALL
        ) GROUP BY ALL HAVING count(*) = 24"""
    clusters_pdf = (
        clustering.station_usage_clusters(spark, sample_dir).toArrow().to_pandas()
    )
    pdf = clusters_pdf.merge(run_sql(sample_dir, profiles_sql).to_pandas(), how="outer")
    points = np.stack(pdf.profile)
    cluster_ids = np.unique(pdf.cluster_id)
    centroids = np.stack(
        [points[pdf.cluster_id == cluster].mean(axis=0) for cluster in cluster_ids]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assignments = np.searchsorted(cluster_ids, pdf.cluster_id)

    assert (
        list(cluster_ids) == list(pdf.groupby("cluster_id").station_id.min())
        and len(cluster_ids) == 4
    )
    np.testing.assert_allclose(pdf.mean_fill, points.mean(axis=1))
    np.testing.assert_allclose(pdf.daily_swing, np.ptp(points, axis=1), atol=1e-12)
    np.testing.assert_allclose(
        pdf.distance, distances[range(len(pdf)), assignments], atol=1e-12
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.98
    assert (
        np.square(pdf.distance).sum()
        <= 0.5 * np.square(points - points.mean(axis=0)).sum()
    )


@pytest.mark.parametrize("levels", [[4, 4], [0, 8, 8, 4], [0, 0, 0, 0, 2, 4, 8]])
def test_few_distinct_profiles_form_one_cluster_each(levels):
    rows = [
        status_row(station, f"2023-04-03 {hour:02}:00", bikes, 8 - bikes)
        for station, bikes in [*enumerate(levels), (None, 1), (99, -1)]
        for hour in range(24)
    ]
    clusters_df = clustering.cluster_profiles(
        clustering.build_weekday_profiles(raw_status(*rows))
    )
    expected = [
        (station, levels.index(bikes), 0.0) for station, bikes in enumerate(levels)
    ]
    assert values(clusters_df, "station_id", "cluster_id", "distance") == expected


def test_clustering_raises_on_empty_cluster(monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_STARTS", 1)
    monkeypatch.setattr("pyspark.ml.clustering.KMeansSummary.clusterSizes", [2, 0])
    rows = [
        status_row(n, f"2023-04-03 {hour:02}:00", n)
        for n in (1, 2)
        for hour in range(24)
    ]
    with pytest.raises(RuntimeError, match="left one of 2 clusters empty"):
        clustering.cluster_profiles(
            clustering.build_weekday_profiles(raw_status(*rows))
        )


def test_effects_match_numpy_least_squares(spark, any_dir):
    design_sql = """SELECT 1 AS intercept, capacity, is_charging_station AS charging, weekend,
            h.date >= '2023-04-03' AS after, charging AND after AS charging_after,
            avg_ebikes_available AS y
        FROM station_hours AS h JOIN current_stations USING (station_id)"""
    x = run_sql(any_dir, design_sql).drop_null().to_pandas().astype(float)
    y = x.pop("y")
    coefficients, (rss,), *_ = np.linalg.lstsq(x, y)
    actual = effects.station_attribute_effects(spark, any_dir).collect()
    assert {row.term: row.coefficient for row in actual} == pytest.approx(
        dict(zip(x, coefficients))
    )
    r_squared = pytest.approx(1 - rss / np.square(y - y.mean()).sum())
    assert [(row.observations, row.r_squared) for row in actual] == [
        (len(y), r_squared)
    ] * 6


def test_effects_are_null_for_collinear_features(spark, odd_dir):
    hours_df = station_hours(inputs.raw_status(spark, odd_dir))
    stations_df = current_stations(inputs.raw_info(spark, odd_dir))
    collinear_df = stations_df.withColumn(
        "capacity", expr("IF(is_charging_station, 31, 17)")
    )
    effects_df = effects.fit_effects(hours_df, collinear_df, PRICE_CHANGE)
    assert (
        values(effects_df, "coefficient", "r_squared", "observations > 0")
        == [(None, None, True)] * 6
    )

    constant_target_df = hours_df.withColumn("avg_ebikes_available", lit(2.0))
    effects_df = effects.fit_effects(constant_target_df, stations_df, PRICE_CHANGE)
    assert values(effects_df, "coefficient", "r_squared") == [(0.0, None)] * 5 + [
        (2.0, None)
    ]
