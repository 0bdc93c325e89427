"""Test the models for accuracy on held-out days, data leakage, and edge-case inputs."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fleetwake.plans.models import (
    faults,
    standstills,
    trip_duration,
    vehicle_type,
    volume,
)
from fleetwake.schema import VEHICLE_TYPES
from fleetwake.sources.tables import read_table
from fleetwake.sqltext import load_sql
from tests.support.compare import (
    to_tuples,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
)
from tests.support.geometry import to_unit_vector
from tests.support.tables import at, create_df, make_stored_row

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "tables", ["large_sample_dir", "awkward_dir", "empty_dir"]
)
DEVICE_DAYS_SQL = load_sql("device_days")
TRIP_DURATIONS_SQL = load_sql("trip_durations")


def query_scalar(sql, data_dir):
    return to_tuples(run_sql(sql, data_dir))[0][0]


def assert_well_clustered(positions):
    points = np.array([to_unit_vector(p.latitude, p.longitude) for p in positions])
    assigned_centroids = np.array(
        [to_unit_vector(p.centre_latitude, p.centre_longitude) for p in positions]
    )
    weights, cluster_ids = np.array([(p.n_rows, p.cluster_id) for p in positions]).T
    centroids = np.unique(assigned_centroids, axis=0)
    assert set(cluster_ids) <= set(range(20)) and len(centroids) == len(
        set(cluster_ids)
    )
    assigned_distances = np.linalg.norm(points - assigned_centroids, axis=1)
    nearest_distances = np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
    assert (assigned_distances - nearest_distances).max() < 1 / 6_371_000

    def compute_optimal_cost(mask):
        weighted_sum = weights[mask] @ points[mask]
        centroid = weighted_sum / np.linalg.norm(weighted_sum)
        return weights[mask] @ ((points[mask] - centroid) ** 2).sum(axis=1)

    cost = weights @ assigned_distances**2
    assert cost <= compute_optimal_cost(cluster_ids >= 0) / 4 + 1e-20
    assert (
        0.98 * cost
        <= sum(
            compute_optimal_cost(cluster_ids == cluster) for cluster in set(cluster_ids)
        )
        + 1e-20
    )


@PARAMETRIZE_DATASETS
def test_standstill_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clusters_df = standstills.cluster_standstill_positions(spark, data_dir)
    sql = load_sql("standstill_places")
    if assert_matches_sql(clusters_df.select(clusters_df.columns[:3]), sql, data_dir):
        assert_well_clustered(clusters_df.collect())


@pytest.mark.parametrize(
    "places",
    [
        [(1.0, 2.0)],
        [(0.0, 180.0), (0.0, -180.0), (90.0, 5.0), (90.0, 6.0)],
        [(i * 1e-5, 179.9999 * (-1) ** i) for i in range(200)],
    ],
)
def test_standstill_clusters_with_few_or_dense_positions(spark, places):
    rows = [
        make_stored_row(latitude=lat, longitude=lon, speed=0.0) for lat, lon in places
    ]
    clusters_df = standstills.compute_standstill_clusters(
        create_df(spark, "stored_locations", rows)
    )
    assert_well_clustered(clusters_df.collect())


def test_distant_outliers_form_singleton_clusters(spark):
    dense_points = [
        (10 + i * 1e-6, 20 + j * 1e-5) for i in range(100) for j in range(100)
    ]
    outliers = [(10.0, 21.0 + n) for n in range(10)]
    rows = [
        make_stored_row(latitude=lat, longitude=lon, speed=0.0)
        for lat, lon in dense_points + outliers
    ]
    clusters_df = standstills.compute_standstill_clusters(
        create_df(spark, "stored_locations", rows)
    )
    assert clusters_df.groupBy("cluster_id").count().where("count = 1").count() == len(
        outliers
    )


@PARAMETRIZE_DATASETS
def test_predicts_type_for_every_held_out_device_day(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions_df = vehicle_type.classify_vehicle_type(spark, data_dir)
    valid_df = predictions_df.where(col("predicted_type").isin(*VEHICLE_TYPES)).drop(
        "predicted_type"
    )
    assert_matches_sql(
        valid_df, f"FROM ({DEVICE_DAYS_SQL}) WHERE event_date >= '2025-03-10'", data_dir
    )


def test_type_classifier_beats_majority_baseline_without_label_leakage(
    spark, large_sample_dir
):
    stored_df = read_table(spark, large_sample_dir, "stored_locations")
    masked_label = when(col("timestamp") < "2025-03-10", col("vehicle_type"))
    predictions_df = vehicle_type.compute_type_predictions(stored_df)
    masked_predictions_df = vehicle_type.compute_type_predictions(
        stored_df.withColumn("vehicle_type", masked_label)
    )
    assert_same_rows(
        masked_predictions_df.drop("label"),
        to_tuples(predictions_df.drop("label").toArrow()),
    )

    majority_label_sql = f"""
        SELECT mode(label) FROM ({DEVICE_DAYS_SQL}) WHERE event_date < '2025-03-10' AND n_rows >= 10
    """
    eval_pdf = predictions_df.where("label IS NOT NULL AND n_rows >= 10").toPandas()
    baseline_accuracy = (
        eval_pdf["label"] == query_scalar(majority_label_sql, large_sample_dir)
    ).mean()
    assert (
        eval_pdf["label"] == eval_pdf["predicted_type"]
    ).mean() >= baseline_accuracy + 0.2


@pytest.mark.parametrize("name", ["bicycle", "truck"])
def test_classifier_trained_on_single_class_predicts_that_class(spark, name):
    rows = [make_stored_row(0, vehicle_type=name), make_stored_row(86_400, speed=None)]
    predictions_df = vehicle_type.compute_type_predictions(
        create_df(spark, "stored_locations", rows)
    )
    assert_same_rows(predictions_df.select("label", "predicted_type"), [("car", name)])


@PARAMETRIZE_DATASETS
def test_predicts_duration_for_every_held_out_trip(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trips_df = trip_duration.predict_trip_duration(spark, data_dir)
    valid_df = trips_df.where("predicted_seconds > 0 AND predicted_seconds < 1e9")
    sql = f"""
        SELECT device_id, start_time, actual_seconds FROM ({TRIP_DURATIONS_SQL})
        WHERE start_time >= '2025-03-10'
    """
    assert_matches_sql(valid_df.drop("predicted_seconds"), sql, data_dir)


def test_duration_predictions_beat_median_baseline(spark, large_sample_dir):
    trips_pdf = trip_duration.predict_trip_duration(spark, large_sample_dir).toPandas()
    median_sql = f"SELECT median(actual_seconds) FROM ({TRIP_DURATIONS_SQL}) WHERE end_time < '2025-03-10'"
    baseline_mae = (
        (trips_pdf["actual_seconds"] - query_scalar(median_sql, large_sample_dir))
        .abs()
        .mean()
    )
    assert (
        trips_pdf["actual_seconds"] - trips_pdf["predicted_seconds"]
    ).abs().mean() <= 0.7 * baseline_mae


def test_future_rows_do_not_leak_into_duration_predictions(spark, sample_dir):
    stored_df = read_table(spark, sample_dir, "stored_locations")
    truncated_df = stored_df.where(col("timestamp") < "2025-03-10T12:00")
    full_pdf, truncated_pdf = (
        trip_duration.compute_duration_predictions(df)
        .toPandas()
        .set_index(["device_id", "start_time"])
        for df in (stored_df, truncated_df)
    )
    # Exclude truncated trips: their destination changes, and it is a legitimate model input.
    truncated_pdf = truncated_pdf[
        truncated_pdf["actual_seconds"]
        == full_pdf["actual_seconds"][truncated_pdf.index]
    ]
    assert 10 < len(truncated_pdf) < len(full_pdf)
    expected = full_pdf["predicted_seconds"][truncated_pdf.index]
    assert list(truncated_pdf["predicted_seconds"]) == pytest.approx(list(expected))


@pytest.mark.parametrize("earlier", [[], [0, 60], [0, 60, 1000, 1300]])
def test_predicts_duration_with_little_or_no_history(spark, earlier):
    rows = [make_stored_row(seconds) for seconds in (*earlier, 90_000, 90_100)]
    (trip,) = trip_duration.compute_duration_predictions(
        create_df(spark, "stored_locations", rows)
    ).collect()
    assert trip.actual_seconds == 100 and 60 <= trip.predicted_seconds <= 600


@PARAMETRIZE_DATASETS
def test_forecast_covers_every_hour(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    forecast_df = volume.forecast_hourly_volume(spark, data_dir).where(
        "forecast_rows BETWEEN 0 AND 1e9"
    )
    assert_matches_sql(
        forecast_df.drop("forecast_rows"), load_sql("hourly_volume"), data_dir
    )


@pytest.mark.parametrize("day", [date(2025, 3, 11), date(2025, 3, 9)])
def test_forecast_beats_mean_baseline_without_data_leakage(
    spark, large_sample_dir, day
):
    stored_df = read_table(spark, large_sample_dir, "stored_locations")
    history_df = stored_df.where(
        col("timestamp").between("2025-03-01", day.isoformat())
    )
    forecast_pdf = (
        volume.compute_hourly_forecast(stored_df, day).orderBy("hour_start").toPandas()
    )
    history_only_pdf = (
        volume.compute_hourly_forecast(history_df, day).orderBy("hour_start").toPandas()
    )
    assert forecast_pdf["forecast_rows"].equals(history_only_pdf["forecast_rows"])
    baseline_mae = (
        (forecast_pdf["actual_rows"] - history_df.count() / (24 * (day.day - 1)))
        .abs()
        .mean()
    )
    assert (
        forecast_pdf["actual_rows"] - forecast_pdf["forecast_rows"]
    ).abs().mean() <= 0.5 * baseline_mae


def test_forecast_uses_old_history_and_weights_recent_days_higher(spark):
    def get_peak_forecast(counts_by_weeks_ago):
        rows = [
            make_stored_row(-7 * 86_400 * weeks)
            for weeks, n in counts_by_weeks_ago
            for _ in range(n)
        ]
        forecast_df = volume.compute_hourly_forecast(
            create_df(spark, "stored_locations", rows), at(0).date()
        )
        return forecast_df.agg(F.max("forecast_rows")).first()[0]

    old_history = [(weeks, 3) for weeks in range(30, 35)]
    assert get_peak_forecast(old_history) == 3
    assert get_peak_forecast([*old_history, (1, 8), (2, 8)]) == 8


def test_fault_score_increases_with_row_count_at_same_fault_rate(spark):
    row_counts = {"long": 3000, "short": 300} | {
        f"healthy-{number}": 20 for number in range(100)
    }
    rows = [
        make_stored_row(
            timestamp="",
            device_id=device_id,
            speed=-1.0 if n > 20 and i % 3 == 0 else 1.0,
        )
        for device_id, n in row_counts.items()
        for i in range(n)
    ]
    scores = faults.compute_fault_scores(create_df(spark, "stored_locations", rows))
    scores = dict(scores.select("device_id", "score").collect())
    assert scores["long"] > scores["short"] > scores["healthy-0"]


def test_faulty_devices_rank_above_healthy_and_single_fault_devices(spark):
    def make_device_rows(device_id, n_rows=60, fault=None):
        rows = [
            make_stored_row(30 * i, device_id=device_id, latitude=10 + i / 1000)
            for i in range(n_rows)
        ]
        return [
            row | fault if fault and i % 3 == 0 else row for i, row in enumerate(rows)
        ]

    faults_by_symptom = {
        "undated": {"timestamp": "no fix"},
        "clock_ahead": {"written_at": at(-3600)},
        "bad_value": {"speed": -1.0},
        "jump": {"longitude": 21.0},
    }
    rows = [
        row
        for symptom, fault in faults_by_symptom.items()
        for row in make_device_rows(symptom, fault=fault)
    ]
    rows += [
        row for number in range(100) for row in make_device_rows(f"healthy-{number}")
    ]
    rows += make_device_rows("chatty", 3000) + make_device_rows(
        "one-off", 1, {"speed": None}
    )
    scores_df = faults.compute_fault_scores(create_df(spark, "stored_locations", rows))
    ranked = scores_df.orderBy("fault_rank").collect()
    assert [device.fault_rank for device in ranked] == list(range(1, 107))
    assert {(d.device_id, d.main_symptom) for d in ranked[:4]} == {
        (symptom, symptom) for symptom in faults_by_symptom
    }
    assert ranked[4].device_id == "one-off" and ranked[5].score == 0


@PARAMETRIZE_DATASETS
def test_every_device_is_ranked_by_descending_fault_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ranked_pdf = (
        faults.score_faulty_devices(spark, data_dir).orderBy("fault_rank").toPandas()
    )
    n_devices = query_scalar(
        "SELECT count(DISTINCT device_id) FROM stored_locations", data_dir
    )
    assert list(ranked_pdf["fault_rank"]) == list(range(1, n_devices + 1))
    assert (
        ranked_pdf["score"].is_monotonic_decreasing
        and np.isfinite(ranked_pdf["score"]).all()
    )
