"""Predicts trip duration from the destination and the features known at departure."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    weekday,
    when,
)

from fleetwake.functions.clock import seconds_between
from fleetwake.functions.geo import great_circle_m
from fleetwake.plans.tracks.fixes import is_within_max_gap
from fleetwake.plans.tracks.trips import device_trips
from fleetwake.schema import VEHICLE_TYPES
from fleetwake.sources.tables import read_table
from fleetwake.sources.workspace import truncate_lineage

# Default cutoff between the training and prediction periods.
FIRST_PREDICTED_DATE = date(2025, 3, 10)
# Prediction used when there is no training data.
FALLBACK_SECONDS = 600.0
# Duration may grow at a different rate above each of these distances, in metres.
DISTANCE_KNOTS = (1, 50, 200, 1_000, 3_000)
# Trip endpoints further apart than this usually include an outlier fix.
FAR_METRES = 50_000

_IRLS_ITERATIONS = 3
# Log-duration residuals below this all get the same weight.
_RESIDUAL_FLOOR = 0.05


def _build_features() -> Column:
    """Build features: piecewise-linear log distance, vehicle type, weekend flag, weekday hour."""
    metres = great_circle_m(
        "start_latitude", "start_longitude", "end_latitude", "end_longitude"
    )
    is_far = metres > FAR_METRES
    log_metres = log1p(metres)
    hour = F.hour("start_time")
    is_weekend = weekday("start_time") >= 5
    features = [
        is_far,
        when(is_far, log_metres).otherwise(0.0),
        *(
            when(is_far | (metres < knot), 0.0).otherwise(log_metres - math.log(knot))
            for knot in DISTANCE_KNOTS
        ),
        *(col("vehicle_type").eqNullSafe(name) for name in VEHICLE_TYPES),
        is_weekend,
        *(~is_weekend & (hour == value) for value in range(24)),
    ]
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def compute_duration_predictions(
    locations: DataFrame, first_date: date = FIRST_PREDICTED_DATE
) -> DataFrame:
    """Train on trips before ``first_date`` and predict those that start on or after it."""
    trips = truncate_lineage(
        device_trips(locations, vehicle_type=col("vehicle_type"))
    ).withColumns(
        {
            "actual_seconds": seconds_between("start_time", "end_time"),
            "features": _build_features(),
        }
    )
    cutoff = lit(first_date).cast("timestamp_ntz")
    # Exclude trips just before the cutoff to avoid leakage: only later rows show if they ended.
    train_df = trips.filter(~is_within_max_gap(col("end_time"), cutoff))
    predictions = _fit_and_predict(train_df, trips.filter(col("start_time") >= cutoff))
    return predictions.select(
        "device_id", "start_time", "actual_seconds", "predicted_seconds"
    )


def _fit_and_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Predict by median regression on log duration, using iteratively reweighted least squares.

    Some trips include a long stop, which would skew a mean away from the typical duration.
    """
    min_seconds, max_seconds = train_df.agg(
        F.min("actual_seconds"), F.max("actual_seconds")
    ).first()
    if min_seconds == max_seconds:
        return test_df.withColumn(
            "predicted_seconds", lit(min_seconds or FALLBACK_SECONDS)
        )
    examples = truncate_lineage(
        train_df.select("features", log("actual_seconds").alias("label"))
    )
    estimator = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
    residual = greatest(F.abs(col("label") - col("prediction")), lit(_RESIDUAL_FLOOR))
    model = estimator.fit(examples.withColumn("weight", lit(1.0)))
    for _ in range(_IRLS_ITERATIONS):
        reweighted = model.transform(examples).withColumn("weight", 1 / residual)
        model = estimator.fit(reweighted.drop("prediction"))
    seconds = least(greatest(exp("prediction"), lit(min_seconds)), lit(max_seconds))
    return model.transform(test_df).withColumn("predicted_seconds", seconds)


def predict_trip_duration(
    spark: SparkSession, data_dir: str, first_date: date = FIRST_PREDICTED_DATE
) -> DataFrame:
    """Predict the duration of each recent trip from earlier ones."""
    return compute_duration_predictions(
        read_table(spark, data_dir, "stored_locations"), first_date
    )
