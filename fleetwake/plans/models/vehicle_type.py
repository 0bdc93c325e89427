"""Classifies vehicle type from one day of movement data."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    get,
    hour,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    when,
)

from fleetwake.functions.clock import date_of
from fleetwake.functions.columns import or_zero
from fleetwake.operators.arrivals import with_event_time
from fleetwake.plans.tracks.fixes import MAX_PLAUSIBLE_KMH, MOVING_KMH
from fleetwake.schema import VEHICLE_TYPES
from fleetwake.sources.tables import read_table
from fleetwake.sources.workspace import truncate_lineage

# Default cutoff between the training and prediction periods.
FIRST_PREDICTED_DATE = date(2025, 3, 10)
CLASSES = sorted(VEHICLE_TYPES)


def device_days(locations: DataFrame) -> DataFrame:
    """Build one example per device and event date: ``n_rows``, ``label`` and ``measures``.

    The label is the day's most frequent known vehicle type. The features in ``measures`` are
    simple aggregates of speeds and times only.
    """
    speed = when(
        col("speed").between(0, MAX_PLAUSIBLE_KMH), col("speed").cast("double")
    )
    log_speed = when(speed >= MOVING_KMH, log(speed))
    class_counts = (count_if(col("vehicle_type") == name) for name in CLASSES)
    daily_stats = (
        with_event_time(locations.filter(isnotnull("device_id")))
        .filter(isnotnull("event_time"))
        .groupBy("device_id", date_of("event_time").alias("event_date"))
        .agg(
            count("*").alias("n_rows"),
            array(*class_counts).alias("votes"),
            percentile_approx(log_speed, [0.1, 0.25, 0.5, 0.75, 0.9], 1_000).alias(
                "paces"
            ),
            avg((speed < MOVING_KMH).cast("int")).alias("still_share"),
            avg((~hour("event_time").between(6, 20)).cast("int")).alias("night_share"),
        )
    )
    max_count = array_max("votes")
    label = when(max_count > 0, _class_name(array_position("votes", max_count) - 1))
    p10, p25, p50, p75, p90 = (get("paces", index) for index in range(5))
    speed_features = [p50, p75 - p25, p90 - p50, p50 - p10, col("still_share")]
    features = [
        *speed_features,
        *(feature**2 for feature in speed_features),
        p50.isNull().cast("double"),
        col("night_share"),
        log("n_rows"),
        1 / col("n_rows"),
    ]
    return daily_stats.select(
        "device_id",
        "event_date",
        "n_rows",
        label.alias("label"),
        array(*map(or_zero, features)).alias("measures"),
    )


def _class_name(index: Column) -> Column:
    return get(lit(CLASSES), index.cast("int"))


def _prediction_expr(model: LogisticRegressionModel) -> Column:
    """Build the prediction as an expression, as one- or two-class models can't be sent to tasks."""
    margins = []
    intercepts = model.interceptVector.toArray()
    for weights, intercept in zip(model.coefficientMatrix.toArray(), intercepts):
        terms = (col("measures")[i] * float(weight) for i, weight in enumerate(weights))
        margins.append(sum(terms, lit(float(intercept))))
    return array_position(array(*margins), array_max(array(*margins))) - 1


def compute_type_predictions(
    locations: DataFrame, first_date: date = FIRST_PREDICTED_DATE
) -> DataFrame:
    """Train on the labelled days before ``first_date`` and predict every day on or after it."""
    examples = truncate_lineage(device_days(locations)).withColumn(
        "features", array_to_vector("measures")
    )
    is_before_cutoff = col("event_date") < first_date
    train_df = examples.filter(is_before_cutoff & isnotnull("label")).select(
        "features",
        (array_position(lit(CLASSES), col("label")) - 1).cast("double").alias("label"),
        # Down-weight days with few rows, which carry little signal about the vehicle type.
        (least(col("n_rows") / 10, lit(1.0)) ** 2).alias("weight"),
    )
    test_df = examples.filter(~is_before_cutoff)
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", lit(CLASSES.index("car")))
    else:
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=1e-4,
            maxIter=50,
            tol=1e-4,
        )
        predictions = test_df.withColumn(
            "prediction", _prediction_expr(estimator.fit(train_df))
        )
    return predictions.select(
        "device_id",
        "event_date",
        "n_rows",
        "label",
        _class_name(col("prediction")).alias("predicted_type"),
    )


def classify_vehicle_type(
    spark: SparkSession, data_dir: str, first_date: date = FIRST_PREDICTED_DATE
) -> DataFrame:
    """Predict each device's vehicle type per day, to impute or validate the reported type."""
    return compute_type_predictions(
        read_table(spark, data_dir, "stored_locations"), first_date
    )
