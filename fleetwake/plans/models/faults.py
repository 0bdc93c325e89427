"""Ranks devices by anomalies in their clocks, reporting gaps, positions and values.

Each symptom is measured as a rate over a device's rows or legs. Two parameters are fitted on the
fleet: its baseline rate and its intra-device correlation (late uploads, for example, cluster).
A device's score is the log-likelihood ratio of its rate against the baseline, with correlated rows
down-weighted, summed over all symptoms. So 1 bad row out of 1 scores low, and 30 out of 100 high.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from fleetwake.functions.clock import interval
from fleetwake.functions.columns import pushdown_barrier, is_finite, or_zero
from fleetwake.functions.rules import is_valid
from fleetwake.operators.arrivals import MAX_CLOCK_SKEW_SECONDS, with_event_time
from fleetwake.operators.slices import KeySlices
from fleetwake.plans.tracks.fixes import (
    MAX_GAP_SECONDS,
    MAX_PLAUSIBLE_KMH,
    build_device_legs,
)
from fleetwake.plans.tracks.legs import is_jump
from fleetwake.sources.tables import read_table
from fleetwake.sources.workspace import truncate_lineage

# A lag this long between event time and write time suggests a slow clock or a stuck queue.
STALE_SECONDS = 3_000
# A gap at least this long, but shorter than a pause between trips, suggests dropped reports.
DROPOUT_SECONDS = 180
# Baselines exclude devices above this percentile, computed over devices with enough rows.
BASELINE_PERCENTILE = 0.97
MIN_ROWS_FOR_PERCENTILE = 10
_REWEIGHT_ITERATIONS = 3

# Maps each symptom to the count column used as the denominator of its rate.
SYMPTOMS = {
    "undated": "n_rows",
    "clock_ahead": "n_rows",
    "stale": "n_rows",
    "bad_value": "n_rows",
    "zero_position": "n_rows",
    "jump": "n_legs",
    "frozen": "n_legs",
    "dropout": "n_legs",
}


def compute_symptom_rates(locations: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_legs`` and a ``<symptom>_share`` for every symptom, per device."""
    event_time = col("event_time")
    written_at = col("written_at")
    has_valid_values = (
        is_valid() & is_finite("elevation") & (col("speed") <= MAX_PLAUSIBLE_KMH)
    )
    row_rates = _aggregate_rates(
        with_event_time(locations.filter(isnotnull("device_id"))),
        "n_rows",
        undated=event_time.isNull(),
        clock_ahead=event_time > written_at + interval(MAX_CLOCK_SKEW_SECONDS),
        stale=event_time < written_at - interval(STALE_SECONDS),
        bad_value=~has_valid_values,
        zero_position=(col("latitude") == 0) & (col("longitude") == 0),
    )
    leg_rates = _aggregate_rates(
        build_device_legs(locations).filter(isnotnull("previous")),
        "n_legs",
        jump=is_jump(),
        frozen=col("distance_m") == 0,
        dropout=col("seconds").between(DROPOUT_SECONDS, MAX_GAP_SECONDS),
    )
    return row_rates.join(leg_rates, "device_id", "left").fillna(0)


def _aggregate_rates(df: DataFrame, count_col: str, **symptoms: Column) -> DataFrame:
    n_rows = count("*")
    rates = (
        (count_if(cond) / n_rows).alias(f"{name}_share")
        for name, cond in symptoms.items()
    )
    return df.groupBy("device_id").agg(n_rows.alias(count_col), *rates)


@dataclass(frozen=True)
class SymptomBaseline:
    """A symptom's baseline ``rate`` and the correlation between a device's rows (``bunching``)."""

    rate: float
    bunching: float


def _effective_sample_size(symptom: str, baseline: SymptomBaseline) -> Column:
    """Return the number of independent rows equivalent to a device's correlated rows."""
    sample_size = col(SYMPTOMS[symptom])
    return or_zero(try_divide(sample_size, 1 + (sample_size - 1) * baseline.bunching))


def fit_baselines(rates: DataFrame) -> dict[str, SymptomBaseline]:
    """Fit each symptom's baseline by the method of moments, excluding the highest-rate devices.

    Devices are weighted equally at first, then by their effective sample size under the current
    correlation estimate, which keeps a high-volume device from dominating the baseline.
    """

    def outlier_cutoff(symptom: str) -> Column:
        has_enough_rows = col(SYMPTOMS[symptom]) >= MIN_ROWS_FOR_PERCENTILE
        rate = when(has_enough_rows, col(f"{symptom}_share"))
        return coalesce(percentile_approx(rate, BASELINE_PERCENTILE), lit(1.0))

    def sum_moments(symptom: str, cutoff: float, baseline: SymptomBaseline) -> Column:
        rate = col(f"{symptom}_share")
        n_rows = col(SYMPTOMS[symptom])
        weight = when(
            (rate <= cutoff) & (n_rows > 0), _effective_sample_size(symptom, baseline)
        )
        inverse_n = try_divide(lit(1), n_rows)
        pairs = weight**2 * (1 - inverse_n)
        both_positive = weight**2 * rate * (rate - inverse_n)
        terms = (weight, weight * rate, pairs, pairs * rate, both_positive)
        return array(*(or_zero(F.sum(term)) for term in terms))

    cutoffs = rates.agg(*map(outlier_cutoff, SYMPTOMS)).first()
    baselines = [SymptomBaseline(rate=0.5, bunching=1.0)] * len(SYMPTOMS)
    for _ in range(_REWEIGHT_ITERATIONS):
        sums = rates.agg(*map(sum_moments, SYMPTOMS, cutoffs, baselines)).first()
        baselines = [_estimate_baseline(*symptom_sums) for symptom_sums in sums]
    return dict(zip(SYMPTOMS, baselines))


def _estimate_baseline(
    n_rows: float,
    positives: float,
    pairs: float,
    first_positive: float,
    both_positive: float,
) -> SymptomBaseline:
    # A pseudocount of 0.5 per outcome keeps the rate strictly between 0 and 1, and a pseudocount
    # of one concordant pair keeps the correlation above 0.
    rate = (positives + 0.5) / (n_rows + 1)
    excess = (both_positive - 2 * rate * first_positive + rate**2 * pairs) / (
        rate * (1 - rate)
    )
    return SymptomBaseline(rate, min((max(excess, 0) + 1) / (pairs + 1), 1.0))


def _log_likelihood_ratio(symptom: str, baseline: SymptomBaseline) -> Column:
    """Return the log-likelihood ratio of a device's rate if it exceeds the baseline, else 0."""
    rate = col(f"{symptom}_share")
    complement = 1 - rate
    divergence = rate * log(rate / baseline.rate) + or_zero(
        complement * log(complement / (1 - baseline.rate))
    )
    return when(
        rate > baseline.rate, _effective_sample_size(symptom, baseline) * divergence
    ).otherwise(0.0)


def compute_fault_scores(locations: DataFrame) -> DataFrame:
    """Compute each device's ``fault_rank`` (1 is worst), ``score``, ``main_symptom`` and rates."""
    rates = truncate_lineage(compute_symptom_rates(locations))
    symptom_scores = {
        name: _log_likelihood_ratio(name, baseline)
        for name, baseline in fit_baselines(rates).items()
    }
    # Round so that equal devices stay tied regardless of floating-point summation order.
    score = F.round(sum(col(name) for name in SYMPTOMS), 6)
    top_symptom = greatest(
        *(
            struct(col(name).alias("score"), lit(name).alias("symptom"))
            for name in SYMPTOMS
        )
    )
    sort_key = struct((-col("score")).alias("negated"), "device_id")
    scored = (
        rates.withColumns(symptom_scores)
        .withColumn("score", score)
        .select(
            *rates.columns,
            "score",
            when(col("score") > 0, top_symptom["symptom"]).alias("main_symptom"),
            pushdown_barrier(fleet=lit(0), worst_first=sort_key),
        )
    )
    # Rank the whole fleet as one hot key split into slices, so no single task sorts all devices.
    ranked = KeySlices.fit(scored, ["fleet"], "worst_first").with_running_sum(
        scored, lit(1)
    )
    return ranked.select(
        "device_id",
        col("running_sum").alias("fault_rank"),
        "score",
        "main_symptom",
        "n_rows",
        *(f"{name}_share" for name in SYMPTOMS),
    )


def score_faulty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank devices by how far their reporting deviates from the fleet baseline."""
    return compute_fault_scores(read_table(spark, data_dir, "stored_locations"))
