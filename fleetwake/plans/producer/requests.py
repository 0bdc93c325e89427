"""Produce request parsing, and throughput and fulfilment reports for producer runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count_distinct,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    map_entries,
    md5,
    regexp_extract,
    regexp_replace,
    repeat,
    rtrim,
    try_element_at,
    when,
)

from fleetwake.functions.clock import exact_seconds_between, seconds_between
from fleetwake.functions.columns import pushdown_barrier, or_zero
from fleetwake.functions.jsontext import STRING_TAG, json_type, tag_strings, untag
from fleetwake.sources.tables import read_table

DEFAULT_NUM_MESSAGES = 10

_COUNT = "num_messages"
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Request bodies, in tagged form, that are treated as empty in addition to null and zero.
_EMPTY_BODIES = ("[]", STRING_TAG, "false")
_ZERO = r"\A\s*-?0(?:\.0+)?(?:[eE][-+]?\d+)?\s*\z"
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'
_UNSIGNED_NUMBER = r"\A(\d+)(?:\.(\d+))?(?:[eE]([-+]?\d+))?\z"
_WHOLE_NUMBER_TEXT = r"\A\s*\+?(\d+)(?:\.0+)?\s*\z"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace each request's ``body`` with ``accepted``, ``num_messages`` and ``used_default``.

    The body must be standard JSON. If it omits the count or is an empty value such as ``null``,
    the default applies. The count must be a positive 64-bit integer, given as a JSON number, a
    string or ``true``.
    """
    other_cols = [name for name in requests.columns if name != "body"]
    body, count = col("value"), col("count")
    is_object = json_type(body) == "object"
    entries = map_entries(from_json(body, "map<string, string>"))
    count_entries = F.filter(entries, lambda entry: entry.key == STRING_TAG + _COUNT)
    last_count = when(
        col("is_json") & is_object, try_element_at(count_entries, lit(-1))
    )
    # Quote numbers to preserve their digits; parsing them as double or decimal would round them.
    quoted_body = regexp_replace("body", _STRING_OR_NUMBER, '"$1$2"')
    raw_count = from_json(quoted_body, f"{_COUNT} string")[_COUNT]
    parsed = _with_json_value(requests).select(
        "*", pushdown_barrier(count=last_count, written=raw_count)
    )

    is_empty = body.isNull() | body.isin(*_EMPTY_BODIES) | (is_object & count.isNull())
    used_default = col("is_json") & (is_empty | col("body").rlike(_ZERO))
    n_requested = when(used_default, DEFAULT_NUM_MESSAGES).otherwise(
        _parse_count(count.value)
    )
    resolved = parsed.select(
        *other_cols, pushdown_barrier(asked=n_requested, used_default=used_default)
    )
    is_accepted = or_zero("asked") > 0
    return resolved.select(
        *other_cols,
        is_accepted.alias("accepted"),
        when(is_accepted, col("asked")).alias(_COUNT),
        "used_default",
    )


def _with_json_value(requests: DataFrame) -> DataFrame:
    """Add ``is_json`` and ``value``, which holds the body as compact JSON with tagged strings.

    Spark ignores trailing content after a JSON value. To detect it, the body is wrapped in an array
    followed by its own digest, which is the second element only if the body is exactly one value.
    """
    digest = md5("body")
    wrapped = concat(lit("["), tag_strings("body"), lit(',"'), digest, lit('"]'))
    items = from_json(wrapped, "array<string>", _STANDARD_JSON)
    is_json = coalesce(get("items", 1) == digest, lit(False))
    return requests.select("*", pushdown_barrier(items=items)).withColumns(
        {"is_json": is_json, "value": get("items", 0)}
    )


def _parse_count(tagged_value: Column) -> Column:
    """Parse a request's message count as a long, or return null if it cannot be parsed."""
    value_type = json_type(tagged_value)
    digits = regexp_extract(untag(tagged_value), _WHOLE_NUMBER_TEXT, 1)
    return (
        when(tagged_value == "true", 1)
        .when(value_type == "string", digits.try_cast("long"))
        .when(value_type == "number", _parse_positive_long(col("written")))
    )


def _parse_positive_long(number: Column) -> Column:
    """Parse a JSON number literal, returning null unless it is a positive 64-bit integer."""
    integer, fraction, exponent = (
        regexp_extract(number, _UNSIGNED_NUMBER, n) for n in (1, 2, 3)
    )
    significand = rtrim(concat(integer, fraction), lit("0"))
    power = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    n_zeros = power + length(integer) - length(significand)
    digits = concat(significand, repeat(lit("0"), n_zeros.cast("int")))
    return when(n_zeros.between(0, 18), digits.try_cast("long"))


def run_throughput(runs: DataFrame) -> DataFrame:
    """Compute each run's worker count, message count, elapsed seconds and messages per second.

    Results are rounded to two places in decimal arithmetic, as floats can round ties incorrectly.
    """
    totals = (
        runs.distinct()
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_workers"),
            bool_and(isnotnull("ended_at")).alias("finished"),
            or_zero(F.sum("n_rows")).alias("n_messages"),
            exact_seconds_between(F.min("started_at"), F.max("ended_at")).alias(
                "seconds"
            ),
        )
    )
    seconds = col("seconds")
    # Truncating the rate to three decimal places is exact and does not affect rounding to two.
    scaled_count = col("n_messages").cast("decimal(20, 0)") * 1000
    rate = when(seconds > 0, (scaled_count - scaled_count % seconds) / seconds / 1000)
    return totals.withColumns(
        {
            "seconds": F.round(seconds, 2).cast("double"),
            "messages_per_second": F.round(rate, 2).cast("double"),
        }
    )


def fulfilment(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconcile requested and sent message counts for each request."""
    run_totals = (
        runs.filter(isnotnull("request_id"))
        .select("request_id", "run_id", "worker", "n_rows", "started_at")
        .distinct()
        .groupBy("request_id")
        .agg(
            count_distinct("run_id").alias("n_runs"),
            F.sum("n_rows").alias("n_sent"),
            F.min("started_at").alias("started_at"),
        )
    )
    n_requested = col(_COUNT)
    n_runs = or_zero("n_runs")
    n_sent = or_zero("n_sent")
    status = (
        when(n_requested.isNull(), "rejected")
        .when(n_runs == 0, "not_run")
        .when(n_sent < n_requested, "short")
        .when(n_sent > n_requested, "surplus")
        .otherwise("complete")
    )
    return (
        parse_requests(requests)
        .join(run_totals, "request_id", "left")
        .select(
            "request_id",
            n_requested.alias("n_requested"),
            n_runs.alias("n_runs"),
            n_sent.alias("n_sent"),
            seconds_between("received_at", "started_at").alias("wait_seconds"),
            status.alias("status"),
        )
    )


def validate_produce_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each produce request is accepted, along with its message count."""
    return parse_requests(
        read_table(spark, data_dir, "produce_requests").drop("received_at")
    )


def producer_run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the message count and throughput of each producer run."""
    return run_throughput(read_table(spark, data_dir, "producer_runs"))


def request_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's status, flagging those never run, under-delivered or over-delivered."""
    return fulfilment(
        read_table(spark, data_dir, "produce_requests"),
        read_table(spark, data_dir, "producer_runs"),
    )
