"""Produce, publish and consume location events, and run jobs on their tables."""

import argparse
import inspect
import logging
import os
import signal
import threading
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwake.catalog import discover_jobs
from fleetwake.plans.producer.deliveries import republish_undelivered
from fleetwake.plans.producer.publish import produce, publish_events, serve_requests
from fleetwake.plans.producer.requests import DEFAULT_NUM_MESSAGES
from fleetwake.plans.topic.progress import get_committed_offsets
from fleetwake.schema import DEFAULT_TOPIC, MESSAGE_POSITION_COLUMNS
from fleetwake.session import build_session
from fleetwake.sources.delivery_log import DeliveryLog
from fleetwake.sources.landed import read_consumer_progress, read_landed_events
from fleetwake.sources.parquet import write_parquet
from fleetwake.sources.tables import read_table, stream_table, table_path
from fleetwake.sources.topics import DEFAULT_PARTITIONS, KAFKA_SCHEME, Topic, open_topic
from fleetwake.sources.versions import VersionedTable
from fleetwake.streaming import (
    aggregates,
    archive,
    confirmations,
    geofencing,
    routing,
    sessions,
)
from fleetwake.streaming.consumer import start_consumer
from fleetwake.streaming.monitor import ProgressRecorder
from fleetwake.streaming.publisher import start_publisher
from fleetwake.streaming.runner import (
    DEFAULT_INTERVAL_SECONDS,
    StreamJob,
    StreamSettings,
    subscribe,
)

logger = logging.getLogger(__name__)

# Environment variable for the Kafka bootstrap servers, and the default when it is unset.
SERVERS_VARIABLE = "KAFKA_BOOTSTRAP_SERVERS"
DEFAULT_SERVERS = "broker:9092"

# Consumers whose only input is the message stream.
_SIMPLE_CONSUMERS = {
    "valid-events": routing.start_validating_consumer,
    "punctual-events": routing.start_late_event_router,
    "distinct-events": aggregates.start_deduplicating_consumer,
    "archive": archive.start_archiver,
    "positions": aggregates.start_latest_positions,
    "activity": aggregates.start_window_activity,
    "heavy-devices": aggregates.start_heavy_devices,
    "sessions": sessions.start_device_sessions,
    "silence": sessions.start_silence_alerts,
}
_CONSUMERS_WITH_TABLES = ("zones", "confirmations")
_JOB_OPTIONS = ("work_dir", "first_date", "strict", "parts_per_hour")
_PER_TASK = "per-task"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the exit code: 0 on success, 1 on failure."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetwake").setLevel(logging.INFO)
    try:
        args.command(args)
    except Exception as error:
        logger.error("%s", error, exc_info=args.verbose)
        return 1
    return 0


def _produce(args: argparse.Namespace) -> None:
    """Make synthetic events and publish them."""
    spark = build_session(args.master)
    if args.data:
        requests = read_table(spark, args.data, "produce_requests")
        print(
            serve_requests(
                requests, _topic(args), args.seed, _get_delivery_log(spark, args)
            )
        )
    else:
        print(
            produce(
                spark,
                _topic(args),
                args.num_messages,
                args.seed,
                _get_delivery_log(spark, args),
            )
        )


def _publish(args: argparse.Namespace) -> None:
    """Validate the location_events table and publish it, once or as it grows."""
    spark = build_session(args.master)
    if args.progress:
        events = stream_table(spark, args.data, "location_events")
        _await_termination(
            start_publisher(
                events, _topic(args), _build_stream_settings(args, args.rejected)
            )
        )
    else:
        events = read_table(spark, args.data, "location_events")
        report = publish_events(
            events, _topic(args), args.rejected, _get_delivery_log(spark, args)
        )
        print(report)
        if report.n_failed:
            raise RuntimeError(
                f"'fleetwake retry --log {args.log}' sends the failed events again"
            )


def _retry(args: argparse.Namespace) -> None:
    """Send again the events that a delivery log has as failed."""
    spark = build_session(args.master)
    log = _get_delivery_log(spark, args)
    unmatched = VersionedTable(spark, f"{args.log}/unmatched")
    print(
        republish_undelivered(
            log.failed_events(), log.reports(), _topic(args), unmatched, log
        )
    )


def _consume(args: argparse.Namespace) -> None:
    """Read a topic as a stream and keep a table up to date from it."""
    if args.keep != "events" and (
        args.quarantine or args.with_offsets or args.add_fields
    ):
        raise ValueError(
            "--quarantine, --with-offsets and --add-fields go with --keep events only"
        )
    if not args.data and (args.take_over or args.keep in _CONSUMERS_WITH_TABLES):
        raise ValueError("--take-over, zones and confirmations need --data")
    spark = build_session(args.master)
    files_per_batch = args.files_per_batch or (_PER_TASK if args.once else 1)
    settings = replace(
        _build_stream_settings(args, args.output),
        fail_on_data_loss=args.fail_on_data_loss,
        files_per_batch=None if files_per_batch == _PER_TASK else files_per_batch,
    )
    committed_offsets = None
    if args.take_over:
        committed_offsets = get_committed_offsets(
            read_table(spark, args.data, "consumer_batches")
        )
    messages = subscribe(
        spark, _topic(args), settings, args.max_per_batch, committed_offsets
    )
    with ExitStack() as stack:
        if args.record_batches:
            stack.enter_context(ProgressRecorder(spark, settings, args.record_batches))
        _await_termination(_start_consumer(spark, messages, settings, args))


def _await_termination(job: StreamJob) -> None:
    """Block until the streaming query terminates, stopping it on SIGINT or SIGTERM."""
    shutdown_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: shutdown_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not job.query.awaitTermination(1):
            if shutdown_requested.is_set():
                job.query.stop()
                print("stopped; the next start carries on from the last complete batch")
                return
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    print("caught up")


def _start_consumer(
    spark: SparkSession,
    messages: DataFrame,
    settings: StreamSettings,
    args: argparse.Namespace,
) -> StreamJob:
    if args.keep == "events":
        return start_consumer(
            messages,
            settings,
            carry=MESSAGE_POSITION_COLUMNS if args.with_offsets else (),
            quarantine=args.quarantine,
            added_fields=args.add_fields,
        )
    if args.keep == "zones":
        geofences = read_table(spark, args.data, "geofences")
        return geofencing.start_zone_transitions(messages, geofences, settings)
    if args.keep == "confirmations":
        reports = stream_table(spark, args.data, "delivery_reports")
        return confirmations.start_delivery_confirmation(reports, messages, settings)
    return _SIMPLE_CONSUMERS[args.keep](messages, settings)


def _export_snapshot(args: argparse.Namespace) -> None:
    """Copy a topic and a consumer's output and progress into a new folder of tables."""
    spark = build_session(args.master)
    tables = {"topic_messages": _topic(args).read(spark)}
    if args.output:
        tables["stored_locations"] = read_landed_events(spark, args.output)
    if args.progress:
        tables["consumer_batches"] = read_consumer_progress(
            spark, args.progress, args.topic
        )
    for name, df in tables.items():
        write_parquet(df, table_path(args.data, name))
        print(f"wrote {table_path(args.data, name)}")


def _run_job(args: argparse.Namespace) -> None:
    """Run a job on a folder of tables."""
    job = discover_jobs().get(args.job)
    if job is None:
        raise ValueError(f"there is no job {args.job}; 'fleetwake jobs' lists them")
    options = {
        name: getattr(args, name) for name in _JOB_OPTIONS if getattr(args, name)
    }
    if unsupported := sorted(options.keys() - inspect.signature(job).parameters.keys()):
        raise ValueError(
            f"{args.job} does not take --{unsupported[0].replace('_', '-')}"
        )
    result = job(build_session(args.master), args.data, **options)
    if args.save:
        write_parquet(result, args.save)
        print(f"wrote {args.save}")
    else:
        result.show(truncate=40)


def _list_jobs(args: argparse.Namespace) -> None:
    """List the jobs that 'run' accepts."""
    for name, job in discover_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _topic(args: argparse.Namespace) -> Topic:
    return open_topic(
        args.address, args.topic, dict(args.kafka_option), args.partitions
    )


def _get_delivery_log(
    spark: SparkSession, args: argparse.Namespace
) -> DeliveryLog | None:
    return DeliveryLog(spark, args.log) if args.log else None


def _build_stream_settings(args: argparse.Namespace, output_dir: str) -> StreamSettings:
    return StreamSettings(
        output_dir, args.progress, None if args.once else args.interval
    )


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive integer")
    return int(text)


def _file_count(text: str) -> int | str:
    return text if text == _PER_TASK else _positive_int(text)


def _key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _add_topic_options(parser: argparse.ArgumentParser, flag: str) -> None:
    parser.add_argument(
        flag,
        dest="address",
        default=KAFKA_SCHEME + os.environ.get(SERVERS_VARIABLE, DEFAULT_SERVERS),
        help="kafka://HOST:PORT[,...] or a folder of messages (default: %(default)s)",
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC, help="default: %(default)s")
    parser.add_argument(
        "--partitions",
        type=_positive_int,
        default=DEFAULT_PARTITIONS,
        help="how many the topic has (default: %(default)s)",
    )
    parser.add_argument(
        "--kafka-option",
        type=_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="passed to Spark's Kafka connector; may be repeated",
    )


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval",
        type=float,
        default=DEFAULT_INTERVAL_SECONDS,
        metavar="SECONDS",
        help="how often to look for new input (default: %(default)s)",
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="read what is there now, then stop"
    )


def _add_produce_options(parser: argparse.ArgumentParser) -> None:
    _add_topic_options(parser, "--to")
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument(
        "-n",
        "--num-messages",
        type=_positive_int,
        default=DEFAULT_NUM_MESSAGES,
        help="how many events to make (default: %(default)s)",
    )
    mode.add_argument(
        "--data", help="serve the produce_requests table in this folder instead"
    )
    parser.add_argument("--seed", help="makes the ids and values repeatable")
    parser.add_argument(
        "--log", help="folder that keeps the events of a failed send, for 'retry'"
    )


def _add_publish_options(parser: argparse.ArgumentParser) -> None:
    _add_topic_options(parser, "--to")
    parser.add_argument(
        "--data", required=True, help="folder that holds location_events"
    )
    parser.add_argument(
        "--rejected", required=True, help="folder for the invalid events"
    )
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument("--progress", help="run as a stream that saves its progress here")
    mode.add_argument(
        "--log", help="record each message's outcome here, and go on after a failure"
    )
    _add_trigger_options(parser)


def _add_retry_options(parser: argparse.ArgumentParser) -> None:
    _add_topic_options(parser, "--to")
    parser.add_argument(
        "--log", required=True, help="the log of 'produce' or 'publish'"
    )


def _add_consume_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    _add_topic_options(parser, "--source")
    add("--output", default="data", help="folder of the table (default: %(default)s)")
    add(
        "--progress",
        default="checkpoints",
        help="folder for progress (default: %(default)s)",
    )
    consumers = ["events", *_SIMPLE_CONSUMERS, *_CONSUMERS_WITH_TABLES]
    add(
        "--keep",
        choices=consumers,
        default="events",
        help="what to store (default: %(default)s)",
    )
    _add_trigger_options(parser)
    add(
        "--max-per-batch",
        type=_positive_int,
        metavar="N",
        help="Kafka messages, or folder files",
    )
    add(
        "--files-per-batch",
        type=_file_count,
        metavar=f"N|{_PER_TASK}",
        help=f"files for each batch of events (default: 1, or {_PER_TASK} with --once)",
    )
    add(
        "--add-fields",
        default="",
        help="further payload fields to store, as in 'accuracy float'",
    )
    add(
        "--fail-on-data-loss",
        action="store_true",
        help="stop if planned input has been deleted",
    )
    add(
        "--with-offsets",
        action="store_true",
        help="store partition and offset with each event",
    )
    add(
        "--quarantine",
        help="folder for batches that cannot be written, instead of stopping",
    )
    add(
        "--record-batches",
        metavar="FOLDER",
        help="keep each batch's rows and duration here",
    )
    add(
        "--data",
        help="folder that holds geofences, delivery_reports or consumer_batches",
    )
    add(
        "--take-over",
        action="store_true",
        help="skip what consumer_batches records as committed",
    )


def _add_snapshot_options(parser: argparse.ArgumentParser) -> None:
    _add_topic_options(parser, "--source")
    parser.add_argument("--data", required=True, help="the folder of tables to make")
    parser.add_argument(
        "--output", help="a consumer's output folder, for stored_locations"
    )
    parser.add_argument(
        "--progress", help="a Kafka consumer's progress, for consumer_batches"
    )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("job", help="see 'fleetwake jobs'")
    add("--data", required=True, help="the folder of tables")
    add(
        "--save",
        help="write the whole result to this new folder instead of showing its start",
    )
    add("--work-dir", help="where a job that writes keeps its tables and progress")
    add(
        "--first-date",
        type=date.fromisoformat,
        help="the first date that a model predicts",
    )
    add(
        "--parts-per-hour",
        type=_positive_int,
        metavar="N",
        help="files for each backfilled hour",
    )
    add(
        "--strict",
        action="store_true",
        help="fail validation on the first invalid event",
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetwake", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--verbose", action="store_true", help="show the traceback of an error"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command, add_options in (
        ("produce", _produce, _add_produce_options),
        ("publish", _publish, _add_publish_options),
        ("retry", _retry, _add_retry_options),
        ("consume", _consume, _add_consume_options),
        ("gather", _export_snapshot, _add_snapshot_options),
        ("run", _run_job, _add_run_options),
        ("jobs", _list_jobs, None),
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if add_options:
            add_options(subparser)
    return parser
