"""Verify that each job with a reference SQL query returns the same results as that query."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetwake.plans.maps import coverage, density, release, travel, visits
from fleetwake.plans.producer import checks, deliveries, publish, requests
from fleetwake.plans.store import activity, audits, erasure, maintenance, quality
from fleetwake.plans.topic import exports, health, payloads, progress
from fleetwake.plans.tracks import encounters, legs, trips
from fleetwake.sqltext import load_sql
from fleetwake.streaming import (
    aggregates,
    archive,
    confirmations,
    consumer,
    geofencing,
    load_test,
    publisher,
    routing,
    sessions,
)
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql
from tests.support.session import (
    DST_TIMEZONE_CONF,
    LARGE_SCALE_CONF,
    get_physical_plan,
    session_settings,
)
from tests.support.tables import append_table_files

BATCH_JOBS = {
    "request_decisions": requests.validate_produce_requests,
    "run_throughput": requests.producer_run_throughput,
    "fulfilment": requests.request_fulfilment,
    "event_violations": checks.validate_location_events,
    "narrowing_loss": checks.float_narrowing_loss,
    "published_events": publish.publish_location_events,
    "hourly_failures": deliveries.delivery_failures_by_hour,
    "outages": deliveries.delivery_outages,
    "delivery_states": deliveries.trace_event_delivery,
    "republished_events": deliveries.retry_failed_deliveries,
    "decoded_messages": payloads.decode_topic_messages,
    "payload_statuses": payloads.classify_payloads,
    "salvaged_events": payloads.salvage_rejected_payloads,
    "field_usage": payloads.payload_schema_drift,
    "offset_gaps": health.topic_offset_gaps,
    "hourly_traffic": health.partition_traffic,
    "key_faults": health.message_key_audit,
    "arrival_disorder": health.out_of_order_events,
    "clock_offsets": health.device_clock_offsets,
    "hourly_lag": progress.consumer_lag,
    "hourly_files": exports.backfill_hourly_files,
    "latest_by_key": exports.topic_snapshot_by_key,
    "compacted_events": maintenance.compact_stored_locations,
    "merged_events": maintenance.merge_topic_into_store,
    "repaired_batches": maintenance.repair_lost_and_doubled_batches,
    "tier_summary": maintenance.expire_old_locations,
    "batch_files": audits.list_batch_files,
    "batch_statuses": audits.audit_batch_files,
    "id_statuses": audits.reconcile_topic_and_store,
    "column_profile": quality.stored_column_profile,
    "id_conflicts": quality.repeated_id_conflicts,
    "hourly_latency": quality.landing_latency,
    "activity_rollup": activity.vehicle_activity_rollup,
    "jumps": legs.position_jumps,
    "daily_distance": legs.device_daily_distance,
    "positions_by_minute": legs.resample_tracks,
    "device_trips": trips.split_trips,
    "origin_destination": trips.trip_origin_destination,
    "device_stops": trips.detect_stops,
    "encounters": encounters.close_encounters,
    "tile_density": density.map_tile_density,
    "zone_traffic": density.zone_daily_traffic,
    "busy_regions": density.hotspot_regions,
    "travel_times": travel.travel_time_from_centres,
    "visits": visits.zone_visits,
    "speeding": visits.speeding_episodes,
    "nearest_vehicles": coverage.nearest_vehicles_to_zones,
    "released_traffic": release.release_coarsened_traffic,
    "unerased_rows": erasure.erase_deleted_events,
    "rehearsed_load": load_test.load_test_from_requests,
}
STREAM_JOBS = {
    "landed_events": consumer.ingest_topic_to_parquet,
    "unconsumed_events": consumer.ingest_on_request,
    "relayed_events": publisher.publish_and_ingest_stream,
    "judged_messages": routing.ingest_with_dead_letters,
    "delay_routes": routing.stream_route_late_events,
    "archived_messages": archive.archive_raw_topic,
    "latest_positions": aggregates.upsert_latest_positions,
    "window_activity": aggregates.stream_window_activity,
    "deduplicated_events": aggregates.stream_drop_resent_events,
    "device_sessions": sessions.stream_device_sessions,
    "silence_alerts": sessions.stream_silent_devices,
    "zone_transitions": geofencing.stream_zone_transitions,
    "confirmed_deliveries": confirmations.stream_confirm_deliveries,
}
JOBS = BATCH_JOBS | STREAM_JOBS
STREAMED_TABLES = ("topic_messages", "delivery_reports", "location_events")


def run_checks_concurrently(request, check):
    """Run ``check(result)`` for each selected test using the fixture and return futures by name.

    Jobs on such small tables mostly wait, so running several at once takes little longer than one.
    """
    selected = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    result_names = sorted(
        {item.callspec.params["result"] for item in selected}, reverse=True
    )
    with ThreadPoolExecutor(5) as pool:
        return {result: pool.submit(check, result) for result in result_names}


@pytest.fixture(scope="module", params=["sample", "awkward", "extreme", "empty"])
def comparisons(request, spark):
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def check_job(result):
        df = JOBS[result](spark, data_dir)
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(df)
        )
        n_rows = assert_matches_sql(df, load_sql(result), data_dir)
        assert n_rows > 0 or request.param in ("extreme", "empty")

    settings = (
        LARGE_SCALE_CONF | DST_TIMEZONE_CONF if request.param == "awkward" else {}
    )
    with session_settings(spark, settings):
        return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("result", JOBS)
def test_job_matches_reference_sql(comparisons, result):
    comparisons[result].result()


@pytest.fixture(scope="module")
def disturbed_runs(request, spark, tmp_path_factory):
    """Stream out-of-order input, deleting the last commit after each run to force a replay."""
    tables = generate_edge_case_tables(seed=2)
    base_dir = tmp_path_factory.mktemp("disturbed")
    for name in STREAMED_TABLES:
        random.Random(name).shuffle(tables[name])
    batches = [{name: tables[name][i::3] for name in STREAMED_TABLES} for i in range(3)]

    def check_stream(result):
        work_dir = base_dir / result / "work"
        for batch in (tables | batches[0], batches[1], {}, batches[2]):
            data_dir = append_table_files(base_dir / result / "data", **batch)
            df = STREAM_JOBS[result](spark, data_dir, str(work_dir))
            assert_matches_sql(df, load_sql(result), data_dir)
            delete_last_checkpoint_commits(work_dir)

    return run_checks_concurrently(request, check_stream)


@pytest.mark.parametrize("result", STREAM_JOBS)
def test_stream_handles_out_of_order_input_restarts_and_replays(disturbed_runs, result):
    disturbed_runs[result].result()


def delete_last_checkpoint_commits(work_dir):
    """Delete each checkpoint's last commit to simulate a crash between the write and its commit."""
    commit_dirs = list(work_dir.rglob("progress/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(file.name) for file in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
