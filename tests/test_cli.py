import pytest

from fleetwake.cli import main
from tests.support.tables import event, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def run(command):
    return main(command.split())


def test_produce_consume_gather_and_report(spark, tmp_path, capsys):
    path_args = f"--output {tmp_path}/out --progress {tmp_path}/p"
    consume_cmd = f"consume --once --source {tmp_path}/topic {path_args}"
    assert run(f"produce --to {tmp_path}/topic") == run(consume_cmd) == 0
    assert (
        run(f"produce --to {tmp_path}/topic -n 5")
        == run(consume_cmd)
        == run(consume_cmd)
        == 0
    )
    assert "published 5 messages" in capsys.readouterr().out

    gather_cmd = f"gather --source {tmp_path}/topic --output {tmp_path}/out --data {tmp_path}/data"
    assert run(gather_cmd) == 0
    assert (
        run(f"run list_batch_files --data {tmp_path}/data --save {tmp_path}/report")
        == 0
    )
    report_df = spark.read.parquet(f"{tmp_path}/report").select("batch_id", "n_rows")
    assert dict(report_df.collect()) == {0: 10, 1: 5}


@pytest.mark.parametrize("as_stream", [False, True])
def test_publish(spark, tmp_path, as_stream):
    write_tables(tmp_path, location_events=[event(), event(), event(speed=None)])
    stream_args = f"--progress {tmp_path}/p --once" if as_stream else ""
    path_args = f"--data {tmp_path} --to {tmp_path}/topic --rejected {tmp_path}/bad"
    assert run(f"publish {path_args} {stream_args}") == 0
    assert spark.read.parquet(f"{tmp_path}/topic/delivery-*").count() == 2
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 1


def test_retries_failed_delivery_from_log(spark, tmp_path):
    (tmp_path / "blocked").touch()
    assert run(f"produce --to {tmp_path}/blocked/topic --log {tmp_path}/log") == 1
    assert run(f"retry --to {tmp_path}/topic --log {tmp_path}/log") == 0
    path_args = (
        f"--source {tmp_path}/topic --output {tmp_path}/out --progress {tmp_path}/p"
    )
    assert run(f"consume --once --files-per-batch 2 {path_args}") == 0
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert (output_df.count(), len(output_df.inputFiles())) == (10, 2)


@pytest.mark.parametrize(
    "options",
    [
        "--keep sessions",
        "--keep zones",
        "--keep confirmations",
        "--take-over --with-offsets",
    ],
)
def test_consume_modes_write_output_and_record_batches(
    spark, awkward_dir, tmp_path, options
):
    source_args = f"--source {awkward_dir}/topic_messages.parquet --data {awkward_dir}"
    path_args = f"--output {tmp_path}/out --progress {tmp_path}/p --record-batches {tmp_path}/batches"
    assert run(f"consume --once {source_args} {path_args} {options}") == 0
    assert list((tmp_path / "out").rglob("*.parquet"))
    assert spark.read.parquet(f"{tmp_path}/batches").count() == 1


def test_lists_jobs_with_descriptions(capsys):
    assert run("jobs") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "trips" in descriptions["split_trips"]
    assert "read_table" not in descriptions


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run no_such_job", "there is no job"),
        ("run split_trips --strict", "does not take --strict"),
        ("run validate_location_events --strict", "invalid location event"),
        ("consume --keep archive --with-offsets", "--keep events only"),
    ],
)
def test_errors_are_logged_and_exit_nonzero(awkward_dir, caplog, command, complaint):
    assert run(f"{command} --data {awkward_dir}") == 1
    assert complaint in caplog.text


@pytest.mark.parametrize("count", ["0", "-1", "5.5"])
def test_invalid_count_raises_usage_error(count):
    with pytest.raises(SystemExit, match="2"):
        run(f"produce -n {count}")
