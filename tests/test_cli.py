"""Tests for the CLI, session configuration and scratch table paths."""

from types import SimpleNamespace

import pytest

from tallystream import cli
from tallystream.schemas import EVENT_LINES_SCHEMA
from tallystream.session import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS, fork_session
from tallystream.sources.folders import SHARED_FOLDER_SETTING, make_scratch_path
from tests.support import (
    timestamp_at,
    make_event_line,
    read_parquet_files,
    append_parquet_file,
)


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--output" in capsys.readouterr().out


def test_builds_features_from_generated_transactions(spark, tmp_path):
    cli.main(
        [
            "generate-transactions",
            "--output",
            f"{tmp_path}/in",
            "--rows",
            "300",
            "--seed",
            "1",
        ]
    )
    cli.main(["features", "--source", f"{tmp_path}/in", "--output", f"{tmp_path}/out"])
    assert (
        sum(table.num_rows for table in read_parquet_files(tmp_path / "out/features"))
        == 300
    )


def test_consume_shows_result_and_writes_text_report(spark, tmp_path, capsys):
    source_dir = append_parquet_file(
        tmp_path / "in",
        [
            (n, 1, timestamp_at(n), make_event_line(n, timestamp_at(n), 1.5))
            for n in range(3)
        ],
        EVENT_LINES_SCHEMA,
    )
    options = [
        "--source",
        source_dir,
        "--output",
        f"{tmp_path}/out",
        "--window-seconds",
        "2",
        "--until",
        "end",
    ]
    cli.main(
        ["--show", "5", "consume", *options, "--files-per-batch", "1", "--text-report"]
    )
    assert "|4.5 " in capsys.readouterr().out
    assert "Throughput: 1.50 msg/s\n" in "".join(
        file.read_text() for file in tmp_path.glob("out/text/*/part-*")
    )


def test_query_runs_by_name(spark, small_tables, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "lateness_profile",
            "--tables",
            small_tables,
            "--output",
            str(tmp_path),
        ]
    )
    assert sum(table.num_rows for table in read_parquet_files(tmp_path)) == 7
    with pytest.raises(ValueError, match="choose from activity_sessions"):
        cli.main(
            [
                "query",
                "--name",
                "nothing",
                "--tables",
                small_tables,
                "--output",
                str(tmp_path),
            ]
        )


def test_forked_session_inherits_config_without_modifying_parent(spark):
    parent = fork_session(spark, {MIN_SLICE_ROWS.name: "5"})
    parent._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "1g"
    )
    child = fork_session(parent, {MAX_BROADCAST_BYTES.name: "7"})
    assert (MIN_SLICE_ROWS.of(child), MAX_BROADCAST_BYTES.of(child)) == (5, 7)
    assert MAX_BROADCAST_BYTES.of(parent) == MAX_BROADCAST_BYTES.default


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_scratch_path_requires_shared_storage():
    configured_session = make_fake_cluster_session(
        {SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert make_scratch_path(configured_session, "x").startswith(
        "hdfs:///shared/tallystream-app-1/x-"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        make_scratch_path(make_fake_cluster_session({}), "x")
