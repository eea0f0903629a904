"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tickloom.catalog import JOBS, get_job_description
from tickloom.cli import main
from tickloom.plans.common_sql import MINUTE_BARS, SOCKET
from tickloom.sources.topics import KafkaTopic
from tickloom.sources.workspace import Workspace
from tickloom.streaming.launch import SplicedBars


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(JOBS)


def test_readme_describes_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in JOBS if f"`{name}`: {get_job_description(name)}" not in readme
    ] == []


def test_app_exits_when_requested_database_is_not_configured(spark, tmp_path):
    with pytest.raises(SystemExit, match="database.url"):
        main(
            [
                "app",
                "--topic",
                str(tmp_path / "topic"),
                "--out",
                str(tmp_path),
                "--database",
            ],
            spark,
        )


def test_app_consumes_bridge_output_and_tracks_given_pair(spark, awkward_dir, tmp_path):
    path_args = ["--topic", str(tmp_path / "topic"), "--out", str(tmp_path)]
    main(["bridge", awkward_dir, *path_args], spark)
    main(["app", *path_args, "--pair", "cross", "ETH-USD", "ETH-BTC"], spark)
    workspace = Workspace(spark, str(tmp_path))
    expected_sql = f"WITH {SOCKET}, {MINUTE_BARS} SELECT * FROM minute_bars WHERE product_id = 'ETH-BTC'"
    assert_matches_sql(
        workspace.bar_tables(["ETH-BTC"])["ETH-BTC"].read(), awkward_dir, expected_sql
    )
    assert [row.product_id for row in workspace.ratio_table().read().collect()] == [
        "cross"
    ]


def test_launch_backfills_bars_and_polls_compute_ratios_from_bridge_output(
    spark, awkward_dir, tmp_path
):
    path_args = ["--topic", str(tmp_path / "topic"), "--out", str(tmp_path)]
    for command in (["bridge", awkward_dir], ["launch"], ["polls", awkward_dir]):
        main([*command, *path_args], spark)
    bars = (
        SplicedBars.in_workspace(Workspace(spark, str(tmp_path)))
        .read()
        .drop("live_ticks", "retained_ticks")
    )
    assert_matches_sql(
        bars, awkward_dir, f"WITH {SOCKET}, {MINUTE_BARS} SELECT * FROM minute_bars"
    )
    assert not spark.read.parquet(str(tmp_path / "polls" / "ratios")).isEmpty()


def test_kafka_options_are_passed_to_connector(spark, tmp_path, monkeypatch):
    def raise_connection_error(topic):
        raise ConnectionError(topic.consumer_options()["startingOffsets"])

    monkeypatch.setattr(KafkaTopic, "stream", raise_connection_error)
    kafka_args = [
        "--kafka",
        "broker.example:9092",
        "--kafka-option",
        "startingOffsets",
        "latest",
    ]
    with pytest.raises(ConnectionError, match="latest"):
        main(["app", "--topic", "ticks", "--out", str(tmp_path), *kafka_args], spark)
