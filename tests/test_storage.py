"""Test Parquet tables, Kafka topics, database access and scratch storage."""

import math
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.market import at, make_flat_bars, make_df
from tickloom import folders, scratch
from tickloom.plans.feed import subscribed_ticks
from tickloom.schemas import BAR_SCHEMA, LONG, build_schema
from tickloom.sources.database import SETTINGS_PREFIX, Database, DatabaseTable
from tickloom.sources.inputs import REPARTITION_TASKS_SETTING, read_table
from tickloom.sources.tables import ParquetTable, Snapshot
from tickloom.sources.topics import KafkaTopic, from_kafka_records, to_kafka_records

ID_SCHEMA = build_schema(id=LONG)


def test_snapshot_can_be_replaced_with_rows_derived_from_itself(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path), ID_SCHEMA)
    for i in range(5):
        snapshot.replace(snapshot.read().union(spark.range(i, i + 1)))
    assert_rows_equal(snapshot.read(), [(i,) for i in range(5)])
    assert len(list(tmp_path.iterdir())) == Snapshot.VERSIONS_KEPT


def test_failed_replace_leaves_snapshot_unchanged(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path), ID_SCHEMA)
    snapshot.replace(spark.range(1))
    with pytest.raises(Exception, match="halfway"):
        snapshot.replace(
            spark.range(8).filter(
                when(col("id") == 7, raise_error("halfway")).otherwise(True)
            )
        )
    assert_rows_equal(snapshot.read(), [(0,)])
    snapshot.replace(spark.range(5, 6))
    assert_rows_equal(snapshot.read(), [(5,)])


def test_snapshot_retains_versions_written_by_other_runs(spark, tmp_path):
    first_snapshot = Snapshot(spark, str(tmp_path), ID_SCHEMA)
    first_snapshot.replace(spark.range(1))
    first_version_dir = first_snapshot.current_folder()
    second_snapshot = Snapshot(spark, str(tmp_path), ID_SCHEMA)
    for _ in range(Snapshot.VERSIONS_KEPT + 1):
        second_snapshot.replace(spark.range(2))
    assert Path(first_version_dir, "_SUCCESS").exists()
    with pytest.raises(FileExistsError):
        folders.OwnFolder(spark, first_version_dir)


def test_reading_selected_days_prunes_other_partitions(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path / "bars"), BAR_SCHEMA, dated_by="start_time"
    )
    assert table.days() == [] and table.read().isEmpty()
    table.append(make_flat_bars(spark, {"A": [1, 2, 3]}, step=1440))
    first_day = (date(2024, 3, 10) - date(1970, 1, 1)).days
    assert table.days() == [first_day, first_day + 1, first_day + 2]
    recent_df = table.read([first_day + 1, first_day + 2, first_day + 10])
    assert_rows_equal(recent_df.select("close"), [(2.0,), (3.0,)])
    assert not any("2024-03-10" in path for path in recent_df.inputFiles())


def test_subscribed_product_is_readable_from_its_own_partition(
    spark, awkward_dir, tmp_path
):
    routed_df = subscribed_ticks(spark, awkward_dir, str(tmp_path))
    partition_df = spark.read.parquet(str(next(tmp_path.glob("ticks/*/route=ETH-USD"))))
    assert_rows_equal(
        partition_df.select(*routed_df.columns),
        collect_sorted_rows(routed_df.filter("product_id = 'ETH-USD'")),
    )


def test_decoding_parallelism_depends_on_session_config_not_input_size(
    spark, awkward_dir
):
    def get_num_partitions() -> int:
        return read_table(
            spark, awkward_dir, "socket_frames", spread=True
        ).rdd.getNumPartitions()

    assert get_num_partitions() == spark.sparkContext.defaultParallelism
    spark.conf.set(REPARTITION_TASKS_SETTING, "3")
    try:
        assert get_num_partitions() == 3
    finally:
        spark.conf.unset(REPARTITION_TASKS_SETTING)


def test_failed_transaction_rolls_back(spark):
    table = DatabaseTable(
        Database.in_memory(spark), "bars", BAR_SCHEMA, dated_by="start_time"
    )
    table.append(make_flat_bars(spark, {"A": [1]}))
    with pytest.raises(Exception, match="NOWHERE"):
        table.database.execute('DELETE FROM "bars"', "DELETE FROM nowhere")
    assert table.read().count() == 1


def make_stub_session(settings: dict):
    """Return a config-only stub of a cluster's SparkSession."""
    conf = SimpleNamespace(getAll=settings, get=settings.get)
    return SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )


def test_database_reads_session_config_and_omits_password_from_repr():
    # The URL and password are dummy test values.
    settings = {
        f"{SETTINGS_PREFIX}url": "jdbc:postgresql://db.example/market",
        f"{SETTINGS_PREFIX}password": "made-up",
    }
    database = Database.from_session(make_stub_session(settings))
    assert (database.url, database.options) == (
        "jdbc:postgresql://db.example/market",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)


def test_local_scratch_dir_and_in_memory_database_are_rejected_on_cluster():
    cluster_session = make_stub_session({"spark.master": "yarn"})
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.new_scratch_path(cluster_session, "test")
    with pytest.raises(RuntimeError, match=SETTINGS_PREFIX):
        Database.in_memory(cluster_session)


def test_scope_removes_only_its_own_scratch_dirs(spark):
    outer_df = scratch.materialize(spark.range(3), "test")
    with scratch.scope():
        inner_files = scratch.materialize(spark.range(3), "test").inputFiles()
    assert inner_files and not any(folders.exists(spark, path) for path in inner_files)
    assert outer_df.count() == 3


def test_kafka_options_include_topic_and_allow_overrides(spark):
    topic = KafkaTopic(
        spark, "broker.example:9092", "ticks", {"startingOffsets": "latest"}
    )
    assert topic.producer_options().items() >= {
        ("kafka.bootstrap.servers", "broker.example:9092"),
        ("topic", "ticks"),
    }
    assert topic.consumer_options().items() >= {
        ("subscribe", "ticks"),
        ("startingOffsets", "latest"),
    }
    assert (
        topic.consumer_options(after=7)["startingTimestamp"]
        == topic.consumer_options(until=7)["endingTimestamp"]
    )


def test_kafka_records_encode_extra_columns_as_headers_and_get_unique_offsets(spark):
    outgoing_df = to_kafka_records(
        make_df(spark, "frame_id long, at timestamp, value binary", [(7, at(0), b"x")])
    )
    headers = [
        {"key": "frame_id", "value": b"7"},
        {"key": "at", "value": b"2024-03-10T00:00:00.000000Z"},
    ]
    assert collect_sorted_rows(outgoing_df) == [(b"x", headers)]
    records = [(0, 5, at(0), b"a"), (1, 5, at(0), b"b"), (0, 6, at(1), b"c")]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    incoming_df = from_kafka_records(make_df(spark, schema, records))
    assert [
        value
        for *_, value in collect_sorted_rows(incoming_df.dropDuplicates(["msg_offset"]))
    ] == [b"a", b"b", b"c"]
