"""Test the operators for long series against reference window functions and Python loops."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, row_number

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.market import at, make_df
from tickloom.operators.asof import asof_join
from tickloom.operators.graph import connected_components
from tickloom.operators.series import BLOCK_COLUMN, Series
from tickloom.operators.smoothing import compute_decayed_sums

pytestmark = pytest.mark.usefixtures("many_blocks")

PARTITIONERS = {
    "day": lambda df: Series.by_day(df, ["key"], "time"),
    "counter": lambda df: Series.by_counter(df, ["key"], ["step"], width=7),
    "volume": lambda df: Series.by_volume(df, ["key"], ["step"]),
}


def make_key_window():
    return Window.partitionBy("key").orderBy("step")


@pytest.fixture(scope="module")
def readings(spark):
    """Build readings with a dense key, sparse keys with empty or single-row blocks, a null key and null values."""
    rng = random.Random(0)
    rows = [
        (key, step, at(step * 120), rng.choice([None, rng.randrange(100)]))
        for key, count in [("dense", 300), ("sparse", 25), (None, 12), ("lone", 1)]
        for step in rng.sample(range(-200, 200), count)
    ]
    return make_df(spark, "key string, step long, time timestamp, value long", rows)


@pytest.mark.parametrize("cut", PARTITIONERS)
def test_rolling_matches_window_partitioned_by_key(readings, cut):
    def build_columns(window):
        return {
            "near": F.sum("value").over(window.rowsBetween(-15, 2)),
            "far": lag("step", 15).over(window),
        }

    result_df = (
        PARTITIONERS[cut](readings).rolling(build_columns, before=15, after=2).rows
    )
    assert_rows_equal(
        result_df,
        collect_sorted_rows(readings.withColumns(build_columns(make_key_window()))),
    )


@pytest.mark.parametrize("cut", PARTITIONERS)
def test_running_matches_window_partitioned_by_key(readings, cut):
    value = col("value")
    result_df = (
        PARTITIONERS[cut](readings)
        .running(sums={"total": value}, maxima={"peak": value})
        .numbered("position")
        .rows
    )
    expected_columns = [
        aggregate.over(make_key_window())
        for aggregate in (F.sum(value), F.max(value), row_number())
    ]
    assert_rows_equal(
        result_df, collect_sorted_rows(readings.select("*", *expected_columns))
    )


def test_by_volume_splits_hot_key_with_identical_timestamps(spark):
    skewed_df = spark.range(4000).select(
        lit("hot").alias("key"), lit(0).alias("time"), "id"
    )
    block_sizes_df = (
        Series.by_volume(skewed_df, ["key"], ["time", "id"])
        .blocked.groupBy(BLOCK_COLUMN)
        .count()
    )
    assert max(size for _, size in collect_sorted_rows(block_sizes_df)) < 1400


def test_asof_join_matches_latest_quote_at_or_before_each_row(spark):
    rng = random.Random(1)
    left_rows = [
        (rng.choice("aaabz"), rng.randrange(60), row_id) for row_id in range(200)
    ]
    quotes = [
        (rng.choice("aaabc"), rng.randrange(5, 50), rng.randrange(9)) for _ in range(80)
    ]
    joined_df = asof_join(
        make_df(spark, "key string, at long, number long", left_rows),
        make_df(spark, "key string, at long, price long", quotes),
        "key",
        "at",
    )
    expected = [
        (
            row_id,
            *max(
                (quote[1:] for quote in quotes if quote[0] == key and quote[1] <= time),
                default=(None, None),
            ),
        )
        for key, time, row_id in left_rows
    ]
    assert_rows_equal(joined_df.select("number", "quote.*"), expected)


def test_decayed_sums_propagate_across_chunks(spark):
    rng = random.Random(2)
    values = [rng.random() for _ in range(700)] + [0.0] * 900
    expected, fast, slow = [], 0.0, 0.0
    for position, value in enumerate(values):
        fast = 0.5 * fast + value
        slow = 0.99 * slow + value
        expected.append(("key", position, fast, slow))
    rows = [("key", position, value, value) for position, value in enumerate(values)]
    input_df = make_df(spark, "key string, n long, fast double, slow double", rows)
    assert_rows_equal(
        compute_decayed_sums(input_df, ["key"], "n", {"fast": 0.5, "slow": 0.99}),
        expected,
        relative=1e-12,
    )


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(199, leaf) for leaf in range(100, 130)],
        (300, 300),
        (401, 400),
        (400, 401),
    ]
    expected = (
        [(node, 0) for node in range(1, 60)]
        + [(node, 100) for node in [*range(101, 130), 199]]
        + [(401, 400)]
    )
    assert_rows_equal(
        connected_components(make_df(spark, "a long, b long", edges), "a", "b"),
        expected,
    )
