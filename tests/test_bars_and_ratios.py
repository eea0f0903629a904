"""Tests for bars and ratios, using inputs small enough to verify by hand."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tests.compare import assert_rows_equal
from tests.market import at, make_flat_bars, make_df, make_tick
from tickloom.operators import bars, ratios
from tickloom.operators.ticks import deduplicate_ticks, filter_valid_ticks
from tickloom.schemas import BAR_SCHEMA, OHLC_COLUMNS

LAST_INSTANT = 1 - 1 / 60e6


@pytest.fixture
def minute_bars(spark):
    """Build bars from out-of-order ticks covering a timestamp tie, both minute boundaries, a null price and a gap per product."""
    btc_rows = [
        (2, 0.3, 105),
        (1, 0, 100),
        (4, LAST_INSTANT, 102),
        (3, LAST_INSTANT, 99),
        (5, 1, 104),
    ]
    btc_rows += [(6, 2.1, None), (7, 2.5, 106), (8, 3.2, 108), (9, 5.1, 116)]
    eth_rows = [(1, 0.5, 10), (2, 1.5, 13), (3, 2.5, 16), (4, 4.5, 19), (5, 5.5, 25)]
    ticks = [make_tick("BTC-USD", *row) for row in btc_rows] + [
        make_tick("ETH-USD", *row) for row in eth_rows
    ]
    return bars.build_bars(filter_valid_ticks(make_df(spark, "ticks", ticks)))


@pytest.fixture
def pair(spark):
    return ratios.DEFAULT_PAIR.as_table(spark)


def test_bars_use_event_time_order_and_exclusive_end_time(minute_bars):
    first_two = (
        minute_bars.filter("product_id = 'BTC-USD'")
        .orderBy("start_time")
        .limit(2)
        .drop("product_id")
    )
    assert_rows_equal(
        first_two,
        [(at(0), at(1), 100, 99, 105, 102), (at(1), at(2), 104, 104, 104, 104)],
    )


def test_breaks_ties_by_sequence_nulls_first_then_by_price(spark):
    ticks = [
        make_tick("A", 1, 0, 4.0),
        make_tick("A", 1, 0, 3.0),
        make_tick("A", None, 0, 9.0),
        make_tick("A", None, 0, 8.0),
    ]
    assert_rows_equal(
        bars.build_bars(make_df(spark, "ticks", ticks)).select(*OHLC_COLUMNS),
        [(8, 3, 9, 4)],
    )


def test_deduplication_keeps_first_arrival_and_preserves_nulls(spark):
    rows = [
        ("A", 1, 20, 2.0),
        ("A", 1, 10, None),
        ("B", 1, 30, 3.0),
        ("A", None, 40, 4.0),
        ("A", None, 50, 4.0),
    ]
    ticks = make_df(
        spark,
        "product_id string, sequence long, arrival_id long, last_size double",
        rows,
    )
    assert_rows_equal(deduplicate_ticks(ticks), rows[1:])


def test_direct_rollup_matches_two_step_rollup(minute_bars):
    five_minute_bars = bars.roll_up_bars(minute_bars, [5])
    assert_rows_equal(
        five_minute_bars.filter("product_id = 'BTC-USD'").select(
            "start_time", *OHLC_COLUMNS, "bars"
        ),
        [(at(0), 100, 99, 108, 108, 4), (at(5), 116, 116, 116, 116, 1)],
    )
    for source in (minute_bars, five_minute_bars.select(*BAR_SCHEMA.names)):
        assert_rows_equal(
            bars.roll_up_bars(source, [15]).select("product_id", *OHLC_COLUMNS),
            [("BTC-USD", 100, 99, 116, 116), ("ETH-USD", 10, 10, 25, 25)],
        )


def test_forward_fills_every_minute_of_multi_week_gap(spark):
    filled = bars.fill_gaps(make_flat_bars(spark, {"A": [1, math.nan, 2]}, step=15_000))
    summary = filled.groupBy("filled", "close").agg(
        count("*"), count_distinct("start_time"), F.max("start_time")
    )
    assert_rows_equal(
        summary,
        [
            (False, 1.0, 1, 1, at(0)),
            (True, 1.0, 29_999, 29_999, at(29_999)),
            (False, 2.0, 1, 1, at(30_000)),
        ],
    )


def test_ratio_series_forward_fills_denominator(minute_bars, pair):
    assert_rows_equal(
        ratios.build_ratio_series(minute_bars, pair).drop("pair_id"),
        [(at(3), at(3), 104 / 13), (at(4), at(3), 106 / 13), (at(6), at(6), 110 / 20)],
    )


@pytest.mark.parametrize(
    ("ether", "expected"),
    [
        ([100, 1, 2, 3], [(at(3), at(4), 10.0)]),
        ([100, math.nan, math.inf, 4], [(at(3), at(4), 5.0)]),
        ([100, math.nan, math.nan, math.nan], [(at(3), at(4), None)]),
        ([-1, 0, 1], [(at(3), at(3), None)]),
        ([1, 2], []),
    ],
)
def test_latest_ratio_divides_three_bar_means(spark, pair, ether, expected):
    stored_bars = make_flat_bars(spark, {"BTC-USD": [10, 20, 30], "ETH-USD": ether})
    assert_rows_equal(
        ratios.compute_latest_ratios(stored_bars, pair).drop("pair_id"), expected
    )


def test_point_in_time_means_exclude_revisions_from_later_batches(spark):
    writes = [
        (0, 1.0, 1),
        (1, 2.0, 1),
        (3, 6.0, 2),
        (1, 5.0, 5000),
        (2, None, 9000),
        (0, 99.0, 9001),
        (4, 8.0, 20000),
    ]
    bar_log = make_df(
        spark,
        "bar_log",
        [
            ("A", at(m), at(m + 1), 0, 0, 0, close, batch_id)
            for m, close, batch_id in writes * 2
        ],
    )
    assert_rows_equal(
        ratios.compute_point_in_time_means(bar_log).drop("product_id"),
        [
            (2, at(4), 3.0),
            (5000, at(4), 4.0),
            (9000, at(4), 5.5),
            (9001, at(4), 5.5),
            (20000, at(5), 7.0),
        ],
    )


def test_single_product_batch_is_replayed_in_multiple_blocks(spark, many_blocks):
    bar_log = make_flat_bars(spark, {"A": range(2000)}).withColumn("batch_id", lit(7))
    means = ratios.compute_point_in_time_means(bar_log)
    assert len(means.inputFiles()) > 1
    assert_rows_equal(means, [("A", 7, at(2000), 1998.0)])
