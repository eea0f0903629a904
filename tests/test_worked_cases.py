"""End-to-end job tests on small synthetic tables with hand-calculated expected results."""

import json
import math

import pytest

from tests.compare import assert_rows_equal
from tests.market import at, make_message, make_tick, write_tables
from tickloom.catalog import JOBS


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, tables))


def make_bar_log_rows(closes: dict[str, list[float]]) -> list[tuple]:
    return [
        (p, at(n), at(n + 1), *[close] * 4, 0)
        for p, series in closes.items()
        for n, close in enumerate(series)
    ]


def test_subscription_coverage_reports_products_with_and_without_ticks(run):
    ticks = [
        make_tick("A", n, minute, price)
        for n, (minute, price) in enumerate([(0, 1), (0.5, 1), (7, 1), (9, None)])
    ]
    subscriptions = [
        ("A", "ticker"),
        ("A", "ticker_batch"),
        ("B", "ticker"),
        ("typo", "ticker"),
    ]
    result = run(
        "subscription_coverage",
        ticks=ticks,
        subscriptions=subscriptions,
        products=[("A",), ("B",)],
    )
    empty_stats = (0, 0, None, None)
    assert_rows_equal(
        result,
        [
            ("A", True, 3, 2, at(0), at(7)),
            ("B", True, *empty_stats),
            ("typo", False, *empty_stats),
        ],
    )


def test_ratio_audit_counts_missing_stalled_and_invalid_polls(run):
    polls = [(1, 2.0, 10), (1, 2.0, 10), (2, 2.5, 11), (2, 2.6, 12), (3, math.nan, 15)]
    result = run(
        "ratio_store_audit",
        ratio_log=[("P", at(minute), ratio, poll) for minute, ratio, poll in polls],
    )
    assert_rows_equal(result, [("P", 4, 2, 1, 1, at(2))])


def test_bar_push_delay_uses_first_message(run):
    pushes = [(0, 0.5), (0, 20), (1, 2.5)]
    bars = [
        json.dumps({"product_id": "A", "start_time": str(at(start))})
        for start, _ in pushes
    ]
    result = run(
        "bar_push_delay_audit",
        bar_messages=[(n, at(pushes[n][1]), bar) for n, bar in enumerate(bars)],
    )
    assert_rows_equal(result, [("A", 3, 2, 1, 60e6, 90_000_000)])


def test_repairs_only_bars_with_dropped_late_ticks(run):
    # Tuples are (received, minute, price). In the second hour, the minute-0 bar is closed and the minute-50 bar is open.
    arrivals = [(1, 0.5, 5.0), (51, 50, 6.0), (61, 0.1, 3.0), (62, 50.5, 7.0)]
    feed = [
        (n, at(received), make_message(make_tick("A", n, *rest)))
        for n, (received, *rest) in enumerate(arrivals)
    ]
    assert_rows_equal(
        run("late_tick_bar_repair", feed_messages=feed),
        [("A", at(0), at(1), 3.0, 3.0, 5.0, 5.0, 1)],
    )


def test_failed_poll_preserves_previous_panel(run):
    bodies = [
        {"articles": [{"title": "old"}]},
        {"articles": [{"title": str(n)} for n in range(12)]},
        {"code": 429},
    ]
    responses = [
        (n, at(n), "source", json.dumps(body)) for n, body in enumerate(bodies)
    ]
    panel = run("stream_headline_panel", news_responses=responses)
    assert_rows_equal(
        panel.select("position", "title"), [(n, str(n)) for n in range(10)]
    )


def test_json_encoded_string_is_not_parsed_as_article(run):
    article = {"title": 'a "quoted" back\\', "url": "\\u0022"}
    body = json.dumps(
        {"articles": [json.dumps(article), "{'title': 'single'}", article]}
    )
    panel = run("headline_panel", news_responses=[(1, at(0), "source", body)])
    assert_rows_equal(
        panel.select("position", "title", "url"),
        [(0, None, None), (1, None, None), (2, *article.values())],
    )


def test_legs_with_constant_returns_are_not_grouped(run, many_blocks):
    closes = {f"P{i}": [2.0**minute for minute in range(20 + i)] for i in range(80)}
    pairs = [(f"pair-{i}", f"P{i}", f"P{i + 1}") for i in range(0, 80, 2)]
    groups = run(
        "comoving_product_groups",
        bar_log=make_bar_log_rows(closes),
        product_pairs=pairs,
    )
    assert_rows_equal(groups, [(product, product, 1) for product in closes])


def test_backtest_applies_execution_lag_to_signals(run):
    # The jump to 130 triggers a sell signal. The drop to 120 happens before execution; the drop to 108 returns 10%.
    closes = {"A": [100.0, 101.0] * 20 + [130.0, 120.0, 108.0], "B": [50.0] * 43}
    result = run(
        "pair_trade_backtest",
        bar_log=make_bar_log_rows(closes),
        product_pairs=[("A-B", "A", "B")],
    )
    assert_rows_equal(result, [("A-B", at(0).date(), 0.1, 0.1)])
