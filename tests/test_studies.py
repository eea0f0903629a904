"""Test indicators, exchange rates and approximate aggregates against reference implementations."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.market import at, make_flat_bars, make_df, make_tick
from tickloom.operators import (
    comovement,
    currencies,
    divergence,
    feed_audits,
    indicators,
    news,
    returns,
)
from tickloom.plans import audits, pairs, studies
from tickloom.plans.common_sql import ARCHIVE, EVENT_ORDER, POSITIVE_ARCHIVE, BAR_STORE
from tickloom.schemas import RATIO_SCHEMA


def load_closes(data_dir: str):
    """Return each product's bar start times and finite closing prices, in time order."""
    sql = f"""
        WITH {BAR_STORE} SELECT product_id, list(start_time ORDER BY start_time), list(close ORDER BY start_time)
        FROM bars WHERE isfinite(close) GROUP BY ALL"""
    return run_sql(data_dir, sql)[1]


def compute_ema(values, alpha: float) -> np.ndarray:
    averages = [values[0]]
    for value in values[1:]:
        averages.append(averages[-1] + alpha * (value - averages[-1]))
    return np.array(averages)


def reference_macd(product, times, closes):
    fast = compute_ema(closes, 2 / 13)
    slow = compute_ema(closes, 2 / 27)
    return [
        (product, *row)
        for row in zip(times, fast, slow, fast - slow, compute_ema(fast - slow, 2 / 10))
    ]


def reference_rsi(product, times, closes):
    if len(closes) < 15:
        return []
    gains_and_losses = [np.maximum(sign * np.diff(closes), 0) for sign in (1, -1)]
    avg_gains, avg_losses = (
        compute_ema([changes[:14].mean(), *changes[14:]], 1 / 14)
        for changes in gains_and_losses
    )
    rsi_values = [
        100 * gain / (gain + loss) if gain + loss else None
        for gain, loss in zip(avg_gains, avg_losses)
    ]
    return [(product, *row) for row in zip(times[14:], rsi_values)]


def test_macd_matches_reference(spark, data_dir):
    rows_by_product = defaultdict(list)
    for row in collect_sorted_rows(studies.ema_macd(spark, data_dir)):
        rows_by_product[row[0]].append(row)
    for product, times, closes in load_closes(data_dir):
        actual, expected = rows_by_product.pop(product), reference_macd(
            product, times, closes
        )
        assert [row[1] for row in actual] == times
        error = np.array([row[2:] for row in actual]) - [row[2:] for row in expected]
        assert np.abs(error).max() <= 1e-13 * np.abs(closes).max()
    assert not rows_by_product


def test_rsi_matches_reference(spark, data_dir):
    expected = [
        row for series in load_closes(data_dir) for row in reference_rsi(*series)
    ]
    assert_rows_equal(studies.relative_strength_index(spark, data_dir), expected)


def test_rsi_and_macd_carry_state_across_days_of_flat_prices(spark):
    closes = (
        [5.0] * 20
        + list(100 + np.random.default_rng(0).normal(size=1500).cumsum())
        + [80.0] * 3000
    )
    bars_df = make_flat_bars(spark, {"A": closes})
    times = [at(minute) for minute in range(len(closes))]
    assert_rows_equal(
        indicators.compute_rsi(bars_df), reference_rsi("A", times, closes)
    )
    assert_rows_equal(
        indicators.compute_macd(bars_df),
        reference_macd("A", times, closes),
        absolute=1e-11,
    )


def test_bollinger_bands_have_zero_width_for_constant_closes(spark):
    ((*_, middle, upper, lower),) = collect_sorted_rows(
        indicators.compute_bollinger_bands(make_flat_bars(spark, {"A": [0.1] * 20}))
    )
    assert middle == upper == lower


def test_drawdown_uses_earliest_peak_and_trough(spark):
    bars_df = make_flat_bars(
        spark,
        {"twice": [8, 8, 4, 8, 4], "rising": [1, 2], "lost": [4, 1, 3]},
        step=1000,
    )
    assert_rows_equal(
        returns.compute_max_drawdowns(bars_df),
        [
            ("twice", 0.5, at(0), at(2000), at(3000)),
            ("rising", 0.0, at(0), at(0), at(1000)),
            ("lost", 0.75, at(0), at(1000), None),
        ],
    )


def test_narrow_price_types_lose_precision_or_overflow(spark):
    ticks_df = make_df(
        spark,
        "ticks",
        [
            make_tick("A", 1, 0, 131072.01),
            make_tick("A", 2, 0, 131072.02),
            make_tick("A", 3, 1, 1e50),
        ],
    )
    for price_type, expected in [
        ("float", (2, 1, 1)),
        ("decimal(18,8)", (2, 0, 1)),
        ("double", (2, 0, 0)),
    ]:
        precision_loss_df = feed_audits.measure_precision_loss(ticks_df, price_type)
        assert_rows_equal(
            precision_loss_df.select("bars", "flattened_bars", "overflowing_bars"),
            [expected],
        )


def test_duplicate_pair_does_not_double_count_observations(spark):
    bars_df = make_flat_bars(
        spark, {"A": [1, 2, 1, 3, 1, 4, 1], "B": [1, 2, 1, 3, 1, 4, 1]}
    )
    duplicate_pairs_df = make_df(
        spark, "product_pairs", [("one", "A", "B"), ("other", "A", "B")]
    )
    assert_rows_equal(
        comovement.find_comoving_groups(bars_df, duplicate_pairs_df),
        [("A", "A", 1), ("B", "B", 1)],
    )


def test_duplicates_conflict_on_side_or_size_but_not_on_matching_nulls_and_nans(spark):
    duplicates = [
        (1, "buy", 1.0),
        (1, None, 1.0),
        (2, "buy", math.nan),
        (2, "buy", None),
        *[(3, None, math.nan)] * 2,
    ]
    ticks = [
        make_tick(
            "A", sequence, 0, 1.0, side=side, last_size=size, arrival_id=arrival_id
        )
        for arrival_id, (sequence, side, size) in enumerate(duplicates)
    ]
    duplicates_df = feed_audits.find_duplicate_ticks(make_df(spark, "ticks", ticks))
    assert_rows_equal(
        duplicates_df.select("sequence", "conflicting"),
        [(1, True), (2, True), (3, False)],
    )


def test_divergence_episode_stays_open_across_null_scores(spark):
    ratios = [
        ("A", at(day * 1440), float(ratio))
        for day, ratio in enumerate([1, 2, 9, 9, 9, 9, 7, 8, 20])
    ]
    episodes_df = divergence.find_divergence_episodes(
        make_df(spark, RATIO_SCHEMA, ratios), baseline=2
    )
    assert_rows_equal(
        episodes_df.select("opened_at", "closed_at", "points"),
        [(at(2 * 1440), at(7 * 1440), 2), (at(8 * 1440), None, 1)],
    )


def test_panel_streak_skips_malformed_response_but_ends_on_empty_response(spark):
    # Synthetic responses whose fetch timestamps decrease as the poll ID increases.
    article_body = '{"articles": [{"url": "u"}]}'
    bodies = [article_body, "{broken", article_body, '{"articles": []}', article_body]
    polls = [
        (poll_id, at(-poll_id), "source", body) for poll_id, body in enumerate(bodies)
    ]
    streaks_df = news.find_panel_streaks(make_df(spark, "news_responses", polls))
    assert_rows_equal(
        streaks_df.select("first_seen", "last_seen", "polls"),
        [(at(0), at(-2), 2), (at(-4), at(-4), 1)],
    )


def test_currency_name_matching_is_ascii_only(spark):
    # Synthetic headline with non-ASCII letters that would uppercase to SS and I.
    body = '{"articles": [{"url": "u", "title": "gro\\u00df b\\u0131t: eth-BTC2"}]}'
    products = [
        (f"{base}-USD", base, "USD")
        for base in ("GROSS", "GRO", "BIT", "ETH", "Eth", "BTC")
    ]
    responses_df = make_df(spark, "news_responses", [(1, at(0), "source", body)])
    mentions_df = news.count_currency_mentions(
        responses_df, make_df(spark, "products", products)
    )
    assert_rows_equal(
        mentions_df.select("base_currency"), [("GRO",), ("ETH",), ("Eth",)]
    )


def reference_usd_rates(listings):
    """Return each currency's hop count, linking product and USD rate from (product, base, quote, last price or None)."""
    edges = [
        (product, base, quote, price)
        for product, base, quote, price in listings
        if price
    ]
    edges += [
        (product, quote, base, 1 / price) for product, base, quote, price in edges
    ]
    resolved = {"USD": (0, None, 1.0)}
    for hops in range(1, len(listings) + 1):
        previously_resolved = dict(resolved)
        for product, currency, neighbour, rate in sorted(edges):
            if neighbour in previously_resolved:
                resolved.setdefault(
                    currency, (hops, product, rate * previously_resolved[neighbour][2])
                )
    all_currencies = {
        currency for _, base, quote, _ in listings for currency in (base, quote)
    }
    return [
        (currency, *resolved.get(currency, (None, None, None)))
        for currency in all_currencies
    ]


def test_usd_rates_match_breadth_first_search(spark, data_dir):
    sql = f"""
        WITH {POSITIVE_ARCHIVE} SELECT product_id, base_currency, quote_currency, last(price ORDER BY {EVENT_ORDER})
        FROM products LEFT JOIN valid USING (product_id) GROUP BY ALL"""
    assert_rows_equal(
        pairs.currency_usd_rates(spark, data_dir),
        reference_usd_rates(run_sql(data_dir, sql)[1]),
    )


def test_usd_rates_traverse_long_cycle_in_both_directions(spark):
    cycle = ["USD", *[f"C{i}" for i in range(13)], "USD"]
    listings = [
        (f"{a}-{b}", a, b, 1.0 + index)
        for index, (a, b) in enumerate(zip(cycle, cycle[1:]))
    ]
    listings += [
        ("C1-C1", "C1", "C1", 2.0),
        ("C6-USD", "C6", "USD", None),
        ("X-Y", "X", "Y", 3.0),
    ]
    ticks_df = make_df(
        spark,
        "ticks",
        [make_tick(product, 1, 0, price) for product, _, _, price in listings if price],
    )
    assert_rows_equal(
        currencies.compute_usd_rates(ticks_df, make_df(spark, "products", listings)),
        reference_usd_rates(listings),
    )


def assert_quantiles(estimates, quantiles, values) -> None:
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = math.floor((quantile - 0.001) * len(values))
        max_rank = math.ceil((quantile + 0.001) * len(values))
        assert estimate in sorted(values)[max(min_rank, 1) - 1 : max_rank]


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"""
        WITH {ARCHIVE} SELECT date_trunc('hour', received_at), list(epoch_us(received_at) - epoch_us(time))
        FROM valid GROUP BY ALL"""
    delays = dict(run_sql(data_dir, sql)[1])
    for hour, count, *estimates, max_delay in collect_sorted_rows(
        audits.feed_delay_quantiles(spark, data_dir)
    ):
        values = delays.pop(hour)
        assert (count, max_delay) == (len(values), max(values))
        assert_quantiles(estimates, (0.5, 0.95, 0.99), values)
    assert not delays


def get_values_by_period(
    data_dir: str, time_column: str, value_column: str, from_clause: str
) -> dict:
    sql = f"""
        WITH {ARCHIVE}, periods AS (SELECT *, unnest([{time_column}::DATE::VARCHAR, 'all']) AS period FROM {from_clause})
        SELECT product_id, period, list({value_column}) FROM periods GROUP BY ALL"""
    return {
        (product, period): values
        for product, period, values in run_sql(data_dir, sql)[1]
    }


def test_price_bands_are_within_rank_tolerance(spark, data_dir):
    prices = get_values_by_period(data_dir, "time", "price", "counted")
    for product, period, count, *estimates in collect_sorted_rows(
        studies.price_quantile_bands(spark, data_dir)
    ):
        values = prices.pop((product, period))
        assert count == len(values)
        assert_quantiles(estimates, (0.05, 0.5, 0.95), values)
    assert not prices


def test_distinct_trades_are_estimated_within_three_percent(spark, data_dir):
    from_clause = "archive WHERE type = 'ticker' AND product_id IS NOT NULL AND trade_id IS NOT NULL"
    trade_ids = get_values_by_period(data_dir, "received_at", "trade_id", from_clause)
    for product, period, delivery_count, estimate in collect_sorted_rows(
        audits.distinct_trade_estimates(spark, data_dir)
    ):
        values = trade_ids.pop((product, period))
        assert delivery_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03)
    assert not trade_ids
