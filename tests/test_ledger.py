"""Tests for the trade ledger against Python's exact decimals. Messages are synthetic, with deliberately extreme values."""

import json
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pytest
from pyspark.sql.types import FloatType

from tests.compare import assert_rows_equal, run_sql
from tests.market import make_df
from tickloom.operators.ledger import build_trade_ledger, aggregate_daily_trades
from tickloom.plans.common_sql import TOPIC
from tickloom.plans.feed import exact_trade_ledger
from tickloom.schemas import DOUBLE

HIGH_PRECISION_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP, traps=[])


def to_ledger_decimal(number) -> Decimal | None:
    """Round a number to decimal(38, 12), returning None if it is invalid, negative or too large."""
    rounded = HIGH_PRECISION_CONTEXT.quantize(
        HIGH_PRECISION_CONTEXT.create_decimal(str(number)), Decimal("1e-12")
    )
    return rounded if rounded.is_finite() and 0 <= rounded < 10**26 else None


def make_ledger_entry(price, size) -> tuple | None:
    price = to_ledger_decimal(price)
    size = to_ledger_decimal(size)
    amount = (
        to_ledger_decimal(HIGH_PRECISION_CONTEXT.multiply(price, size))
        if price and size
        else None
    )
    return None if amount is None else (price, size, amount)


def topic(spark, trades):
    prefix = r'{"note":"a \"1\", 2","type":"ticker","product_id":"A","time":"2024-03-10T00:00:00Z"'
    texts = [
        f'{prefix},"price": {price} ,"last_size":{size}}}' for price, size in trades
    ]
    return make_df(
        spark,
        "msg_offset long, value binary",
        enumerate(json.dumps(text).encode() for text in texts),
    )


def test_preserves_precision_of_quoted_and_unquoted_numbers(spark):
    rng = random.Random(1)

    def generate_number() -> str:
        return f"{rng.randrange(10 ** rng.randint(1, 40))}e-{rng.randint(8, 24)}"

    max_decimal = "9" * 26 + "." + "9" * 12
    cases = [(generate_number(), generate_number()) for _ in range(1500)]
    cases += [
        (max_decimal, "1"),
        (max_decimal, "0.999999999999"),
        (max_decimal, "1.000000000001"),
        (max_decimal + "5", "0.1"),
    ]
    cases += [
        ("5e-13", "1"),
        ("4e-13", "1"),
        ("0.000001", "0.0000005"),
        ("1e-999999999", "1"),
        ("1E+999999999", "1"),
    ]
    cases += [("-2", "-3"), ("0", "1")]
    literals = [(price, f'"{size}"') for price, size in cases] + [
        ('"NaN"', "1"),
        ('"Infinity"', "1"),
        ("null", "[1]"),
    ]
    expected = [
        (offset, *trade)
        for offset, case in enumerate(cases)
        if (trade := make_ledger_entry(*case))
    ]
    assert_rows_equal(
        build_trade_ledger(topic(spark, literals)).select(
            "msg_offset", "price", "last_size", "amount"
        ),
        expected,
    )


def test_sums_are_exact_or_null_on_overflow(spark):
    daily_totals = aggregate_daily_trades(
        build_trade_ledger(
            topic(spark, [("9e25", "0.1"), ("9e25", "0.2"), ("9e25", "1")])
        )
    )
    assert_rows_equal(
        daily_totals.select("trades", "volume", "turnover"), [(3, Decimal("1.3"), None)]
    )


@pytest.mark.parametrize(
    ("price_type", "kind"), [(FloatType(), np.float32), (DOUBLE, np.float64)]
)
def test_prices_can_be_decoded_as_floats(spark, price_type, kind):
    trades = build_trade_ledger(topic(spark, [("131072.01", "2")]), price_type).select(
        "price", "amount"
    )
    assert trades.schema["price"].dataType == price_type
    assert_rows_equal(
        trades, [(float(kind("131072.01")), float(2 * kind("131072.01")))], relative=0
    )


def test_ledger_job_deduplicates_trades(spark, data_dir):
    sql = f"WITH {TOPIC} SELECT product_id, sequence, time::DATE, tick FROM valid ORDER BY msg_offset"
    daily_trades, seen = defaultdict(list), set()
    for product, sequence, day, text in run_sql(data_dir, sql)[1]:
        fields = json.loads(text, parse_float=str)
        trade = make_ledger_entry(fields["price"], fields.get("last_size"))
        if trade and (sequence is None or (product, sequence) not in seen):
            seen.add((product, sequence))
            daily_trades[product, day].append(trade)
    expected = []
    for key, trades in daily_trades.items():
        prices, sizes, amounts = zip(*trades)
        expected.append(
            (*key, len(trades), min(prices), max(prices), sum(sizes), sum(amounts))
        )
    assert_rows_equal(exact_trade_ledger(spark, data_dir), expected)
