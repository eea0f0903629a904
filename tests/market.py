"""Builders for small market datasets. All prices, messages and headlines are synthetic, and many are deliberately invalid."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import BAR_SCHEMA, INPUT_SCHEMAS, OHLC_COLUMNS, TICK_SCHEMA

# Daylight saving time starts in North America a few hours after this.
START = datetime(2024, 3, 10)
MINUTE = timedelta(minutes=1)

PRODUCTS = [
    "BTC-USD",
    "ETH-USD",
    "ETH-BTC",
    "XYZ-ETH",
    "XYZ-USD",
    "ABC-DEF",
    "btc-usd",
    "BTC-USD ",
    "É/=%-USD",
    "",
]
PEGGED_PRODUCT = "XYZ-USD"
_PRODUCT_WEIGHTS = [12, 6, 4, 2, 2, 1, 1, 1, 1, 1]
_BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]


def at(minutes: float) -> datetime:
    """Return the UTC timestamp `minutes` minutes after START."""
    return START + timedelta(minutes=minutes)


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, treating timestamps as UTC."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Build a DataFrame from rows. `schema` may be a StructType, an input table name or a DDL string."""
    if isinstance(schema, str):
        schema = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write a Parquet file for each input table and return the data directory. Omitted tables get a file with no rows."""
    for name, schema in INPUT_SCHEMAS.items():
        add_file(data_dir, name, make_arrow_table(schema, tables.get(name, [])))
    return str(data_dir)


def add_file(data_dir: Path, name: str, rows: pa.Table) -> None:
    """Add a Parquet file to a table atomically, so a running stream never reads a partial file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(rows, table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def make_tick(
    product: str, sequence: int | None, minutes: float, price: float | None, **fields
) -> dict:
    return {
        "type": "ticker",
        "product_id": product,
        "sequence": sequence,
        "time": at(minutes),
        "price": price,
    } | fields


def make_tick_json(fields: dict) -> str:
    """Serialize a tick in the exchange's JSON format, with floats as quoted strings."""

    def serialize_value(value):
        if isinstance(value, datetime):
            return value.isoformat() + "Z"
        return json.dumps(value) if isinstance(value, float) else value

    return json.dumps(
        {
            name: serialize_value(value)
            for name, value in fields.items()
            if name in TICK_SCHEMA.names
        }
    )


def make_message(fields: dict) -> bytes:
    return json.dumps(make_tick_json(fields)).encode()


def make_flat_bars(
    spark: SparkSession, closes: dict[str, list[float]], step: int = 1
) -> DataFrame:
    """Build a bar every `step` minutes from START for each product, with all OHLC prices set to the given close."""
    rows = [
        (product, at(index * step), at(index * step + 1), *[float(close)] * 4)
        for product, series in closes.items()
        for index, close in enumerate(series)
    ]
    return make_df(spark, BAR_SCHEMA, rows)


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate tables with product skew, a pegged product, many exact ties, multi-day gaps and dirty data throughout."""
    rng = random.Random(seed)
    ticks = _generate_ticks(rng, 2500, _get_active_minutes())
    live_ticks = _generate_ticks(rng, 900, range(1380, 1500))
    listed_products = [
        product
        for product in PRODUCTS
        if product.count("-") == 1 and product != "BTC-USD "
    ] + ["OLD-USD"]
    pairs = [
        ("BTC-USD", "ETH-USD"),
        ("ETH-USD", "ETH-USD"),
        ("ETH-USD", "OLD-USD"),
        ("OLD-USD", "ETH-USD"),
    ]
    pairs += [(product, "BTC-USD") for product in PRODUCTS[1:]] + [
        ("ETH-BTC", "ABC-DEF"),
        ("BTC-USD", "ETH-USD"),
    ]
    return {
        "ticks": ticks,
        "feed_messages": [
            (
                t["arrival_id"],
                t["received_at"],
                _maybe_corrupt_text(rng, make_message(t), b"\xff\xfe"),
            )
            for t in live_ticks
        ],
        "socket_frames": [
            (
                t["arrival_id"],
                t["received_at"],
                _maybe_corrupt_text(rng, make_tick_json(t), " [1] "),
            )
            for t in live_ticks
        ],
        "bar_log": _generate_bar_log(rng, _get_active_minutes()),
        "bar_messages": _generate_bar_messages(rng),
        "ratio_log": _generate_ratio_log(rng),
        "news_responses": _generate_responses(rng),
        "products": [(product, *product.split("-")) for product in listed_products],
        "product_pairs": [(f"pair-{index}", *pair) for index, pair in enumerate(pairs)],
        "subscriptions": [
            (product, "ticker")
            for product in ["BTC-USD", *PRODUCTS[:4], *PRODUCTS[-2:], "OLD-USD"]
        ],
    }


def make_late_arrival_tables(seed: int) -> dict[str, list]:
    """Generate feeds that span midnight and deliver every tick twice, each time up to five minutes late."""
    rng = random.Random(seed)
    ticks = [
        row for row in _generate_ticks(rng, 250, range(1425, 1455)) if row["time"]
    ] * 2
    ticks.sort(key=lambda row: row["time"] + rng.uniform(0, 5) * MINUTE)
    return {
        "feed_messages": [
            (offset, row["received_at"], make_message(row))
            for offset, row in enumerate(ticks)
        ],
        "socket_frames": [
            (offset, row["received_at"], make_tick_json(row))
            for offset, row in enumerate(ticks)
        ],
        "product_pairs": [
            (f"pair-{index}", product, PRODUCTS[index - 1])
            for index, product in enumerate(PRODUCTS)
        ],
    }


def make_tables_with_times(times: list[str], first_id: int = 0) -> dict[str, list]:
    """Build tables with one BTC-USD tick and one ETH-USD tick at each ISO-8601 timestamp."""
    tick_keys = [(time, product) for time in times for product in PRODUCTS[:2]]
    ticks = [
        make_tick(product, n, 0, 100.0 + n * n, time=time)
        for n, (time, product) in enumerate(tick_keys, first_id)
    ]
    archived = [
        row | {"time": datetime.fromisoformat(row["time"][:19])} for row in ticks
    ]
    return {
        "ticks": [
            row | {"arrival_id": row["sequence"], "received_at": START}
            for row in archived
        ],
        "feed_messages": [(row["sequence"], START, make_message(row)) for row in ticks],
        "socket_frames": [
            (row["sequence"], START, make_tick_json(row)) for row in ticks
        ],
        "product_pairs": [("BTC-ETH", *PRODUCTS[:2])],
    }


def _get_active_minutes() -> list[int]:
    """Return the minute offsets to generate data for.

    They cover ranges that span midnight, minutes exactly a day apart, days with a single minute, and 02:30 and 03:30.
    """
    return [
        150,
        210,
        *range(1380, 1470),
        *range(2860, 2900),
        4400,
        6000,
        7300,
        *range(10070, 10110),
    ]


def _maybe_corrupt_number(rng: random.Random, value: float) -> float | None:
    return rng.choice(_BAD_NUMBERS) if rng.random() < 0.06 else value


def _maybe_corrupt_text(rng: random.Random, text, invalid_payload):
    return (
        rng.choice([None, text[:0], text[:-7], text + text, invalid_payload])
        if rng.random() < 0.06
        else text
    )


def _generate_price(rng: random.Random, product: str, minute: int) -> float:
    if product == PEGGED_PRODUCT:
        return 0.7
    trend = math.sin(minute) if PRODUCTS.index(product) < 3 else 0
    return round(100 + 2 * trend + rng.random(), 2)


def _generate_ticks(rng: random.Random, count: int, minutes) -> list[dict]:
    rows = []
    for _ in range(count):
        product = rng.choices(PRODUCTS, _PRODUCT_WEIGHTS)[0]
        minute = rng.choice(minutes)
        price = _generate_price(rng, product, minute)
        row = make_tick(
            product,
            rng.randrange(count),
            minute + rng.choice([0, 0, 0.5, 0.99999999]),
            price,
        )
        row |= {
            "side": rng.choice(["buy", "sell", 'a"b\\é']),
            "trade_id": rng.randrange(-40, 300) ** 3 // 20,
        }
        measures = {
            "price": price,
            "best_bid": price - 0.1,
            "best_ask": price + rng.choice([-0.2, -0.1, 0.3]),
        }
        measures |= {
            name: 1 + rng.random()
            for name in ("best_bid_size", "best_ask_size", "last_size", "open_24h")
        }
        row |= {
            name: _maybe_corrupt_number(rng, value) for name, value in measures.items()
        }
        row["received_at"] = (
            row["time"] + rng.choice([-0.1, 0, 0, 0, 1, 6, 16, 70]) * MINUTE
        )
        if rng.random() < 0.15:
            row[
                rng.choice(
                    [
                        "type",
                        "product_id",
                        "time",
                        "sequence",
                        "sequence",
                        "side",
                        "trade_id",
                    ]
                )
            ] = None
        rows += [dict(row) for _ in range(rng.choice([1, 1, 1, 2]))]
    rows.sort(key=lambda row: row["received_at"])
    rows = [
        row | {"arrival_id": position**3 - 1000} for position, row in enumerate(rows)
    ]
    return rng.sample(rows, len(rows))


def _generate_bar_log(rng: random.Random, minutes) -> list[tuple]:
    rows = []
    for product, weight in zip(PRODUCTS, _PRODUCT_WEIGHTS):
        for minute in minutes:
            if rng.random() > weight / (weight + 1):
                continue
            for delay in rng.sample([0, 1, 2, 3, 2000], rng.randint(1, 3)):
                close = _generate_price(rng, product, minute)
                prices = [
                    _maybe_corrupt_number(rng, close + offset * rng.random())
                    for offset in (0, -1, 1, 0)
                ]
                rows += [
                    (product, at(minute), at(minute + 1), *prices, minute // 2 + delay)
                ] * rng.choice([1, 1, 2])
    return rng.sample(rows, len(rows))


def _generate_bar_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for offset, (product, start, end, *prices, _) in enumerate(
        _generate_bar_log(rng, range(10090, 10150))
    ):
        fields = {"product_id": product, "start_time": str(start), "end_time": str(end)}
        fields |= {
            name: price
            for name, price in zip(OHLC_COLUMNS, prices)
            if price is None or math.isfinite(price)
        }
        if rng.random() < 0.1:
            fields[rng.choice(BAR_SCHEMA.names[1:])] = rng.choice(
                ["soon", "2024-02-30 00:00:00", [], None]
            )
        rows.append((offset, end, _maybe_corrupt_text(rng, json.dumps(fields), "ping")))
    return rows


def _generate_ratio_log(rng: random.Random) -> list[tuple]:
    rows = []
    for pair, step in [("steady", 1), ("BTC-ETH", 700), ("stuck", 25), ("", 13)]:
        level = 10.0
        for index in range(220):
            level += 0 if pair == "stuck" and 60 < index < 150 else rng.gauss(0, 0.1)
            for batch_id in range(index, index + rng.randint(1, 2)):
                ratio = level if pair == "stuck" else _maybe_corrupt_number(rng, level)
                rows += [(pair, at(1300 + index * step), ratio, batch_id)] * rng.choice(
                    [1, 1, 2]
                )
    return rng.sample(rows, len(rows))


def _generate_responses(rng: random.Random) -> list[tuple]:
    titles = [
        "BTC’s day: btc up",
        "eth/XYZ",
        "ETHER and éBTC",
        "nothing\nnew",
        "",
        None,
    ]

    def make_article(minute: int):
        if rng.random() < 0.1:
            return rng.choice([None, 7, {}, {"title": "BTC without a link"}])
        published_at = (
            at(minute) - rng.choice([0, 0.5, 15]) * MINUTE
        ).isoformat() + "Z"
        url = f"https://news.example/{minute // 12 + rng.randrange(9)}"
        return {
            "url": url,
            "title": rng.choice(titles),
            "publishedAt": rng.choice([published_at] * 6 + ["today"]),
        }

    rows = []
    for index, minute in enumerate(_get_active_minutes()):
        body = json.dumps(
            {
                "articles": [
                    make_article(minute) for _ in range(rng.choice([0, 5, 12, 14]))
                ]
            }
        )
        rows.append(
            (
                index**3,
                at(minute),
                rng.choice("aab"),
                _maybe_corrupt_text(rng, body, '{"articles": {}}'),
            )
        )
    return rng.sample(rows, len(rows))
