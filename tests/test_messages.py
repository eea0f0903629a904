"""Tests for message encoding and decoding. Messages are synthetic, and most are deliberately malformed."""

import json
import math
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.market import at, make_df
from tickloom.operators import messages
from tickloom.plans.common_sql import ARCHIVE, TOPIC
from tickloom.plans.feed import tick_quarantine, tick_replay_publish
from tickloom.schemas import DOUBLE, LONG, STRING, TICK_SCHEMA, TIME

VALID_TICK_JSON = '{"type":"ticker","sequence":1,"product_id":"BTC-USD","price":"67123.45","time":"2024-03-10T00:01:00Z"}'
MALFORMED_JSON = [
    "",
    " ",
    "ping",
    VALID_TICK_JSON[:-1],
    VALID_TICK_JSON + "x",
    VALID_TICK_JSON + VALID_TICK_JSON,
    f"{VALID_TICK_JSON},{VALID_TICK_JSON}",
    VALID_TICK_JSON + "]}",
    VALID_TICK_JSON.replace('"', "'"),
    VALID_TICK_JSON.replace("}", ",}"),
    VALID_TICK_JSON.replace(":1,", ":01,"),
    VALID_TICK_JSON.replace(":1,", ":NaN,"),
    VALID_TICK_JSON.replace("BTC", "B\\qC"),
    VALID_TICK_JSON.replace("BTC", "B\tC"),
]


def topic(spark, values):
    encoded = [value.encode() if isinstance(value, str) else value for value in values]
    return make_df(spark, "msg_offset long, value binary", enumerate(encoded))


def decode_field(spark, name: str, literals):
    texts = [f'{{"{name}": {literal}}}' for literal in literals]
    return messages.decode_ticks(topic(spark, texts)).select("msg_offset", name)


def test_single_and_double_encoded_json_decode_to_same_tick(spark):
    values = [
        VALID_TICK_JSON,
        f" {VALID_TICK_JSON}\r\n",
        json.dumps(VALID_TICK_JSON),
        f"\n{json.dumps(VALID_TICK_JSON + ' ')} ",
    ]
    ticks = messages.decode_valid_ticks(topic(spark, values)).drop("msg_offset")
    assert_rows_equal(ticks, [(1, "BTC-USD", 67123.45, at(1))] * 4)


def test_malformed_or_non_object_json_decodes_to_nulls(spark):
    texts = [*MALFORMED_JSON, f"[{VALID_TICK_JSON}]", "17", "null"]
    invalid_utf8 = VALID_TICK_JSON.encode().replace(b"BTC", b"B\xffC")
    values = [
        *texts,
        *map(json.dumps, texts),
        json.dumps(VALID_TICK_JSON) + "x",
        json.dumps(json.dumps(VALID_TICK_JSON)),
        invalid_utf8,
        None,
    ]
    decoded = messages.decode_ticks(topic(spark, values)).select(
        "is_object", *TICK_SCHEMA.names
    )
    assert_rows_equal(decoded, [(False, *[None] * len(TICK_SCHEMA))] * len(values))


def test_measures_accept_only_quoted_or_unquoted_numbers(spark):
    cases = {
        '"1.5"': 1.5,
        "1.5": 1.5,
        "-2e-3": -0.002,
        '"NaN"': math.nan,
        '"-Infinity"': -math.inf,
    }
    cases |= dict.fromkeys(
        [
            '""',
            '"1,000.5"',
            '"1d"',
            '"0x1p3"',
            '"inf"',
            "true",
            "[1]",
            '{"price": 1}',
            "null",
        ]
    )
    assert_rows_equal(decode_field(spark, "price", cases), enumerate(cases.values()))


def test_ids_must_be_64_bit_integers(spark):
    cases = {"7": 7, '"-7"': -7, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(
        [str(2**63), '"41.5"', "41.0", "1e3"]
    )
    assert_rows_equal(decode_field(spark, "sequence", cases), enumerate(cases.values()))


def test_timestamps_apply_offset_and_default_to_utc(spark):
    cases = {
        "2024-03-10T02:30:00": at(150),
        "2024-03-10T02:30Z": at(150),
        "2024-03-10T08:00:00+05:30": at(150),
        "2024-03-09T22:30:00-0400": at(150),
        "20240310T000100Z": at(1),
        "20240310T0101+0100": at(1),
        "2024-03-10T00:01:00,5Z": datetime(2024, 3, 10, 0, 1, microsecond=500_000),
        "2024-03-10T00:00:00.1234567Z": datetime(2024, 3, 10, microsecond=123456),
    } | dict.fromkeys(
        [
            "",
            "now",
            "2024",
            "12:00:00",
            "2024-02-30T00:00:00Z",
            "2024-03-10T02:30:00 Europe/Paris",
        ]
    )
    assert_rows_equal(
        decode_field(spark, "time", map(json.dumps, cases)), enumerate(cases.values())
    )


def test_decodes_only_exactly_matching_top_level_keys(spark):
    text = '{"Price": "1", "venue": {"price": "2", "type": "spot"}, "side": " Buy "}'
    assert_rows_equal(
        messages.decode_ticks(topic(spark, [text])).select("price", "type", "side"),
        [(None, None, " Buy ")],
    )


def test_product_filter_matches_escaped_product_ids(spark):
    texts = [
        VALID_TICK_JSON.replace("BTC-USD", encoded_id)
        for encoded_id in ("BTC-USD", "BTC\\u002dUSD", "A\\/B", "BTC-USDT")
    ]
    values = [
        *texts,
        *map(json.dumps, texts),
        json.dumps(VALID_TICK_JSON).replace("B", "\\u0042"),
        b"\xf0BTC-USD",
    ]
    for product, count in [("BTC-USD", 5), ("A/B", 2)]:
        matched = messages.decode_ticks_of(topic(spark, values), [product])
        assert_rows_equal(matched.select("product_id"), [(product,)] * count)


def test_rejection_reason_is_first_failed_validation(spark):
    cases = {
        None: "empty",
        "": "empty",
        "[]": "not_object",
        "{}": "not_ticker",
        VALID_TICK_JSON.replace("ticker", "Ticker"): "not_ticker",
        '{"type": "ticker"}': "no_product",
        '{"type": "ticker", "product_id": ""}': "bad_time",
        VALID_TICK_JSON.replace("67123.45", "NaN"): "bad_price",
        VALID_TICK_JSON.replace("67123.45", "-1"): None,
    }
    classified = messages.classify_messages(topic(spark, cases))
    assert_rows_equal(
        classified.select("msg_offset", "reason"), enumerate(cases.values())
    )


def test_stripping_corrupts_escapes_and_removes_only_outermost_quotes(spark):
    values = [
        json.dumps('{"side":"\\u00e9"}'),
        json.dumps('{"side":"a\\"b"}'),
        '""x""',
        '"{}"\n',
        '"',
        b"\xff",
        None,
    ]
    assert_rows_equal(
        messages.decode_stripped(topic(spark, values)).select(
            "stripped", "readable", "side"
        ),
        [
            ('{"side":"u00e9"}', True, "u00e9"),
            ('{"side":"a"b"}', False, None),
            ('"x"', False, None),
            ('{}"\n', False, None),
            ("", False, None),
        ],
    )


def test_bridge_accepts_any_json_value_and_drops_invalid_frames(spark):
    accepted = [
        VALID_TICK_JSON + "\n",
        "null",
        " 1e3 ",
        '"[é \\" \\\\]"',
        "[[]]",
        '{"a": 1, "a": "😀"}',
        "false",
    ]
    frames = make_df(
        spark, "frame string", [(text,) for text in [*accepted, *MALFORMED_JSON, None]]
    )
    assert sorted(
        json.loads(value)
        for (value,) in collect_sorted_rows(messages.encode_frames(frames))
    ) == sorted(accepted)


VALUE_STRATEGIES = {
    STRING: st.text(),
    LONG: st.integers(-(2**63), 2**63 - 1),
    DOUBLE: st.floats(),
    TIME: st.datetimes(datetime(1000, 1, 1)),
}


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            *[st.none() | VALUE_STRATEGIES[field.dataType] for field in TICK_SCHEMA]
        ),
        min_size=12,
        max_size=12,
    )
)
def test_encode_decode_round_trip(spark, ticks):
    decoded = messages.decode_ticks(
        messages.encode_ticks(make_df(spark, TICK_SCHEMA, ticks))
    )
    assert_rows_equal(decoded.select(*TICK_SCHEMA.names), ticks, relative=0)


def test_replayed_messages_decode_to_archived_ticks(spark, data_dir):
    published = tick_replay_publish(spark, data_dir)
    for result in (
        published.drop("value"),
        messages.decode_ticks(published.select("arrival_id", "value")),
    ):
        result = result.drop("value", "is_object")
        _, archived = run_sql(
            data_dir, f"WITH {ARCHIVE} SELECT {', '.join(result.columns)} FROM valid"
        )
        assert_rows_equal(result, archived, relative=0)


def test_loads_valid_messages_with_all_fields_and_quarantines_invalid_ones(
    spark, awkward_dir, tmp_path
):
    rejected_count = tick_quarantine(spark, awkward_dir, str(tmp_path)).count()
    stored = spark.read.parquet(str(next((tmp_path / "messages").iterdir())))
    loaded = stored.filter(col("verdict") == "loaded").select(
        "msg_offset", *TICK_SCHEMA.names
    )
    assert_matches_sql(
        loaded,
        awkward_dir,
        f"WITH {TOPIC} SELECT {', '.join(loaded.columns)} FROM valid",
    )
    quarantined = stored.filter(col("verdict") == "rejected").select(
        "msg_offset", "value"
    )
    assert_matches_sql(
        quarantined,
        awkward_dir,
        f"WITH {TOPIC} SELECT msg_offset, value FROM feed_messages ANTI JOIN valid USING (msg_offset)",
    )
    assert quarantined.count() == rejected_count
