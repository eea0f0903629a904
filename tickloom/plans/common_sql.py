"""Common table expressions (CTEs) shared by the DuckDB reference queries. All output timestamps are in UTC."""

from tickloom.schemas import DOUBLE, OHLC_COLUMNS, TICK_SCHEMA


def to_utc(time: str) -> str:
    """Return SQL that converts an instant to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({time}))"


def parse_iso_timestamp(text: str) -> str:
    """Return SQL that parses an ISO-8601 string to a UTC timestamp, or null if it is malformed."""
    naive_pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    return (
        f"CASE WHEN regexp_full_match({text}, '{naive_pattern}') THEN try_cast({text} AS TIMESTAMP) "
        f"WHEN regexp_full_match({text}, '{naive_pattern}(Z|[+-][0-9:]+)') THEN {to_utc(f'try_cast({text} AS TIMESTAMPTZ)')} END"
    )


def json_object_or_null(text: str) -> str:
    """Return SQL that evaluates to `text` if it is a JSON object, and null otherwise."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def format_timestamp(time: str) -> str:
    """Return SQL that renders a timestamp in the bar message format."""
    return f"strftime({time}, '%Y-%m-%d %H:%M:%S')"


def finite_or_null(value: str) -> str:
    """Return SQL that evaluates to `value` if it is finite, and null otherwise."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


IS_VALID_TICK = "type = 'ticker' AND product_id IS NOT NULL AND time IS NOT NULL AND isfinite(price)"
EVENT_ORDER = "time, sequence NULLS FIRST, price"
DELIVERY_ORDER = "time, sequence NULLS FIRST, arrival_id"
TRADE_SIZE = "CASE WHEN isfinite(last_size) AND last_size > 0 THEN last_size ELSE 0 END"
ALL_FINITE = " AND ".join(f"isfinite({price})" for price in OHLC_COLUMNS)
FINITE_PRICES = ", ".join(
    f"{finite_or_null(price)} AS {price}" for price in OHLC_COLUMNS
)
FORMATTED_TIMES = f"{format_timestamp('start_time')} AS start_time, {format_timestamp('end_time')} AS end_time"

TICK_OHLC = f"""
    first(price ORDER BY {EVENT_ORDER}) AS open, min(price) AS low,
    max(price) AS high, last(price ORDER BY {EVENT_ORDER}) AS close"""

BAR_OHLC = """
    first(open ORDER BY start_time) AS open, min(low) AS low,
    max(high) AS high, last(close ORDER BY start_time) AS close"""


def build_archive_ctes(condition: str = "true") -> str:
    """Build the tick archive CTEs.

    `archive` holds all ticks, `valid` holds the valid ticks matching `condition`, and `counted` deduplicates
    those by product and sequence.
    """
    return f"""
archive AS (SELECT * REPLACE ({to_utc('time')} AS time, {to_utc('received_at')} AS received_at) FROM ticks),
valid AS (SELECT * FROM archive WHERE {IS_VALID_TICK} AND {condition}),
counted AS (
    SELECT * FROM valid
    QUALIFY sequence IS NULL OR row_number() OVER (PARTITION BY product_id, sequence ORDER BY arrival_id) = 1
)"""


ARCHIVE = build_archive_ctes()
POSITIVE_ARCHIVE = build_archive_ctes("price > 0")

_DOUBLE_COLUMNS = ", ".join(
    f"try_cast(tick ->> '{f.name}' AS DOUBLE) AS {f.name}"
    for f in TICK_SCHEMA
    if f.dataType == DOUBLE
)
_ID_COLUMNS = ", ".join(
    f"try_cast(regexp_extract(tick ->> '{name}', '^-?[0-9]+$') AS BIGINT) AS {name}"
    for name in ("sequence", "trade_id")
)

# Defines `decoded` and `valid`. Requires an `objects` CTE with a JSON string column `tick`.
_DECODE_CTES = f"""
decoded AS (
    SELECT *, tick ->> 'type' AS type, tick ->> 'product_id' AS product_id, tick ->> 'side' AS side,
           {parse_iso_timestamp("(tick ->> 'time')")} AS time, {_ID_COLUMNS}, {_DOUBLE_COLUMNS}
    FROM objects
),
valid AS (SELECT * FROM decoded WHERE {IS_VALID_TICK})"""

TOPIC = f"""
texts AS (SELECT msg_offset, {to_utc('received_at')} AS received_at, value, try(decode(value)) AS text FROM feed_messages),
payloads AS (SELECT *, CASE WHEN json_valid(text) THEN text ->> '$' END AS payload FROM texts),
objects AS MATERIALIZED (SELECT msg_offset, received_at, value, {json_object_or_null('payload')} AS tick FROM payloads),
{_DECODE_CTES}"""

SOCKET = f"""
objects AS MATERIALIZED (SELECT {json_object_or_null('frame')} AS tick FROM socket_frames),
{_DECODE_CTES}"""

MINUTE_BARS = f"""
minute_bars AS (
    SELECT product_id, date_trunc('minute', time) AS start_time,
           date_trunc('minute', time) + INTERVAL 1 MINUTE AS end_time, {TICK_OHLC}
    FROM valid GROUP BY ALL
)"""

# Three-bar moving average of the close, for full windows only. Requires the `minute_bars` CTE.
MINUTE_MEANS = """
means AS (
    SELECT product_id, end_time AS time, avg(close) OVER three AS mean
    FROM minute_bars
    WINDOW three AS (PARTITION BY product_id ORDER BY start_time ROWS 2 PRECEDING)
    QUALIFY count(*) OVER three = 3
),
last_means AS (SELECT * FROM means QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY time DESC) = 1)"""

BAR_STORE = f"""
stored_rows AS (SELECT * REPLACE ({to_utc('start_time')} AS start_time, {to_utc('end_time')} AS end_time) FROM bar_log),
bars AS (
    SELECT * FROM stored_rows
    QUALIFY row_number() OVER (PARTITION BY product_id, start_time ORDER BY batch_id DESC) = 1
)"""

RETURNS = f"""{BAR_STORE},
closes AS MATERIALIZED (SELECT product_id, start_time, close FROM bars WHERE isfinite(close) AND close > 0),
moves AS (
    SELECT bar.*, ln(bar.close / previous.close) AS move
    FROM closes bar JOIN closes previous
      ON previous.product_id = bar.product_id AND previous.start_time = bar.start_time - INTERVAL 1 MINUTE
)"""

RATIO_STORE = f"""
stored_ratios AS (SELECT * REPLACE ({to_utc('time')} AS time) FROM ratio_log),
points AS (
    SELECT product_id, time, ratio FROM stored_ratios
    QUALIFY row_number() OVER (PARTITION BY product_id, time ORDER BY batch_id DESC) = 1
)"""

_MESSAGE_PRICES = ", ".join(
    f"try_cast(bar ->> '{price}' AS DOUBLE) AS {price}" for price in OHLC_COLUMNS
)

RECEIVED_BARS = f"""
bar_objects AS MATERIALIZED (SELECT *, {json_object_or_null('data')} AS bar FROM bar_messages),
parsed AS (
    SELECT message_id, received_at, bar ->> 'product_id' AS product_id,
           try_strptime(bar ->> 'start_time', '%Y-%m-%d %H:%M:%S') AS start_time,
           try_strptime(bar ->> 'end_time', '%Y-%m-%d %H:%M:%S') AS end_time, {_MESSAGE_PRICES}
    FROM bar_objects
),
received AS (
    SELECT * EXCLUDE (message_id, received_at) FROM parsed WHERE product_id IS NOT NULL AND start_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, start_time ORDER BY message_id DESC) = 1
)"""
