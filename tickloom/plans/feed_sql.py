"""DuckDB reference queries for the feed jobs."""

from tickloom.plans.common_sql import (
    ARCHIVE,
    IS_VALID_TICK,
    TOPIC,
    json_object_or_null,
    to_utc,
)
from tickloom.schemas import TICK_SCHEMA

BRIDGED_FRAMES = f"""
SELECT frame_id, {to_utc('received_at')} AS received_at, encode(to_json(frame)::VARCHAR) AS value, frame AS payload
FROM socket_frames WHERE json_valid(frame)
"""

DECODED_TICKS = (
    f"WITH {TOPIC} SELECT msg_offset, {', '.join(TICK_SCHEMA.names)} FROM decoded"
)

STRIPPED_MESSAGES = f"""
WITH texts AS (
    SELECT msg_offset, regexp_replace(replace(try(decode(value)), chr(92), ''), '^"|"$', '', 'g') AS stripped
    FROM feed_messages
),
objects AS MATERIALIZED (SELECT *, {json_object_or_null('stripped')} AS tick FROM texts WHERE stripped IS NOT NULL)
SELECT msg_offset, stripped, tick IS NOT NULL AS readable, tick ->> 'product_id' AS product_id,
       tick ->> 'side' AS side, try_cast(tick ->> 'price' AS DOUBLE) AS price
FROM objects
"""

REJECTED_MESSAGES = f"""
WITH {TOPIC}
SELECT msg_offset,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN tick IS NULL THEN 'not_object'
            WHEN type IS DISTINCT FROM 'ticker' THEN 'not_ticker'
            WHEN product_id IS NULL THEN 'no_product'
            WHEN time IS NULL THEN 'bad_time'
            ELSE 'bad_price' END AS reason
FROM decoded WHERE ({IS_VALID_TICK}) IS NOT TRUE
"""

SUBSCRIBED_TICKS = f"""
WITH {ARCHIVE}
SELECT arrival_id, product_id, sequence, time, price
FROM valid WHERE product_id IN (SELECT product_id FROM subscriptions)
"""

MERGED_ARCHIVE = f"""
WITH {TOPIC},
offered AS (
    SELECT product_id, sequence, {to_utc('time')} AS time, price, 'archive' AS origin, arrival_id AS arrival
    FROM ticks WHERE {IS_VALID_TICK}
    UNION ALL
    SELECT product_id, sequence, time, price, 'topic', msg_offset FROM valid
)
SELECT product_id, sequence, time, price, time::DATE AS tick_date, origin
FROM offered WHERE sequence IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, sequence ORDER BY origin, arrival) = 1
"""
