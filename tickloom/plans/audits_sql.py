"""DuckDB reference queries for the audit jobs."""

from tickloom.plans.common_sql import (
    ALL_FINITE,
    ARCHIVE,
    DELIVERY_ORDER,
    MINUTE_BARS,
    RATIO_STORE,
    RECEIVED_BARS,
    BAR_STORE,
    TICK_OHLC,
)

LATE_TICK_COUNTS = f"""
WITH {ARCHIVE},
clocked AS (
    SELECT product_id, date_trunc('minute', time) AS start_time,
           max(time) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM valid
),
tried AS (SELECT *, unnest([0, 1, 5, 15, 60]) AS allowance_minutes FROM clocked),
flagged AS (SELECT *, start_time + to_minutes(1 + allowance_minutes) <= clock AS lost FROM tried)
SELECT product_id, allowance_minutes, count(*) AS tick_count, count(*) FILTER (lost) AS lost_ticks,
       count(DISTINCT start_time) FILTER (lost) AS affected_bars
FROM flagged GROUP BY ALL
"""

MISORDERED_BARS = f"""
WITH {ARCHIVE},
compared AS (
    SELECT product_id, date_trunc('minute', time) AS start_time, {TICK_OHLC},
           arg_min(price, arrival_id) AS arrival_open, arg_max(price, arrival_id) AS arrival_close,
           count(*) AS tick_count
    FROM valid GROUP BY ALL
)
SELECT * EXCLUDE (low, high) FROM compared WHERE open <> arrival_open OR close <> arrival_close
"""

TRADE_ID_GAPS = f"""
WITH {ARCHIVE},
received AS (
    SELECT product_id, trade_id, min(time) AS earliest, max(time) AS latest
    FROM archive WHERE type = 'ticker' AND product_id IS NOT NULL AND trade_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, lag(trade_id) OVER ids + 1 AS first_missing, trade_id - 1 AS last_missing,
       lag(latest) OVER ids AS time_before, earliest AS time_after
FROM received WINDOW ids AS (PARTITION BY product_id ORDER BY trade_id)
QUALIFY first_missing <= last_missing
"""

DUPLICATE_TICKS = f"""
WITH {ARCHIVE}
SELECT product_id, sequence, count(*) AS deliveries, min(arrival_id) AS first_arrival_id,
       max(arrival_id) AS last_arrival_id, arg_min(price, arrival_id) AS first_price,
       arg_max(price, arrival_id) AS last_price, count(DISTINCT (time, price, side, last_size)) > 1 AS conflicting
FROM valid WHERE sequence IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

PRICE_SPIKES = f"""
WITH {ARCHIVE}
SELECT arrival_id, product_id, time, price, median(price) OVER nearby AS median_price
FROM valid
WINDOW nearby AS (PARTITION BY product_id ORDER BY {DELIVERY_ORDER} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER nearby = 11 AND abs(price - median_price) > 0.05 * abs(median_price)
"""

PRECISION_LOSSES = f"""
WITH {ARCHIVE}, {MINUTE_BARS},
prices AS (SELECT *, unnest([open, low, high, close]) AS price FROM minute_bars),
held AS (SELECT *, try_cast(price AS FLOAT)::DOUBLE AS held FROM prices),
compared AS (
    SELECT product_id, low < high AND count(held) = 4 AND min(held) = max(held) AS flattened,
           count(held) < 4 AS overflows, max(abs((held - price) / nullif(price, 0))) AS error
    FROM held GROUP BY product_id, start_time, low, high
)
SELECT product_id, count(*) AS bars, count(*) FILTER (flattened) AS flattened_bars,
       count(*) FILTER (overflows) AS overflowing_bars, 10000 * max(error) AS worst_error_bps
FROM compared GROUP BY ALL
"""

SUBSCRIPTION_COVERAGE = f"""
WITH {ARCHIVE}
SELECT product_id, product_id IN (SELECT product_id FROM products) AS listed, count(time) AS tick_count,
       count(DISTINCT date_trunc('minute', time)) AS active_minutes, min(time) AS first_time, max(time) AS last_time
FROM (SELECT DISTINCT product_id FROM subscriptions) LEFT JOIN valid USING (product_id) GROUP BY product_id
"""

REVISION_SUMMARY = f"""
WITH {BAR_STORE},
revisions AS (
    SELECT *, count(*) AS copies,
           ({ALL_FINITE} AND open BETWEEN low AND high AND close BETWEEN low AND high) IS TRUE AS sound
    FROM stored_rows GROUP BY ALL
),
compared AS (
    SELECT *, sound AND (low > lag(low) OVER history OR high < lag(high) OVER history) AS narrows
    FROM revisions WINDOW history AS (PARTITION BY product_id, start_time, sound ORDER BY batch_id)
)
SELECT product_id, sum(copies)::BIGINT AS stored_rows, count(*) AS revisions, count(DISTINCT start_time) AS bars,
       count(*) FILTER (NOT sound) AS unsound_revisions, count(*) FILTER (narrows) AS narrowing_revisions
FROM compared GROUP BY ALL
"""

BAR_RECONCILIATION = f"""
WITH {BAR_STORE}, {ARCHIVE}, {MINUTE_BARS},
compared AS (
    SELECT product_id, start_time,
           CASE WHEN batch_id IS NULL THEN 'not_stored'
                WHEN rebuilt.close IS NULL THEN 'no_ticks'
                WHEN isfinite(bars.close) IS NOT TRUE THEN 'differs'
                WHEN abs(bars.close - rebuilt.close) > 0.001 * abs(rebuilt.close) THEN 'differs' END AS finding,
           bars.close AS stored_close, rebuilt.close AS rebuilt_close
    FROM bars FULL JOIN minute_bars rebuilt USING (product_id, start_time)
)
SELECT * FROM compared
WHERE finding IS NOT NULL
  AND start_time BETWEEN (SELECT min(start_time) FROM bars) AND (SELECT max(start_time) FROM bars)
  AND start_time BETWEEN (SELECT min(start_time) FROM minute_bars) AND (SELECT max(start_time) FROM minute_bars)
"""

POLL_SUMMARY = f"""
WITH {RATIO_STORE}
SELECT product_id, count(DISTINCT batch_id) AS polls,
       max(batch_id) - min(batch_id) + 1 - count(DISTINCT batch_id) AS lost_polls,
       count(*) - count(DISTINCT time) AS stalled_polls,
       count(*) FILTER (isfinite(ratio) IS NOT TRUE) AS unusable_ratios,
       max(time) FILTER (isfinite(ratio)) AS last_usable_time
FROM (SELECT DISTINCT * FROM stored_ratios) GROUP BY product_id
"""

PUSH_DELAYS = f"""
WITH {RECEIVED_BARS},
timed AS (
    SELECT *, epoch_us(received_at) - epoch_us(start_time) AS delay,
           row_number() OVER (PARTITION BY product_id, start_time ORDER BY received_at) = 1 AS is_first
    FROM parsed WHERE product_id IS NOT NULL AND start_time IS NOT NULL
)
SELECT product_id, count(*) AS messages, count(DISTINCT start_time) AS bars,
       count(DISTINCT start_time) FILTER (delay > 360000000) AS overdue_bars,
       avg(delay) FILTER (is_first) AS mean_delay_micros, max(delay) FILTER (is_first) AS worst_delay_micros
FROM timed GROUP BY product_id
"""
