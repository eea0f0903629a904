"""DuckDB reference queries for the bar jobs."""

from tickloom.plans.common_sql import (
    ALL_FINITE,
    ARCHIVE,
    BAR_OHLC,
    EVENT_ORDER,
    FINITE_PRICES,
    MINUTE_BARS,
    POSITIVE_ARCHIVE,
    TRADE_SIZE,
    BAR_STORE,
    FORMATTED_TIMES,
    TICK_OHLC,
)

ARCHIVE_BARS = f"WITH {ARCHIVE}, {MINUTE_BARS} SELECT * REPLACE ({FORMATTED_TIMES}) FROM minute_bars"

VOLUME_BARS = f"""
WITH {POSITIVE_ARCHIVE}, sized AS (SELECT *, {TRADE_SIZE} AS size FROM counted)
SELECT product_id, date_trunc('minute', time) AS start_time, {TICK_OHLC}, count(*) AS trades,
       sum(size) AS volume, sum(CASE WHEN side = 'buy' THEN size ELSE 0 END) AS buy_volume,
       sum(price * size) / nullif(sum(size), 0) AS vwap
FROM sized GROUP BY ALL
"""

TICK_COUNT_BARS = f"""
WITH {ARCHIVE},
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY product_id ORDER BY {EVENT_ORDER}) - 1) // 100 AS bar_number
    FROM counted
)
SELECT product_id, bar_number, min(time) AS first_time, max(time) AS last_time, {TICK_OHLC}, count(*) AS tick_count
FROM numbered GROUP BY ALL
"""

DAILY_GAINS = f"""
WITH {POSITIVE_ARCHIVE}, days AS (SELECT time::DATE AS trade_date, product_id, {TICK_OHLC} FROM valid GROUP BY ALL)
SELECT *, close / open AS growth,
       row_number() OVER (PARTITION BY trade_date ORDER BY close / open DESC, product_id) AS gain_rank
FROM days
"""

PERIOD_BARS = f"""
WITH {BAR_STORE},
assigned AS (SELECT *, unnest([5, 15, 30]) AS period_minutes FROM bars WHERE {ALL_FINITE}),
periods AS (
    SELECT period_minutes, product_id, time_bucket(to_minutes(period_minutes), start_time) AS period,
           {BAR_OHLC}, count(*) AS bars
    FROM assigned GROUP BY ALL
)
SELECT period_minutes, product_id, period AS start_time, period + to_minutes(period_minutes) AS end_time,
       open, low, high, close, bars
FROM periods
"""

FILLED_BARS = f"""
WITH {BAR_STORE},
kept AS (
    SELECT *, lead(start_time) OVER (PARTITION BY product_id ORDER BY start_time) AS next_start
    FROM bars WHERE isfinite(close)
)
SELECT product_id, start_time, open, low, high, close, false AS filled FROM kept
UNION ALL
SELECT product_id, unnest(range(start_time + INTERVAL 1 MINUTE, next_start, INTERVAL 1 MINUTE)),
       close, close, close, close, true
FROM kept
"""

COMPACTED_BARS = f"""
WITH {BAR_STORE},
counts AS (SELECT product_id, start_time, count(DISTINCT batch_id) AS revisions FROM stored_rows GROUP BY ALL)
SELECT * FROM bars JOIN counts USING (product_id, start_time)
"""

BACKFILLED_BARS = f"""
WITH {BAR_STORE}, {ARCHIVE}, {MINUTE_BARS}
SELECT minute_bars.*, CASE WHEN batch_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM minute_bars LEFT JOIN bars USING (product_id, start_time)
UNION ALL
SELECT * EXCLUDE (batch_id), 'kept' FROM bars ANTI JOIN minute_bars USING (product_id, start_time)
"""

EXPORTED_BARS = f"""
WITH {BAR_STORE}
SELECT product_id, start_time, end_time, {FINITE_PRICES}, count(*) OVER (PARTITION BY product_id) AS stored_bars
FROM bars WHERE product_id IN (SELECT product_id FROM subscriptions)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY start_time DESC) <= 3
"""
