"""DuckDB reference queries for the chart jobs."""

from tickloom.plans.common_sql import (
    ALL_FINITE,
    BAR_OHLC,
    RATIO_STORE,
    RECEIVED_BARS,
    BAR_STORE,
    TOPIC,
)

RATIO_CHART = f"""
WITH {RATIO_STORE}
SELECT *, (row_number() OVER (PARTITION BY product_id ORDER BY time DESC))::INTEGER AS recency
FROM points QUALIFY recency <= 36
"""

DOWNSAMPLED_RATIOS = f"""
WITH {RATIO_STORE},
kept AS (SELECT *, time_bucket(INTERVAL 30 MINUTE, time) AS period_start FROM points WHERE isfinite(ratio))
SELECT * FROM kept
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY product_id, period_start ORDER BY time),
    row_number() OVER (PARTITION BY product_id, period_start ORDER BY time DESC),
    row_number() OVER (PARTITION BY product_id, period_start ORDER BY ratio, time),
    row_number() OVER (PARTITION BY product_id, period_start ORDER BY ratio DESC, time)
)
"""

PERIOD_CHART = f"""
WITH {BAR_STORE}, {RECEIVED_BARS},
merged AS (
    SELECT * FROM received
    UNION ALL
    SELECT * EXCLUDE (batch_id) FROM bars ANTI JOIN received USING (product_id, start_time)
),
periods AS (
    SELECT product_id, time_bucket(INTERVAL 15 MINUTE, start_time) AS period, {BAR_OHLC}
    FROM merged WHERE {ALL_FINITE} GROUP BY ALL
)
SELECT product_id, period AS start_time, open, low, high, close,
       (row_number() OVER (PARTITION BY product_id ORDER BY period DESC))::INTEGER AS recency
FROM periods QUALIFY recency <= 36
"""

LIVE_BARS = f"""
WITH {RECEIVED_BARS}
SELECT *, (row_number() OVER (PARTITION BY product_id ORDER BY start_time DESC))::INTEGER AS recency
FROM received QUALIFY recency <= 36
"""

QUOTE_BOARD = f"""
WITH {TOPIC}
SELECT product_id, time, price, best_bid, best_ask,
       CASE WHEN isfinite(open_24h) AND open_24h > 0 THEN price / open_24h END AS growth_24h
FROM valid
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY time DESC, sequence DESC NULLS LAST, msg_offset DESC) = 1
"""
