"""Expected results of the per-product analytics jobs, as DuckDB SQL queries."""

from tickloom.plans.common_sql import (
    ARCHIVE,
    DELIVERY_ORDER,
    MINUTE_BARS,
    POSITIVE_ARCHIVE,
    RETURNS,
    TRADE_SIZE,
    BAR_STORE,
    TICK_OHLC,
)

ROLLING_24H_STATS = f"""
WITH {ARCHIVE},
minutes AS (
    SELECT product_id, date_trunc('minute', time) + INTERVAL 1 MINUTE AS end_time, {TICK_OHLC}, sum({TRADE_SIZE}) AS volume
    FROM counted GROUP BY ALL
)
SELECT product_id, end_time, first_value(open) OVER past AS open_24h, min(low) OVER past AS low_24h,
       max(high) OVER past AS high_24h, sum(volume) OVER past AS volume_24h
FROM minutes WINDOW past AS (PARTITION BY product_id ORDER BY end_time RANGE INTERVAL 1439 MINUTE PRECEDING)
"""

BOLLINGER_BANDS = f"""
WITH {BAR_STORE}
SELECT product_id, start_time, close, avg(close) OVER twenty AS middle_band,
       avg(close) OVER twenty + 2 * stddev_pop(close) OVER twenty AS upper_band,
       avg(close) OVER twenty - 2 * stddev_pop(close) OVER twenty AS lower_band
FROM bars WHERE isfinite(close)
WINDOW twenty AS (PARTITION BY product_id ORDER BY start_time ROWS 19 PRECEDING)
QUALIFY count(*) OVER twenty = 20
"""

HOURLY_VOLATILITY = f"""
WITH {POSITIVE_ARCHIVE}, {MINUTE_BARS},
moves AS (
    SELECT bar.product_id, bar.start_time, ln(bar.close / previous.close) AS move
    FROM minute_bars bar JOIN minute_bars previous
      ON previous.product_id = bar.product_id AND previous.end_time = bar.start_time
)
SELECT product_id, date_trunc('hour', start_time) AS hour_start, count(*) AS return_count,
       sqrt(sum(move * move)) AS volatility, max(abs(move)) AS largest_move
FROM moves GROUP BY ALL
"""

MAX_DRAWDOWNS = f"""
WITH {RETURNS},
peaked AS (SELECT *, max(close) OVER (PARTITION BY product_id ORDER BY start_time) AS peak FROM closes),
troughs AS (
    SELECT * FROM peaked QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY close / peak, start_time) = 1
)
SELECT product_id, 1 - trough.close / peak AS drawdown, min(bar.start_time) FILTER (bar.close = peak) AS peak_time,
       trough.start_time AS trough_time,
       min(bar.start_time) FILTER (bar.start_time > trough.start_time AND bar.close >= peak) AS recovered_time
FROM troughs trough JOIN closes bar USING (product_id) GROUP BY ALL
"""

HOURLY_SPREADS = f"""
WITH {ARCHIVE},
quoted AS (
    SELECT product_id, date_trunc('hour', time) AS hour_start,
           10000 * (best_ask - best_bid) / ((best_ask + best_bid) / 2) AS spread,
           epoch_us(least(lead(time) OVER (PARTITION BY product_id ORDER BY {DELIVERY_ORDER}),
                          date_trunc('hour', time) + INTERVAL 1 HOUR)) - epoch_us(time) AS stood
    FROM valid WHERE isfinite(best_ask) AND 0 < best_bid AND best_bid <= best_ask
)
SELECT product_id, hour_start, count(*) AS quote_count, sum(stood)::BIGINT AS covered_micros,
       sum(stood * spread) / sum(stood) AS spread_bps
FROM quoted GROUP BY ALL
"""
