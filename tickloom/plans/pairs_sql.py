"""DuckDB reference queries for the pair and currency jobs."""

from tickloom.plans.common_sql import (
    EVENT_ORDER,
    POSITIVE_ARCHIVE,
    RATIO_STORE,
    RETURNS,
)

_SCORES = f"""{RATIO_STORE},
scores AS (
    SELECT *, avg(ratio) OVER baseline AS baseline_mean,
           CASE WHEN min(ratio) OVER baseline < max(ratio) OVER baseline
                THEN (ratio - avg(ratio) OVER baseline) / stddev_samp(ratio) OVER baseline END AS z
    FROM points WHERE isfinite(ratio)
    WINDOW baseline AS (PARTITION BY product_id ORDER BY time ROWS BETWEEN 36 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER baseline = 36
)"""

_PAIR_RETURNS = f"""{RETURNS},
shared AS (
    SELECT pair_id, numerator, denominator, n.start_time, n.move AS y, d.move AS x
    FROM product_pairs JOIN moves n ON n.product_id = numerator
    JOIN moves d ON d.product_id = denominator AND d.start_time = n.start_time
)"""

Z_SCORES = f"WITH {_SCORES} SELECT * FROM scores"

DIVERGENCE_EPISODES = f"""
WITH {_SCORES},
breakouts AS (
    SELECT point.product_id, point.time, calm.time AS closed_at
    FROM (SELECT * FROM scores WHERE abs(z) > 2) point
    ASOF LEFT JOIN (SELECT * FROM scores WHERE abs(z) < 0.5) calm
      ON calm.product_id = point.product_id AND point.time < calm.time
),
episodes AS (SELECT product_id, min(time) AS opened_at, closed_at FROM breakouts GROUP BY ALL)
SELECT product_id, opened_at, closed_at, count(z) AS points, max(abs(z)) AS peak_score
FROM episodes JOIN scores USING (product_id)
WHERE time >= opened_at AND (closed_at IS NULL OR time < closed_at)
GROUP BY ALL
"""

ROLLING_CORRELATIONS = f"""
WITH {_PAIR_RETURNS}
SELECT pair_id, start_time,
       CASE WHEN min(x) OVER recent < max(x) OVER recent AND min(y) OVER recent < max(y) OVER recent
            THEN corr(y, x) OVER recent END AS correlation
FROM shared WINDOW recent AS (PARTITION BY pair_id ORDER BY start_time ROWS 35 PRECEDING)
QUALIFY count(*) OVER recent = 36
"""

HEDGE_RATIOS = f"""
WITH {RETURNS},
observed AS (
    SELECT pair_id, ln(n.close) AS y, ln(d.close) AS x
    FROM product_pairs JOIN closes n ON n.product_id = numerator
    JOIN closes d ON d.product_id = denominator AND d.start_time = n.start_time
)
SELECT pair_id, count(*) AS observations, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r_squared
FROM observed GROUP BY ALL HAVING count(*) >= 10 AND min(x) < max(x) AND min(y) < max(y)
"""

COMOVING_GROUPS = f"""
WITH RECURSIVE {_PAIR_RETURNS},
linked AS (
    SELECT numerator, denominator FROM shared GROUP BY pair_id, numerator, denominator
    HAVING count(*) >= 10 AND min(x) < max(x) AND min(y) < max(y) AND corr(y, x) > 0.5
),
links AS (SELECT numerator AS here, denominator AS there FROM linked UNION SELECT denominator, numerator FROM linked),
legs AS (SELECT DISTINCT unnest([numerator, denominator]) AS product_id FROM product_pairs),
reach(product_id, member) AS (
    SELECT product_id, product_id FROM legs
    UNION
    SELECT product_id, there FROM reach JOIN links ON here = member
)
SELECT product_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""

CROSS_RATES = f"""
WITH {RETURNS}
SELECT traded.product_id, traded.start_time, traded.close AS traded_rate, b.close / q.close AS implied_rate,
       traded.close / (b.close / q.close) AS gap_factor
FROM products JOIN closes traded USING (product_id)
JOIN closes b ON b.product_id = base_currency || '-USD' AND b.start_time = traded.start_time
JOIN closes q ON q.product_id = quote_currency || '-USD' AND q.start_time = traded.start_time
WHERE quote_currency <> 'USD'
"""

DAILY_TURNOVER = f"""
WITH {POSITIVE_ARCHIVE},
rates AS (SELECT product_id, time, last(price ORDER BY {EVENT_ORDER}) AS price FROM counted GROUP BY ALL),
trades AS (SELECT * FROM counted JOIN products USING (product_id) WHERE isfinite(last_size) AND last_size > 0),
priced AS (
    SELECT trades.*, CASE WHEN quote_currency = 'USD' THEN 1 ELSE rates.price END AS rate
    FROM trades ASOF LEFT JOIN rates ON rates.product_id = quote_currency || '-USD' AND trades.time >= rates.time
)
SELECT base_currency, time::DATE AS trade_date, count(*) AS trades, count(*) - count(rate) AS unpriced_trades,
       coalesce(sum(price * last_size * rate), 0) AS turnover_usd
FROM priced GROUP BY ALL
"""

BACKTEST_PROFITS = f"""
WITH {RETURNS},
ratios AS (
    SELECT pair_id, n.start_time, n.close / lag(n.close) OVER pair - d.close / lag(d.close) OVER pair AS gain,
           CASE WHEN count(*) OVER three = 3 THEN avg(n.close) OVER three / avg(d.close) OVER three END AS ratio
    FROM product_pairs JOIN closes n ON n.product_id = numerator
    JOIN closes d ON d.product_id = denominator AND d.start_time = n.start_time
    WINDOW pair AS (PARTITION BY pair_id ORDER BY n.start_time), three AS (pair ROWS 2 PRECEDING)
),
scores AS (
    SELECT *, avg(ratio) OVER earlier AS level, stddev_samp(ratio) OVER earlier AS deviation,
           CASE WHEN count(ratio) OVER earlier = 36 AND deviation >= 1e-9 * level
                THEN (ratio - level) / deviation END AS z
    FROM ratios WINDOW earlier AS (PARTITION BY pair_id ORDER BY start_time ROWS BETWEEN 36 PRECEDING AND 1 PRECEDING)
),
positions AS (
    SELECT *, last_value(CASE WHEN z > 2 THEN -1 WHEN z < -2 THEN 1 WHEN abs(z) < 0.5 THEN 0 END IGNORE NULLS) OVER (
        PARTITION BY pair_id ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS held
    FROM scores
),
days AS (
    SELECT pair_id, start_time::DATE AS trade_date, coalesce(sum(held * gain), 0) AS profit FROM positions GROUP BY ALL
)
SELECT *, sum(profit) OVER (PARTITION BY pair_id ORDER BY trade_date) AS total_profit FROM days
"""
