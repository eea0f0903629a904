"""Expected results of the ratio jobs, as DuckDB SQL queries."""

from tickloom.plans.common_sql import (
    ARCHIVE,
    MINUTE_BARS,
    MINUTE_MEANS,
    RATIO_STORE,
    BAR_STORE,
    finite_or_null,
)

_STORED_MEANS = f"""{BAR_STORE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY start_time DESC) AS recency FROM bars),
means AS (
    SELECT product_id, count(*) AS bar_count, arg_max(end_time, start_time) AS newest_end_time,
           avg({finite_or_null('close')}) FILTER (recency <= 3) AS mean_close
    FROM ranked GROUP BY ALL HAVING count(*) >= 3
)"""

LATEST_MEANS = f"WITH {_STORED_MEANS} SELECT * FROM means"

TRAILING_MEANS = f"""
WITH {BAR_STORE}
SELECT product_id, start_time, close,
       CASE WHEN count(*) OVER three = 3 THEN avg({finite_or_null('close')}) OVER three END AS mean_close
FROM bars WINDOW three AS (PARTITION BY product_id ORDER BY start_time ROWS 2 PRECEDING)
"""

POLLED_RATIO = f"""
WITH {_STORED_MEANS}
SELECT 'BTC-ETH' AS product_id, n.newest_end_time AS time, n.mean_close / nullif(d.mean_close, 0) AS ratio
FROM means n JOIN means d ON n.product_id = 'BTC-USD' AND d.product_id = 'ETH-USD'
"""

LATEST_RATIOS = f"""
WITH {_STORED_MEANS}
SELECT pair_id, n.newest_end_time AS time, d.newest_end_time AS denominator_time,
       n.mean_close / nullif(d.mean_close, 0) AS ratio
FROM product_pairs JOIN means n ON n.product_id = numerator JOIN means d ON d.product_id = denominator
"""

RATIO_SERIES = f"""
WITH {ARCHIVE}, {MINUTE_BARS}, {MINUTE_MEANS}
SELECT pair_id, n.time, d.time AS denominator_time, n.mean / nullif(d.mean, 0) AS ratio
FROM product_pairs JOIN means n ON n.product_id = numerator
ASOF JOIN means d ON d.product_id = denominator AND n.time >= d.time
"""

POINT_IN_TIME_RATIOS = f"""
WITH {BAR_STORE},
writes AS (SELECT DISTINCT product_id, batch_id AS known_at FROM stored_rows),
known AS (
    SELECT product_id, known_at, start_time,
           last(end_time ORDER BY batch_id) AS end_time, last(close ORDER BY batch_id) AS close
    FROM writes JOIN stored_rows USING (product_id) WHERE batch_id <= known_at
    GROUP BY product_id, known_at, start_time
    QUALIFY row_number() OVER (PARTITION BY product_id, known_at ORDER BY start_time DESC) <= 3
),
means AS (
    SELECT product_id, known_at, arg_max(end_time, start_time) AS time, avg({finite_or_null('close')}) AS mean
    FROM known GROUP BY ALL HAVING count(*) = 3
)
SELECT pair_id, n.known_at AS batch_id, n.time, n.mean / nullif(d.mean, 0) AS ratio
FROM product_pairs JOIN means n ON n.product_id = numerator
ASOF JOIN means d ON d.product_id = denominator AND n.known_at >= d.known_at
"""

COMPACTED_RATIOS = f"""
WITH {RATIO_STORE}
SELECT product_id, time, last(ratio ORDER BY batch_id) AS ratio, min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id, count(DISTINCT batch_id) AS polls
FROM stored_ratios GROUP BY ALL
"""

DATABASE_RATIO_CHART = f"""
WITH {BAR_STORE}, {RATIO_STORE},
newest AS (
    SELECT * FROM bars QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY end_time DESC, start_time DESC) <= 3
),
means AS (
    SELECT product_id, max(end_time) AS time, avg({finite_or_null('close')}) AS mean
    FROM newest GROUP BY ALL HAVING count(*) = 3
),
polled AS (
    SELECT 'BTC-ETH' AS product_id, n.time, n.mean / nullif(d.mean, 0) AS ratio
    FROM means n JOIN means d ON n.product_id = 'BTC-USD' AND d.product_id = 'ETH-USD'
),
charted AS (
    SELECT * FROM polled
    UNION ALL SELECT * FROM points WHERE product_id = 'BTC-ETH' AND time NOT IN (SELECT time FROM polled)
)
SELECT product_id, time, {finite_or_null('ratio')} AS ratio, row_number() OVER (ORDER BY time DESC)::INT AS recency
FROM charted QUALIFY recency <= 36
"""
