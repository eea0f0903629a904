"""Expected results of the streaming jobs once the topic is fully consumed, as DuckDB SQL queries."""

from tickloom.plans.common_sql import (
    EVENT_ORDER,
    IS_VALID_TICK,
    MINUTE_BARS,
    MINUTE_MEANS,
    TRADE_SIZE,
    FORMATTED_TIMES,
    TICK_OHLC,
    TOPIC,
)

_DELIVERIES = f"""{TOPIC},
delivered AS (
    SELECT *, date_trunc('hour', received_at) AS delivery, date_trunc('minute', time) AS start_time FROM valid
),
clocks AS (
    SELECT delivery,
           max(max(time)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM delivered GROUP BY delivery
),
flagged AS (
    SELECT *, (start_time + INTERVAL 6 MINUTE <= stream_time) IS TRUE AS dropped
    FROM delivered JOIN clocks USING (delivery)
)"""

STORED_BARS = f"WITH {TOPIC}, {MINUTE_BARS} SELECT * FROM minute_bars WHERE product_id IN ('BTC-USD', 'ETH-USD')"

PUSHED_BARS = f"""
WITH {TOPIC}, {MINUTE_BARS}
SELECT * REPLACE ({FORMATTED_TIMES}) FROM minute_bars WHERE product_id = 'BTC-USD'
"""

BAR_REVISIONS = f"""
WITH {_DELIVERIES},
kept AS (SELECT * FROM flagged WHERE NOT dropped),
revised AS (SELECT DISTINCT delivery, product_id, start_time FROM kept)
SELECT revised.delivery, product_id, start_time, {TICK_OHLC}
FROM revised JOIN kept USING (product_id, start_time) WHERE kept.delivery <= revised.delivery GROUP BY ALL
"""

LATE_TICKS = f"""
WITH {_DELIVERIES}
SELECT msg_offset, product_id, time, price, delivery, stream_time FROM flagged WHERE dropped
"""

REPAIRED_BARS = f"""
WITH {_DELIVERIES}, {MINUTE_BARS},
damaged AS (SELECT product_id, start_time, count(*) AS missed_ticks FROM flagged WHERE dropped GROUP BY ALL)
SELECT * FROM minute_bars JOIN damaged USING (product_id, start_time)
"""

CLOSED_BARS = f"""
WITH {TOPIC},
copies AS (SELECT *, unnest([1, 5, 15, 30]) AS period_minutes FROM valid),
assigned AS (SELECT *, time_bucket(to_minutes(period_minutes), time) AS start_time FROM copies),
periods AS (
    SELECT period_minutes, product_id, start_time, start_time + to_minutes(period_minutes) AS end_time, {TICK_OHLC}
    FROM assigned GROUP BY ALL
)
SELECT * FROM periods WHERE end_time + INTERVAL 5 MINUTE <= (SELECT max(time) FROM valid)
"""

CURRENT_RATIOS = f"""
WITH {TOPIC}, {MINUTE_BARS}, {MINUTE_MEANS}
SELECT pair_id, n.time, n.mean / nullif(d.mean, 0) AS ratio
FROM product_pairs JOIN last_means n ON n.product_id = numerator JOIN last_means d ON d.product_id = denominator
"""

TICK_RATIOS = f"""
WITH {TOPIC},
prices AS (SELECT product_id, time, last(price ORDER BY {EVENT_ORDER}) AS price FROM valid GROUP BY ALL),
matched AS (
    SELECT pair_id, msg_offset, n.time, n.price, arg_max(d.price, d.time) AS denominator_price
    FROM product_pairs JOIN valid n ON n.product_id = numerator
    LEFT JOIN prices d ON d.product_id = denominator AND d.time BETWEEN n.time - INTERVAL 60 SECOND AND n.time
    GROUP BY ALL
)
SELECT *, price / nullif(denominator_price, 0) AS ratio FROM matched
"""

TRADE_VOLUMES = f"""
WITH {TOPIC}, trades AS (SELECT DISTINCT product_id, sequence, time, price, {TRADE_SIZE} AS size FROM valid)
SELECT product_id, date_trunc('minute', time) AS start_time, count(*) AS trades, sum(size) AS volume
FROM trades GROUP BY ALL
"""

MOVE_ALERTS = f"""
WITH {TOPIC},
spread AS (
    SELECT *, date_trunc('minute', time) - to_minutes(unnest([0, 1, 2, 3, 4])) AS window_start
    FROM valid WHERE price > 0
)
SELECT product_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, min(price) AS low, max(price) AS high
FROM spread GROUP BY ALL HAVING max(price) / min(price) > 1.005
"""

ACTIVITY_SESSIONS = f"""
WITH {TOPIC},
marked AS (
    SELECT *, (time - lag(time) OVER (PARTITION BY product_id ORDER BY time) > INTERVAL 5 MINUTE) IS TRUE AS opens
    FROM valid
),
numbered AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY product_id ORDER BY time) AS spell FROM marked)
SELECT product_id, min(time) AS first_time, max(time) AS last_time, count(*) AS messages
FROM numbered GROUP BY product_id, spell
"""

FEED_HEALTH = f"""
WITH {TOPIC}, flagged AS (SELECT *, {IS_VALID_TICK} AS usable FROM decoded)
SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes, count(*) FILTER (usable) AS valid_ticks,
       count(DISTINCT product_id) FILTER (usable) AS active_products,
       max(epoch_us(received_at) - epoch_us(time)) FILTER (usable) AS max_delay_micros
FROM flagged GROUP BY ALL
"""

SPLICED_BARS = f"""
WITH {TOPIC},
start AS (SELECT max(msg_offset) AS latest FROM texts GROUP BY date_trunc('hour', received_at)
          ORDER BY date_trunc('hour', received_at) LIMIT 1)
SELECT product_id, date_trunc('minute', time) AS start_time, date_trunc('minute', time) + INTERVAL 1 MINUTE AS end_time,
       {TICK_OHLC},
       count(*) FILTER (msg_offset > latest) AS live_ticks, count(*) FILTER (msg_offset <= latest) AS retained_ticks
FROM valid, start GROUP BY ALL
"""

SCHEDULED_RATIOS = f"""
WITH {TOPIC},
polls(polled_at) AS (
    SELECT unnest(generate_series(min(received_at) + INTERVAL 3 MINUTE, max(received_at), INTERVAL 1 MINUTE))
    FROM texts
),
seen AS (
    SELECT polled_at, product_id, date_trunc('minute', time) AS start_time, last(price ORDER BY {EVENT_ORDER}) AS close
    FROM polls JOIN valid ON received_at <= polled_at
    GROUP BY polled_at, product_id, start_time
    QUALIFY row_number() OVER (PARTITION BY polled_at, product_id ORDER BY start_time DESC) <= 3
),
means AS (
    SELECT polled_at, product_id, max(start_time) + INTERVAL 1 MINUTE AS time, avg(close) AS mean
    FROM seen GROUP BY ALL HAVING count(*) = 3
)
SELECT pair_id, n.polled_at, n.time, n.mean / nullif(d.mean, 0) AS ratio
FROM product_pairs JOIN means n ON n.product_id = numerator
JOIN means d ON d.product_id = denominator AND d.polled_at = n.polled_at
"""
