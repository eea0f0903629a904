"""DuckDB reference queries for the market application's output after the feed is fully processed."""

from tickloom.plans.common_sql import MINUTE_BARS, MINUTE_MEANS, SOCKET, TOPIC

APP_OUTPUTS = f"""
WITH {TOPIC}, {MINUTE_BARS}, {MINUTE_MEANS}
SELECT 'push' AS output, product_id, end_time AS time, close AS amount FROM minute_bars WHERE product_id = 'BTC-USD'
UNION ALL
SELECT 'store', product_id, end_time, close FROM minute_bars WHERE product_id IN ('BTC-USD', 'ETH-USD')
UNION ALL
SELECT 'ratio', 'BTC-ETH', n.time, n.mean / nullif(d.mean, 0)
FROM last_means n JOIN last_means d ON n.product_id = 'BTC-USD' AND d.product_id = 'ETH-USD'
"""

DASHBOARD_PANELS = f"""
WITH {SOCKET}, {MINUTE_BARS}, {MINUTE_MEANS}
(
    SELECT 'bars' AS panel, end_time AS time, open, low, high, close, NULL::DOUBLE AS ratio
    FROM minute_bars WHERE product_id = 'BTC-USD' ORDER BY time DESC LIMIT 36
)
UNION ALL
(
    SELECT 'ratio', n.time, NULL, NULL, NULL, NULL, n.mean / nullif(d.mean, 0)
    FROM (SELECT * FROM means WHERE product_id = 'BTC-USD') n
    ASOF JOIN (SELECT * FROM means WHERE product_id = 'ETH-USD') d ON n.time >= d.time
    ORDER BY n.time DESC LIMIT 36
)
"""
