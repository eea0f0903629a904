"""DuckDB reference queries for the news jobs."""

from tickloom.plans.common_sql import (
    EVENT_ORDER,
    POSITIVE_ARCHIVE,
    parse_iso_timestamp,
    json_object_or_null,
    to_utc,
)

_ARTICLES = f"""
bodies AS MATERIALIZED (
    SELECT response_id, {to_utc('fetched_at')} AS fetched_at, source_id, {json_object_or_null('body')} AS body FROM news_responses
),
readable AS (
    SELECT * EXCLUDE (body), json_extract(body, '$.articles[*]') AS elements,
           row_number() OVER (PARTITION BY source_id ORDER BY response_id) AS poll
    FROM bodies WHERE json_type(body, '$.articles') = 'ARRAY'
),
listed AS (
    SELECT * EXCLUDE (elements), unnest(elements) AS element, generate_subscripts(elements, 1) AS place FROM readable
),
articles AS (
    SELECT * EXCLUDE (element, place), (place - 1)::INTEGER AS position, element ->> 'title' AS title,
           element ->> 'url' AS url, {parse_iso_timestamp("(element ->> 'publishedAt')")} AS published_at
    FROM listed
)"""

_FIRST_SEEN_TITLE_WORDS = f"""{_ARTICLES},
firsts AS (
    SELECT * FROM articles WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id, position) = 1
),
spelled AS (SELECT *, unnest(regexp_extract_all(title, '[A-Za-z0-9]+')) AS word FROM firsts),
words AS (SELECT DISTINCT * REPLACE (upper(word) AS word) FROM spelled)"""

PANEL_HEADLINES = f"WITH {_ARTICLES} SELECT response_id, position, title, url FROM articles WHERE position < 10"

PANEL_STREAKS = f"""
WITH {_ARTICLES},
shown AS (
    SELECT *, poll - dense_rank() OVER (PARTITION BY source_id, url ORDER BY poll) AS stay
    FROM articles WHERE position < 10 AND url IS NOT NULL
)
SELECT source_id, url, min(response_id) AS first_response_id, arg_min(fetched_at, response_id) AS first_seen,
       arg_max(fetched_at, response_id) AS last_seen, count(DISTINCT response_id) AS polls,
       min(position) AS best_position
FROM shown GROUP BY source_id, url, stay
"""

CURRENCY_MENTIONS = f"""
WITH {_FIRST_SEEN_TITLE_WORDS}
SELECT base_currency, fetched_at::DATE AS seen_date, count(DISTINCT url) AS articles,
       count(DISTINCT source_id) AS sources
FROM words JOIN products ON upper(base_currency) = word GROUP BY ALL
"""

PRICE_REACTIONS = f"""
WITH {_FIRST_SEEN_TITLE_WORDS}, {POSITIVE_ARCHIVE},
concerned AS (
    SELECT url, product_id, published_at FROM words JOIN products ON upper(base_currency) = word
    WHERE quote_currency = 'USD' AND published_at IS NOT NULL
),
priced AS (
    SELECT url, concerned.product_id, published_at,
           last(price ORDER BY {EVENT_ORDER}) FILTER (time <= published_at) AS price_before,
           last(price ORDER BY {EVENT_ORDER}) FILTER (time > published_at) AS price_after
    FROM concerned LEFT JOIN valid
      ON valid.product_id = concerned.product_id
     AND time > published_at - INTERVAL 15 MINUTE AND time <= published_at + INTERVAL 15 MINUTE
    GROUP BY ALL
)
SELECT *, price_after / price_before AS growth FROM priced
"""

CURRENT_PANELS = f"""
WITH {_ARTICLES}
SELECT source_id, response_id, fetched_at, position, title, url FROM articles
WHERE position < 10 AND response_id IN (SELECT max(response_id) FROM readable GROUP BY source_id)
"""

ARTICLE_HISTORIES = f"""
WITH {_ARTICLES}
SELECT url, first(title ORDER BY response_id DESC, position) AS title, arg_max(source_id, response_id) AS source_id,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(DISTINCT response_id) AS responses
FROM articles WHERE url IS NOT NULL GROUP BY url
"""
