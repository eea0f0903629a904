"""Streaming jobs that maintain the dashboard tables. Results are independent of micro-batch boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tickloom.functions.numbers import is_positive
from tickloom.operators.charts import CHART_POINTS, live_bars
from tickloom.operators.messages import decode_bars, decode_valid_ticks
from tickloom.operators.news import PANEL_SIZE, build_article_histories, parse_articles
from tickloom.operators.quotes import get_latest_ticks
from tickloom.operators.revisions import get_latest_revisions
from tickloom.schemas import BAR_SCHEMA, DOUBLE, INT, LONG, STRING, TIME, build_schema
from tickloom.sources.logs import KeyedTable
from tickloom.sources.tables import Snapshot
from tickloom.streaming.runtime import Run

LIVE_BAR = build_schema(BAR_SCHEMA, recency=INT, message_id=LONG)
BOARD_QUOTE = build_schema(
    product_id=STRING,
    time=TIME,
    price=DOUBLE,
    best_bid=DOUBLE,
    best_ask=DOUBLE,
    growth_24h=DOUBLE,
    sequence=LONG,
    msg_offset=LONG,
)
HEADLINE = build_schema(title=STRING, url=STRING)
PANEL = build_schema(
    source_id=STRING, response_id=LONG, fetched_at=TIME, articles=ArrayType(HEADLINE)
)
ARTICLE = build_schema(
    url=STRING,
    title=STRING,
    source_id=STRING,
    first_seen=TIME,
    last_seen=TIME,
    responses=LONG,
    batch_id=LONG,
)


def upsert_live_bars(
    bar_messages: DataFrame, view: Snapshot, run: Run, num_bars: int = CHART_POINTS
) -> StreamingQuery:
    """Upsert bar messages into a `LIVE_BAR` view that retains only the latest bars for each product."""

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        view.replace(
            live_bars(view.read().drop("recency").unionByName(batch), num_bars)
        )

    return run.each_batch(
        decode_bars(bar_messages.select("message_id", "data")), upsert_batch
    )


def upsert_quote_board(
    messages: DataFrame, board: Snapshot, run: Run
) -> StreamingQuery:
    """Upsert each product's latest tick by event order into a `BOARD_QUOTE` table.

    A late tick never overwrites a newer one.
    """
    growth = when(is_positive("open_24h"), col("price") / col("open_24h"))
    quotes = decode_valid_ticks(
        messages, "best_bid", "best_ask", "open_24h"
    ).withColumn("growth_24h", growth)

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        board.replace(get_latest_ticks(board.read().unionByName(batch)))

    return run.each_batch(quotes.select(*BOARD_QUOTE.names), upsert_batch)


def upsert_news_panels(
    responses: DataFrame, panels: Snapshot, run: Run, size: int = PANEL_SIZE
) -> StreamingQuery:
    """Upsert each source's latest parseable response into a `PANEL` table. A failed poll leaves the panel unchanged."""

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        panels.replace(
            get_latest_revisions(
                panels.read().unionByName(batch), ["source_id"], "response_id"
            )
        )

    return run.each_batch(
        parse_articles(responses, "title", "url", limit=size), upsert_batch
    )


def upsert_articles(
    responses: DataFrame, articles: KeyedTable, run: Run
) -> StreamingQuery:
    """Upsert the articles from each batch of poll responses into an `ARTICLE` table.

    An article can reappear at any time, so its single state row is never evicted. In exchange, each batch updates
    only the articles it contains.
    """
    return run.each_batch(build_article_histories(responses), articles.upsert)
