"""Jobs that process stored news API responses."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import news
from tickloom.operators.ticks import filter_positive_ticks
from tickloom.sources.inputs import read_table, stream_table
from tickloom.sources.workspace import Workspace
from tickloom.streaming.runtime import Run
from tickloom.streaming.views import ARTICLE, PANEL, upsert_articles, upsert_news_panels


def headline_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles and URLs of the first ten articles in each response, as shown on the news panel."""
    return news.get_panel_headlines(_read_responses(spark, data_dir))


def headline_panel_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each article's streaks of consecutive polls on a source's panel, as a proxy for its importance."""
    return news.find_panel_streaks(_read_responses(spark, data_dir))


def headline_currency_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new headlines and distinct sources that mention each traded currency per day."""
    return news.count_currency_mentions(
        _read_responses(spark, data_dir), read_table(spark, data_dir, "products")
    )


def headline_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a currency's USD price when a headline mentions it with its price 15 minutes later."""
    return news.compute_price_reactions(
        _read_responses(spark, data_dir),
        read_table(spark, data_dir, "products"),
        filter_positive_ticks(read_table(spark, data_dir, "ticks")),
    )


def stream_headline_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream news responses and upsert the ten current headlines for each source's panel."""
    workspace = Workspace(spark, out_dir)
    panels = workspace.snapshot("panels", PANEL)
    upsert_news_panels(
        stream_table(spark, data_dir, "news_responses"),
        panels,
        Run(workspace.checkpoint),
    ).awaitTermination()
    return news.explode_articles(panels.read())


def stream_article_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream news responses and upsert articles by URL, deduplicating across overlapping polls."""
    workspace = Workspace(spark, out_dir)
    articles = workspace.keyed("articles", ARTICLE, ["url"])
    upsert_articles(
        stream_table(spark, data_dir, "news_responses"),
        articles,
        Run(workspace.checkpoint),
    ).awaitTermination()
    return articles.read()


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_responses", spread=True)
