"""Headline extraction and currency analytics over stored news API responses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from tickloom import scratch
from tickloom.functions import clock, json_text
from tickloom.functions.columns import with_pushdown_barrier
from tickloom.functions.text import ascii_upper, distinct_words
from tickloom.operators.asof import asof_join
from tickloom.operators.currencies import USD
from tickloom.operators.series import Series
from tickloom.operators.ticks import EVENT_ORDER, filter_by_products
from tickloom.schemas import STRING, build_schema

# Number of headlines shown in the news panel.
PANEL_SIZE = 10

_POLLS_PER_BLOCK = 2**16


def parse_articles(
    responses: DataFrame, *fields: str, limit: int | None = None
) -> DataFrame:
    """Replace `body` with a parsed `articles` array of the given fields, dropping responses without that array."""
    articles = json_text.parse_objects(
        col("body"), "articles", build_schema(**dict.fromkeys(fields, STRING)), limit
    )
    return (
        responses.withColumn("articles", with_pushdown_barrier(articles))
        .drop("body")
        .dropna(subset="articles")
    )


def get_panel_headlines(
    responses: DataFrame, panel_size: int = PANEL_SIZE
) -> DataFrame:
    """Return the title, URL and zero-based position of the first `panel_size` articles in each response."""
    return explode_articles(
        parse_articles(responses, "title", "url", limit=panel_size).select(
            "response_id", "articles"
        )
    )


def explode_articles(parsed_responses: DataFrame) -> DataFrame:
    """Explode `articles` into one row per article, with its zero-based `position` and its fields as columns."""
    other_columns = parsed_responses.drop("articles").columns
    exploded = parsed_responses.select(
        *other_columns, posexplode("articles").alias("position", "article")
    )
    return exploded.select(*other_columns, "position", "article.*")


def get_article_occurrences(parsed_responses: DataFrame) -> DataFrame:
    """Explode the output of `parse_articles` into one row per response and URL, keeping the first `position`."""
    articles = explode_articles(
        parsed_responses.withColumn("urls", col("articles.url"))
    )
    return articles.filter(
        array_position("urls", col("url")) == col("position") + 1
    ).drop("urls")


def get_first_seen_articles(responses: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate articles by URL, taking the given fields from the earliest response containing each one."""
    occurrences = get_article_occurrences(parse_articles(responses, "url", *fields))
    earliest = F.min(struct("response_id", "fetched_at", "source_id", *fields))
    return (
        occurrences.groupBy("url").agg(earliest.alias("first")).select("url", "first.*")
    )


def build_article_histories(responses: DataFrame) -> DataFrame:
    """Return each article's latest title and source, first/last seen times and response count. Supports streaming."""
    latest = F.max(struct("response_id", "title", "source_id"))
    return (
        get_article_occurrences(parse_articles(responses, "url", "title"))
        .groupBy("url")
        .agg(
            latest["title"].alias("title"),
            latest["source_id"].alias("source_id"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("responses"),
        )
    )


def find_panel_streaks(responses: DataFrame, panel_size: int = PANEL_SIZE) -> DataFrame:
    """Find streaks of consecutive parseable polls, per source, in which an article was in the top `panel_size`.

    Uses gaps-and-islands: within a streak, the poll number and the article's occurrence number increase
    together, so their difference identifies the streak.
    """
    panels = parse_articles(responses, "url", limit=panel_size)
    polls = (
        Series.by_volume(panels, ["source_id"], ["response_id"]).numbered("poll").rows
    )
    occurrences = Series.by_counter(
        get_article_occurrences(polls), ["source_id", "url"], ["poll"], _POLLS_PER_BLOCK
    )
    return (
        occurrences.numbered("showing")
        .rows.groupBy(
            "source_id", "url", (col("poll") - col("showing")).alias("polls_missed")
        )
        .agg(
            F.min("response_id").alias("first_response_id"),
            min_by("fetched_at", "response_id").alias("first_seen"),
            max_by("fetched_at", "response_id").alias("last_seen"),
            count("*").alias("polls"),
            F.min("position").alias("best_position"),
        )
        .drop("polls_missed")
    )


def count_currency_mentions(responses: DataFrame, products: DataFrame) -> DataFrame:
    """Count the new articles whose title mentions each base currency, and their distinct sources, per UTC day."""
    mentions = _join_mentioned_currencies(
        get_first_seen_articles(responses, "title"),
        products.select("base_currency").distinct(),
    )
    return mentions.groupBy(
        "base_currency", clock.utc_date("fetched_at").alias("seen_date")
    ).agg(count("*").alias("articles"), count_distinct("source_id").alias("sources"))


def compute_price_reactions(
    responses: DataFrame,
    products: DataFrame,
    ticks: DataFrame,
    horizon: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Return the last price in the `horizon` before and after publication, per article and mentioned USD product."""
    articles = get_first_seen_articles(responses, "title", "publishedAt").select(
        "url", "title", clock.parse_iso_time(col("publishedAt")).alias("published_at")
    )
    mentions = _join_mentioned_currencies(
        articles.dropna(subset="published_at"),
        products.filter(col("quote_currency") == USD),
    )
    probe_times = explode(array("published_at", clock.shift("published_at", horizon)))
    probes = mentions.select(
        "url", "product_id", "published_at", probe_times.alias("time")
    )
    probes = scratch.materialize(probes, "probes")

    with_quotes = asof_join(
        probes, _select_asof_candidates(ticks, probes), "product_id", "time"
    )
    is_fresh = col("quote.time") > clock.shift("time", -horizon)

    def fresh_price_where(condition: Column) -> Column:
        return F.max(when(condition & is_fresh, col("quote.price")))

    reactions = with_quotes.groupBy("url", "product_id", "published_at").agg(
        fresh_price_where(col("time") == col("published_at")).alias("price_before"),
        fresh_price_where(col("time") > col("published_at")).alias("price_after"),
    )
    return reactions.withColumn("growth", try_divide("price_after", "price_before"))


def _join_mentioned_currencies(articles: DataFrame, products: DataFrame) -> DataFrame:
    """Join each article to the products whose base currency appears as a word in its title."""
    words = articles.withColumn("word", explode(distinct_words("title")))
    return words.join(products.withColumn("word", ascii_upper("base_currency")), "word")


def _select_asof_candidates(ticks: DataFrame, probes: DataFrame) -> DataFrame:
    """Reduce ticks to as-of join candidates: the last per minute, or per timestamp in minutes with a probe."""
    minute = clock.floor_time("time", clock.MINUTE).alias("minute")
    probe_minutes = probes.select(
        "product_id", minute, lit(True).alias("probed")
    ).distinct()
    return (
        filter_by_products(ticks, probe_minutes)
        .select("product_id", minute, *EVENT_ORDER)
        .join(probe_minutes, ["product_id", "minute"], "left")
        .groupBy(
            "product_id",
            when(col("probed"), col("time")).otherwise(col("minute")).alias("slot"),
        )
        .agg(F.max(struct(*EVENT_ORDER)).alias("last"))
        .select("product_id", "last.*")
    )
