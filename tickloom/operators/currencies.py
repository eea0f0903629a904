"""Exchange rates and USD valuation of currencies and trades."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from tickloom import scratch
from tickloom.functions.clock import utc_date
from tickloom.functions.numbers import is_positive
from tickloom.operators.asof import asof_join
from tickloom.operators.returns import select_positive_closes
from tickloom.operators.ticks import EVENT_ORDER, deduplicate_ticks, filter_by_products
from tickloom.schemas import BAR_KEY

USD = "USD"


def usd_product_id(currency_column: str) -> Column:
    """Return the ID of the USD-quoted product for the currency in `currency_column`."""
    return concat(col(currency_column), lit(f"-{USD}"))


def compute_cross_rates(bars: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each non-USD-quoted product's close with the cross rate implied by its currencies' USD closes."""
    closes = select_positive_closes(bars)
    cross_pairs = products.filter(col("quote_currency") != USD).select(
        "product_id",
        usd_product_id("base_currency").alias("base"),
        usd_product_id("quote_currency").alias("quote"),
    )
    joined = closes.join(cross_pairs, "product_id")
    for leg in ("base", "quote"):
        leg_closes = closes.withColumnsRenamed(
            {"product_id": leg, "close": f"{leg}_close"}
        )
        joined = joined.join(leg_closes, [leg, "start_time"])
    implied_rate = col("base_close") / col("quote_close")
    return joined.select(
        *BAR_KEY,
        col("close").alias("traded_rate"),
        implied_rate.alias("implied_rate"),
        try_divide("close", implied_rate).alias("gap_factor"),
    )


def compute_daily_turnover(ticks: DataFrame, products: DataFrame) -> DataFrame:
    """Compute trade count and USD turnover per base currency and UTC day. Expects positive prices.

    Trades not quoted in USD are converted at the quote currency's latest USD price as of the trade time, or
    counted as unpriced if there is none. USD-quoted trades skip the as-of join.
    """
    ticks = ticks.select("product_id", *EVENT_ORDER, "arrival_id", "last_size")

    def select_trades(listings: DataFrame) -> DataFrame:
        trades = deduplicate_ticks(filter_by_products(ticks, listings)).filter(
            is_positive("last_size")
        )
        return trades.join(listings, "product_id").select(
            usd_product_id("quote_currency").alias("product_id"),
            "time",
            "arrival_id",
            "base_currency",
            (col("price") * col("last_size")).alias("amount"),
        )

    is_usd_quoted = col("quote_currency") == USD
    cross_pairs = products.filter(~is_usd_quoted)
    rate_products = cross_pairs.select(
        usd_product_id("quote_currency").alias("product_id")
    )
    rates = deduplicate_ticks(
        filter_by_products(ticks.drop("last_size"), rate_products)
    )
    converted = asof_join(
        select_trades(cross_pairs), rates, "product_id", "time"
    ).withColumn("rate", col("quote.price"))
    usd_trades = select_trades(products.filter(is_usd_quoted)).withColumn(
        "rate", lit(1.0)
    )
    return (
        usd_trades.unionByName(converted.drop("quote"))
        .groupBy("base_currency", utc_date("time").alias("trade_date"))
        .agg(
            count("*").alias("trades"),
            count_if(col("rate").isNull()).alias("unpriced_trades"),
            zeroifnull(F.sum(col("amount") * col("rate"))).alias("turnover_usd"),
        )
    )


def compute_usd_rates(ticks: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each currency's USD rate along the shortest path of traded products, using their latest prices.

    Runs a breadth-first search from USD. Edges are bidirectional, so any already visited neighbour is in the
    last two levels, and only those levels are checked to prevent revisits.
    """
    edges = scratch.materialize(_build_conversion_edges(ticks, products), "links")
    currencies = products.select(
        explode(array("base_currency", "quote_currency")).alias("currency")
    ).distinct()
    source_node = products.sparkSession.range(1).select(
        lit(USD).alias("currency"),
        lit(0).alias("hops"),
        lit(None).cast("string").alias("via_product"),
        lit(1.0).alias("usd_rate"),
    )
    levels = [source_node]
    while not (
        frontier := scratch.materialize(_expand_frontier(edges, levels), "level")
    ).isEmpty():
        levels.append(frontier)
    return currencies.join(
        functools.reduce(DataFrame.unionByName, levels), "currency", "left"
    )


def _build_conversion_edges(ticks: DataFrame, products: DataFrame) -> DataFrame:
    """Build an edge in each direction per traded product. `worth` is the price of `currency` in `neighbour`."""
    latest_prices = ticks.groupBy("product_id").agg(
        F.max(struct(*EVENT_ORDER))["price"].alias("price")
    )

    def build_edge(currency: str, neighbour: str, rate: Column) -> Column:
        return struct(
            col(currency).alias("currency"),
            col(neighbour).alias("neighbour"),
            rate.alias("worth"),
        )

    edges = array(
        build_edge("base_currency", "quote_currency", col("price")),
        build_edge("quote_currency", "base_currency", 1 / col("price")),
    )
    return products.join(latest_prices, "product_id").select(
        "product_id", inline(edges)
    )


def _expand_frontier(edges: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return the next BFS level: unvisited currencies one hop from the frontier, breaking ties by product ID."""
    hops = len(levels)
    frontier = levels[-1].select(col("currency").alias("neighbour"), "usd_rate")
    candidates = edges.join(frontier, "neighbour").select(
        "currency",
        lit(hops).alias("hops"),
        col("product_id").alias("via_product"),
        (col("worth") * col("usd_rate")).alias("usd_rate"),
    )
    paths = functools.reduce(DataFrame.unionByName, levels[-2:], candidates)
    shortest_paths = paths.groupBy("currency").agg(
        F.min(struct("hops", "via_product", "usd_rate")).alias("route")
    )
    return shortest_paths.select("currency", "route.*").filter(col("hops") == hops)
