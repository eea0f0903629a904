"""Predict whether a product's next minute closes higher from its top-of-book imbalance."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from tickloom import scratch
from tickloom.functions import clock
from tickloom.functions.numbers import is_positive
from tickloom.operators.returns import with_previous_value
from tickloom.operators.series import Series
from tickloom.operators.ticks import DELIVERY_ORDER

# Log odds are clipped to this magnitude so that a probability is never exactly 0 or 1.
_MAX_LOG_ODDS = 20.0


def score_directions(ticks: DataFrame, training_percent: int = 80) -> DataFrame:
    """Fit a logistic regression on the earlier minutes of positive-price ticks and predict `p_rise` for the rest.

    All products share one train/test cutoff, so no data from the scored period leaks into training.
    """
    examples = scratch.materialize(build_direction_examples(ticks), "examples")
    is_training = col("start_time") < _first_held_out_minute(examples, training_percent)
    log_odds = _fit_log_odds(examples.filter(is_training))
    clipped_log_odds = greatest(
        lit(-_MAX_LOG_ODDS), least(lit(_MAX_LOG_ODDS), log_odds)
    )
    return examples.filter(~is_training).withColumn(
        "p_rise", 1 / (1 + exp(-clipped_log_odds))
    )


def build_direction_examples(ticks: DataFrame) -> DataFrame:
    """Return each minute's closing `imbalance`, from -1 (all ask) to 1 (all bid), and the next-minute label `rose`."""
    closing_tick = F.max(
        struct(*DELIVERY_ORDER, "price", "best_bid_size", "best_ask_size")
    )
    by_minute = ticks.groupBy(
        "product_id", clock.floor_time("time", clock.MINUTE).alias("start_time")
    )
    with_previous = with_previous_value(
        by_minute.agg(closing_tick.alias("closing")), "closing"
    )
    bid_size = col("previous.best_bid_size")
    ask_size = col("previous.best_ask_size")
    return with_previous.filter(is_positive(bid_size) & is_positive(ask_size)).select(
        "product_id",
        clock.shift("start_time", -clock.MINUTE).alias("start_time"),
        ((bid_size - ask_size) / (bid_size + ask_size)).alias("imbalance"),
        (col("closing.price") > col("previous.price")).alias("rose"),
    )


def _first_held_out_minute(examples: DataFrame, training_percent: int) -> Column:
    minutes = examples.select("start_time").distinct()
    cutoff_position = minutes.count() * training_percent // 100 + 1
    numbered = Series.by_day(minutes, [], "start_time").numbered("position").rows
    cutoff = (
        numbered.filter(col("position") == cutoff_position)
        .agg(unix_micros(F.min("start_time")))
        .first()[0]
    )
    return timestamp_micros(lit(cutoff).cast("long"))


def _fit_log_odds(train_df: DataFrame) -> Column:
    if train_df.isEmpty():
        return lit(0.0)
    labelled = train_df.select(
        col("rose").cast("double").alias("label"),
        array_to_vector(array("imbalance")).alias("features"),
    )
    model = LogisticRegression(family="binomial").fit(labelled)
    return model.intercept + float(model.coefficients[0]) * col("imbalance")
