"""The market application: a single entry point that pushes live bars and writes the bar and ratio tables."""

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from tickloom.functions.clock import MINUTE, utc_epoch_day
from tickloom.maintenance import poll_ratio
from tickloom.operators.ratios import (
    BARS_PER_MEAN,
    DEFAULT_PAIR,
    Pair,
    to_ratio_store_schema,
    build_ratio_series,
)
from tickloom.sources.logs import BatchCounter, KeyedTable
from tickloom.sources.receivers import Receiver
from tickloom.streaming.bars import (
    DEFAULT_TIMING,
    BarTiming,
    stream_bar_updates,
    push_bars,
    route_bars,
)
from tickloom.streaming.runtime import Run, cached, supervise_queries


@dataclass(frozen=True)
class OutputSinks:
    """The application's sinks. `bar_tables` maps each stored product to a table with `dated_by="start_time"`."""

    receiver: Receiver
    bar_tables: Mapping[str, KeyedTable]
    ratios: KeyedTable


@dataclass(frozen=True)
class AppSettings:
    """Settings for the products to push, the pair to track and the update intervals.

    By default, each poll writes one ratio from the latest bars of each leg: every `poll_every` in live mode,
    otherwise after each bar write. With `ratio_per_bar`, each numerator bar instead gets a ratio against the
    denominator as of that time, and late ticks revise it, so a backlog leaves no gap in the ratio chart.
    """

    charted: Sequence[str] = (DEFAULT_PAIR.numerator,)
    pair: Pair = DEFAULT_PAIR
    bars_per_mean: int = BARS_PER_MEAN
    timing: BarTiming = DEFAULT_TIMING
    poll_every: timedelta = MINUTE
    ratio_per_bar: bool = False


DEFAULT_SETTINGS = AppSettings()


def run_market_app(
    messages: DataFrame,
    sinks: OutputSinks,
    run: Run,
    settings: AppSettings = DEFAULT_SETTINGS,
) -> None:
    """Process the backlog or, in live mode, run until stopped. If any sink fails, stop all queries and raise.

    Pushing and storing run as separate queries, so slow writes never block the chart. In live mode, ratio polling
    runs as a third query, so it continues while the topic is idle.
    """
    missing_legs = set(settings.pair.legs) - set(sinks.bar_tables)
    if missing_legs:
        raise ValueError(f"the ratio needs bar tables for {sorted(missing_legs)}")
    spark = messages.sparkSession
    timing = settings.timing
    poll_counter = BatchCounter(spark, run.part("last-poll").checkpoint, sinks.ratios)

    def poll() -> None:
        poll_ratio(
            _read_leg_bars(sinks, settings),
            poll_counter,
            settings.pair,
            settings.bars_per_mean,
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as bars:
            route_bars(bars, batch_id, sinks.bar_tables)
            if settings.ratio_per_bar:
                _recompute_ratios(bars, batch_id, sinks, settings)
            elif not run.live:
                poll()

    bar_updates = stream_bar_updates(messages, timing, list(sinks.bar_tables))
    query_starters = [
        lambda: push_bars(
            messages, settings.charted, sinks.receiver, run.part("push"), timing
        ),
        lambda: run.part("store").each_batch(
            bar_updates, write_batch, timing.store_every
        ),
    ]
    if run.live and not settings.ratio_per_bar:
        query_starters.append(
            lambda: run.part("poll").repeat(spark, poll, settings.poll_every)
        )
    supervise_queries(query_starters)


def _recompute_ratios(
    bar_updates: DataFrame, batch_id: int, sinks: OutputSinks, settings: AppSettings
) -> None:
    """Recompute and upsert ratios from the earliest updated bar onward. Earlier ratios are unaffected."""
    since_day, min_end_micros = bar_updates.agg(
        utc_epoch_day(F.min("start_time")), unix_micros(F.min("end_time"))
    ).first()
    if since_day is None:
        return
    bars = _read_leg_bars(sinks, settings, since_day)
    ratios = build_ratio_series(
        bars, settings.pair.as_table(bars.sparkSession), settings.bars_per_mean
    )
    sinks.ratios.upsert(
        to_ratio_store_schema(ratios.filter(unix_micros("time") >= min_end_micros)),
        batch_id,
    )


def _read_leg_bars(
    sinks: OutputSinks, settings: AppSettings, since_day: int | None = None
) -> DataFrame:
    """Read both legs' stored bars from `since_day` onward, if given, plus enough lookback for one moving average."""
    tables = [
        sinks.bar_tables[product] for product in dict.fromkeys(settings.pair.legs)
    ]
    return functools.reduce(
        DataFrame.union,
        [table.read_recent(settings.bars_per_mean, since_day) for table in tables],
    )
