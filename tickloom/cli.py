"""Command-line interface for listing jobs, running a job and starting long-running streams."""

import argparse
import pkgutil
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from tickloom import catalog, scratch
from tickloom.operators.ratios import DEFAULT_PAIR, Pair
from tickloom.session import build_session
from tickloom.sources.database import SETTINGS_PREFIX, Database
from tickloom.sources.inputs import read_table, stream_table
from tickloom.sources.receivers import (
    INBOX_SCHEMA,
    make_connection_receiver,
    make_inbox_receiver,
)
from tickloom.sources.topics import FolderTopic, KafkaTopic, Topic
from tickloom.sources.workspace import Workspace
from tickloom.streaming.app import OutputSinks, AppSettings, run_market_app
from tickloom.streaming.bars import BarTiming
from tickloom.streaming.bridge import BRIDGED_MESSAGE, publish_json_frames
from tickloom.streaming.launch import SplicedBars, stream_with_backfill
from tickloom.streaming.polls import RatioPoller
from tickloom.streaming.runtime import Run


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if needed."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:30}{catalog.get_job_description(name)}" for name in catalog.JOBS
            )
        )
        return
    if (
        options.command == "run"
        and options.out
        and not catalog.accepts_out_dir(options.job)
    ):
        parser.error(
            f"{options.job} keeps no tables in a folder; use --save for its result"
        )
    options.carry_out(spark or build_session(options.local), options)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    with scratch.scope():
        result = catalog.JOBS[options.job](
            spark, options.data_dir, **({"out_dir": options.out} if options.out else {})
        )
        if options.save:
            result.write.parquet(options.save)
        else:
            result.show(truncate=40)


def _create_topic(spark: SparkSession, options: argparse.Namespace) -> Topic:
    if options.kafka:
        return KafkaTopic(
            spark, options.kafka, options.topic, dict(options.kafka_option)
        )
    return FolderTopic(spark, options.topic, BRIDGED_MESSAGE)


def _run_bridge(spark: SparkSession, options: argparse.Namespace) -> None:
    frames = stream_table(spark, options.data_dir, "socket_frames")
    run = Run(Workspace(spark, options.out).checkpoint, options.live)
    publish_json_frames(
        frames, _create_topic(spark, options), run.part("bridge")
    ).awaitTermination()


def _run_app(spark: SparkSession, options: argparse.Namespace) -> None:
    workspace = Workspace(spark, options.out)
    pair = Pair(*options.pair)
    if options.connect:
        receiver = make_connection_receiver(pkgutil.resolve_name(options.connect))
    else:
        receiver = make_inbox_receiver(workspace.table("inbox", INBOX_SCHEMA))
    store = Database.from_session(spark) if options.database else workspace
    if store is None:
        raise SystemExit(f"--database needs the setting {SETTINGS_PREFIX}url")
    sinks = OutputSinks(receiver, store.bar_tables(pair.legs), store.ratio_table())
    settings = AppSettings(
        charted=options.chart or [pair.numerator],
        pair=pair,
        timing=BarTiming(lateness=timedelta(minutes=options.lateness)),
        ratio_per_bar=options.ratio_per_bar,
    )
    run_market_app(
        _create_topic(spark, options).stream(),
        sinks,
        Run(workspace.checkpoint, options.live),
        settings,
    )


def _run_launch(spark: SparkSession, options: argparse.Namespace) -> None:
    workspace = Workspace(spark, options.out)
    stream_with_backfill(
        _create_topic(spark, options),
        SplicedBars.in_workspace(workspace),
        Run(workspace.checkpoint, options.live).part("launch"),
    )


def _run_polls(spark: SparkSession, options: argparse.Namespace) -> None:
    workspace = Workspace(spark, f"{options.out}/polls")
    poller = RatioPoller(
        workspace, read_table(spark, options.data_dir, "product_pairs")
    )
    poller.run(
        _create_topic(spark, options).stream(), Run(workspace.checkpoint, options.live)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market-tick analytics on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs and what they are for")

    run = commands.add_parser("run", help="run one job over a folder of input tables")
    run.set_defaults(carry_out=_run_job)
    run.add_argument(
        "job", choices=catalog.JOBS, metavar="job", help="a name that `list` shows"
    )
    run.add_argument("data_dir", help="the folder of input tables")
    run.add_argument(
        "--out", help="keep the job's tables and checkpoints here, and resume from them"
    )
    run.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its start",
    )

    stream = argparse.ArgumentParser(add_help=False)
    stream.add_argument(
        "--topic",
        required=True,
        help="a folder of messages, or with --kafka the topic's name",
    )
    stream.add_argument(
        "--out", required=True, help="the folder for checkpoints and tables"
    )
    stream.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="the Kafka bootstrap servers that hold the topic",
    )
    stream.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option for the Kafka connector, such as startingOffsets latest; may be repeated",
    )
    stream.add_argument(
        "--live", action="store_true", help="keep running once the backlog is done"
    )

    bridge = commands.add_parser(
        "bridge", parents=[stream], help="publish socket frames to a tick topic"
    )
    bridge.set_defaults(carry_out=_run_bridge)
    bridge.add_argument(
        "data_dir", help="the folder whose table socket_frames the frames are added to"
    )

    launch = commands.add_parser(
        "launch",
        parents=[stream],
        help="store bars from now on, and backfill earlier ones",
    )
    launch.set_defaults(carry_out=_run_launch)

    polls = commands.add_parser(
        "polls", parents=[stream], help="store every tracked pair's ratio once a minute"
    )
    polls.set_defaults(carry_out=_run_polls)
    polls.add_argument("data_dir", help="the folder of the table product_pairs")

    app = commands.add_parser(
        "app", parents=[stream], help="turn a tick topic into bars and a ratio"
    )
    app.set_defaults(carry_out=_run_app)
    app.add_argument(
        "--database",
        action="store_true",
        help="store in the database that the session names",
    )
    app.add_argument(
        "--connect",
        metavar="MODULE:FUNCTION",
        help="push over the connections that this opens",
    )
    app.add_argument(
        "--pair",
        nargs=3,
        default=DEFAULT_PAIR,
        metavar=("LABEL", "NUMERATOR", "DENOMINATOR"),
    )
    app.add_argument(
        "--chart",
        nargs="+",
        metavar="PRODUCT",
        help="the products to push; default: the numerator",
    )
    app.add_argument(
        "--lateness",
        type=float,
        default=5,
        metavar="MINUTES",
        help="how long bars take late ticks",
    )
    app.add_argument(
        "--ratio-per-bar",
        action="store_true",
        help="store a ratio for every bar, not every write",
    )
    return parser
