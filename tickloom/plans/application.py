"""Jobs that run the market application end to end on a recorded feed."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.operators import charts
from tickloom.operators.messages import decode_bars
from tickloom.operators.ratios import DEFAULT_PAIR
from tickloom.schemas import OHLC_COLUMNS
from tickloom.sources.inputs import stream_table
from tickloom.sources.receivers import INBOX_SCHEMA, make_inbox_receiver
from tickloom.sources.tables import Table
from tickloom.sources.workspace import Workspace
from tickloom.streaming.app import OutputSinks, AppSettings, run_market_app
from tickloom.streaming.bridge import BRIDGED_MESSAGE, publish_json_frames
from tickloom.streaming.runtime import Run


def market_app_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the application on the topic and return its pushed closes, stored closes and latest ratio."""
    workspace = Workspace(spark, out_dir)
    inbox, sinks = _create_outputs(workspace)
    run_market_app(
        stream_table(spark, data_dir, "feed_messages"), sinks, Run(workspace.checkpoint)
    )

    def to_output_schema(
        output_name: str, df: DataFrame, time_column: str, amount_column: str
    ) -> DataFrame:
        return df.select(
            lit(output_name), "product_id", time_column, amount_column
        ).toDF("output", "product_id", "time", "amount")

    output_dfs = [
        to_output_schema(
            "push", charts.received_bars(inbox.read()), "end_time", "close"
        ),
        *[
            to_output_schema("store", table.read(), "end_time", "close")
            for table in sinks.bar_tables.values()
        ],
        to_output_schema(
            "ratio", charts.ratio_chart(sinks.ratios.read(), points=1), "time", "ratio"
        ),
    ]
    return functools.reduce(DataFrame.unionByName, output_dfs)


def socket_to_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream socket frames through the bridge and the application, and return the bar and ratio chart data."""
    workspace = Workspace(spark, out_dir)
    run = Run(workspace.checkpoint)
    topic = workspace.topic("topic", BRIDGED_MESSAGE)
    inbox, sinks = _create_outputs(workspace)
    publish_json_frames(
        stream_table(spark, data_dir, "socket_frames"), topic, run.part("bridge")
    ).awaitTermination()
    run_market_app(topic.stream(), sinks, run, AppSettings(ratio_per_bar=True))

    bar_panel = charts.live_bars(decode_bars(inbox.read())).select(
        lit("bars").alias("panel"), col("end_time").alias("time"), *OHLC_COLUMNS
    )
    ratio_panel = charts.ratio_chart(sinks.ratios.read()).select(
        lit("ratio").alias("panel"), "time", "ratio"
    )
    return bar_panel.unionByName(ratio_panel, allowMissingColumns=True)


def _create_outputs(workspace: Workspace) -> tuple[Table, OutputSinks]:
    inbox = workspace.table("inbox", INBOX_SCHEMA)
    return inbox, OutputSinks(
        make_inbox_receiver(inbox),
        workspace.bar_tables(DEFAULT_PAIR.legs),
        workspace.ratio_table(),
    )
