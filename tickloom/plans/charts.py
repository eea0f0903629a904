"""Jobs that serve the dashboard's charts and ticker board."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import charts
from tickloom.operators.revisions import get_latest_n_current_rows
from tickloom.sources.inputs import read_bars, read_ratios, read_table, stream_table
from tickloom.sources.workspace import Workspace
from tickloom.streaming import views
from tickloom.streaming.runtime import Run


def ratio_chart_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 36 points per pair from the ratio store."""
    return charts.ratio_chart(
        get_latest_n_current_rows(
            read_table(spark, data_dir, "ratio_log"), "time", charts.CHART_POINTS
        )
    )


def ratio_chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each pair's history to at most four points per half-hour, preserving the shape of the series."""
    return charts.downsample_ratios(read_ratios(spark, data_dir))


def period_chart_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's 36 latest 15-minute bars. Pushed messages take precedence over stored bars."""
    received_bars = charts.received_bars(
        read_table(spark, data_dir, "bar_messages", spread=True)
    )
    return charts.period_chart(read_bars(spark, data_dir), received_bars)


def stream_live_bar_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream bar messages and upsert each product's latest 36 bars into the live chart's table."""
    workspace = Workspace(spark, out_dir)
    view = workspace.snapshot("live-bars", views.LIVE_BAR)
    views.upsert_live_bars(
        stream_table(spark, data_dir, "bar_messages"), view, Run(workspace.checkpoint)
    ).awaitTermination()
    return view.read().drop("message_id")


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the topic and upsert each product's last price, best bid and ask, and 24-hour growth."""
    workspace = Workspace(spark, out_dir)
    board = workspace.snapshot("board", views.BOARD_QUOTE)
    messages = stream_table(spark, data_dir, "feed_messages")
    views.upsert_quote_board(
        messages, board, Run(workspace.checkpoint)
    ).awaitTermination()
    return board.read().drop("sequence", "msg_offset")
