"""Start streaming from a topic with existing history, backfilling it without blocking live bars."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickloom.operators.bars import (
    PARTIAL_BAR_SCHEMA,
    build_partial_bars,
    merge_partial_bars,
)
from tickloom.operators.messages import decode_valid_ticks
from tickloom.schemas import BAR_KEY, LONG, build_schema
from tickloom.sources.logs import BatchLog
from tickloom.sources.tables import Snapshot
from tickloom.sources.topics import SeekableSource
from tickloom.sources.workspace import Workspace
from tickloom.streaming.bars import DEFAULT_TIMING, BarTiming
from tickloom.streaming.runtime import Run


@dataclass(frozen=True)
class SplicedBars:
    """A merge-on-read table of partial bars, written concurrently by a stream and a backfill.

    `start` stores the cutover offset between the two, so a merged bar is the same wherever the cutover falls in it.
    """

    start: Snapshot
    live: BatchLog
    retained: Snapshot

    @classmethod
    def in_workspace(cls, workspace: Workspace, name: str = "bars") -> "SplicedBars":
        """Return the named table in the workspace."""
        return cls(
            workspace.snapshot(f"{name}/start", build_schema(offset=LONG)),
            workspace.log(
                f"{name}/live",
                build_schema(PARTIAL_BAR_SCHEMA, batch_id=LONG),
                BAR_KEY,
                dated_by="start_time",
            ),
            workspace.snapshot(f"{name}/retained", PARTIAL_BAR_SCHEMA),
        )

    def read(self) -> DataFrame:
        """Return the current merged bars with their `live_ticks` and `retained_ticks` counts."""
        live_bars = self.live.read().select(
            *PARTIAL_BAR_SCHEMA.names, col("ticks").alias("live_ticks")
        )
        partial_bars = live_bars.unionByName(
            self.retained.read().withColumn("live_ticks", lit(0))
        )
        retained_ticks = F.sum(col("ticks") - col("live_ticks")).alias("retained_ticks")
        return merge_partial_bars(
            partial_bars, [F.sum("live_ticks").alias("live_ticks"), retained_ticks]
        )


def stream_with_backfill(
    topic: SeekableSource,
    bars: SplicedBars,
    run: Run,
    timing: BarTiming = DEFAULT_TIMING,
) -> None:
    """Stream bars from the latest offset as of the first run, while backfilling earlier messages.

    Late ticks are never dropped. A restart resumes the stream and reruns the backfill only if it did not finish.
    """
    if bars.start.current_folder() is None:
        bars.start.replace(
            bars.start.spark.range(1).select(
                lit(topic.latest_offset()).cast(LONG).alias("offset")
            )
        )
    cutover_offset = bars.start.read().first().offset

    def write_batch(ticks: DataFrame, batch_id: int) -> None:
        bars.live.append(build_partial_bars(ticks, timing.width), batch_id)

    query = run.each_batch(
        decode_valid_ticks(topic.stream(after=cutover_offset)),
        write_batch,
        timing.store_every,
    )
    try:
        if bars.retained.current_folder() is None:
            bars.retained.replace(
                build_partial_bars(
                    decode_valid_ticks(topic.read(until=cutover_offset)), timing.width
                )
            )
        query.awaitTermination()
    finally:
        query.stop()
