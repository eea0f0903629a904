"""Forward frames from the exchange's socket to the message topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.messages import encode_frames
from tickloom.schemas import BINARY, LONG, TIME, build_schema
from tickloom.sources.topics import Topic
from tickloom.streaming.runtime import Run

BRIDGED_MESSAGE = build_schema(frame_id=LONG, received_at=TIME, value=BINARY)


def publish_json_frames(frames: DataFrame, topic: Topic, run: Run) -> StreamingQuery:
    """Encode JSON frames in the wire format and publish them, skipping non-JSON frames."""
    return run.start(topic.publisher(encode_frames(frames)))
