"""Starting and running file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_TRIGGER = "10 minutes"


def with_trigger(writer: DataStreamWriter, available_now: bool,
                 interval: str = DEFAULT_TRIGGER) -> DataStreamWriter:
    """Run every ``interval`` (the ingest cadence), or once through everything
    landed so far (``available_now``, for back-fill and tests)."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


def kept_for(handler):
    """``handler`` with its micro-batch computed once for all of its actions."""

    def on_batch(df: DataFrame, epoch_id: int) -> None:
        df = df.persist()
        try:
            handler(df, epoch_id)
        finally:
            df.unpersist()

    return on_batch


def for_each_batch(stream: DataFrame, handler, checkpoint: str, available_now: bool,
                   name: str | None = None) -> StreamingQuery:
    """Start ``handler`` on the micro-batches of a stream of landed files.  Its actions
    read the files again, which costs less than to keep a large micro-batch in memory."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, available_now).start()


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for once-through queries to finish; re-raise any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
