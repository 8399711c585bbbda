"""Exactly-once warehouse sink: deduplicate redelivered rows and publish batches idempotently."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from studymart.sources.scratch import scratch_scope
from studymart.sources.warehouse import Draft, Warehouse


def deduplicate_submissions(feed: DataFrame) -> DataFrame:
    """Deduplicate on `submission_id`, with no watermark since duplicates can arrive at any time."""
    return feed.dropDuplicates(["submission_id"])


def publish_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[Draft, DataFrame], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that publishes one release per micro-batch.

    The release commits the batch id along with its tables. When Spark replays the last batch after
    a crash, it was either already committed and is skipped, or was never visible to readers.
    The checkpoint is stored in the warehouse under `stream_name`, so a restart resumes from it.

    `every` is the trigger interval, such as "5 minutes". If omitted, the query processes all
    available data and stops.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = warehouse.draft()
        if batch_id <= draft.base.last_batches.get(stream_name, -1):
            # Spark only commits streaming state for batches that are fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(warehouse.spark):
            write_batch(draft, batch_df)
        draft.publish({stream_name: batch_id})

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(publish_batch)
        .option("checkpointLocation", f"{warehouse.root}/streams/{stream_name}")
        .trigger(**trigger)
        .start()
    )
