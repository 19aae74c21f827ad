"""Micro-batch stream processing backed by stored tables.

Scores and their duplicates can arrive months late and must still be handled, which rules out
watermarks. Without one, Spark's state store would grow unbounded, so the jobs keep their state in
Parquet tables and read only the month or student-range partitions that a batch affects.

After a restart, Spark replays the unfinished batch. Each job is idempotent: it either computes
its changes from the stored state or records the last applied batch ID in a table's commit marker.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame

from headway.sources.files import Folder

# Each batch adds files to the partitions it touches, so process backlogs in large batches.
FILES_PER_BATCH = 10_000


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    poll_seconds: int | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, resuming from ``checkpoint``.

    Returns once all files available at startup are processed. With ``poll_seconds``, polls for
    new files until the stream is stopped.
    """
    # Batch numbers reset if the checkpoint is lost, so prefix a stream ID to keep them unique.
    stream_id = Folder(stream.sparkSession, checkpoint).first_text(
        "stream_id", uuid4().hex
    )
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .foreachBatch(
            lambda df, batch_number: process_batch(df, f"{stream_id}:{batch_number}")
        )
    )
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
