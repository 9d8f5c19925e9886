"""Read incoming files as a stream and write each micro-batch to a lake table."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakehaul.functions.names import string_literal
from lakehaul.lake.table import StreamBatch
from lakehaul.storage import Storage

# Set maxFileAge high enough that old files are never skipped.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a stream.

    A job restarted with the same `folder` resumes from its checkpoint. Without an interval such as
    `"1 minute"`, the job processes all available input and then stops.
    """

    folder: str
    every: str | None = None


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Read the Parquet files under `path` recursively as a stream with an explicit schema.

    Files are read on arrival, which suits change feeds, where duplicates are harmless. To read only complete
    batches, see `stream_staged_batches`. `files_per_batch` keeps a backlog from becoming one huge micro-batch.
    """
    return (
        spark.readStream.schema(schema)
        .options(**_FILE_SOURCE_OPTIONS, maxFilesPerTrigger=files_per_batch)
        .parquet(path)
    )


def stream_staged_batches(
    spark: SparkSession,
    staging_dir: str,
    schema: StructType | str,
    job: Callable[[DataFrame, Progress], StreamingQuery],
    config: Progress,
) -> None:
    """Stream each complete batch in `staging_dir` through `job` as one micro-batch, in name order.

    A batch is a directory with a `_SUCCESS` marker: `staging_dir` itself, or one up to two levels below it. Spark's
    file source cannot see the marker or align micro-batches with directories, so the stream is restarted for each
    batch. The source's file log guarantees exactly-once processing; the ack files under `taken` only avoid rescans.
    """
    staging_storage = Storage(spark, staging_dir)
    ack_storage = Storage(spark, f"{config.folder}/taken")
    while True:
        processed_keys = set(ack_storage.names(ack_storage.root))
        markers = {}
        for depth in range(3):
            markers |= staging_storage.modification_times(
                f"{staging_storage.root}{'/*' * depth}/_SUCCESS"
            )
        for marker, modified_at in sorted(markers.items()):
            # Appending to a directory rewrites its marker, so it counts as a new batch.
            if (
                batch_key := sha256(f"{marker} {modified_at}".encode()).hexdigest()
            ) not in processed_keys:
                batch_dir = marker.removesuffix("/_SUCCESS")
                stream_df = (
                    spark.readStream.schema(schema)
                    .options(**_FILE_SOURCE_OPTIONS)
                    .parquet(batch_dir)
                )
                job(stream_df, Progress(config.folder)).awaitTermination()
                ack_storage.create_once(f"{ack_storage.root}/{batch_key}", batch_dir)
        if not config.every:
            return
        time.sleep(
            spark.sql(f"SELECT INTERVAL {string_literal(config.every)}")
            .first()[0]
            .total_seconds()
        )


def start(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, StreamBatch], None],
    config: Progress,
    mode: str = "append",
) -> StreamingQuery:
    """Run `handler` on every micro-batch. After a restart, the last batch may be replayed with the same ID.

    The stream ID is stored in the checkpoint, so batches from a new checkpoint are never mistaken
    for replays from an old one.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, StreamBatch(stream_id or config.folder, batch_id))

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", config.folder
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
