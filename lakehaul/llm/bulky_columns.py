"""Late materialization: keep a large column, such as token IDs, out of the shuffles that determine row placement.

The column stays in its Parquet files and rows carry only a pointer (file path and row index). The rows are later
repartitioned by file to read it back. A join would have to shuffle the column itself or broadcast all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehaul.llm.files import open_random_access
from lakehaul.llm.workers import SLICE_BYTES, Batches, find_equal_runs
from lakehaul.scratch import materialize_as_parquet

ROW_POINTER_COLUMNS = ("stored_file", "stored_row")
_ROWS_PER_READ = 256


def offload_column(df: DataFrame, column: str, zstd_level: int = 3) -> DataFrame:
    """Materialize `df` as Parquet and return it with `column` replaced by `ROW_POINTER_COLUMNS`."""
    pointer_exprs = [
        "_metadata.file_path AS stored_file",
        "_metadata.row_index AS stored_row",
    ]
    return (
        materialize_as_parquet(df, column, zstd_level)
        .selectExpr("*", *pointer_exprs)
        .drop(column)
    )


def sort_by_row_pointer(df: DataFrame) -> DataFrame:
    """Repartition by file and sort each partition by row pointer, as `restore_column` requires."""
    # Set the partition count explicitly: the size of these narrow rows does not reflect the data they point to.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(
        n_partitions, F.xxhash64("stored_file")
    ).sortWithinPartitions(*ROW_POINTER_COLUMNS)


def restore_column(column: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Restore `column` within a partition from `sort_by_row_pointer`. Rows may have been dropped or duplicated."""
    slices = (
        batch[run]
        for batch in batches
        for run in find_equal_runs(
            batch["stored_file"].dictionary_encode().indices.to_numpy()
        )
    )
    for uri, file_batches in groupby(
        slices, lambda batch_slice: batch_slice["stored_file"][0].as_py()
    ):
        with open_random_access(unquote(uri)) as file:
            yield from _attach_file_values(
                pq.ParquetFile(file, buffer_size=SLICE_BYTES, pre_buffer=False),
                column,
                file_batches,
            )


def _attach_file_values(
    file: pq.ParquetFile, column: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Append `column` to the batches in a single pass over the file, buffering one small chunk at a time."""
    reader = file.iter_batches(_ROWS_PER_READ, columns=[column], use_threads=False)
    offset, values = 0, pa.array([])
    for batch in batches:
        while len(batch):
            row_indices = batch["stored_row"].to_numpy()
            while row_indices[0] >= offset + len(values):
                offset = offset + len(values)
                values = next(reader)[column]
            n_buffered = int(np.searchsorted(row_indices, offset + len(values)))
            yield batch[:n_buffered].append_column(
                column, values.take(row_indices[:n_buffered] - offset)
            )
            batch = batch[n_buffered:]
