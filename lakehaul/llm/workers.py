"""Utilities for running NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakehaul.scratch import new_scratch_path
from lakehaul.storage import Storage

SLICE_BYTES = 2 * 2**20
_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-tasks.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]
Schema = StructType | str


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, unless it is already importable from a ZIP."""
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if not _PACKAGE.is_dir() or any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        storage = Storage(spark, new_scratch_path(spark, "code"))
        storage.create_once(f"{storage.root}/{_ARCHIVE}", buffer.getvalue())
        sc.addPyFile(f"{storage.root}/{_ARCHIVE}")


def map_partitions(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: Schema
) -> DataFrame:
    """Apply `work` to each partition's Arrow batches. It must yield lists of columns in `schema` order.

    All operators run their Python code through this function. Spark keeps a separate pool of idle
    workers for each type of Python function, so mixing types in a job would hold memory for several pools.
    """
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Use the system allocator: Arrow's default pool retains freed memory, and workers are reused across tasks.
        pa.set_memory_pool(pa.system_memory_pool())
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: Schema,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `work` to each slice from `slice_batches` to limit memory use when rows are large."""
    return map_partitions(
        rows, lambda batches: map(work, slice_batches(batches, sized_by)), schema
    )


def slice_batches(
    batches: Batches, sized_by: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` in the `sized_by` column, not counting the last value."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch[sized_by]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def split_by_weight(weights: np.ndarray, max_weight: int) -> list[slice]:
    """Split items into contiguous slices that each total at most `max_weight`, not counting the last item."""
    return find_equal_runs(lengths_to_offsets(weights) // max_weight)


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return list(map(slice, boundaries, boundaries[1:])) if len(values) else []


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each item's start offset, the exclusive prefix sum of `lengths`."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return parent_indices, np.arange(len(parent_indices)) - np.repeat(
        lengths_to_offsets(lengths), lengths
    )
