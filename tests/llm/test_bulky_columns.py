from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from lakehaul.llm.bulky_columns import (
    ROW_POINTER_COLUMNS,
    sort_by_row_pointer,
    restore_column,
    offload_column,
)
from tests.llm.support import map_with_lost_tasks
from tests.support import to_multiset, session_settings

SMALL_FILES_AND_BATCHES = {
    "spark.sql.files.maxRecordsPerFile": "900",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
}


def test_restores_offloaded_values_after_filtering_and_duplicating_rows(spark):
    def restore_values(batches):
        return (
            batch.select(["id", "value"]).columns
            for batch in restore_column("value", batches)
        )

    def filter_and_duplicate(df):
        return df.where("id NOT BETWEEN 100 AND 800").union(df.where("id % 1000 = 999"))

    source_df = spark.range(3_000, numPartitions=2).selectExpr(
        "id", "IF(id % 9 = 0, NULL, repeat(id, id % 5)) AS value"
    )
    with session_settings(spark, SMALL_FILES_AND_BATCHES):
        offloaded_df = offload_column(source_df, "value")
        assert offloaded_df.columns == ["id", *ROW_POINTER_COLUMNS]
        restored_df = map_with_lost_tasks(
            sort_by_row_pointer(filter_and_duplicate(offloaded_df)),
            restore_values,
            "id long, value string",
        )
        assert to_multiset(restored_df) == to_multiset(filter_and_duplicate(source_df))


def test_restore_handles_multiple_row_groups_and_special_characters_in_file_name(
    tmp_path,
):
    path = tmp_path / "50% of a table.parquet"
    pq.write_table(pa.table({"value": range(0, -2_000, -1)}), path, row_group_size=300)
    row_indices = [0, 255, 256, 299, 300, 300, 1_999]
    pointers = pa.record_batch(
        [[path.as_uri()] * len(row_indices), row_indices],
        names=list(ROW_POINTER_COLUMNS),
    )
    restored = pa.Table.from_batches(
        restore_column("value", [pointers[:0], pointers[:3], pointers[3:]])
    )
    assert restored["value"].to_pylist() == [-index for index in row_indices]
