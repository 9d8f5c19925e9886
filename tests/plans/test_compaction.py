from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame

from lakehaul.lake.writer import TARGET_FILE_BYTES
from lakehaul.operators.frames import create_local_dataframe
from lakehaul.plans.compaction import pack_files
from lakehaul.queries.billing import read
from lakehaul.queries.files import compaction_plan


def assert_is_tight_packing(
    plan_df: DataFrame, files: list[tuple], group_bytes: int
) -> None:
    """Assert each file appears once, multi-file groups fit the limit, and no two groups of a table fit in one."""
    assignments = plan_df.select(
        "target_name", "file_path", "size_bytes", "group_no"
    ).collect()
    assert sorted(row[:3] for row in assignments) == sorted(files)
    groups_by_table = defaultdict(lambda: defaultdict(list))
    for row in assignments:
        groups_by_table[row.target_name][row.group_no].append(row.size_bytes)
    for groups in groups_by_table.values():
        assert sorted(groups) == list(range(len(groups)))
        assert all(
            len(sizes) == 1 or sum(sizes) <= group_bytes for sizes in groups.values()
        )
        assert (
            len(groups) == 1 or sum(sorted(map(sum, groups.values()))[:2]) > group_bytes
        )


@pytest.mark.parametrize("data", ["usual_data", "awkward_data", "empty_data"])
def test_bin_packs_current_files_of_each_table(spark, request, data):
    data_dir = request.getfixturevalue(data)
    versions = (
        read(spark, data_dir, "table_versions")
        .select("target_name", "version_id")
        .collect()
    )
    target_by_current_version = {
        version_id: target for target, version_id in dict(sorted(versions)).items()
    }
    version_files = read(spark, data_dir, "version_files").collect()
    files = [
        (target_by_current_version[version_id], path, size)
        for version_id, path, size in version_files
        if version_id in target_by_current_version
    ]
    assert_is_tight_packing(compaction_plan(spark, data_dir), files, TARGET_FILE_BYTES)


def test_bin_packs_random_file_sizes_across_skewed_tables(spark, as_if_large):
    rng, files = random.Random(1), []
    for table_index, n_files in enumerate(
        [5000, *(rng.randint(1, 80) for _ in range(300))]
    ):
        max_size = rng.choice([0, 20, 100, 350, 600, 1500])
        sizes = [
            rng.choice([rng.randint(0, max_size), 1000 // rng.randint(1, 20)])
            for _ in range(n_files)
        ]
        files += [
            (f"table {table_index}", f"file {file_index}", size)
            for file_index, size in enumerate(sizes)
        ]
    files_df = create_local_dataframe(
        spark, files, "target_name string, file_path string, size_bytes bigint"
    )
    assert_is_tight_packing(pack_files(files_df, 1000), files, 1000)
