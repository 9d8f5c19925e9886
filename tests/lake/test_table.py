from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakehaul import Lake, WriteSettings
from lakehaul.errors import (
    CommitConflict,
    DamagedTable,
    NameCollision,
    SchemaMismatch,
    UnknownVersion,
)
from lakehaul.lake.edits import delete_where
from lakehaul.lake.history import compute_version_stats
from lakehaul.lake.maintenance import compact
from tests.support import to_multiset, list_version_files, list_parquet_files


@pytest.fixture
def four_files(spark, lake):
    """Create a table with IDs 0 to 399 split across four files, one per folder."""
    lake.settings = WriteSettings(files_per_folder=1)
    table = lake.table("numbers")
    table.replace(
        spark.range(0, 400, numPartitions=4).selectExpr("id", "id % 7 AS value")
    )
    return table


def test_time_travel_by_version_and_timestamp(spark, lake, clock):
    table = lake.table("numbers")
    v1 = table.replace(spark.range(3))
    clock.advance(hours=1)
    v2 = table.replace(spark.range(5).selectExpr("STRING(id) AS text"))

    reopened_table = Lake(spark.newSession(), lake.storage.root).table("Numbers")
    assert reopened_table.history() == [v1, v2]
    assert (v2.number, v2.operation, v2.size.n_rows, v2.committed_at) == (
        2,
        "replace",
        5,
        clock.now,
    )
    assert to_multiset(reopened_table.read(1)) == to_multiset(spark.range(3))
    assert reopened_table.version(as_of=clock.now - timedelta(microseconds=1)) == v1
    assert reopened_table.version(as_of=clock.now) == reopened_table.version() == v2


def test_read_rejects_unknown_versions(spark, lake, clock):
    table = lake.table("numbers")
    with pytest.raises(UnknownVersion):
        table.read()
    table.replace(spark.range(1))
    for read_options in (
        {"version": 0},
        {"version": 2},
        {"as_of": clock.now - timedelta(seconds=1)},
    ):
        with pytest.raises(UnknownVersion):
            table.read(**read_options)


def test_rollback_restores_rows_and_schema_without_copying(spark, lake):
    table = lake.table("numbers")
    original_version = table.replace(spark.range(3))
    table.replace(spark.range(0).selectExpr("id", "id AS other"))
    assert spark.table(table.catalog_name).columns == ["id", "other"]

    restored_version = table.rollback(original_version.number)
    assert list_version_files(table, restored_version) == list_version_files(
        table, original_version
    )
    assert to_multiset(spark.table(table.catalog_name)) == to_multiset(spark.range(3))
    assert to_multiset(compute_version_stats(table, "id")) == to_multiset(
        [
            (1, "replace", 1, 3, 3, False),
            (2, "replace", 2, 0, None, False),
            (3, "rollback", 1, 3, 3, True),
        ]
    )


def test_table_remains_in_catalog_during_commit(spark, lake):
    table = lake.table("numbers")
    table.replace(spark.range(3))
    with ThreadPoolExecutor(1) as pool:
        commits = pool.submit(lambda: [table.rollback(1) for _ in range(15)])
        while not commits.done():
            assert spark.catalog.tableExists(table.catalog_name)
    assert commits.result()[-1].number == 16


def test_catalog_supports_special_characters_in_table_and_column_names(spark, lake):
    table = lake.table("Preço Médio/../x")
    table.replace(spark.range(2).toDF("a.b `c`"))
    assert spark.table(table.catalog_name).columns == ["a.b `c`"]
    assert [listed_table.name for listed_table in lake.tables()] == ["preço médio/../x"]


def test_write_settings_are_persisted_with_table(spark, lake):
    table = lake.table("numbers")
    table.replace(spark.range(10))
    lake.settings = WriteSettings(codec="snappy")
    table.append(spark.range(10))
    codecs = {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in list_parquet_files(table.folder)
    }
    assert codecs == {"ZSTD"}
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table.catalog_name}").collect())
    assert WriteSettings().table_properties.items() <= properties.items()


def test_failed_write_leaves_files_and_rows_unchanged(spark, lake):
    table = lake.table("numbers")
    table.replace(spark.range(3))
    files_before = list_parquet_files(table.folder)
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(spark.range(100).selectExpr("1 / (id - 99) AS id"))
    assert list_parquet_files(table.folder) == files_before
    assert to_multiset(spark.table(table.catalog_name)) == to_multiset(spark.range(3))


def test_task_retries_do_not_duplicate_rows(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(0, 100_000, numPartitions=2)
    table = lake.table("numbers")
    version = table.replace(
        df.mapInArrow(fail_first_attempt, df.schema), row_bytes=10_000
    )
    assert (version.size.n_rows, version.size.n_files) == (
        100_000,
        len(list_parquet_files(table.folder)),
    )
    assert to_multiset(table.read()) == to_multiset(df)


def test_empty_partition_produces_no_file(spark, lake):
    table = lake.table("numbers")
    table.replace(spark.range(0, 100, numPartitions=2).where("id >= 50"))
    assert len(list_parquet_files(table.folder)) == 1


def test_size_stats_are_accurate_for_many_files(spark, lake):
    size = lake.table("numbers").replace(spark.range(0, 1000, numPartitions=40)).size
    data_files = list_parquet_files(lake.storage.root)
    assert (size.n_files, size.n_bytes, size.n_rows) == (
        40,
        sum(path.stat().st_size for path in data_files),
        1000,
    )


def test_delete_without_matches_rewrites_no_files(four_files):
    files_before = list_version_files(four_files)
    assert (
        list_version_files(four_files, delete_where(four_files, F.expr("id < 0")))
        == files_before
    )


def test_rewrite_of_stale_version_raises_commit_conflict(spark, four_files):
    base_version = four_files.version()
    four_files.append(spark.range(1).selectExpr("id", "id AS value"))
    files_before = list_parquet_files(four_files.folder)
    with pytest.raises(CommitConflict):
        four_files.rewrite(
            "delete", F.expr("id = 0"), lambda df: df.where("id > 0"), base=base_version
        )
    assert four_files.read().count() == 401
    assert list_parquet_files(four_files.folder) == files_before


def test_rewrite_retries_after_concurrent_commit(spark, four_files):
    pending_appends = [spark.range(0, 2).selectExpr("id", "id AS value")]

    def delete_with_concurrent_append(df):
        if pending_appends:
            four_files.append(pending_appends.pop())
        return df.where("id > 0")

    assert (
        four_files.rewrite(
            "delete", F.expr("id = 0"), delete_with_concurrent_append
        ).number
        == 3
    )
    assert to_multiset(four_files.read().select("id")) == to_multiset(
        spark.range(1, 400)
    ) + to_multiset([(1,)])


def test_reads_do_not_open_superseded_files(spark, four_files):
    files_before = list_version_files(four_files)
    delete_where(four_files, F.expr("id = 0"))
    [superseded_file] = files_before - list_version_files(four_files)
    # Deliberately corrupt the file so that any attempt to read it fails.
    superseded_file.write_bytes(b"not Parquet")
    for df in (four_files.read(), spark.table(four_files.catalog_name)):
        assert df.agg(F.sum("id")).first()[0] == sum(range(400))


def test_view_and_commit_log_omit_data_file_names(spark, lake, four_files):
    version = delete_where(four_files, F.expr("id IN (0, 399)"))
    view_ddl = spark.sql(f"SHOW CREATE TABLE {four_files.catalog_name}").first()[0]
    assert "part-0" not in view_ddl + lake.storage.read_text(
        four_files.log.path(version.number)
    )
    assert to_multiset(
        spark.table(four_files.catalog_name).select("id")
    ) == to_multiset(spark.range(1, 399))


def test_write_respects_files_per_folder_limit(spark, lake):
    lake.settings = WriteSettings(files_per_folder=3)
    version = lake.table("numbers").replace(spark.range(0, 80, numPartitions=8))
    assert [segment.size.n_files for segment in version.segments] == [3, 3, 2]


def test_untracked_files_in_live_folder_are_ignored(spark, lake, four_files):
    other_table = lake.table("other")
    other_table.replace(four_files.read())
    expected = to_multiset(four_files.read())
    live_file = min(list_version_files(four_files))
    # Simulate untracked files: a file from another write, a renamed copy, and a non-Parquet file.
    shutil.copy(min(list_version_files(other_table)), live_file.parent)
    shutil.copy(live_file, live_file.with_name(f"copy-of-{live_file.name}"))
    live_file.with_name("a.parquet").write_bytes(b"not Parquet")

    assert (
        to_multiset(four_files.read())
        == to_multiset(spark.table(four_files.catalog_name))
        == expected
    )
    compact(four_files)
    assert to_multiset(four_files.read()) == expected


def test_compaction_aborts_on_row_count_mismatch(four_files):
    min(list_version_files(four_files)).unlink()
    with pytest.raises(DamagedTable, match="300 rows, but 400"):
        compact(four_files)
    assert (
        four_files.version().number,
        len(list_parquet_files(four_files.folder)),
    ) == (1, 3)


def test_files_are_near_target_size_without_row_size_estimate(spark, lake):
    lake.settings = WriteSettings(target_file_bytes=250_000)
    table = lake.table("numbers")
    df = spark.range(0, 200_000, numPartitions=1).selectExpr("xxhash64(id) AS id")
    for _ in range(2):
        table.replace(df)
        _remainder, *sizes = sorted(
            path.stat().st_size for path in list_version_files(table)
        )
        assert sizes == pytest.approx([250_000] * 6, rel=0.05)
    assert to_multiset(table.read(1)) == to_multiset(df)


def test_new_session_discovers_all_tables(spark, lake):
    for name in ("first", "second"):
        Lake(spark, lake.storage.root, namespace=None).table(name).replace(
            spark.range(len(name))
        )
    lake.staging("only_staged").add(spark.range(1))
    new_session = spark.newSession()
    for _ in range(2):
        reopened_lake = Lake.open(
            new_session, lake.storage.root, namespace=lake.namespace
        )
    assert [
        view.tableName
        for view in new_session.sql(f"SHOW TABLES IN {lake.namespace}").collect()
    ] == ["first", "second"]
    assert (
        new_session.sql(f"SELECT count(*) FROM {lake.namespace}.second").first()[0] == 6
    )
    assert [table.version().number for table in reopened_lake.tables()] == [1, 1]


def test_concurrent_appends_all_commit(spark, lake):
    lake.table("numbers").create(spark.range(0).schema)

    def append(start: int) -> int:
        table = Lake(spark, lake.storage.root, namespace=lake.namespace).table(
            "numbers"
        )
        return table.append(spark.range(start, start + 10, numPartitions=1)).number

    with ThreadPoolExecutor(6) as pool:
        assert sorted(pool.map(append, range(0, 60, 10))) == [2, 3, 4, 5, 6, 7]
    assert to_multiset(spark.table(lake.table("numbers").catalog_name)) == to_multiset(
        spark.range(60)
    )


def test_append_rejects_mismatched_schema(spark, four_files):
    with pytest.raises(SchemaMismatch):
        four_files.append(spark.range(1).selectExpr("id", "'text' AS value"))


def test_rejects_different_source_with_same_flattened_name(spark, lake):
    table = lake.table("a_b_c_d")
    table.replace(spark.range(1), source_name="a_b.c.d")
    table.check_source("A_B.C.D")
    with pytest.raises(NameCollision):
        table.replace(spark.range(1), source_name="a.b_c.d")
