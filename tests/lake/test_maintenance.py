from __future__ import annotations

import shutil
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lakehaul import Lake, Retention, WriteSettings
from lakehaul.errors import UnknownVersion
from lakehaul.lake.edits import delete_where
from lakehaul.lake.inventory import Inventory, list_lake_files
from lakehaul.lake.maintenance import (
    CleanupResult,
    remove_orphan_files,
    compact,
    expire,
    maintain,
    remove_lake_orphan_files,
)
from lakehaul.lake.table import LakeTable
from tests.support import (
    to_multiset,
    list_version_files,
    local_path,
    list_parquet_files,
)


def make_incompressible_rows(spark, n_rows: int, n_files: int):
    """Return a DataFrame of incompressible rows, eight bytes each."""
    return spark.range(0, n_rows, numPartitions=n_files).selectExpr(
        "xxhash64(id) AS id"
    )


def write_uncommitted_file(table: LakeTable) -> str:
    """Write a data file that is tracked by this run but not referenced by any version, and return its path."""
    storage = table.lake.storage
    folder = storage.new_folder(table.data_folder)
    local_path(folder).mkdir()
    shutil.copy(
        list_parquet_files(table.data_folder)[0], local_path(folder) / "part-0.parquet"
    )
    storage.record_written(folder, ["part-0.parquet"])
    return f"{folder}/part-0.parquet"


def test_compacts_small_table_into_one_file(spark, lake):
    table = lake.table("numbers")
    table.replace(make_incompressible_rows(spark, 1000, 32))
    report = compact(table)
    assert (report.before.n_files, report.after.n_files) == (32, 1)
    assert (
        to_multiset(table.read())
        == to_multiset(table.read(1))
        == to_multiset(make_incompressible_rows(spark, 1000, 1))
    )


def test_compacted_files_are_near_target_size(spark, lake):
    lake.settings = WriteSettings(target_file_bytes=400_000)
    table = lake.table("numbers")
    original_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    table.replace(make_incompressible_rows(spark, 200_000, 30))
    compact(table)
    _remainder, *sizes = sorted(
        path.stat().st_size for path in list_version_files(table)
    )
    assert sizes and all(300_000 < size <= 400_000 for size in sizes)
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes") == original_partition_bytes
    )


def test_compaction_can_skip_well_sized_files(spark, lake):
    lake.settings = WriteSettings(target_file_bytes=100_000)
    table = lake.table("numbers")
    large_files = list_version_files(
        table, table.replace(make_incompressible_rows(spark, 20_000, 2))
    )
    table.append(make_incompressible_rows(spark, 50, 5))
    assert compact(table, rewrite_all=False).after.n_files == 3
    assert large_files < list_version_files(table)
    assert table.read().count() == 20_050


def test_compaction_preserves_concurrently_appended_rows(spark, lake, monkeypatch):
    table = lake.table("numbers")
    table.replace(spark.range(0, 100, numPartitions=4))

    def append_then_swap(*args, **kwargs):
        lake.table("numbers").append(spark.range(100, 110, numPartitions=1))
        return LakeTable.swap(table, *args, **kwargs)

    monkeypatch.setattr(table, "swap", append_then_swap)
    assert compact(table).after.n_files == 2
    assert to_multiset(table.read()) == to_multiset(spark.range(110))


@pytest.mark.parametrize(
    ("minutes", "keep", "expired"),
    [(0, 1, ()), (1, 1, (1,)), (9, 1, (1, 2)), (9, 2, (1,))],
)
def test_expires_versions_strictly_before_cutoff_and_retains_latest(
    spark, lake, clock, minutes, keep, expired
):
    table, start = lake.table("numbers"), clock.now
    for _ in range(3):
        table.replace(make_incompressible_rows(spark, 5, 1))
        clock.advance(minutes=1)
    expiry = expire(table, start + timedelta(minutes=minutes), keep)
    assert (expiry.versions, expiry.files) == (
        expired,
        CleanupResult(files_removed=len(expired)),
    )
    assert (
        len(list_parquet_files(table.folder))
        == len(table.history())
        == 3 - len(expired)
    )


def test_expired_version_is_unreadable_and_shared_files_are_retained(
    spark, lake, clock
):
    lake.settings = WriteSettings(files_per_folder=1)
    table = lake.table("numbers")
    first_version = table.replace(spark.range(0, 400, numPartitions=4))
    clock.advance(hours=1)
    delete_where(table, F.expr("id < 100"))
    assert expire(table, clock.now).files == CleanupResult(files_removed=1)
    assert (
        to_multiset(spark.table(table.catalog_name))
        == to_multiset(table.read())
        == to_multiset(spark.range(100, 400))
    )
    for read_options in ({"version": 1}, {"as_of": first_version.committed_at}):
        with pytest.raises(UnknownVersion):
            table.read(**read_options)


def test_expiry_refreshes_stale_catalog_first(spark, lake, clock, monkeypatch):
    table = lake.table("numbers")
    table.replace(spark.range(3))
    with monkeypatch.context() as crash_after_commit:
        crash_after_commit.setattr(table, "register", lambda: None)
        table.replace(spark.range(5))
    assert expire(table, clock.now + timedelta(hours=1)).versions == (1,)
    assert to_multiset(spark.table(table.catalog_name)) == to_multiset(spark.range(5))


def test_retention_requires_at_least_one_version(lake, clock):
    with pytest.raises(ValueError):
        expire(lake.table("numbers"), clock.now, keep=0)
    with pytest.raises(ValueError):
        Retention(keep_versions=0)


def test_removes_orphan_only_if_older_than_cutoff_and_not_dry_run(spark, lake, clock):
    table = lake.table("numbers")
    table.replace(make_incompressible_rows(spark, 5, 1))
    orphan_path = write_uncommitted_file(table)
    tomorrow = clock.now + timedelta(days=1)
    assert remove_orphan_files(table, clock.now - timedelta(days=1)) == CleanupResult()
    assert remove_orphan_files(table, tomorrow, dry_run=True).files_listed == 1
    assert lake.storage.exists(orphan_path)
    assert remove_orphan_files(table, tomorrow) == CleanupResult(files_removed=1)
    assert not lake.storage.exists(orphan_path)
    assert table.read().count() == 5


def test_removes_orphan_files_across_all_tables(spark, lake, clock):
    tables = [lake.table("first"), lake.table("second")]
    for table in tables:
        table.replace(make_incompressible_rows(spark, 5, 1))
    orphan_paths = [write_uncommitted_file(table) for table in tables]

    def run_cleanup(**options) -> list[str]:
        files_df = list_lake_files(lake)
        inventory = Inventory(lake)
        tomorrow = clock.now + timedelta(days=1)
        orphans_df = remove_lake_orphan_files(
            files_df,
            inventory.table_versions(),
            inventory.version_files(files_df),
            tomorrow,
            **options,
        )
        return sorted(file.file_path for file in orphans_df.collect())

    assert run_cleanup(dry_run=True, lake=lake) == orphan_paths
    assert len(list_parquet_files(lake.storage.root)) == 4
    assert run_cleanup(dry_run=False, lake=lake) == orphan_paths
    assert not any(map(lake.storage.exists, orphan_paths))
    assert [table.read().count() for table in tables] == [5, 5]


def test_files_from_previous_runs_are_listed_once_and_never_deleted(spark, lake, clock):
    lake.table("numbers").replace(make_incompressible_rows(spark, 50, 3))
    write_uncommitted_file(lake.table("numbers"))
    previous_run_files = list_parquet_files(lake.storage.root)

    clock.advance(days=4)
    table = Lake(spark, lake.storage.root, namespace=None, clock=clock).table("numbers")
    report = maintain(table)
    assert (
        report.expiry.versions,
        report.expiry.files.files_listed,
        report.orphans.files_listed,
    ) == ((1,), 3, 1)
    listed_files = spark.read.parquet(
        report.expiry.files.removal_list, report.orphans.removal_list
    ).collect()
    assert (
        sorted(local_path(file.file_path) for file in listed_files)
        == previous_run_files
    )
    assert remove_orphan_files(table, clock.now) == CleanupResult(files_waiting=4)
    assert all(path.exists() for path in previous_run_files)


@pytest.mark.parametrize("root", ["plain", "preço 100%"])
def test_untracked_files_in_live_folder_are_orphans_even_if_empty(
    spark, tmp_path, clock, root
):
    table = Lake(spark, str(tmp_path / root), namespace=None, clock=clock).table(
        "numbers"
    )
    table.replace(make_incompressible_rows(spark, 5, 1))
    [live_file] = list_version_files(table)
    untracked_files = {
        live_file.with_name("empty.parquet"): b"",
        live_file.with_name("copy.parquet"): live_file.read_bytes(),
    }
    for path, content in untracked_files.items():
        path.write_bytes(content)
    listed_files = spark.read.parquet(
        remove_orphan_files(table, clock.now + timedelta(days=1)).removal_list
    ).collect()
    assert {local_path(path): size for path, size in listed_files} == {
        path: len(data) for path, data in untracked_files.items()
    }


@pytest.mark.parametrize("root", ["with space", "preço+100%"])
def test_maintenance_preserves_live_files_when_root_has_special_characters(
    spark, tmp_path, clock, root
):
    table = Lake(spark, str(tmp_path / root), namespace=None, clock=clock).table(
        "numbers"
    )
    table.replace(make_incompressible_rows(spark, 50, 2))
    clock.advance(days=4)
    report = maintain(table)
    assert (report.expiry.files, report.orphans) == (
        CleanupResult(files_removed=2),
        CleanupResult(),
    )
    assert table.read().count() == 50
