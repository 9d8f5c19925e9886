from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lakehaul import Lake, WriteSettings
from lakehaul.jobs.erase import erase_keys, purge_history
from lakehaul.lake.maintenance import CleanupResult
from lakehaul.operators.frames import create_local_dataframe
from lakehaul.operators.joins import KeySet
from tests.support import local_path, list_parquet_files


@pytest.fixture
def table(spark, lake):
    lake.settings = WriteSettings(files_per_folder=1)
    table = lake.table("sales")
    for _ in range(2):
        table.replace(
            spark.range(0, 400, numPartitions=4).selectExpr(
                "id", "id DIV 10 AS account"
            )
        )
    return table


@pytest.fixture
def accounts(spark) -> KeySet:
    return KeySet.of(
        create_local_dataframe(
            spark, [(3,), (3,), (4,), (999,), (None,)], "account bigint"
        ),
        ["account"],
    )


def test_purge_removes_erased_rows_from_disk_after_grace_period(clock, table, accounts):
    clock.advance(seconds=30)
    erase_result = erase_keys(table, accounts)
    assert (erase_result.rows_erased, erase_result.keys_erased) == (20, 2)
    assert not purge_history(table, erase_result.version).is_complete

    clock.advance(hours=1)
    assert purge_history(table, erase_result.version).is_complete
    accounts_on_disk = pq.read_table(list_parquet_files(table.folder))[
        "account"
    ].to_pylist()
    assert len(accounts_on_disk) == 380
    assert not {3, 4} & set(accounts_on_disk)


def test_purge_is_incomplete_until_files_from_earlier_runs_are_deleted(
    spark, clock, table, accounts
):
    clock.advance(hours=1)
    reopened_table = Lake(
        spark, table.lake.storage.root, namespace=None, clock=clock
    ).table(table.name)
    erase_result = erase_keys(reopened_table, accounts)
    clock.advance(hours=1)
    purge_result = purge_history(reopened_table, erase_result.version)
    assert not purge_result.is_complete
    pending_files = spark.read.parquet(purge_result.expiry.files.removal_list).collect()
    assert (len(pending_files), purge_result.leftovers) == (
        5,
        CleanupResult(files_waiting=5),
    )
    assert not purge_history(reopened_table, erase_result.version).is_complete

    for file in pending_files:
        local_path(file.file_path).unlink()
    assert purge_history(reopened_table, erase_result.version).is_complete
