"""Tests for incremental loads from a real database that rewrite only some folders of a multi-folder table."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pytest

from lakehaul import DateWindow, FrameSource, JdbcSource, JdbcTable, WriteSettings
from lakehaul.errors import EmptySource
from lakehaul.jobs import refresh
from lakehaul.lake.table import LakeTable
from lakehaul.operators.frames import union_all
from lakehaul.queries import refresh as expected
from lakehaul.queries.billing import RUN_DATE, read
from lakehaul.sources import partial
from lakehaul.testing import EmbeddedDatabase
from tests.support import assert_matches_sql, to_multiset

JOBS = [
    (
        refresh.reload_window,
        ("sold_on", DateWindow("{hoje-3d}", "{hoje}"), RUN_DATE),
        expected.INCREMENTAL_LOAD_SQL,
    ),
    (
        refresh.upsert_modified,
        (["invoice_id"], "modified_at"),
        expected.UPSERT_SINCE_WATERMARK_SQL,
    ),
    (refresh.sync_deletes, (["invoice_id"],), expected.SYNC_SOURCE_DELETES_SQL),
    (
        refresh.repair_drift,
        ("invoice_id", "total", "modified_at"),
        expected.REPAIR_DRIFTED_CHUNKS_SQL,
    ),
]


@pytest.fixture(scope="module")
def invoices(spark, usual_data) -> Iterator[JdbcSource]:
    with EmbeddedDatabase(spark) as source:
        source.create_table(
            "Erp.Billing.Invoices",
            read(spark, usual_data, "invoices"),
            indexes=["invoice_id"],
        )
        yield JdbcSource(
            JdbcTable.open(spark, source.database, "Erp.Billing.Invoices"),
            "invoice_id",
            connections=3,
        )


@pytest.fixture
def stale(spark, lake, usual_data) -> LakeTable:
    lake.settings = WriteSettings(files_per_folder=2)
    table = lake.table("invoices")
    table.replace(
        read(spark, usual_data, "lake_invoices").repartitionByRange(8, "invoice_id")
    )
    return table


@pytest.mark.parametrize(
    ("job", "arguments", "sql"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_job_matches_reference_sql_and_is_idempotent(
    spark, usual_data, stale, invoices, job, arguments, sql
):
    job(stale, invoices, *arguments)
    assert stale.version().number == 2
    assert_matches_sql(spark.table(stale.catalog_name), sql, usual_data)
    job(stale, invoices, *arguments)
    assert_matches_sql(stale.read(), sql, usual_data)


def test_interrupted_backfill_can_be_restarted(spark, usual_data, stale, invoices):
    first_run_date = RUN_DATE - timedelta(days=6)
    backfill_predicate = "sold_on BETWEEN '2024-03-08' AND '2024-03-14'"
    source_df = (
        read(spark, usual_data, "invoices").where(backfill_predicate).drop("channel")
    )
    expected_rows = to_multiset(
        stale.read().where(f"({backfill_predicate}) IS NOT TRUE")
    ) + to_multiset(source_df)

    refresh.backfill_days(
        stale,
        invoices,
        "sold_on",
        "total",
        first_run_date,
        first_run_date + timedelta(days=1),
    )
    report = refresh.backfill_days(
        stale, invoices, "sold_on", "total", first_run_date, RUN_DATE, days_per_commit=4
    )
    assert to_multiset(stale.read()) == expected_rows
    assert max(report.collect()).rows_after == expected_rows.total()


def test_sync_deletes_rejects_empty_source(stale):
    with pytest.raises(EmptySource):
        refresh.sync_deletes(
            stale, FrameSource(stale.read().where("false")), ["invoice_id"]
        )
    assert stale.version().number == 1


@pytest.mark.parametrize("from_database", [False, True])
def test_repair_fetches_only_drifted_chunks_when_many_differ(
    spark, lake, source, monkeypatch, from_database
):
    df = spark.range(1000).selectExpr(
        "id", "1 AS amount", "0 AS edit", "'source' AS origin"
    )
    table = lake.table("numbers")
    table.replace(df.where("id % 20 != 5").replace("source", "lake"))
    data_source = FrameSource(df)
    patch_target = FrameSource
    reader_name = "fetch_keys"
    if from_database:
        source.create_table("Erp.dbo.Numbers", df)
        data_source = JdbcSource(
            JdbcTable.open(spark, source.database, "Erp.dbo.Numbers"), "id"
        )
        patch_target, reader_name = partial, "read_splits"
        monkeypatch.setattr(partial, "_SPANS_PER_JOB", 20)
    fetched_dfs = []
    fetch = getattr(patch_target, reader_name)
    monkeypatch.setattr(
        patch_target,
        reader_name,
        lambda *args: fetched_dfs.append(fetch(*args)) or fetched_dfs[-1],
    )

    report = refresh.repair_drift(
        table, data_source, "id", "amount", "edit", keys_per_chunk=10
    )
    assert sorted(chunk.chunk_id for chunk in report.collect()) == list(
        range(0, 100, 2)
    )
    assert (
        to_multiset(union_all(fetched_dfs))
        == to_multiset(table.read().where("origin = 'source'"))
        == to_multiset(df.where("id % 20 < 10"))
    )
    assert table.read().count() == 1000
