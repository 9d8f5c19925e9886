"""Test streaming jobs over multiple input batches, including a crash between the commit and the checkpoint."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException

from lakehaul.lake.table import LakeTable
from lakehaul.operators.frames import create_local_dataframe
from lakehaul.streaming.jobs import append_batches
from lakehaul.streaming.runner import Progress, stream_staged_batches, read_file_stream
from tests.support import to_multiset, local_path

FEED_SCHEMA = "change_id bigint, op string, id bigint, value string"


@pytest.fixture(params=["by batch", "by file"])
def deliver(spark, lake, tmp_path, request) -> Callable[..., None]:
    landing = lake.staging("landing")
    config = Progress(str(tmp_path / "progress"))

    def run(job: Callable, schema: str) -> None:
        if request.param == "by batch":
            stream_staged_batches(spark, landing.folder, schema, job, config)
        else:
            job(
                read_file_stream(spark, landing.folder, schema), config
            ).awaitTermination()

    def stage_and_run(
        job: Callable,
        schema: str,
        rows: list[tuple],
        crash_after_commit_to: LakeTable | None = None,
    ):
        landing.add(create_local_dataframe(spark, rows, schema).coalesce(1))
        if crash_after_commit_to:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(crash_after_commit_to, "register", _crash)
                run(job, schema)
        run(job, schema)

    return stage_and_run


def _crash() -> None:
    raise OSError("power cut")


def test_batches_are_appended_exactly_once(spark, lake, deliver):
    table = lake.table("numbers")

    def start_job(stream, config):
        return append_batches(stream, table, config)

    deliver(start_job, "id int", [(1,), (1,)])
    deliver(start_job, "id int", [(1,), (2,)], crash_after_commit_to=table)
    assert to_multiset(spark.table(table.catalog_name)) == to_multiset(
        [(1,), (1,), (1,), (2,)]
    )
    assert [version.operation for version in table.history()] == [
        "create",
        "append",
        "append",
    ]


def test_commits_one_version_per_complete_batch_and_defers_incomplete_batch(
    spark, lake, tmp_path
):
    table = lake.table("numbers")
    landing = lake.staging("landing")
    batches = [
        landing.add(spark.range(0, n_rows, numPartitions=n_rows))
        for n_rows in (1, 5, 3)
    ]
    success_marker = local_path(batches[1]) / "_SUCCESS"

    def run_stream() -> list[tuple[str, int]]:
        def start_job(stream, config):
            return append_batches(stream, table, config, compact_at=3)

        stream_staged_batches(
            spark,
            landing.folder,
            "id bigint",
            start_job,
            Progress(str(tmp_path / "progress")),
        )
        return [
            (version.operation, version.size.n_rows) for version in table.history()[1:]
        ]

    success_marker.unlink()
    assert run_stream() == [("append", 1), ("append", 4)]
    success_marker.touch()
    assert (
        run_stream()
        == run_stream()
        == [("append", 1), ("append", 4), ("append", 9), ("compact", 9)]
    )


def test_batch_completed_or_extended_between_runs_is_appended_once(
    spark, lake, tmp_path, monkeypatch
):
    table = lake.table("numbers")
    config = Progress(str(tmp_path / "progress"))
    table.create(spark.range(0).schema)

    def stage_and_run(batch_name: str, start_id: int) -> None:
        spark.range(start_id, start_id + 2).write.parquet(
            f"{tmp_path}/landing/{batch_name}", mode="append"
        )
        stream_staged_batches(
            spark,
            f"{tmp_path}/landing",
            "id long",
            lambda stream, job_config: append_batches(stream, table, job_config),
            config,
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(table, "register", _crash)
        stage_and_run("b", 0)
    stage_and_run("a", 2)
    stage_and_run("a", 4)
    assert to_multiset(table.read()) == to_multiset(spark.range(6))
    assert table.version().number == 4
