"""The lake's journal of load runs: their arguments, source schema and outcome."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from lakehaul.lake.versions import new_id
from lakehaul.operators.frames import create_local_dataframe
from lakehaul.storage import Storage

_log = logging.getLogger(__name__)
_RUN_START_SCHEMA = """run_id bigint, server_name string, database_name string, schema_name string, table_name string,
    split_key string, conds string, chunk_keys int, cores int, chunked boolean, publish boolean, maintain boolean,
    started_at timestamp"""
_RUN_END_SCHEMA = """run_id bigint, ended_at timestamp, outcome string, rows_read bigint,
    columns array<struct<column_name: string, source_type: string>>"""
_RUN_PROGRESS_SCHEMA = "run_id bigint, progressed_at timestamp"
_HEARTBEAT_INTERVAL = timedelta(minutes=15)


@dataclass
class Run:
    """The state of an in-progress load, which the load updates as it runs."""

    noted_at: datetime
    run_id: int = field(default_factory=new_id)
    source_schema: StructType | None = None
    rows_read: int | None = None


class Journal:
    """Records each run's start, heartbeats and end in separate small files, so concurrent runs share no state."""

    def __init__(
        self, spark: SparkSession, storage: Storage, clock: Callable[[], datetime]
    ):
        self._spark = spark
        self._storage = storage
        self._folder = f"{storage.root}/runs"
        self._now = clock

    @contextmanager
    def record(self, arguments: Mapping[str, Any]) -> Iterator[Run]:
        """Record a run's start on entry and its outcome on exit."""
        run = Run(self._now())
        outcome = "failed"
        self._write(
            "started", run, {**arguments, "started_at": run.noted_at.isoformat()}
        )
        try:
            yield run
            outcome = "ok"
        finally:
            columns = [
                {"column_name": c.name, "source_type": _declared_type(c)}
                for c in run.source_schema or []
            ]
            end_event = {
                "ended_at": self._now().isoformat(),
                "outcome": outcome,
                "rows_read": run.rows_read,
            }
            try:
                self._write("ended", run, {**end_event, "columns": columns})
            except (Py4JError, OSError):
                _log.warning(
                    "could not record the end of run %d", run.run_id, exc_info=True
                )

    def note_progress(self, run: Run) -> None:
        """Record a heartbeat for the run, at most once every 15 minutes."""
        if (now := self._now()) - run.noted_at >= _HEARTBEAT_INTERVAL:
            run.noted_at = now
            self._write(
                "progressed",
                run,
                {"progressed_at": now.isoformat()},
                suffix=f"-{now:%Y%m%d%H%M}",
            )

    def load_runs(self, killed_after: timedelta = timedelta(days=1)) -> DataFrame:
        """Return one row per run.

        A run with no end event is `running`, or `killed` once its latest event is older than `killed_after`.
        """
        heartbeats_df = (
            self._read("progressed", _RUN_PROGRESS_SCHEMA)
            .groupBy("run_id")
            .agg(F.max("progressed_at").alias("heard_at"))
        )
        runs_df = self._read("started", _RUN_START_SCHEMA).join(
            self._read("ended", _RUN_END_SCHEMA).drop("columns"), "run_id", "left"
        )
        is_timed_out = F.greatest("started_at", "heard_at") < self._now() - killed_after
        outcome = F.coalesce(
            "outcome", F.when(is_timed_out, "killed").otherwise("running")
        )
        return (
            runs_df.join(heartbeats_df, "run_id", "left")
            .withColumn("outcome", outcome)
            .drop("heard_at")
        )

    def source_columns(self) -> DataFrame:
        """Return one row per run and source column."""
        columns_df = self._read("ended", _RUN_END_SCHEMA).selectExpr(
            "run_id", "posexplode(columns)"
        )
        return columns_df.selectExpr("run_id", "pos + 1 AS column_no", "col.*")

    def _write(
        self, event: str, run: Run, values: Mapping[str, Any], suffix: str = ""
    ) -> None:
        record = json.dumps({"run_id": run.run_id, **values})
        self._storage.create_once(
            f"{self._folder}/{event}/{run.run_id}{suffix}.json", record
        )

    def _read(self, event: str, schema: str) -> DataFrame:
        if not self._storage.exists(f"{self._folder}/{event}"):
            return create_local_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).json(
            f"{self._folder}/{event}", mode="FAILFAST"
        )


def _declared_type(column: StructField) -> str:
    """Return the source type name, including any precision or scale that determines its type in the lake."""
    type_name = column.metadata.get("jdbcClientType", column.dataType.typeName())
    if isinstance(column.dataType, DecimalType) and type_name.lower() in (
        "decimal",
        "numeric",
    ):
        return column.dataType.simpleString()
    if type_name.lower() in ("datetime2", "datetimeoffset", "time"):
        return f"{type_name}({column.metadata['scale']})"
    return type_name
