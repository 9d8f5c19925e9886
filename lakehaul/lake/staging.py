"""Per-run staging folders that hold an extract before it is published to the lake table.

Staging releases the source database early, and a failed extract leaves the table unchanged. Each run
has its own folder, so batches from a killed or concurrent run are never published by accident.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from dataclasses import asdict
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakehaul.errors import IncompleteStaging, SchemaMismatch
from lakehaul.lake.writer import SizeStats, WriteSettings, write_parquet
from lakehaul.storage import Storage

_log = logging.getLogger(__name__)
_FINISHED_MARKER = "finished"
# Estimated compressed bytes per value, used until the first batch has been measured.
_VALUE_BYTES = 4


class Staging:
    """Staged Parquet batches sharing one schema. As a context manager, it cleans up unless `keep` was called.

    A small checkpoint file is written after each batch, so that another run can resume the extract.
    """

    def __init__(
        self,
        spark: SparkSession,
        storage: Storage,
        folder: str,
        settings: WriteSettings,
    ):
        self.folder = folder
        self.batches: list[str] = []
        self.size = SizeStats()
        self._spark = spark
        self._storage = storage
        self._settings = settings
        self._schema: StructType | None = None
        self._is_kept = False
        self._has_older_batches = False

    @classmethod
    def reopen(
        cls, spark: SparkSession, folder: str, allow_unfinished: bool = False
    ) -> Staging:
        """Open an extract kept by a previous run or, with `allow_unfinished`, a killed run's partial extract.

        The files are not modified.
        """
        if not folder:
            raise IncompleteStaging("no staging folder was named")
        storage = Storage(spark, folder)
        staging = cls(spark, storage, storage.root, WriteSettings())
        checkpoint_paths = storage.matches(f"{storage.root}/_staged-*.json")
        if not checkpoint_paths or not (
            allow_unfinished or staging.read_note(_FINISHED_MARKER)
        ):
            raise IncompleteStaging(
                f"{folder} does not hold {'any batch' if allow_unfinished else 'a finished extract'}"
            )
        checkpoint = json.loads(storage.read_text(max(checkpoint_paths)))
        staging.batches = [
            _batch_path(run_folder, number)
            for number, run_folder in enumerate(
                Counter(checkpoint["batches"]).elements()
            )
        ]
        staging.size = SizeStats(**checkpoint["size"])
        staging._schema = StructType.fromJson(checkpoint["schema"])
        staging._has_older_batches = True
        return staging

    def continue_from(self, previous: Staging) -> None:
        """Resume from another run's batches. They are referenced in place and not deleted by this run's cleanup."""
        self.batches = list(previous.batches)
        self.size = previous.size
        self._schema = previous._schema
        self._has_older_batches = True
        self._note_progress()

    def add(self, df: DataFrame) -> str:
        """Write one batch and return its folder, which gets a `_SUCCESS` marker once it is complete."""
        self._schema = self._schema or df.schema.toNullable()
        if df.schema.simpleString() != self._schema.simpleString():
            raise SchemaMismatch(
                f"batch is {df.schema.simpleString()}, not {self._schema.simpleString()}"
            )
        batch_folder = _batch_path(self.folder, len(self.batches))
        if self._storage.names(batch_folder):
            raise IncompleteStaging(
                f"{batch_folder} holds what a failed write has left"
            )
        row_bytes = self.size.row_bytes or _VALUE_BYTES * len(df.columns)
        self.size += SizeStats.of(
            write_parquet(
                df, self._storage, batch_folder, self._settings, row_bytes, marker=True
            )
        )
        self.batches.append(batch_folder)
        self._note_progress()
        return batch_folder

    def read(self) -> DataFrame:
        """Read all staged batches without deduplicating.

        If any came from a previous run, the row count is validated first, since a cleanup may have deleted files.
        """
        if not self.batches:
            raise IncompleteStaging(f"nothing was staged in {self.folder}")
        df = self._spark.read.schema(self._schema).parquet(*self.batches)
        if self._has_older_batches and (n_rows := df.count()) != self.size.n_rows:
            raise IncompleteStaging(
                f"{self.folder} has {n_rows} rows of the {self.size.n_rows} that were staged"
            )
        return df

    def keep(self) -> None:
        """Mark the extract as finished and leave it in place, for a later run to publish."""
        self.write_note(_FINISHED_MARKER, True)
        self._is_kept = True

    def write_note(self, name: str, content: Any) -> None:
        """Write a small JSON metadata file alongside the batches."""
        self._storage.create_once(f"{self.folder}/_{name}.json", json.dumps(content))

    def read_note(self, name: str) -> Any:
        """Return the metadata that `write_note` stored under `name`, or None if there is none."""
        path = f"{self.folder}/_{name}.json"
        return (
            json.loads(self._storage.read_text(path))
            if self._storage.exists(path)
            else None
        )

    def _note_progress(self) -> None:
        batches_per_run = Counter(
            batch_folder.rpartition("/")[0] for batch_folder in self.batches
        )
        checkpoint = {
            "batches": batches_per_run,
            "size": asdict(self.size),
            "schema": self._schema.jsonValue(),
        }
        self.write_note(f"staged-{len(self.batches):06d}", checkpoint)

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *_exc_info) -> None:
        """Delete the folder unless kept. Cleanup failures are only logged, so they never mask the load's outcome."""
        if self._is_kept:
            return
        try:
            self._storage.discard(self.folder)
        except Py4JError:
            _log.warning(
                "could not remove the staging folder %s", self.folder, exc_info=True
            )


def _batch_path(run_folder: str, number: int) -> str:
    return f"{run_folder}/batch-{number:06d}"
