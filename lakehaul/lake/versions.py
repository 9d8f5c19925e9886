"""Table version log: one small JSON record per version, listing the Parquet folders it contains.

Records and folders are immutable. A commit creates the record with the next version number, so
when two writers race for the same number, only one succeeds.
"""

from __future__ import annotations

import json
import secrets
import time
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from itertools import filterfalse

from pyspark.sql.types import StructType

from lakehaul.lake.writer import SizeStats, WriteSettings
from lakehaul.storage import Storage


def new_id() -> int:
    """Generate a run or version ID: the epoch time in milliseconds followed by six random digits."""
    return time.time_ns() // 10**6 * 10**6 + secrets.randbelow(10**6)


@dataclass(frozen=True)
class Segment:
    """A data folder. Its files hold the table's first `n_columns` columns and are named with the write job ID (`stamp`)."""

    folder: str
    stamp: str
    n_columns: int
    size: SizeStats


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. `number` is sequential within the table; `version_id` identifies it across the lake."""

    target_name: str
    number: int
    version_id: int
    base_version_id: int | None
    operation: str
    committed_at: datetime
    size: SizeStats
    schema: StructType = field(repr=False)
    settings: WriteSettings
    segments: tuple[Segment, ...] = field(repr=False)
    source_name: str | None
    run_id: int | None
    stream_batches: Mapping[str, int]

    def extends(self, base: Version) -> bool:
        """Return whether all changes since `base` are append-only."""
        return (
            self.schema == base.schema
            and self.segments[: len(base.segments)] == base.segments
        )

    def divide(
        self, predicate: Callable[[Segment], bool]
    ) -> tuple[tuple[Segment, ...], tuple[Segment, ...]]:
        """Split the segments into those that match `predicate` and those that do not."""
        return tuple(filter(predicate, self.segments)), tuple(
            filterfalse(predicate, self.segments)
        )

    def to_json(self) -> str:
        serializable = replace(
            self, committed_at=self.committed_at.isoformat(), schema=self.schema.json()
        )
        return json.dumps(asdict(serializable))

    @classmethod
    def from_json(cls, text: str) -> Version:
        record = json.loads(text)
        record["committed_at"] = datetime.fromisoformat(record["committed_at"])
        record["size"] = SizeStats(**record["size"])
        record["schema"] = StructType.fromJson(json.loads(record["schema"]))
        record["settings"] = WriteSettings(**record["settings"])
        record["segments"] = tuple(
            Segment(**segment | {"size": SizeStats(**segment["size"])})
            for segment in record["segments"]
        )
        return cls(**record)


class VersionLog:
    """The version records of one table. Expiring a version keeps its record and adds a marker file next to it."""

    def __init__(self, storage: Storage, folder: str):
        self._storage = storage
        self._folder = folder

    def path(self, number: int, suffix: str = "json") -> str:
        return f"{self._folder}/{number:010d}.{suffix}"

    def retained(self) -> list[int]:
        """Return the unexpired version numbers, oldest first."""
        names = set(self._storage.names(self._folder))
        stems = [name.removesuffix(".json") for name in names if name.endswith(".json")]
        return sorted(
            int(stem)
            for stem in stems
            if stem.isdecimal() and f"{stem}.expired" not in names
        )

    def is_retained(self, number: int) -> bool:
        return self._storage.exists(self.path(number)) and not self._storage.exists(
            self.path(number, "expired")
        )

    def read(self, number: int) -> Version:
        return Version.from_json(self._storage.read_text(self.path(number)))

    def newest(self) -> Version | None:
        """Return the latest version, if any. Numbers are contiguous, so an exponential search avoids listing the log."""
        latest = 0
        step = 1
        while step:
            if self._storage.exists(self.path(latest + step)):
                latest = latest + step
                step = step * 2
            else:
                step //= 2
        return self.read(latest) if latest else None

    def add(self, version: Version) -> bool:
        """Commit a version. Return False if another writer has already committed that version number."""
        return self._storage.create_once(self.path(version.number), version.to_json())

    def expire(self, number: int) -> None:
        """Mark a version as expired. The caller is responsible for deleting its data files."""
        self._storage.create_once(self.path(number, "expired"), "")
