"""Load database tables into a lake, keep them current, maintain them and report on them."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, fields, is_dataclass, replace
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame

from lakehaul.config import Config
from lakehaul.errors import IncompletePurge, InvalidConfig, LakehaulError
from lakehaul.functions.dates import RelativeDate
from lakehaul.functions.names import normalize_column_names
from lakehaul.jobs import refresh
from lakehaul.jobs.erase import erase_keys, purge_history
from lakehaul.jobs.load import (
    LoadResult,
    LoadSpec,
    load_table,
    load_tables,
    open_source,
    publish_staging,
)
from lakehaul.lake.edits import Table
from lakehaul.lake.root import Lake, LoadTarget
from lakehaul.lake.staging import Staging
from lakehaul.lake.table import LakeTable
from lakehaul.lake.versions import Version
from lakehaul.operators.compare import compare_by_key
from lakehaul.operators.feeds import FeedLayout
from lakehaul.operators.joins import KeySet
from lakehaul.plans.profile import profile_keys
from lakehaul.plans.windows import DateWindow
from lakehaul.reports import REPORTS, run_report
from lakehaul.session import build_session
from lakehaul.sources.partial import JdbcSource
from lakehaul.streaming.jobs import append_batches, merge_change_feed
from lakehaul.streaming.runner import Progress, stream_staged_batches, read_file_stream

_MAX_DISPLAY_ROWS = 100
_OUTPUT_HELP = f"a new folder for the whole report, as Parquet (default: show {_MAX_DISPLAY_ROWS} rows)"


class Commands:
    """One method per command. Each prints what it did as lines of JSON."""

    def __init__(self, config: Config, lake: LoadTarget, arguments: argparse.Namespace):
        self._config = config
        self._lake = lake
        self._args = arguments
        self._run_date = arguments.run_date or lake.now().date()

    def load(self) -> None:
        """Load one table that need not be listed, replacing its lake table."""
        given = {
            field.name: getattr(self._args, field.name, None)
            for field in fields(LoadSpec)
        }
        spec = self._config.spec(
            {name: value for name, value in given.items() if value is not None}
        )
        _print_load(load_table(self._lake, spec, self._run_date))

    def load_all(self) -> None:
        """Load the listed tables for one run date."""
        specs = self._config.specs(self._args.targets)
        for result in load_tables(
            self._lake, specs, self._run_date, self._args.at_once
        ):
            _print_load(result)

    def resume(self) -> None:
        """Finish a killed load of a listed table, without reading its staged batches from the source again."""
        spec = self._config.specs([self._args.target])[0]
        _print_load(
            load_table(self._lake, spec, self._run_date, resume=self._args.staging)
        )

    def publish(self) -> None:
        """Replace a lake table with an extract that an earlier run staged and kept."""
        staging = Staging.reopen(self._lake.spark, self._args.staging)
        version = publish_staging(
            self._lake, self._args.target, staging, allow_empty=self._args.allow_empty
        )
        _print_json(
            target=self._args.target,
            version=version and version.number,
            n_rows=staging.size.n_rows,
        )

    def reload(self) -> None:
        """Reload one date window of a listed table and keep its other rows."""
        window = DateWindow(self._args.start, self._args.end)
        with self._reading_source() as (table, source):
            _print_change(
                table,
                refresh.reload_window(
                    table, source, self._args.dated_by, window, self._run_date
                ),
            )

    def backfill(self) -> None:
        """Catch up on the missed daily runs of a listed table, each of which reloads the day before it."""
        args = self._args
        with self._reading_source() as (table, source):
            days = refresh.backfill_days(
                table,
                source,
                args.dated_by,
                args.amount,
                args.first_run,
                self._run_date,
            )
        for day in sorted(days.collect()):
            _print_json(target=table.name, **day.asDict())

    def upsert(self) -> None:
        """Upsert the rows of a listed table that were modified since its last load."""
        with self._reading_source() as (table, source):
            _print_change(
                table,
                refresh.upsert_modified(
                    table, source, self._args.keys, self._args.modified_at
                ),
            )

    def sync_deletes(self) -> None:
        """Delete the rows of a listed table whose key is gone from the source or no longer meets its condition."""
        with self._reading_source() as (table, source):
            _print_change(table, refresh.sync_deletes(table, source, self._args.keys))

    def repair(self) -> None:
        """Reload the key chunks of a listed table whose control totals differ from the source's."""
        args = self._args
        with self._reading_source() as (table, source):
            drifted = refresh.repair_drift(
                table,
                source,
                args.key,
                args.amount,
                args.modified_at,
                args.keys_per_chunk,
            )
        _print_json(target=table.name, chunks_reloaded=drifted.count())

    def reconcile(self) -> None:
        """Report the keys of a listed table that are missing, left over, repeated or different in the lake."""
        with self._reading_source(publish=False) as (table, source):
            self._deliver(
                compare_by_key(
                    source.fetch(),
                    table.read(),
                    normalize_column_names(self._args.keys),
                )
            )

    def profile(self) -> None:
        """Report how fit some columns of a lake table are to be its split key or merge key."""
        self._deliver(
            profile_keys(self._lake.table(self._args.target).read(), self._args.columns)
        )

    def follow(self) -> None:
        """Append the complete batches that land in a folder to a table, or with --keys merge its files in as a feed."""
        table = self._table()
        progress = Progress(self._args.progress, self._args.every)
        schema = table.version().schema
        if self._args.keys:
            layout = FeedLayout(
                tuple(normalize_column_names(self._args.keys)),
                self._args.position,
                self._args.op,
            )
            schema = schema.add(layout.position, "long").add(layout.op, "string")
            feed = read_file_stream(table.spark, self._args.folder, schema)
            merge_change_feed(feed, layout, table, progress).awaitTermination()
        else:
            folder = self._args.folder
            stream_staged_batches(
                table.spark,
                folder,
                schema,
                lambda rows, at: append_batches(rows, table, at),
                progress,
            )
        _print_version(table.version())

    def maintain(self) -> None:
        """Compact a table, expire its old versions and find its unused files."""
        report = self._lake.maintain(
            self._args.target, rewrite_all=not self._args.small_files_only
        )
        _print_json(target=self._args.target, maintenance=report)

    def erase(self) -> None:
        """Delete all rows with certain keys and expire their earlier versions. It fails while files still hold them."""
        table = self._table()
        requests = table.spark.read.parquet(self._args.requests)
        erasure = erase_keys(table, KeySet.of(requests, self._args.keys))
        purge = purge_history(table, erasure.version, grace=timedelta())
        _print_json(
            target=table.name,
            version=erasure.version.number,
            rows_erased=erasure.rows_erased,
            purge=purge,
        )
        if not purge.is_complete:
            raise IncompletePurge(
                f"erased rows stay on disk until the files in {table.folder}/_removals are deleted"
            )

    def history(self) -> None:
        """List a table's retained versions."""
        for version in self._table().history():
            _print_version(version)

    def rollback(self) -> None:
        """Make an earlier version of a table current again, as a new version."""
        _print_version(self._table().rollback(self._args.version))

    def report(self) -> None:
        """Report on the whole lake: its runs, schemas, versions or files."""
        self._deliver(run_report(self._parquet_lake(), self._args.name))

    def _deliver(self, rows: DataFrame) -> None:
        if self._args.output:
            rows.write.parquet(self._args.output)
        else:
            rows.show(_MAX_DISPLAY_ROWS, truncate=False)

    def _parquet_lake(self) -> Lake:
        if not isinstance(self._lake, Lake):
            raise InvalidConfig(
                "this command is for Parquet lakes; Iceberg has SQL of its own for it"
            )
        return self._lake

    def _table(self) -> LakeTable:
        return self._parquet_lake().table(self._args.target)

    @contextmanager
    def _reading_source(
        self, publish: bool = True
    ) -> Iterator[tuple[Table, JdbcSource]]:
        """A run in the journal, with the target and the rows that a full load of it would read."""
        table = self._lake.table(self._args.target)
        spec = replace(
            self._config.specs([table.name])[0],
            chunked=False,
            publish=publish,
            maintain=False,
        )
        with self._lake.journal.record(spec.journal_entry) as run:
            table.check_source(spec.source_name)
            rows = open_source(self._lake.spark, spec, self._run_date)
            run.source_schema = rows.schema
            yield table, JdbcSource(
                rows, spec.split_key, spec.connections, spec.spread_key
            )


def placeholder(text: str) -> str:
    """An argument type that refuses a mistyped placeholder before Spark is started."""
    RelativeDate.parse(text)
    return text


def build_parser() -> argparse.ArgumentParser:
    """The arguments of every command. A command's help is the docstring of its method in `Commands`."""
    parser = argparse.ArgumentParser(prog="lakehaul", description=__doc__)
    parser.add_argument(
        "-c",
        "--config",
        default="lake.toml",
        help="the lake's description (default: %(default)s)",
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the day that {hoje} means (default: today in UTC)",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        method: Callable[[Commands], None], has_target: bool = True
    ) -> Callable[..., Any]:
        own = commands.add_parser(
            method.__name__.replace("_", "-"),
            help=method.__doc__,
            description=method.__doc__,
        )
        own.set_defaults(run=method)
        if has_target:
            own.add_argument(
                "target",
                help="the table's name in the lake, such as erp_billing_invoices",
            )
        return own.add_argument

    add = command(Commands.load, has_target=False)
    add("table", help="database.schema.table")
    add("--split-key", required=True, help="the column that divides the work")
    add(
        "--database",
        help="the [databases] section to use (default: the table's first part)",
    )
    add(
        "--condition",
        help="SQL in the source's dialect; it may hold placeholders such as {hoje-3d}",
    )
    add("--keys-per-chunk", type=int, help="distinct keys per statement (default: 100)")
    add(
        "--connections",
        type=int,
        help="the most statements to run at once (default: 8)",
    )
    add(
        "--spread-key",
        help="an integer column that shares a hot key among connections (default: the primary key)",
    )
    add(
        "--one-pass",
        dest="chunked",
        action="store_false",
        help="read key ranges instead of chunks",
    )
    add(
        "--no-publish",
        dest="publish",
        action="store_false",
        help="only stage the extract, and keep it",
    )
    add("--maintain", action="store_true", help="maintain the table afterwards")
    add(
        "--allow-empty",
        action="store_true",
        help="let an extract without rows empty the table",
    )

    add = command(Commands.load_all, has_target=False)
    add("targets", nargs="*", help="lake names of the tables to load (default: all)")
    add(
        "--at-once",
        type=int,
        default=1,
        help="tables to load side by side (default: %(default)s)",
    )

    add = command(Commands.resume)
    add("staging", help="the folder that the killed load named in its log")

    add = command(Commands.publish)
    add("staging", help="the folder that a load with --no-publish printed")
    add(
        "--allow-empty",
        action="store_true",
        help="let an extract without rows empty the table",
    )

    add = command(Commands.reload)
    add("--dated-by", required=True, help="the date or timestamp column")
    add(
        "--start",
        required=True,
        type=placeholder,
        help="the window's first day, such as {hoje-3d}",
    )
    add(
        "--end",
        type=placeholder,
        help="the day after the window, such as {hoje} (default: no end)",
    )

    add = command(Commands.backfill)
    add("--dated-by", required=True, help="the date or timestamp column")
    add("--amount", required=True, help="the column to add up in the report")
    add(
        "--first-run",
        required=True,
        type=date.fromisoformat,
        help="the first missed run; the last is the run date",
    )

    add = command(Commands.upsert)
    add("--keys", required=True, nargs="+", help="the columns that identify a row")
    add("--modified-at", required=True, help="the column with a row's last edit")

    add = command(Commands.sync_deletes)
    add("--keys", required=True, nargs="+", help="the columns that identify a row")

    add = command(Commands.repair)
    add("--key", required=True, help="the column that identifies a row")
    add("--amount", required=True, help="the column to add up")
    add("--modified-at", required=True, help="the column with a row's last edit")
    add(
        "--keys-per-chunk",
        type=int,
        default=100,
        help="keys per compared chunk (default: %(default)s)",
    )

    add = command(Commands.reconcile)
    add("--keys", required=True, nargs="+", help="the columns that identify a row")
    add("--output", help=_OUTPUT_HELP)

    add = command(Commands.profile)
    add("columns", nargs="+", help="the candidate keys")
    add("--output", help=_OUTPUT_HELP)

    add = command(Commands.follow)
    add("folder", help="where the files land; they have the table's columns")
    add(
        "--progress",
        required=True,
        help="the folder in which the job saves how far it has come",
    )
    add(
        "--every",
        help="an interval such as '1 minute' (default: take what has landed, then end)",
    )
    add("--keys", nargs="+", help="the columns that identify a row of a change feed")
    add(
        "--position",
        default=FeedLayout.position,
        help="a feed's column with the log position (default: %(default)s)",
    )
    add(
        "--op",
        default=FeedLayout.op,
        help="a feed's column with I, U or D (default: %(default)s)",
    )

    add = command(Commands.maintain)
    add(
        "--small-files-only",
        action="store_true",
        help="leave files of at least half the target size alone",
    )

    add = command(Commands.erase)
    add("requests", help="Parquet files with the keys to erase")
    add(
        "--keys",
        required=True,
        nargs="+",
        help="the columns that the requests and the table share",
    )

    command(Commands.history)

    add = command(Commands.rollback)
    add("version", type=int, help="the number of the version to restore")

    add = command(Commands.report, has_target=False)
    add("name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s")
    add("--output", help=_OUTPUT_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. A job that refuses to go on gives its reason and the exit status 1."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakehaul").setLevel(logging.INFO)
    status = 0
    try:
        config = Config.read(arguments.config)
        arguments.run(
            Commands(
                config,
                config.open_lake(build_session(settings=config.spark)),
                arguments,
            )
        )
    except* LakehaulError as refusals:
        for refusal in refusals.exceptions:
            print(f"lakehaul: {refusal}", file=sys.stderr)
        status = 1
    return status


def _print_json(**values: Any) -> None:
    given = {name: value for name, value in values.items() if value is not None}
    print(
        json.dumps(
            given,
            default=lambda value: asdict(value) if is_dataclass(value) else str(value),
        )
    )


def _print_load(result: LoadResult) -> None:
    _print_json(
        target=result.target,
        run_id=result.run_id,
        rows_read=result.rows_read,
        version=result.version and result.version.number,
        staging=result.staging and result.staging.folder,
        maintenance=result.maintenance,
    )


def _print_change(table: Table, version: Version | None) -> None:
    if version:
        _print_version(version)
    else:
        _print_json(target=table.name, committed_by=table.catalog_name)


def _print_version(version: Version) -> None:
    _print_json(
        target=version.target_name,
        version=version.number,
        operation=version.operation,
        committed_at=version.committed_at,
        **asdict(version.size),
    )
