"""Source databases embedded in Spark's JVMs, for trying out and testing loads without a database server."""

from __future__ import annotations

import shutil
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehaul.errors import LakehaulError
from lakehaul.functions.names import TableName, quoted
from lakehaul.functions.times import micros_to_timestamp_ntz
from lakehaul.operators.frames import repartition_if_small
from lakehaul.scratch import is_local, get_checkpoint_dir
from lakehaul.sources.jdbc import Database
from lakehaul.storage import Storage

_MAX_VARCHAR_LENGTH = 32_672
# Spark types that have a different name in Derby.
_DERBY_TYPES = {
    "string": f"VARCHAR({_MAX_VARCHAR_LENGTH})",
    "binary": f"VARCHAR({_MAX_VARCHAR_LENGTH}) FOR BIT DATA",
    "timestamp_ntz": "TIMESTAMP",
    "tinyint": "SMALLINT",
    "float": "REAL",
}
_LOB_TYPES = {"string": "CLOB", "binary": "BLOB"}
_SHUTDOWN_SQL_STATE = "08006"


class _WritableDatabase:
    """A new Apache Derby database at `location`. While it is open, no other JVM can use it."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._java = spark._jvm.java
        self._java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        self.database = Database(f"jdbc:derby:{location}", server="embedded")
        self._java.sql.DriverManager.getConnection(
            f"{self.database.url};create=true"
        ).close()

    def close(self) -> None:
        """Flush all changes and shut down the database. Derby signals success by raising an exception."""
        try:
            self._java.sql.DriverManager.getConnection(
                f"{self.database.url};shutdown=true"
            )
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() != _SHUTDOWN_SQL_STATE:
                raise

    @contextmanager
    def connect(self) -> Iterator:
        """Yield a `java.sql.Connection` for simulating an application that writes to the source."""
        connection = self._java.sql.DriverManager.getConnection(self.database.url)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def execute(self, *statements: str) -> None:
        """Execute Derby SQL statements, committing after each one."""
        with self.connect() as connection:
            jdbc_statement = connection.createStatement()
            for sql in statements:
                jdbc_statement.execute(sql)

    def create_table(
        self, name: str | Sequence[str], df: DataFrame, indexes: Sequence[str] = ()
    ) -> None:
        """Make the table `database.schema.table` with these rows. Instants are stored as their time in UTC."""
        timestamp_cols = [column for column, dtype in df.dtypes if dtype == "timestamp"]
        df = df.withColumns(
            {
                column: micros_to_timestamp_ntz(F.unix_micros(quoted(column)))
                for column in timestamp_cols
            }
        )
        name = TableName.of(name)
        types = _infer_derby_types(df)
        storage = _get_mounted_storage(self._spark)
        export_dir = storage.new_folder(storage.root)
        self._export(df, export_dir)

        self._create_and_import(
            name, types, _concat_part_files(storage, f"{export_dir}/as_text=false")
        )
        # Derby's import shifts times that do not exist in the JVM's calendar; DATE() and TIMESTAMP() preserve them.
        dialect = self.database.dialect
        staging_table = name._replace(table=f"{name.table} as text")
        temporal_cols = [
            column for column, dtype in types.items() if dtype in ("DATE", "TIMESTAMP")
        ]
        staging_types = types | dict.fromkeys(temporal_cols, "VARCHAR(32)")
        self._create_and_import(
            staging_table,
            staging_types,
            _concat_part_files(storage, f"{export_dir}/as_text=true"),
        )
        storage.discard(export_dir)
        exprs = [
            f"{dtype if column in temporal_cols else ''}({dialect.quote(column)})"
            for column, dtype in types.items()
        ]
        self.execute(
            f"INSERT INTO {dialect.table(name)} SELECT {', '.join(exprs)} FROM {dialect.table(staging_table)}",
            f"DROP TABLE {dialect.table(staging_table)}",
        )
        for column in indexes:
            self.create_index(name, column)

    def create_index(self, name: str | Sequence[str], column: str) -> None:
        dialect = self.database.dialect
        name = TableName.of(name)
        index = dialect.table(name._replace(table=f"{name.table} by {column}"))
        self.execute(
            f"CREATE INDEX {index} ON {dialect.table(name)} ({dialect.quote(column)})"
        )

    def _export(self, df: DataFrame, export_dir: str) -> None:
        """Write `df` in Derby's import format. Rows whose times must be imported as text get their own partition."""
        timezone = self._java.time.ZoneId.systemDefault().toString()
        fields = []
        gap_conditions = ["false"]
        for column, dtype in ((quoted(column), dtype) for column, dtype in df.dtypes):
            text = (
                f"hex({column})" if dtype == "binary" else f"CAST({column} AS STRING)"
            )
            fields.append(f"""coalesce('"' || replace({text}, '"', '""') || '"', '')""")
            if dtype in ("date", "timestamp_ntz"):
                gap_conditions.append(f"year({column}) = 1582")
            if dtype == "timestamp_ntz":
                gap_conditions.append(
                    f"convert_timezone('{timezone}', '{timezone}', {column}) != {column}"
                )
        line = f"concat_ws(',', {', '.join(fields)})"
        as_text = f"({' OR '.join(gap_conditions)}) IS TRUE AS as_text"
        repartition_if_small(df).selectExpr(
            f"{line} AS line", as_text
        ).write.partitionBy("as_text").text(export_dir)

    def _create_and_import(
        self, name: TableName, types: dict[str, str], csv_path: Path | None
    ) -> None:
        dialect = self.database.dialect
        columns = ", ".join(
            f"{dialect.quote(column)} {dtype}" for column, dtype in types.items()
        )
        self.execute(f"CREATE TABLE {dialect.table(name)} ({columns})")
        if csv_path:
            arguments = ", ".join(
                map(dialect.literal, (name.schema, name.table, str(csv_path)))
            )
            self.execute(
                f"CALL SYSCS_UTIL.SYSCS_IMPORT_TABLE({arguments}, NULL, NULL, 'UTF-8', 0)"
            )


class EmbeddedDatabase(_WritableDatabase):
    """An in-memory Apache Derby database. It is visible only within its own JVM, so it requires a local master."""

    def __init__(self, spark: SparkSession):
        master = spark.sparkContext.master
        if not is_local(spark):
            raise LakehaulError(
                f"executors of {master} cannot see an embedded database; use a local master"
            )
        spark._jvm.java.lang.System.setProperty("derby.storage.pageCacheSize", "4000")
        super().__init__(spark, f"memory:source_{uuid.uuid4().hex}")

    def __enter__(self) -> EmbeddedDatabase:
        return self

    def __exit__(self, *_exc_info) -> None:
        """Drop the database to free its memory. Derby signals success by raising an exception."""
        with suppress(Py4JJavaError):
            self._java.sql.DriverManager.getConnection(f"{self.database.url};drop=true")


def create_read_only_database(
    spark: SparkSession,
    name: str | Sequence[str],
    df: DataFrame,
    indexes: Sequence[str] = (),
) -> Database:
    """A database with the one table `database.schema.table`, which can be read under any master but not changed.

    The session's JVM builds it on disk and packs it into one archive in the shared folder. Each executor opens
    that archive for itself, so the folder must be mounted at the same path on every machine.
    """
    storage = _get_mounted_storage(spark)
    build_dir = storage.new_folder(storage.root)
    db_path = _to_local_path(build_dir)
    archive_path = db_path.with_suffix(".jar")
    try:
        with closing(_WritableDatabase(spark, f"directory:{db_path}")) as database:
            database.create_table(name, df, indexes)
        # Derby can seek to a page only if the archive is not compressed.
        with zipfile.ZipFile(archive_path, "x", zipfile.ZIP_STORED) as archive:
            for path in [db_path, *db_path.rglob("*")]:
                archive.write(path, "source" / path.relative_to(db_path))
    finally:
        storage.discard(build_dir)
    return Database(f"jdbc:derby:jar:({archive_path})source", server="embedded")


def _get_mounted_storage(spark: SparkSession) -> Storage:
    storage = Storage(spark, get_checkpoint_dir(spark))
    if not storage.root.startswith("file:"):
        raise LakehaulError(
            f"Derby cannot open files in {storage.root}; set spark.checkpoint.dir to a mounted folder"
        )
    return storage


def _to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def _concat_part_files(storage: Storage, directory: str) -> Path | None:
    """Concatenate the exported part files, because only the first import into a table skips Derby's transaction log."""
    parts = sorted(
        name for name in storage.names(directory) if name.startswith("part-")
    )
    if not parts:
        return None
    storage.record_written(directory, parts)
    output_path = _to_local_path(directory) / "all-parts"
    with output_path.open("xb") as output_file:
        for part in parts:
            with (_to_local_path(directory) / part).open("rb") as part_file:
                shutil.copyfileobj(part_file, output_file)
            storage.discard(f"{directory}/{part}")
    return output_path


def _infer_derby_types(df: DataFrame) -> dict[str, str]:
    """Map columns to Derby types. LOBs cannot be compared or indexed, so they are used only for oversized values."""
    types = {
        column: _DERBY_TYPES.get(dtype, dtype.upper()) for column, dtype in df.dtypes
    }
    lobs = {
        column: _LOB_TYPES[dtype] for column, dtype in df.dtypes if dtype in _LOB_TYPES
    }
    lengths = (
        df.selectExpr(
            *[f"max(octet_length({quoted(column)}))" for column in lobs]
        ).first()
        if lobs
        else []
    )
    return types | {
        column: lobs[column]
        for column, length in zip(lobs, lengths)
        if (length or 0) > _MAX_VARCHAR_LENGTH
    }
