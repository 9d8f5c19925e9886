"""A small billing dataset of edge cases: nulls, duplicates, ties, extreme values and one hot key per table.

All names, strings and malformed XML here are synthetic.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakehaul.queries.billing import NOW, SCHEMAS

HOT_KEY = 7
EXTREME_IDS = [-(2**63), -(2**63) + 1, -1, 0, 2**31, 2**53 + 1, 2**63 - 2, 2**63 - 1]
MONEY = [
    None,
    *map(
        Decimal,
        [
            "0",
            "0.0001",
            "-12.5",
            "19.99",
            "999999999999999.9999",
            "-999999999999999.9999",
        ],
    ),
]
QUANTITIES = [None, *map(Decimal, ["0", "5", "5.00001", "-1", "99999.99999"])]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "a ",
    "A",
    "a\t",
    "O'Brien",
    "'; --",
    'x,"y"',
    "é",
    "e\u0301",
    "日本",
    "😀",
    "\uffee",
]
TEXTS += ["two\r\nlines\n", "back\\slash", "100%_", "${name}", "{hoje}"]
NAIVE_TIMESTAMPS = [
    datetime.min,
    datetime(1582, 10, 10, 12),
    datetime(1900, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2023, 11, 15, 23, 59, 59, 999_999),
    datetime(2023, 11, 16),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 12),
    datetime(2024, 3, 15),
    datetime.max,
]
CARDS = [
    None,
    "",
    " ",
    "<contact/>",
    "<contact><name> Ann </name><phone>007</phone><phone/></contact>",
    "<contact><name>A<b>n</b>n &amp; <![CDATA[<Bo>]]></name><name>second</name></contact>",
    "<?xml version='1.0' encoding='UTF-16'?><contact id='1'>\n <name>Zoë&#x1F600;</name>\n</contact><!-- end -->",
    "<contact><agent><name>Cy</name><phone>1</phone></agent><postcode>02</postcode></contact>",
    "<contact><address/><address><town>X</town><postcode>01</postcode></address></contact>",
    "<Contact><name>Di</name><phone>2</phone></Contact>",
    "<contact xmlns:n='urn:x'><n:name>Ed</n:name><phone><!-- none --></phone></contact>",
    "<contact><name>cut off",
    "<contact><name>&unknown;</name></contact>",
    "<contact/><contact/>",
    "<!DOCTYPE contact [<!ENTITY x 'y'>]><contact><name>&x;</name></contact>",
]
COLUMN_SETS = [
    None,
    "",
    "loose text",
    "<PositiveFirstName> Ann </PositiveFirstName><CallbackCode>007</CallbackCode><Rating>-05</Rating>",
    "<Rating>2147483648</Rating>between<Rating>1</Rating><PositiveLastName/>",
    "<Rating> 4</Rating><Answer001>a &lt; b</Answer001><Answer001><![CDATA[&]]></Answer001>",
    "<Rating>+4</Rating><rating>4</rating><Other><CallbackCode>inner</CallbackCode>!</Other>",
    "<Rating>-2147483648</Rating>",
    "<Rating>4\n</Rating>",
    "<Rating>3</Rating><CallbackCode>cut",
    "</set><set>",
    "<?xml version='1.0'?><Rating>3</Rating>",
]
CONDITIONS = [
    None,
    "",
    "d >= '{hoje-3d}' and d < '{hoje}' or d = '{hoje}'",
    "{{ontem}}{inicio_mes-001d}{inicio_ano+59d} $1 \\",
    "{HOJE} {hoje-3} {hoje - 3d} {hoje+1d-1d} {hoje-٣d} {",
    "{hoje+3000000d}",
    "{ontem} {hoje-99999999999999999999d}",
    "{hoje+000000000000000000001d}\n{hoje-738000d}",
]
SOURCE_TYPES = [
    "int",
    "BIGINT",
    "bit",
    "money",
    "decimal(8, 2)",
    "Decimal(8,2)",
    "decimal(8)",
    "decimal",
    "float",
    "",
]
SOURCE_TYPES += [
    "varchar(max)",
    "time",
    "time(3)",
    "datetime2( 7 )",
    "datetime",
    "datetimeoffset(3)",
    "geography",
]
# The first two sources flatten to the same target name; the next two are the same source, differing only in case.
SOURCES = [
    ("a_b", "c", "d"),
    ("a", "b_c", "d"),
    ("Erp", "dbo", "PREÇO"),
    ("ERP", "DBO", "preço"),
    ("x", "y", "z "),
]
TARGETS = ["a_b_c_d", "erp_dbo_preço", "ERP_DBO_PREÇO", "x_y_z ", "never_loaded"]
FILE_SIZES = [
    0,
    1,
    2**20,
    2**23,
    2**23 + 1,
    2**25,
    2**26,
    2**26 + 1,
    2**27 - 1,
    2**27,
    2**27 + 1,
    2**33,
]


def write(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table in the dataset as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0, size: int = 450) -> dict[str, list[tuple]]:
    """Generate the rows of every table. `size` controls the number of keys per table."""
    gen = _RowGenerator(seed, size)
    invoices = [gen.invoice(key) for key in gen.ids if key % 11]
    # The lake copy is exact below key 200, so that some key ranges match the source.
    stale_rows = [
        row if row[0] < 200 or gen.random() < 0.5 else gen.edited(row)
        for row in invoices
    ]
    stale_rows += [gen.invoice(key) for key in gen.ids if key > 200 and key % 22 == 0]
    return {
        "invoice_lines": gen.with_copies([gen.line() for _ in range(4 * size)]),
        "invoices": invoices,
        "lake_invoices": [
            row[:-1]
            for row in stale_rows
            for _ in range(1 if row[0] < 200 else gen.choice([0, 1, 1, 2]))
        ],
        "invoice_changes": gen.with_copies([gen.change(key) for key in gen.ids]),
        "products": [gen.product(key) for key in gen.ids],
        "contacts": [
            (key, gen.optional_key(), gen.flag(), gen.choice(CARDS)) for key in gen.ids
        ],
        "call_log": [gen.call(key) for key in gen.ids],
        "load_runs": [gen.run(key) for key in gen.ids],
        "source_columns": [
            column for key in [*gen.ids, -2] for column in gen.columns(key)
        ],
        "table_versions": [gen.version(key) for key in gen.ids if key % 13],
        "version_files": [
            (key, path, gen.choice(FILE_SIZES))
            for key in gen.ids
            for path in gen.paths(key % 5)
        ],
        "lake_files": [gen.listed_file(path) for path in gen.paths(2 * size)],
    }


class _RowGenerator(random.Random):
    def __init__(self, seed: int, size: int):
        super().__init__(seed)
        self.ids = [*range(1, size), *EXTREME_IDS]

    def key(self) -> int:
        return HOT_KEY if self.random() < 1 / 3 else self.choice(self.ids)

    def optional_key(self) -> int | None:
        return None if self.random() < 0.1 else self.key()

    def flag(self) -> bool | None:
        return self.choice([None, False, False, True])

    def wall_clock(self) -> datetime:
        recent = NOW.replace(tzinfo=None) - timedelta(days=self.expovariate(1 / 20))
        return self.choice(NAIVE_TIMESTAMPS) if self.random() < 0.3 else recent

    def day(self) -> date | None:
        return None if self.random() < 0.1 else self.wall_clock().date()

    def instant(self) -> datetime:
        """Return a timestamp from a small set of values, so that many tie or fall exactly on a retention cutoff."""
        return NOW - timedelta(
            hours=6 * self.randrange(-1, 20), minutes=self.choice([0, 0, 1])
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )
        return self.sample(rows, len(rows))

    def line(self) -> tuple:
        keys = self.key() if self.random() < 0.5 else self.getrandbits(40), self.key()
        sale_fields = (
            self.choice(TEXTS),
            self.choice([None, *[self.wall_clock()] * 9]),
            self.choice(QUANTITIES),
        )
        other_fields = (
            self.choice(MONEY),
            self.flag(),
            self.choice(TEXTS),
            self.wall_clock(),
        )
        return (
            *keys,
            self.optional_key(),
            self.optional_key(),
            *sale_fields,
            *other_fields,
        )

    def invoice(self, key: int | None) -> tuple:
        number = self.choice([self.choice(TEXTS), f"{self.choice(TEXTS)}{self.key()}"])
        status = self.choice([None, "OPEN", "LATE", "VOID", "void", "VOID "])
        amounts = self.choices(MONEY, k=2)
        texts = self.choices(TEXTS, k=2)
        return (
            key,
            number,
            self.optional_key(),
            status,
            self.day(),
            *amounts,
            texts[0],
            self.wall_clock(),
            texts[1],
        )

    def edited(self, invoice: tuple) -> tuple:
        return tuple(
            old if self.random() < 0.8 else new
            for old, new in zip(invoice, self.invoice(invoice[0]))
        )

    def change(self, position: int) -> tuple:
        op = self.choice(["I", "U", "U", "U", "D", "D", None, "u", "D "])
        return position, op, self.instant(), *self.invoice(self.optional_key())

    def product(self, key: int) -> tuple:
        counts = self.choice([-(2**15), 0, 2**15 - 1]), self.choice(
            [-(2**31), 0, 2**31 - 1]
        )
        base_fields = (
            self.choice(TEXTS[1:]),
            self.random() < 0.5,
            self.choice(TEXTS),
            *counts,
            self.choice(MONEY[1:]),
        )
        measure = self.choice([None, Decimal("-999999.99")]), self.choice(
            [None, "kg ", "   "]
        )
        times = (
            self.wall_clock(),
            self.day(),
            self.time_of_day(),
            self.wall_clock().replace(tzinfo=UTC),
        )
        summary = "long ç\n" * 15_000 if key == HOT_KEY else self.choice(TEXTS)
        point = (
            bytes(range(256)) * 200
            if key == HOT_KEY
            else self.choice([None, b"", b"\x00", self.randbytes(22)])
        )
        return (
            key,
            *base_fields,
            *measure,
            *times,
            f"{key:x}",
            point,
            summary,
            self.wall_clock(),
        )

    def time_of_day(self) -> datetime | None:
        return self.choice(
            [None, datetime.combine(date(1970, 1, 1), self.wall_clock().time())]
        )

    def call(self, key: int) -> tuple:
        return (
            key,
            self.optional_key(),
            self.day(),
            self.time_of_day(),
            self.choice(COLUMN_SETS),
        )

    def run(self, key: int) -> tuple:
        source = self.choice(["north", "NORTH", "south"]), *self.choice(
            [SOURCES[0], *SOURCES]
        )
        load_options = (
            self.choice([0, 1, 100]),
            self.choice([0, 8, 2**31 - 1]),
            *(self.random() < 0.7 for _ in range(3)),
        )
        started_at = self.instant() - timedelta(days=self.choice([0, 0, 40]))
        ended_at = self.choice(
            [
                None,
                *(started_at + timedelta(hours=hours) for hours in (-6, 0, 1, 6, 30)),
            ]
        )
        status = self.choice(["ok", "ok", "OK", "failed", "killed", "running"])
        return (
            key,
            *source,
            "id",
            self.choice(CONDITIONS),
            *load_options,
            started_at,
            ended_at,
            status,
            self.count(),
        )

    def count(self) -> int | None:
        return self.choice([None, 0, 1, 2, 3, 5, 10, 2**62 + 1])

    def columns(self, run_id: int) -> list[tuple]:
        names = self.choices(
            ["Id", "ID", "id ", "PREÇO", "preço", "A.B", "`x`", ""], k=run_id % 6
        )
        return [
            (run_id, index + 1, name, self.choice(SOURCE_TYPES), self.flag())
            for index, name in enumerate(names)
        ]

    def version(self, key: int) -> tuple:
        """Generate a version row. Most share a target with the previous version and build on it, forming long chains."""
        base_id = self.choice(
            [None, key, self.key(), *[max(key, 0) - 1] * 15, *[max(key, 0) - 2] * 5]
        )
        target = (
            TARGETS[key // 60 % 4] if self.random() < 0.95 else self.choice(TARGETS)
        )
        operation = self.choice(["replace", "replace", "Replace", "merge"])
        return (
            key,
            target,
            base_id,
            self.optional_key(),
            self.instant(),
            operation,
            self.count(),
        )

    def paths(self, max_paths: int) -> list[str]:
        schemes = ["", "/", "s3://", "s3a://", "file:/", "file:///"]
        names = ["_SUCCESS", "x_SUCCESS", "part:0", "PART:0"]
        directories = [
            self.choice(["", *[f"lake/{self.key() % 150}/"] * 20])
            for _ in range(max_paths)
        ]
        return sorted(
            {
                self.choice(schemes) + directory + self.choice(names)
                for directory in directories
            }
        )

    def listed_file(self, path: str) -> tuple:
        area = self.choice(["table", "table", "staging", "Staging"])
        return path, self.choice(TARGETS), area, self.choice(FILE_SIZES), self.instant()
