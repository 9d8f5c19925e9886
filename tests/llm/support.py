"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehaul.llm.workers import map_partitions
from lakehaul.operators.frames import create_local_dataframe
from tests.support import explain_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as".split(),
    "de": "der die und in den von zu das mit sich des auf für ist".split(),
}
_SYLLABLES = "ba ken do ri mul sta ve lon ti gar pe no shi wan fu".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """row_key doc row fingerprint root count score scores kept label length start ids n word redacted tokens
    place window digest original _salt _slice _group _i _value f""".split()

Row = tuple[int | None, str | None]


def prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate lines of synthetic words mixed with common words from the given language."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(COMMON_WORDS[lang])
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 15]).capitalize() + "."
        for start in range(0, n_words, 15)
    )


def make_edge_case_rows() -> list[Row]:
    """Return rows covering nulls, blanks, very long text, duplicates, an ID with two texts, and non-ASCII text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "  Two\tWORDS \n"),
        (9006, prose(9006, 40_000)),
        (9007, prose(9007)),
        (9007, prose(9007)),
        (9008, prose(9008)),
        (9008, prose(9009)),
        (None, prose(9010)),
        (-5, "É é x   İ ΑΣ 語語 😀 é \x00 \x1c <|endoftext|> it's 12,5% " * 20),
        (2**62, "x" * 5_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows. Every seventh row has null metadata."""
    rows_with_metadata = [
        (
            doc_id,
            text,
            *((None,) * 3 if index % 7 == 6 else ("en", "crawl", len(text or ""))),
        )
        for index, (doc_id, text) in enumerate(rows)
    ]
    return create_local_dataframe(
        spark, rows_with_metadata, DOCUMENTS_SCHEMA
    ).repartition(n_partitions)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        dict.fromkeys([*_CONFLICTING_COLUMNS, "a.b"], F.lit("extra"))
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_on_whitespace((text or "").encode().lower().decode())


def count_shuffles_by_column(rows: DataFrame) -> Counter[str]:
    """Count the shuffles that each column passes through in the query plan."""
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", explain_plan(rows))
    return Counter(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


def map_with_lost_tasks(rows: DataFrame, work, schema: str) -> DataFrame:
    """Run `map_partitions`, failing each task's first attempt after it emits all output to simulate executor loss."""

    def fail_first_attempt(batches):
        yield from work(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return map_partitions(rows, fail_first_attempt, schema)
