from __future__ import annotations

from hashlib import sha1
from itertools import accumulate
from unittest.mock import Mock
from zlib import crc32

import pytest

import corpus_pipeline
from lakehaul.llm.secret_scan import REDACTED
from lakehaul.operators.frames import create_local_dataframe
from lakehaul.scratch import materialize_as_parquet
from tests.llm.support import (
    documents,
    prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import to_multiset

CLEAN_DOCS = [(n, prose(n, 30 + 5 * n)) for n in range(60)] + [
    (None, prose(61)),
    (62, prose(62, 5_000)),
]
LOW_QUALITY_DOCS = [
    (100 + n, "### ".join(split_on_whitespace(prose(100 + n)))) for n in range(20)
] + [(150, None), (151, "")]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, CLEAN_DOCS[1][1]),
    (201, CLEAN_DOCS[-1][1] + " The end."),
]
# The benchmark item and the credential are synthetic test data.
ITEM = prose(300, 30)
KEY = sha1(b"made up").hexdigest()
CONTAMINATED_DOCS = [(300, f"{prose(301)}\n{ITEM}")]
DOCS_WITH_SECRET = [(400, f'{prose(400, 300)} token = "{KEY}"')]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1) for n in range(0, 64, 2)] + [(100 + n, 0) for n in range(12)]
    tables = {
        "documents": with_conflicting_columns(
            documents(
                spark,
                CLEAN_DOCS
                + LOW_QUALITY_DOCS
                + DUPLICATE_DOCS
                + CONTAMINATED_DOCS
                + DOCS_WITH_SECRET,
            )
        ),
        "labels": create_local_dataframe(spark, labels, "doc_id long, quality int"),
        "benchmark": create_local_dataframe(
            spark, [(0, ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, corpus):
    redacted_rows = [
        (doc_id, text.replace(KEY, REDACTED)) for doc_id, text in DOCS_WITH_SECRET
    ]
    expected_by_stage = [
        CLEAN_DOCS + remaining
        for remaining in (
            DUPLICATE_DOCS + CONTAMINATED_DOCS + DOCS_WITH_SECRET,
            CONTAMINATED_DOCS + DOCS_WITH_SECRET,
            DOCS_WITH_SECRET,
            redacted_rows,
        )
    ]
    docs = source_df = spark.read.parquet(f"{corpus}/documents.parquet")
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize_as_parquet(stage(spark, docs, corpus), name)
        assert docs.dtypes == source_df.dtypes, name
        assert to_multiset(docs.select("doc_id", "text")) == to_multiset(expected), name


@pytest.fixture(scope="module")
def plan(spark, corpus):
    return corpus_pipeline.run(spark, corpus)


def test_run_packs_all_retained_documents(plan):
    assert to_multiset(plan.where("piece = 0").select("doc_id")) == to_multiset(
        row[:1] for row in CLEAN_DOCS + DOCS_WITH_SECRET
    )


def test_interrupted_export_resumes_and_writes_planned_tokens(
    spark, corpus, plan, tmp_path, monkeypatch
):
    stages = corpus_pipeline.STAGES
    interrupt_mock = Mock(side_effect=InterruptedError)
    failing_stages = [(name, interrupt_mock) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.export(spark, corpus, str(tmp_path))
    # Simulate a partially written file left by the interrupted run.
    (partial_output_dir := tmp_path / stages[2][0] / "0").mkdir(parents=True)
    (partial_output_dir / "part-00000.parquet").write_bytes(b"PAR1")

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    sequences_df = spark.read.parquet(
        corpus_pipeline.export(spark, corpus, str(tmp_path))["sequences"]
    )
    pieces = [
        (sequence_id, doc_id, offset, crc32(ids[4 * offset : 4 * (offset + length)]))
        for sequence_id, doc_ids, lengths, ids in sequences_df.collect()
        for doc_id, length, offset in zip(
            doc_ids, lengths, accumulate(lengths, initial=0)
        )
    ]
    assert to_multiset(pieces) == to_multiset(
        plan.select("sequence_id", "doc_id", "offset", "ids_crc32")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus, name, stage):
    assert (
        materialize_as_parquet(
            stage(spark, documents(spark, []), corpus), name
        ).collect()
        == []
    )
