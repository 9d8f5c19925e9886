"""Compare queries against reference implementations, using production settings on the sample corpus."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakehaul.llm import queries
from lakehaul.llm.cotraining import fit_quality_model, score_quality
from lakehaul.llm.tokenizing import resolve_tokenizer_path
from tests.llm.test_divergence import BASE_COLUMNS, reference_base_metrics
from tests.llm.test_language_model import assert_same_baseline, reference_baseline
from tests.llm.test_packing import group_and_validate_sequences
from tests.llm.test_simhash import UINT64_MASK, reference_groups
from tests.support import assert_matches_sql, to_multiset, collect_dicts


@pytest.fixture(scope="module")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def rows(spark, sample) -> list[tuple]:
    return (
        queries.read(spark, sample, "documents")
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(scope="module")
def token_ids(rows) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]


def test_divergence_verdicts(spark, sample, rows):
    assert to_multiset(
        queries.divergence_verdicts(spark, sample).select(BASE_COLUMNS)
    ) == to_multiset(reference_base_metrics(*row) for row in rows)


def test_divergence_agrees_with_quality_labels(spark, usual_data):
    evaluated_df = queries.divergence_verdicts(spark, usual_data).join(
        queries.read(spark, usual_data, "labels"), "doc_id"
    )
    retention_rates = dict(
        evaluated_df.where("n_words >= 50")
        .groupBy("quality")
        .agg(F.expr("avg(INT(kept))"))
        .collect()
    )
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.99


def test_training_slots(spark, sample, token_ids):
    stream = [token for ids in token_ids for token in (*ids, queries.END_OF_TEXT_ID)]
    stream += [queries.END_OF_TEXT_ID] * (-len(stream) % 2048)
    expected = enumerate(map(crc32, np.array(stream, "<u2").reshape(-1, 2048)))
    assert to_multiset(
        queries.training_slots(spark, sample).select("sequence_id", "ids_crc32")
    ) == to_multiset(expected)


def test_simhash_groups(spark, sample, rows):
    expected = [
        (doc_id, f"{fingerprint & UINT64_MASK:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(rows)
    ]
    assert to_multiset(queries.simhash_groups(spark, sample)) == to_multiset(expected)


def test_secret_findings(spark, usual_data):
    findings_df = queries.secret_findings(spark, usual_data).join(
        queries.read(spark, usual_data, "documents"), "doc_id"
    )
    redaction_expr = (
        """regexp_replace(text, '(?i)(?<=token = ")[0-9a-f]{40}', '[SECRET]')"""
    )
    assert findings_df.where(f"redacted != {redaction_expr}").isEmpty()
    assert not findings_df.where("n_secrets > 0").isEmpty()


def test_packed_pieces(spark, sample, rows, token_ids):
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            crc32(np.array([*ids, 0][start : start + 2048], "<u4")),
        )
        for (doc_id, _), ids in zip(rows, token_ids)
        for start in range(0, len(ids) + 1, 2048)
    ]
    packed_df = queries.packed_pieces(spark, sample)
    assert to_multiset(
        packed_df.select("doc_id", "piece", "start", "ids_crc32")
    ) == to_multiset(expected)
    assert (
        len(group_and_validate_sequences(collect_dicts(packed_df), 2048))
        <= sum(len(ids) + 1 for ids in token_ids) // 2048 + 2
    )


def test_archived_pages(spark, usual_data):
    assert_matches_sql(
        queries.archived_pages(spark, usual_data),
        queries.ARCHIVED_PAGES_SQL,
        usual_data,
    )


def test_classifier_accuracy_on_held_out_labels(spark, usual_data):
    docs, labels = (
        queries.read(spark, usual_data, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, fit_quality_model(docs, labels.where("doc_id % 2 = 0"))
    )
    held_out_df = scored_df.join(labels.where("doc_id % 2 = 1"), "doc_id")
    assert held_out_df.selectExpr("avg(INT(kept = (quality = 1)))").first()[0] > 0.97


def test_benchmark_overlaps(spark, sample, rows):
    items = [text for _, text in queries.read(spark, sample, "benchmark").collect()]
    contaminated_ids = {
        doc_id for doc_id, text in rows if any(item in text for item in items)
    }
    assert contaminated_ids
    assert {
        row.doc_id
        for row in queries.benchmark_overlaps(spark, sample).collect()
        if row.contaminated
    } == contaminated_ids


def test_language_model_scores(spark, sample, rows):
    scored_rows = queries.language_model_scores(spark, sample).collect()
    assert_same_baseline(
        scored_rows,
        reference_baseline(
            [(n, crc32(str(n).encode()) % 5 == 1, text) for n, text in rows]
        ),
    )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
