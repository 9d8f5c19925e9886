from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakehaul.llm.hmm import HiddenMarkovModel, PackedSequences
from lakehaul.llm.language_model import HmmSettings, score_documents
from tests.llm.support import (
    documents,
    split_lowercase_words,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset

SEQUENCES = [[0], [1, 3, 3, 0, 2], [2, 1], [3, 0, 1, 1, 2]]


def reference_baseline(rows: list[tuple[int | None, bool, str | None]]) -> list[tuple]:
    """Return `doc_id`, `held_out`, token count, in-vocabulary count, training token count and unigram score per row."""
    tokenized = [
        (doc_id, held_out, [*split_lowercase_words(text), None])
        for doc_id, held_out, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
        )
        for doc_id, held_out, tokens in tokenized
    ]


def assert_same_baseline(actual: list[tuple], expected: list[tuple]) -> None:
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[0]), row[5]))
        for rows in (actual, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )


@pytest.fixture
def model() -> HiddenMarkovModel:
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def test_likelihoods_and_expected_counts_match_brute_force(model):
    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    probabilities = np.vstack([model.start, model.transition, model.emission])
    for symbols in SEQUENCES:
        weighted_counts = np.zeros_like(counts)
        for path in product(range(3), repeat=len(symbols)):
            events = [
                (0, path[0]),
                *((1 + a, b) for a, b in pairwise(path)),
                *zip(np.add(symbols, 4), path),
            ]
            np.add.at(
                weighted_counts,
                tuple(zip(*events)),
                math.prod(probabilities[event] for event in events),
            )
        likelihoods.append(weighted_counts[0].sum())
        counts += weighted_counts / weighted_counts[0].sum()

    sequences = PackedSequences(
        np.concatenate(SEQUENCES), np.array(list(map(len, SEQUENCES)))
    )
    assert model.log10_likelihoods(sequences) == pytest.approx(np.log10(likelihoods))
    assert model.expected_counts(sequences) == pytest.approx(counts)


def test_long_sequence_does_not_underflow(model):
    [score] = model.log10_likelihoods(
        PackedSequences(np.arange(20_000) % 4, np.array([20_000]))
    )
    assert -40_000 < score < -5_000


@pytest.mark.parametrize("max_words", [0, 10, 60_000])
def test_baseline_matches_reference_and_single_state_hmm(spark, as_if_large, max_words):
    rows = [
        *make_edge_case_rows(),
        *((n, prose(n)) for n in range(20)),
        (21, "never seen before"),
    ]
    settings = HmmSettings(n_states=1, iterations=1, max_words=max_words)
    docs = with_conflicting_columns(documents(spark, rows))
    scored_rows = score_documents(docs, F.expr("doc_id % 5 = 1"), settings).collect()
    assert_same_baseline(
        scored_rows,
        reference_baseline(
            [(n, n is not None and n % 5 == 1, text) for n, text in rows]
        ),
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        [row.base_score for row in scored_rows], rel=1e-9
    )


def test_training_learns_languages_and_improves_held_out_likelihood(spark):
    docs = documents(
        spark, [(n, prose(n, 300, "en" if n % 2 else "de")) for n in range(400)]
    )

    def compute_held_out_gain(iterations: int) -> float:
        settings = HmmSettings(n_states=2, iterations=iterations, max_words=30)
        scored_df = score_documents(docs, F.expr("doc_id % 5 = 1"), settings).where(
            "held_out"
        )
        return scored_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[
            0
        ]

    # Knowing the language doubles the probability of each common word, and these make up about a third of all tokens.
    assert (
        compute_held_out_gain(1)
        < compute_held_out_gain(6)
        == pytest.approx(0.35 * 13 / 14 * math.log10(2), abs=0.01)
    )


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    assert to_multiset(
        score_documents(documents(spark, [(1, "a b")]), F.lit(True))
    ) == to_multiset([(1, True, 3, 0, 0, 0.0, 0.0)])
    assert score_documents(documents(spark, []), F.lit(False)).collect() == []
