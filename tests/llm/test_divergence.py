from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakehaul.llm.divergence import (
    fit_references,
    jensen_shannon_distance,
    evaluate_documents,
)
from lakehaul.llm.words import Terms
from lakehaul.operators.frames import create_local_dataframe
from tests.llm.support import (
    COMMON_WORDS,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import to_multiset, explain_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def count_repeated_words(words: list[str]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


def reference_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    n_symbols, n_repeated = len(
        re.findall(r"[#*$%&|<>]", text or "")
    ), count_repeated_words(words)
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_multilingual_df(spark, rows):
    return create_local_dataframe(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, lang string, text string",
    )


@pytest.fixture(scope="module")
def references(spark):
    corpus = [
        (lang, prose(seed, 200, lang)) for lang in COMMON_WORDS for seed in range(20)
    ]
    noisy_rows = [
        ("en", " | ".join(split_on_whitespace(prose(seed)))) for seed in range(20)
    ]
    return fit_references(
        make_multilingual_df(
            spark, [*corpus, *noisy_rows, ("rare", prose(1)), (None, prose(2, 2_000))]
        )
    )


def test_base_metrics_match_reference_implementation(spark, references):
    rows = [
        *make_edge_case_rows(),
        (1, "a b c\n \na b c\n \na b c \r\n#1 <b>"),
        (2, prose(2, 49)),
        (3, prose(3, 50)),
    ]
    rows.append((4, " ".join(["x"] * 30 + [f"w{n}" for n in range(30)])))
    evaluated_df = evaluate_documents(
        with_conflicting_columns(documents(spark, rows)), references
    )
    assert to_multiset(evaluated_df.select(BASE_COLUMNS)) == to_multiset(
        reference_base_metrics(*row) for row in rows
    )
    assert evaluated_df.where(
        "base_failed AND kept OR (n_words < 50) != (char_distance IS NULL)"
    ).isEmpty()


@given(st.lists(st.text("ab \n", max_size=30), min_size=1, max_size=4))
def test_repeated_ngrams_do_not_cross_document_boundaries(texts):
    counts = Terms.words(pa.array(texts)).repeated_counts(3)
    assert counts.tolist() == [
        count_repeated_words(split_on_whitespace(text)) for text in texts
    ]


def test_references_contain_common_words_from_clean_documents(references):
    assert [reference.lang for reference in references] == ["de", "en"]
    for reference in references:
        assert set(COMMON_WORDS[reference.lang]) <= set(reference.common_words)
        assert reference.word_counts.sum() == 20 * 200


def test_keeps_prose_regardless_of_language_label_and_rejects_noise(spark, references):
    words = split_on_whitespace(prose(77, 300))
    prose_rows = [
        ("en", prose(70, 50)),
        ("en", prose(71, 300, "de")),
        (None, prose(72)),
        ("rare", "語 ".join(words)),
    ]
    noisy_texts = [
        " | ".join(words),
        "### ".join(words),
        " ".join(words).upper(),
        " ".join(map(str, range(300))),
    ]
    evaluated_df = evaluate_documents(
        make_multilingual_df(
            spark, prose_rows + [("en", text) for text in noisy_texts]
        ),
        references,
    )
    assert [(row.base_failed, row.kept) for row in sorted(evaluated_df.collect())] == [
        (False, True)
    ] * 4 + [(False,) * 2] * 4
    assert "Exchange" not in explain_plan(evaluated_df)


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[2, 0], [0, 5], [1, 1]]), np.array([1, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_falls_back_to_base_rules_without_references(spark):
    empty_df = documents(spark, [])
    assert fit_references(empty_df) == []
    assert evaluate_documents(empty_df, []).isEmpty()
    evaluated_df = evaluate_documents(documents(spark, [(1, prose(1)), (2, None)]), [])
    assert to_multiset(
        evaluated_df.select("doc_id", "kept", "nearest_lang")
    ) == to_multiset([(1, True, None), (2, False, None)])
