from __future__ import annotations

import pytest

from lakehaul.llm.cotraining import (
    CoTrainingSettings,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from lakehaul.operators.frames import create_local_dataframe
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset

N_LABELLED = 400


def is_high_quality(doc_id: int) -> bool:
    return doc_id % 4 != 0


def page(doc_id: int) -> tuple:
    """Build a row of library prose or link-farm spam. Some spam has an unseen source, and one type is unlabelled."""
    text = prose(doc_id, 40 + doc_id % 90)
    source = "library"
    if not is_high_quality(doc_id):
        text = text.replace("a", "#" if doc_id < N_LABELLED or doc_id % 8 else "4")
        source = "farm" if doc_id < 900 else "unheard of"
    return doc_id, text, "en", source, len(text)


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def corpus(spark):
    return create_local_dataframe(spark, map(page, range(1_000)), DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_labels = [
        (1, 1),
        (None, 0),
        (500, None),
        (501, 0),
        (501, 1),
        (502, 7),
        (10**9, 0),
    ]
    return make_labels_df(
        spark,
        [*((n, int(is_high_quality(n))) for n in range(N_LABELLED)), *edge_case_labels],
    )


@pytest.fixture(scope="module")
def model(corpus, labels):
    return fit_quality_model(
        with_conflicting_columns(corpus), with_conflicting_columns(labels)
    )


def test_classifies_unlabelled_documents_with_high_accuracy_and_confidence(
    corpus, model
):
    predictions = (
        score_quality(corpus, model).where(f"doc_id >= {N_LABELLED}").collect()
    )
    assert sum(
        row.kept == is_high_quality(row.doc_id) for row in predictions
    ) >= 0.99 * len(predictions)
    assert sum(
        (row.score - is_high_quality(row.doc_id)) ** 2 for row in predictions
    ) < 0.01 * len(predictions)


def test_text_view_learns_unlabelled_spam_type_from_metadata_pseudo_labels(
    corpus, labels, model
):
    unlabelled_spam_df = corpus.where("doc_id >= 900 AND doc_id % 8 = 0")
    baseline_model = fit_quality_model(corpus, labels, CoTrainingSettings(exchanges=0))
    assert min(model.n_pseudo_labels) > 0 == max(baseline_model.n_pseudo_labels)
    assert all(
        row.text_score > 0.5
        for row in score_quality(unlabelled_spam_df, baseline_model).collect()
    )
    assert all(
        row.text_score < 0.5
        for row in score_quality(unlabelled_spam_df, model).collect()
    )


def test_model_is_independent_of_partitioning(corpus, labels, model):
    refitted_model = fit_quality_model(corpus.repartition(5), labels.repartition(2))
    for view, refitted_view in zip(model.views, refitted_model.views, strict=True):
        assert view.weights == pytest.approx(refitted_view.weights)


def test_edge_case_rows_are_scored_and_filtered_consistently(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), page(0)[:2]])
    )
    scored_df = score_quality(docs_df, model)
    filtered_df = drop_low_quality(docs_df, model)
    assert to_multiset(
        scored_df.where("score BETWEEN 0 AND 1").select("doc_id")
    ) == to_multiset(docs_df.select("doc_id"))
    assert filtered_df.dtypes == docs_df.dtypes
    id_counts = to_multiset(filtered_df.select("doc_id"))
    assert id_counts == to_multiset(scored_df.where("kept").select("doc_id"))
    assert [id_counts[doc_id,] for doc_id in (0, 9001, 9002, 9003, 9007, None)] == [
        0,
        0,
        0,
        0,
        2,
        1,
    ]


@pytest.mark.parametrize(
    ("given", "score"), [([], 0.5), ([(n, 1) for n in range(8)], 0.9)]
)
def test_scores_fall_back_to_prior_with_too_few_labels(spark, corpus, given, score):
    predictions = score_quality(
        corpus, fit_quality_model(corpus, make_labels_df(spark, given))
    ).collect()
    assert all(row.kept and row.score == pytest.approx(score) for row in predictions)


def test_handles_fully_labelled_and_empty_corpora(spark, corpus, labels):
    labelled_df = corpus.where(f"doc_id < {N_LABELLED}")
    assert fit_quality_model(
        labelled_df, labels, CoTrainingSettings(exchanges=1)
    ).n_pseudo_labels == (0, 0)
    empty_df = documents(spark, [])
    assert score_quality(empty_df, fit_quality_model(empty_df, labels)).collect() == []
