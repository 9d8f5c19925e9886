"""Semi-supervised quality classifier, co-trained on a few labels and many unlabelled documents.

One logistic regression model uses a document's text and another uses its page metadata. In each round, both score
all unlabelled documents in Spark, and each passes a sample of its high-confidence predictions to the other as
pseudo-labels. Both models are calibrated on true labels only, and their log-odds are then combined.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehaul.llm.documents import doc_id, sanitize_text
from lakehaul.llm.quality_views import to_feature_matrices, metadata_view, text_view
from lakehaul.llm.workers import Columns, map_partitions, map_slices
from lakehaul.operators.frames import union_all
from lakehaul.operators.joins import join_lookup
from lakehaul.scratch import materialize_as_parquet

_VIEWS = ("text_view", "metadata_view")
_VIEW_COLUMNS = "text_view array<float>, metadata_view array<int>"
# L2 penalty for each view. The one-hot metadata features need stronger regularization.
_L2_PENALTIES = (0.02, 10.0)
_NUM_FOLDS = 4
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training settings. These also bound the number of training rows collected to the driver.

    Up to `max_labelled` true labels are sampled by hash. In each of the `exchanges` rounds, a view gives the other
    up to `pseudo_labels_per_class` more documents per class, predicted with a probability of at least `confidence`.
    `pseudo_weight` is the sample weight of a pseudo-label relative to a true label.
    """

    max_labelled: int = 20_000
    exchanges: int = 3
    pseudo_labels_per_class: int = 300
    confidence: float = 0.95
    pseudo_weight: float = 0.25


@dataclass(frozen=True)
class LinearModel:
    """A linear model that maps features to log-odds."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view models and the prior log-odds of a good document. If `views` is empty, only the prior is used."""

    prior: float
    views: tuple[LinearModel, ...] = ()
    n_pseudo_labels: tuple[int, ...] = (0, 0)

    def log_odds(self, text: pa.ListArray, metadata: pa.ListArray) -> np.ndarray:
        """Return log-odds with one row per view and one column per document."""
        if not self.views:
            return np.full((len(_VIEWS), len(text)), self.prior)
        return np.array(
            [
                view(features)
                for view, features in zip(
                    self.views, to_feature_matrices(text, metadata)
                )
            ]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Co-train on `docs` (`doc_id`, `text`, `lang`, `source`, `n_chars`) and `labels` (`doc_id`, `quality` 0 or 1).

    Documents with null or conflicting labels are treated as unlabelled, and labels with no matching document
    are ignored. Calibration needs at least four examples of each class. With fewer, every document is scored
    with the smoothed positive rate, which is 0.5 if there are no labels.
    """
    resolved_labels = (
        labels.select(doc_id(), F.col("quality").cast("int"))
        .where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("IF(min(quality) = max(quality), min(quality), NULL) AS label"))
    )
    features_df = map_slices(
        _prepare_documents(docs),
        lambda batch: (
            batch["doc_id"],
            text_view(batch["text"]),
            batch["metadata_view"],
        ),
        f"doc_id long, {_VIEW_COLUMNS}",
    )
    examples = join_lookup(
        materialize_as_parquet(features_df, "views"), resolved_labels, ["doc_id"]
    )
    examples = materialize_as_parquet(
        examples.select(F.xxhash64("doc_id", *_VIEWS).alias("lot"), *_VIEWS, "label"),
        "examples",
    )

    labelled = (
        examples.where("label IS NOT NULL")
        .orderBy("lot")
        .limit(settings.max_labelled)
        .toArrow()
    )
    n_negative, n_positive = np.bincount(labelled["label"].to_numpy(), minlength=2)
    prior = float(np.log((n_positive + 1) / (n_negative + 1)))
    if min(n_negative, n_positive) < _NUM_FOLDS:
        return QualityModel(prior)

    def fit(pseudo_by_view: list[pa.Table]) -> QualityModel:
        view_models = [
            _fit_view(view, labelled, pseudo, settings.pseudo_weight)
            for view, pseudo in enumerate(pseudo_by_view)
        ]
        return QualityModel(prior, tuple(view_models), tuple(map(len, pseudo_by_view)))

    model = fit([labelled[:0]] * len(_VIEWS))
    for round_number in range(1, settings.exchanges + 1):
        quota = round_number * settings.pseudo_labels_per_class
        model = fit(
            _exchange(
                examples.where("label IS NULL"), model, settings.confidence, quota
            )
        )
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row of `docs`, returning `doc_id`, `text_score`, `metadata_score`, the combined `score` and `kept`.

    Scores are probabilities that a document is good, and `threshold` is inclusive. Null or blank text is never
    kept. Null metadata is its own category. Text is not truncated, duplicate rows are preserved,
    empty input produces empty output, and other columns are ignored.
    """
    schema = "doc_id long, text_score double, metadata_score double, score double, kept boolean"
    return map_slices(
        _prepare_documents(docs),
        lambda batch: (batch["doc_id"], *_score_batch(model, threshold, batch)),
        schema,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` marks as `kept`, preserving all columns. Does not shuffle."""

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        *_, keep_mask = _score_batch(model, threshold, batch)
        return batch.select(["text", "rest"]).filter(keep_mask).columns

    other_columns = F.struct("*").withField("text", F.lit("")).alias("rest")
    input_df = docs.where("text IS NOT NULL").select(
        "text", other_columns, metadata_view().alias("metadata_view")
    )
    filtered_df = map_slices(
        input_df, filter_batch, input_df.select("text", "rest").schema
    )
    return filtered_df.select(
        F.col("rest").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return docs.select(
        doc_id(), sanitize_text(), metadata_view().alias("metadata_view")
    )


def _score_batch(
    model: QualityModel, threshold: float, batch: pa.RecordBatch
) -> Columns:
    """Return the per-view scores, the combined score and a mask of the rows to keep."""
    text_logits, metadata_logits = model.log_odds(
        text_view(batch["text"]), batch["metadata_view"]
    )
    # The views are assumed independent given the class. Both include the prior, so subtract it to avoid double counting.
    scores = [
        _sigmoid(log_odds)
        for log_odds in (
            text_logits,
            metadata_logits,
            text_logits + metadata_logits - model.prior,
        )
    ]
    is_blank = pc.or_(pc.ascii_is_space(batch["text"]), pc.equal(batch["text"], ""))
    return *scores, (scores[-1] >= threshold) & ~np.asarray(is_blank)


def _exchange(
    unlabelled: DataFrame, model: QualityModel, confidence: float, quota: int
) -> list[pa.Table]:
    """Return each view's pseudo-labels: up to `quota` confident predictions per class from the other view, sampled by hash."""
    propose = partial(
        _propose_pseudo_labels,
        model,
        float(np.log(confidence / (1 - confidence))),
        quota,
    )
    schema = f"lot long, {_VIEW_COLUMNS}, label int, teacher int"
    candidates = materialize_as_parquet(
        map_partitions(unlabelled, partial(map, propose), schema), "pseudo-labels"
    )
    sampled = union_all(
        candidates.where(f"teacher = {teacher} AND label = {label}")
        .orderBy("lot")
        .limit(quota)
        for teacher in range(len(_VIEWS))
        for label in (0, 1)
    ).toArrow()
    return [
        sampled.filter(sampled["teacher"].to_numpy() != view)
        for view in range(len(_VIEWS))
    ]


def _propose_pseudo_labels(
    model: QualityModel, sure: float, quota: int, batch: pa.RecordBatch
) -> Columns:
    batch = batch.sort_by("lot")
    row_indices, labels, teachers = [], [], []
    for teacher, log_odds in enumerate(
        model.log_odds(*(batch[view] for view in _VIEWS))
    ):
        for label, is_confident in enumerate([log_odds <= -sure, log_odds >= sure]):
            selected = np.flatnonzero(is_confident)[:quota].tolist()
            row_indices += selected
            labels += [label] * len(selected)
            teachers += [teacher] * len(selected)
    return (
        *batch.select(["lot", *_VIEWS]).take(pa.array(row_indices, pa.int64())).columns,
        labels,
        teachers,
    )


def _fit_view(
    view: int, labelled: pa.Table, pseudo_labelled: pa.Table, pseudo_weight: float
) -> LinearModel:
    """Fit one view on true and pseudo-labels, then calibrate it with Platt scaling on held-out true labels."""
    examples = pa.concat_tables(
        [labelled, pseudo_labelled.select(labelled.column_names).cast(labelled.schema)]
    )
    features = to_feature_matrices(
        *(examples[name].combine_chunks() for name in _VIEWS)
    )[view]
    targets = examples["label"].to_numpy().astype(float)
    is_true_label = np.arange(len(examples)) < len(labelled)
    sample_weights = np.where(is_true_label, 1.0, pseudo_weight)

    folds = np.full(len(examples), -1)
    folds[np.argsort(targets[is_true_label], kind="stable")] = (
        np.arange(len(labelled)) % _NUM_FOLDS
    )
    full_model = _fit_logistic(features, targets, sample_weights, _L2_PENALTIES[view])
    held_out_logits = np.zeros(len(examples))
    for fold in range(_NUM_FOLDS):
        fold_model = _fit_logistic(
            features,
            targets,
            sample_weights * (folds != fold),
            _L2_PENALTIES[view],
            start=full_model,
        )
        held_out_logits[folds == fold] = fold_model(features[folds == fold])

    n_positive = targets[is_true_label].sum()
    smoothed_targets = np.where(
        targets == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labelled) - n_positive + 2),
    )
    platt = _fit_logistic(
        held_out_logits[:, None],
        smoothed_targets,
        is_true_label.astype(float),
        penalty=1.0,
    )
    slope = float(platt.weights[0])
    return LinearModel(slope * full_model.weights, slope * full_model.bias + platt.bias)


def _fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    start: LinearModel | None = None,
) -> LinearModel:
    """Fit L2-regularized logistic regression with Newton's method, halving any step that increases the loss."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), 1e-6)
    coefficients = (
        np.append(start.weights, start.bias) if start else np.zeros(len(ridge))
    )

    def compute_loss(params: np.ndarray) -> float:
        log_odds = design @ params
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + ridge @ params**2 / 2
        )

    for _ in range(_NEWTON_STEPS):
        p = _sigmoid(design @ coefficients)
        gradient = design.T @ (sample_weights * (p - targets)) + ridge * coefficients
        weighted_design = design * np.sqrt(sample_weights * p * (1 - p))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(ridge), gradient
        )
        current_loss = compute_loss(coefficients)
        while compute_loss(coefficients - step) > current_loss + 1e-9:
            step /= 2
        coefficients = coefficients - step
        if gradient @ step < 1e-2:
            break
    return LinearModel(coefficients[:-1], float(coefficients[-1]))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
