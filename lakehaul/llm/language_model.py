"""Score documents with a hidden Markov language model trained on the corpus itself.

Tokens are ASCII-lowercased words plus one end token per text. Each frequent token gets its own symbol
in a bounded broadcast table. All other tokens map to a single rare symbol, whose probability is divided
among them by their exact corpus counts, which stay distributed and are looked up with a join. Smoothing adds
0.5 to the count of every known token and one unknown token, so a single-state model equals the unigram baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehaul.llm.documents import doc_id, sanitize_text
from lakehaul.llm.hmm import HiddenMarkovModel, PackedSequences
from lakehaul.llm.words import (
    Terms,
    to_binary_array,
    lookup_indices,
    get_bytes_and_offsets,
)
from lakehaul.llm.workers import (
    Batches,
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
    explode_indices,
)
from lakehaul.operators.joins import join_lookup
from lakehaul.scratch import materialize_as_parquet

# Words are never empty, so the end token cannot collide with a real word.
_END_TOKEN = ""
_END_SYMBOL = 0
_RARE_SYMBOL = 1
_FIRST_WORD_SYMBOL = 2
_SYMBOL_DTYPE = np.dtype("<u2")
_SMOOTHING = 0.5
_TOKENS_PER_TASK = 6_000_000
_INITIAL_SELF_TRANSITION_PROB = 0.999


@dataclass(frozen=True)
class HmmSettings:
    """Training settings. The top `max_words` words with at least `min_count` occurrences get their own symbols.

    Training uses every token, but restarts the chain every `segment_tokens` tokens to bound task memory.
    Scoring never restarts the chain.
    """

    n_states: int = 8
    iterations: int = 6
    max_words: int = 2**16 - _FIRST_WORD_SYMBOL
    min_count: int = 2
    segment_tokens: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.n_states, self.segment_tokens) < 1
            or self.max_words + _FIRST_WORD_SYMBOL > 2**16
        ):
            raise ValueError(
                "a model needs a state, segments of a token or more, and at most 65,534 words"
            )


@dataclass(frozen=True)
class _Vocabulary:
    """Training token `counts` and their total, the `frequent` words, and per-symbol counts and pseudocounts."""

    counts: DataFrame
    n_tokens: int
    frequent: pa.Array
    seen: np.ndarray
    smoothing: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        return self.seen + self.smoothing


def score_documents(
    docs: DataFrame, held_out: Column, settings: HmmSettings = HmmSettings()
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score every row of `docs`.

    The output columns are `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    and the log10 probability of the full text under the unigram baseline (`base_score`) and the model (`score`).

    Null or empty text is encoded as just the end token. Duplicate rows are each counted and scored, and word frequency
    ties are broken lexicographically. With no training rows, every token maps to the unknown token with probability 1.
    Empty input gives empty output. Only `doc_id`, `text` and the columns referenced by `held_out` are read.
    """
    texts = docs.select(
        doc_id(), F.coalesce(held_out, F.lit(False)).alias("held_out"), sanitize_text()
    )
    vocabulary = _count_tokens(texts.where("NOT held_out").select("text"), settings)
    sc = docs.sparkSession.sparkContext
    schema = "doc_id long, held_out boolean, symbols binary, rare_words array<string>"
    encoded = map_slices(
        texts, partial(_encode, sc.broadcast(vocabulary.frequent)), schema
    )
    encoded = materialize_as_parquet(
        encoded.withColumn("row", F.monotonically_increasing_id()), "symbols"
    )
    if not vocabulary.n_tokens:
        zeros = [
            "0L AS n_known",
            "0L AS train_tokens",
            "0D AS base_score",
            "0D AS score",
        ]
        return encoded.selectExpr(
            "doc_id",
            "held_out",
            f"length(symbols) DIV {_SYMBOL_DTYPE.itemsize} AS n_tokens",
            *zeros,
        )

    model = _train(
        encoded.where("NOT held_out").select("symbols"), vocabulary, settings
    )
    log_unigram = np.log10(vocabulary.weights / vocabulary.weights.sum())
    schema = "row long, doc_id long, held_out boolean, n_tokens long, base_score double, score double"
    score_fn = partial(_score_batch, sc.broadcast((model, log_unigram)))
    scored = map_slices(
        encoded.drop("rare_words"), score_fn, schema, sized_by="symbols"
    )
    return scored.join(_rare_word_terms(encoded, vocabulary), "row", "left").selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_tokens - coalesce(n_unknown, 0) AS n_known",
        f"{vocabulary.n_tokens}L AS train_tokens",
        "base_score + coalesce(log_shares, 0) AS base_score",
        "score + coalesce(log_shares, 0) AS score",
    )


def _count_tokens(texts: DataFrame, settings: HmmSettings) -> _Vocabulary:
    counts = (
        map_slices(texts, _count_batch_tokens, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize_as_parquet(counts, "token-counts")
    totals = counts.agg(
        F.count("*"), F.sum("n"), F.sum(F.when(F.col("word") == _END_TOKEN, F.col("n")))
    ).first()
    n_distinct, n_tokens, n_end_tokens = (total or 0 for total in totals)
    words = counts.where(
        (F.col("word") != _END_TOKEN) & (F.col("n") >= settings.min_count)
    )
    frequent = words.orderBy(F.desc("n"), "word").limit(settings.max_words).toArrow()

    symbol_counts = np.concatenate([[n_end_tokens, 0], frequent["n"].to_numpy()])
    symbol_counts[_RARE_SYMBOL] = n_tokens - symbol_counts.sum()
    n_rare_words = n_distinct - len(frequent) - 1
    smoothing = np.full(len(symbol_counts), _SMOOTHING)
    smoothing[_RARE_SYMBOL] *= n_rare_words + 1
    return _Vocabulary(
        counts, n_tokens, frequent["word"].combine_chunks(), symbol_counts, smoothing
    )


def _train(
    sequences: DataFrame, vocabulary: _Vocabulary, settings: HmmSettings
) -> HiddenMarkovModel:
    """Train with Baum-Welch. Each task accumulates expected counts, and Spark sums the partial tables row by row."""
    sc = sequences.sparkSession.sparkContext
    # Each task emits a full count table, so give it enough tokens to amortize that cost.
    sequences = sequences.coalesce(
        max(sc.defaultParallelism, vocabulary.n_tokens // _TOKENS_PER_TASK)
    )
    state_cols = [f"state_{i}" for i in range(settings.n_states)]
    schema = ", ".join(["event long", *(f"{name} double" for name in state_cols)])

    model = _initial_model(vocabulary, settings)
    for _ in range(settings.iterations):
        model_bc = sc.broadcast(model)
        task_counts = map_partitions(
            sequences,
            partial(_expectation_step, model_bc, settings.segment_tokens),
            schema,
        )
        totals = task_counts.groupBy("event").sum(*state_cols).toArrow()
        model_bc.destroy()
        counts = np.zeros(
            (1 + settings.n_states + len(vocabulary.seen), settings.n_states)
        )
        counts[totals["event"].to_numpy()] = np.column_stack(
            [column.to_numpy() for column in totals.columns[1:]]
        )
        model = _maximization_step(counts, vocabulary.smoothing)
    return model


def _initial_model(vocabulary: _Vocabulary, settings: HmmSettings) -> HiddenMarkovModel:
    """Initialize sticky states with randomly perturbed unigram emissions. They converge to languages and text types.

    The end and rare symbols start with equal probability across states; otherwise all texts would collapse into one.
    """
    n = settings.n_states
    word_weights = vocabulary.weights[_FIRST_WORD_SYMBOL:, None]
    emission = np.repeat(vocabulary.weights[:, None], n, axis=1)
    noise = np.random.default_rng(settings.seed).exponential(
        size=(len(word_weights), n)
    )
    emission[_FIRST_WORD_SYMBOL:] = word_weights.sum() * _normalize_weights(
        word_weights * noise, axis=0
    )
    transition = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(n)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / n
    )
    return HiddenMarkovModel(
        np.full(n, 1 / n), transition, _normalize_weights(emission, axis=0)
    )


def _maximization_step(counts: np.ndarray, smoothing: np.ndarray) -> HiddenMarkovModel:
    transitions, emissions = np.split(counts, [1 + counts.shape[1]])
    transitions = _normalize_weights(transitions + _SMOOTHING, axis=1)
    occupancy = _normalize_weights(emissions.sum(axis=0) + _SMOOTHING, axis=0)
    return HiddenMarkovModel(
        transitions[0],
        transitions[1:],
        _normalize_weights(emissions + np.outer(smoothing, occupancy), axis=0),
    )


def _normalize_weights(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


def _rare_word_terms(encoded: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """For each row, count unknown words and sum log10 P(word | rare symbol) over its rare words."""
    words = join_lookup(
        encoded.selectExpr("row", "explode(rare_words) AS word"),
        vocabulary.counts,
        ["word"],
    )
    conditional_prob = (F.coalesce("n", F.lit(0)) + _SMOOTHING) / float(
        vocabulary.weights[_RARE_SYMBOL]
    )
    return words.groupBy("row").agg(
        F.count_if(F.isnull("n")).alias("n_unknown"),
        F.sum(F.log10(conditional_prob)).alias("log_shares"),
    )


def _count_batch_tokens(batch: pa.RecordBatch) -> Columns:
    words = Terms.words(pc.ascii_lower(batch["text"]))
    counts = np.bincount(words.ids)
    observed_ids = np.flatnonzero(counts)
    end_token = pa.array([_END_TOKEN], words.vocabulary.type)
    return pa.concat_arrays(
        [words.vocabulary.take(observed_ids), end_token]
    ), np.append(counts[observed_ids], len(batch))


def _encode(frequent: Broadcast, batch: pa.RecordBatch) -> Columns:
    words = Terms.words(pc.ascii_lower(batch["text"]))
    ranks = lookup_indices(
        words.vocabulary, frequent.value, missing=_RARE_SYMBOL - _FIRST_WORD_SYMBOL
    )
    symbols = words.each((ranks + _FIRST_WORD_SYMBOL).astype(_SYMBOL_DTYPE))
    n_words = words.counts()
    rare_words = words.where(symbols == _RARE_SYMBOL)
    rare_offsets = np.append(0, np.cumsum(rare_words.counts())).astype(np.int32)
    return (
        batch["doc_id"],
        batch["held_out"],
        to_binary_array(
            np.insert(symbols, np.cumsum(n_words), _END_SYMBOL), n_words + 1
        ),
        pa.ListArray.from_arrays(rare_offsets, words.vocabulary.take(rare_words.ids)),
    )


def _decode(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(batch["symbols"])
    return data.view(_SYMBOL_DTYPE), np.diff(offsets) // _SYMBOL_DTYPE.itemsize


def _expectation_step(
    model: Broadcast, segment_tokens: int, batches: Batches
) -> Iterator[Columns]:
    counts = np.zeros((1, len(model.value.start)))
    for batch in slice_batches(batches, "symbols"):
        symbols, lengths = _decode(batch)
        doc_indices, segment_indices = explode_indices(-(-lengths // segment_tokens))
        segment_lengths = np.minimum(
            lengths[doc_indices] - segment_indices * segment_tokens, segment_tokens
        )
        counts = counts + model.value.expected_counts(
            PackedSequences(symbols, segment_lengths)
        )
    events = np.flatnonzero(counts.any(axis=1))
    yield events, *counts[events].T


def _score_batch(models: Broadcast, batch: pa.RecordBatch) -> Columns:
    model, log_unigram = models.value
    symbols, lengths = _decode(batch)
    sequences = PackedSequences(symbols, lengths)
    base_scores = np.bincount(sequences.owners, log_unigram[symbols])
    return (
        batch["row"],
        batch["doc_id"],
        batch["held_out"],
        lengths,
        base_scores,
        model.log10_likelihoods(sequences),
    )
