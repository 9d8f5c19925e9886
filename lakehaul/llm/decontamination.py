"""Detect benchmark passages in training documents, even when some words have been substituted.

A spaced seed hashes the words at a mask's 1 positions and skips those at its 0 positions, so it tolerates
substitutions that would break every contiguous n-gram. Document seeds are joined with benchmark
seeds, and each hit is then verified by comparing the surrounding words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehaul.llm.documents import doc_id, wrap_with_row_key, row_key, sanitize_text
from lakehaul.llm.words import Terms, lookup_indices
from lakehaul.llm.workers import (
    Columns,
    map_slices,
    lengths_to_offsets,
    explode_indices,
    split_by_weight,
)
from lakehaul.operators.frames import union_all
from lakehaul.operators.joins import KeySet, join_lookup
from lakehaul.operators.ordered import scan_groups
from lakehaul.scratch import materialize, materialize_as_parquet

_MAX_HITS_PER_CHUNK = 2**15
# Padding IDs for documents (also used for out-of-vocabulary words) and benchmark items. They differ so they never match.
_DOCUMENT_GAP, _ITEM_GAP = -1, -2


@dataclass(frozen=True)
class OverlapRule:
    """A document is contaminated by a benchmark item if at least `min_matches` of `window` aligned words match.

    Shorter items must match in full, and items under `min_item_words` words are inconclusive and ignored.
    The default masks cover every arrangement of 12 matches in 16 words, so no such overlap is missed.
    """

    masks: tuple[str, ...] = (
        "111111",
        "111001101",
        "1100101101",
        "11010000111",
        "11010011001",
        "1101000100011",
    )
    window: int = 16
    min_matches: int = 12
    min_item_words: int = 8

    def __post_init__(self) -> None:
        if not self.masks or any(
            not mask.startswith("1") or len(mask) > self.window for mask in self.masks
        ):
            raise ValueError("every mask must start with 1 and fit into the window")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Report the overlap between each row of `docs` and the `benchmark` (`item_id`, `text`).

    The output columns are `doc_id`, `contaminated`, `n_items`, the smallest matching `item_id` and `leaked_words`
    (zero-based positions of the matching words). Words are lowercased and compared on letters and digits only.

    The benchmark is broadcast in blocks of up to `block_bytes` plus one item, each released before the next.
    Documents are scanned in full once per block, without a shuffle. Null and empty texts never match.
    Duplicate documents are preserved, duplicate items count once, an empty benchmark flags nothing, and
    other columns are ignored.
    """
    contaminated_df = _find_contaminated_rows(docs, benchmark, rule, block_bytes)
    return join_lookup(
        docs.select(doc_id(), row_key()), contaminated_df, ["row_key"]
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(leaked_words, array()) AS leaked_words",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags, preserving all columns."""
    contaminated_keys = KeySet(
        _find_contaminated_rows(docs, benchmark, rule, block_bytes).select("row_key")
    )
    return contaminated_keys.others(wrap_with_row_key(docs)).select("doc.*")


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, block_bytes: int
) -> DataFrame:
    """Return a materialized DataFrame with one row per contaminated `row_key`."""
    items = benchmark.select(F.col("item_id").cast("long"), sanitize_text()).distinct()
    items = scan_groups(
        items, [], ["item_id", "text"], totals={"bytes_before": F.octet_length("text")}
    )
    items = materialize(
        items.selectExpr("item_id", "text", f"bytes_before DIV {block_bytes} AS block")
    )
    texts = docs.select(row_key(), sanitize_text())
    schema = "row_key string, n_items long, item_id long, leaked_words array<int>"

    hits_by_block = []
    for block in range((items.agg(F.max("block")).first()[0] or 0) + 1):
        index = docs.sparkSession.sparkContext.broadcast(
            SeedIndex(items.where(f"block = {block}").toArrow(), rule)
        )
        hits = map_slices(texts, partial(_probe_seed_index, index), schema).distinct()
        hits_by_block.append(materialize_as_parquet(hits, "hits"))
        index.destroy()
    aggregations = [
        F.sum("n_items").alias("n_items"),
        F.min("item_id").alias("item_id"),
        F.expr(
            "sort_array(array_distinct(flatten(collect_list(leaked_words)))) AS leaked_words"
        ),
    ]
    return materialize_as_parquet(
        union_all(hits_by_block).groupBy("row_key").agg(*aggregations), "leaks"
    )


class _WordStream:
    """Word IDs for several texts in one flat array, with `window` padding IDs around each text."""

    def __init__(
        self, texts: pa.Array, vocabulary: pa.Array | None, pad_id: int, window: int
    ):
        words = Terms.words(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", ""
        )
        words = words.where(words.each(pc.not_equal(normalized, "")))
        self.vocabulary = pc.unique(normalized) if vocabulary is None else vocabulary
        self.lengths = words.counts()
        self.starts = lengths_to_offsets(self.lengths + window) + window
        self.ids = np.full(len(words.ids) + (len(texts) + 1) * window, pad_id, np.int32)
        positions = np.arange(len(words.ids)) + (words.owners + 1) * window
        self.ids[positions] = words.each(
            lookup_indices(normalized, self.vocabulary, missing=pad_id)
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def seeds(self, rule: OverlapRule) -> Iterator[tuple[list[int], np.ndarray]]:
        """For each mask, yield the offsets of its 1s and the seed hash at every position."""
        multipliers = np.random.PCG64(0).random_raw(rule.window) | 1
        ids = (self.ids + 3).astype(np.uint64)
        n_positions = len(self.ids) - rule.window
        for mask in rule.masks:
            offsets = [offset for offset, bit in enumerate(mask) if bit == "1"]
            hashes = np.zeros(n_positions, np.uint64)
            for offset in offsets:
                hashes += ids[offset : offset + n_positions] * multipliers[offset]
            yield offsets, hashes


class SeedIndex:
    """The build side of the join: the sorted seeds of one benchmark block, with a bitmap prefilter."""

    def __init__(self, items: pa.Table, rule: OverlapRule):
        items = items.sort_by("item_id")
        self.rule = rule
        self.item_ids = items["item_id"].combine_chunks()
        self.words = _WordStream(
            items["text"].combine_chunks(), None, _ITEM_GAP, rule.window
        )
        valid_starts = np.flatnonzero(self.words.ids != _ITEM_GAP)
        valid_starts = valid_starts[
            self.words.lengths[self.words.owners(valid_starts)] >= rule.min_item_words
        ]

        seeds, positions = [], []
        for offsets, hashes in self.words.seeds(rule):
            positions.append(
                valid_starts[
                    self.words.ids[valid_starts + offsets[-1]] != _ITEM_GAP
                ].astype(np.int32)
            )
            seeds.append(hashes[positions[-1]])
        order = np.argsort(np.concatenate(seeds))
        self._seeds = np.concatenate(seeds)[order]
        self._places = np.concatenate(positions)[order]
        self._shift = 64 - min(len(order).bit_length() + 5, 25)
        self._bitmap = np.zeros(1 << 64 - self._shift, bool)
        self._bitmap[self._seeds >> self._shift] = True

    def hits(self, words: _WordStream) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the document and benchmark positions of matching seeds, in chunks of bounded size."""
        for _, hashes in words.seeds(self.rule):
            positions = np.flatnonzero(
                self._bitmap[(hashes >> self._shift).view(np.int64)]
            )
            match_starts = np.searchsorted(self._seeds, hashes[positions], side="left")
            n_matches = (
                np.searchsorted(self._seeds, hashes[positions], side="right")
                - match_starts
            )
            for chunk in split_by_weight(n_matches, _MAX_HITS_PER_CHUNK):
                hit_indices, match_offsets = explode_indices(n_matches[chunk])
                yield positions[chunk][hit_indices], self._places[
                    match_starts[chunk][hit_indices] + match_offsets
                ]

    def verify(
        self, words: _WordStream, doc_positions: np.ndarray, item_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the hits that fall in a window with enough matching words, and those words' positions."""
        width = self.rule.window
        offsets = np.arange(1 - width, width)
        offset_in_window = np.subtract.outer(np.arange(len(offsets)), np.arange(width))
        in_window = ((offset_in_window >= 0) & (offset_in_window < width)).astype(
            np.float32
        )

        positions = np.add.outer(doc_positions, offsets)
        is_equal = (
            words.ids[positions]
            == self.words.ids[np.add.outer(item_positions, offsets)]
        )
        required_matches = np.minimum(
            self.words.lengths[self.words.owners(item_positions)], self.rule.min_matches
        )
        overlaps = is_equal @ in_window >= required_matches[:, None]
        return overlaps.any(axis=1), positions[is_equal & (overlaps @ in_window.T > 0)]


def _probe_seed_index(shared_index: Broadcast, batch: pa.RecordBatch) -> Columns:
    index: SeedIndex = shared_index.value
    words = _WordStream(
        batch["text"], index.words.vocabulary, _DOCUMENT_GAP, index.rule.window
    )
    is_leaked = np.zeros(len(words.ids), bool)
    pairs = np.zeros(0, np.int64)
    for doc_positions, item_positions in index.hits(words):
        is_verified, leaked_positions = index.verify(
            words, doc_positions, item_positions
        )
        is_leaked[leaked_positions] = True
        pairs = np.union1d(
            pairs,
            words.owners(doc_positions[is_verified]) << 32
            | index.words.owners(item_positions[is_verified]),
        )

    row_indices, first_pairs, n_items = np.unique(
        pairs >> 32, return_index=True, return_counts=True
    )
    positions = np.flatnonzero(is_leaked)
    doc_indices = words.owners(positions)
    list_offsets = np.append(
        np.searchsorted(doc_indices, row_indices), len(positions)
    ).astype(np.int32)
    leaked_words = pa.ListArray.from_arrays(
        list_offsets, (positions - words.starts[doc_indices]).astype(np.int32)
    )
    return (
        batch["row_key"].take(row_indices),
        n_items,
        index.item_ids.take(pairs[first_pairs] & 0xFFFFFFFF),
        leaked_words,
    )
