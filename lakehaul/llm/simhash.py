"""Near-duplicate detection with 64-bit SimHash and an inverted index of positional bytes.

Fingerprints within Hamming distance `d` share at least `8 - d` of their 8 bytes, so they are indexed by their
byte values at given positions. Pairs in the same posting list are filtered by their number of matching bytes,
then verified by exact Hamming distance. Pairs are never shuffled: each task emits one edge per fingerprint,
which preserves the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakehaul.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_sets,
)
from lakehaul.llm.documents import doc_id, wrap_with_row_key, row_key, sanitize_text
from lakehaul.llm.words import get_bytes_and_offsets
from lakehaul.llm.workers import (
    Batches,
    Columns,
    map_partitions,
    map_slices,
    lengths_to_offsets,
    explode_indices,
)
from lakehaul.operators.joins import KeySet, join_lookup
from lakehaul.scratch import materialize_as_parquet

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 2**19
_USUAL_LIST_LENGTH = 32
# Salt block assignment with the posting list, so a fingerprint is compared with different candidates in each list.
_LOT = "xxhash64(list, fingerprint)"
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Documents are linked if their `simhash` fingerprints differ in at most `max_distance` bits. Texts are not
    truncated. Null, empty and blank texts have fingerprint zero and so form one group. Duplicate rows are
    preserved, null ids are ignored when choosing `component_id`, and empty input gives empty output.
    Only `doc_id` and `text` are read.
    """
    members_df = _assign_components(docs, shingle_words, max_distance)
    component_ids_df = materialize_as_parquet(
        members_df.groupBy("root").agg(F.min("doc_id").alias("component_id")), "groups"
    )
    return join_lookup(
        members_df.drop("row_key"), component_ids_df, ["root"], "inner"
    ).drop("root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the row with the minimum id, with all its columns, from each `find_near_duplicate_groups` group.

    Ties between different texts with the same id are broken by hash. Among rows with the same id and text,
    an arbitrary one is kept.
    """
    row_counts_df = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root", "doc_id", "row_key")
        .count()
    )
    first_row = F.expr("min(struct(doc_id IS NULL, doc_id, row_key, count)) AS first")
    canonical_df = materialize_as_parquet(
        row_counts_df.groupBy("root")
        .agg(first_row)
        .select("first.row_key", "first.count"),
        "survivors",
    )
    unique_keys, duplicate_keys = (
        KeySet(canonical_df.where(predicate).select("row_key"))
        for predicate in ("count = 1", "count > 1")
    )
    deduplicated_df = unique_keys.matching(wrap_with_row_key(docs)).union(
        duplicate_keys.matching(wrap_with_row_key(docs)).dropDuplicates(["row_key"])
    )
    return deduplicated_df.select("doc.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    key_bytes: int | None = None,
    block_size: int = 1024,
) -> DataFrame:
    """Return edges (`node`, `parent`) over distinct fingerprints, with the same components as an all-pairs comparison.

    Each posting list is keyed by `key_bytes` positional bytes, making it the intersection of that many
    single-byte lists. Any valid `key_bytes` gives full recall; the default is the smallest that keeps lists short.

    Lists longer than `block_size` are hash-partitioned into blocks, and pairs are compared within each block. This
    connects most of a large near-duplicate group in linear time. Only fingerprints outside the list's core
    (its largest connected component) are then compared with the other blocks.
    """
    min_matches = 8 - max_distance
    if key_bytes is None:
        target_list_count = fingerprints.count() / _USUAL_LIST_LENGTH
        key_bytes = next(
            (n for n in range(1, min_matches) if 256**n >= target_list_count),
            min_matches,
        )
    if not 1 <= key_bytes <= min_matches <= 8:
        raise ValueError(
            "the distance must be from 0 to 7 bits, and a key from 1 to 8 - distance bytes"
        )

    # A near-duplicate pair has at least `key_bytes` matching bytes in its first `key_bytes + max_distance` positions.
    position_sets = combinations(range(key_bytes + max_distance), key_bytes)
    masks = np.array(
        [
            sum(0xFF << 8 * position for position in positions)
            for positions in position_sets
        ],
        np.uint64,
    ).view(np.int64)
    list_keys_sql = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks
    )
    postings_df = fingerprints.selectExpr(
        f"explode(array({list_keys_sql})) AS list", "fingerprint"
    )

    long_lists_df = (
        postings_df.groupBy("list")
        .count()
        .where(f"count > {block_size}")
        .hint("rebalance")
    )
    long_lists_df = materialize_as_parquet(
        long_lists_df.selectExpr("list", f"ceil(count / {block_size}) AS n_blocks"),
        "long-lists",
    )
    blocks_df = join_lookup(postings_df, long_lists_df, ["list"]).selectExpr(
        f"xxhash64(list, pmod({_LOT}, coalesce(n_blocks, 1))) AS tile",
        "false AS in_core",
        "fingerprint",
    )
    edges_df = _compare(blocks_df, max_distance)
    if long_lists_df.isEmpty():
        return edges_df
    roots_df = connected_components(edges_df)
    skewed_postings_df = _join_roots(
        join_lookup(postings_df, long_lists_df, ["list"], "semi"), roots_df
    )
    return _compare(
        _build_cross_block_tiles(skewed_postings_df, block_size), max_distance
    ).union(roots_df)


def simhash(texts: pa.Array, shingle_words: int = 4) -> np.ndarray:
    """Compute each text's fingerprint as a signed integer. A bit is set if over half of the shingle hashes have it.

    Shingles are sliding windows of words, ASCII-lowercased, joined by a single space and hashed with XXH64
    (seed 42). A text shorter than `shingle_words` has one shingle, and a text without words has none.
    """
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    )
    text_bytes = get_bytes_and_offsets(
        pc.binary_join(word_lists, pa.scalar(" ", texts.type))
    )[0].tobytes()
    n_words = word_lists.value_lengths().to_numpy()
    word_lengths = pc.binary_length(word_lists.flatten()).to_numpy()
    text_indices, word_positions = explode_indices(n_words)
    word_offsets = lengths_to_offsets(word_lengths + 1) - text_indices
    shingle_sizes = np.minimum(n_words, shingle_words)
    shingle_starts = np.flatnonzero(
        (word_positions <= (n_words - shingle_sizes)[text_indices]) & (word_lengths > 0)
    )

    bit_counts = np.zeros((len(texts), 8, 8))
    for first_words in np.split(
        shingle_starts, range(_SHINGLES_AT_ONCE, len(shingle_starts), _SHINGLES_AT_ONCE)
    ):
        last_words = first_words + shingle_sizes[text_indices[first_words]] - 1
        spans = map(
            slice,
            word_offsets[first_words].tolist(),
            (word_offsets[last_words] + word_lengths[last_words]).tolist(),
        )
        hashes = np.fromiter(
            map(
                xxh64_intdigest, map(text_bytes.__getitem__, spans), repeat(_HASH_SEED)
            ),
            "<u8",
        )
        bin_offsets = text_indices[first_words] * 256
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            bit_counts[:, byte_index] += (
                np.bincount(
                    bin_offsets + byte_values, minlength=len(texts) * 256
                ).reshape(-1, 256)
                @ _BITS_OF_BYTE
            )
    is_set = (
        2 * bit_counts.reshape(-1, 64)
        > np.bincount(text_indices[shingle_starts], minlength=len(texts))[:, None]
    )
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's id, row key, fingerprint and `root`, the minimum fingerprint in its component."""
    if shingle_words < 1:
        raise ValueError("a shingle must hold at least one word")
    fingerprints_df = map_slices(
        docs.select(doc_id(), row_key(), sanitize_text()),
        lambda batch: (
            batch["doc_id"],
            batch["row_key"],
            simhash(batch["text"], shingle_words),
        ),
        "doc_id long, row_key string, fingerprint long",
    )
    fingerprints_df = materialize_as_parquet(fingerprints_df, "fingerprints")
    distinct_df = materialize_as_parquet(
        fingerprints_df.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    return _join_roots(
        fingerprints_df,
        connected_components(link_fingerprints(distinct_df, max_distance)),
    )


def _join_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add each fingerprint's component `root` and materialize the result. An isolated fingerprint is its own root."""
    members_df = join_lookup(
        df, roots_df.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    return materialize_as_parquet(
        members_df.withColumn("root", F.coalesce("root", "fingerprint")), "members"
    )


def _build_cross_block_tiles(postings_df: DataFrame, block_size: int) -> DataFrame:
    """Build tiles (block pairs) that compare each non-core fingerprint with all others in its posting list."""
    cores_df = (
        postings_df.groupBy("list", "root")
        .count()
        .groupBy("list")
        .agg(
            F.expr("max_by(root, count) AS core"),
            F.expr(f"ceil(max(count) / {block_size}) AS core_blocks"),
            F.expr(f"ceil((sum(count) - max(count)) / {block_size}) AS outer_blocks"),
        )
    )
    own_block_sql = f"IF(root = core, outer_blocks + pmod({_LOT}, core_blocks), pmod({_LOT}, outer_blocks)) AS own"
    other_block_sql = "explode(sequence(0, outer_blocks + IF(root = core, 0, core_blocks) - 1)) AS other"
    tile_sql = "xxhash64(list, least(own, other), greatest(own, other)) AS tile"
    unresolved_df = join_lookup(
        postings_df,
        materialize_as_parquet(cores_df.where("outer_blocks > 0"), "cores"),
        ["list"],
        "inner",
    )
    return unresolved_df.selectExpr("*", own_block_sql, other_block_sql).selectExpr(
        tile_sql, "root = core AS in_core", "fingerprint"
    )


def _compare(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Link near-duplicate fingerprints within each tile, skipping `in_core` pairs, which are already connected."""
    sorted_df = tiles.repartition("tile").sortWithinPartitions("tile", "in_core")
    return map_partitions(sorted_df, partial(_link_tiles, max_distance), EDGE_SCHEMA)


def _link_tiles(max_distance: int, batches: Batches) -> Iterator[Columns]:
    """Yield edges for sorted tiles. The last tile of each batch is buffered, as it may continue in the next batch."""
    buffered_rows = np.zeros((3, 0), np.int64)
    for batch in filter(len, batches):
        buffered_rows = np.hstack(
            [
                buffered_rows,
                [
                    np.asarray(batch[name], np.int64)
                    for name in ("tile", "in_core", "fingerprint")
                ],
            ]
        )
        complete_tiles, buffered_rows = np.hsplit(
            buffered_rows, [np.searchsorted(buffered_rows[0], buffered_rows[0, -1])]
        )
        yield _link(*complete_tiles, max_distance)
    yield _link(*buffered_rows, max_distance)


def _link(
    tiles: np.ndarray, in_core: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Columns:
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.flatnonzero(in_core == 0)
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    for step in count(1):
        left = left[left + step < tile_ends[left]]
        if not len(left):
            return build_star_edges(nodes, roots)
        diff_bits = fingerprints[left] ^ fingerprints[left + step]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= 8 - max_distance)
        matches = left[
            candidates[
                np.bitwise_count(diff_bits[candidates].view(np.uint64)) <= max_distance
            ]
        ]
        union_sets(roots, node_indices[matches], node_indices[matches + step])
