"""Pack documents into training sequences by minimum bin slack, splitting only those longer than a sequence.

Pieces of equal length are interchangeable, so bin packing runs on the length histogram. It has at most
`capacity` entries regardless of corpus size, so a single plan covers the corpus. Each piece is then assigned
to a bin by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehaul.functions.names import quoted
from lakehaul.llm.bulky_columns import (
    ROW_POINTER_COLUMNS,
    sort_by_row_pointer,
    restore_column,
    offload_column,
)
from lakehaul.llm.documents import doc_id, sanitize_text
from lakehaul.llm.tokenizing import load_tokenizer
from lakehaul.llm.words import to_binary_array
from lakehaul.llm.workers import (
    Batches,
    Columns,
    map_partitions,
    map_slices,
    explode_indices,
)
from lakehaul.operators.frames import create_local_dataframe
from lakehaul.operators.ordered import scan_groups
from lakehaul.scratch import materialize_as_parquet

_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, per_bin long, first_sequence long, first_offset long"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize and pack documents. See `assemble_sequences` for the output and `tokenize_and_split` for edge cases.

    Bins are planned without the token ids, which are written once and shuffled once, to assemble the sequences.
    """
    pieces = tokenize_and_split(docs, tokenizer_path, capacity, end_id).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    packed = pack_pieces(
        offload_column(pieces, "ids"), capacity, mixed_by=pieces.drop("ids").columns
    )
    placements = materialize_as_parquet(
        packed.select(
            "sequence_id", "offset", "doc_id", "length", *ROW_POINTER_COLUMNS
        ),
        "places",
    )
    schema = "sequence_id long, offset long, doc_id long, length long, ids binary"
    return assemble_sequences(
        map_partitions(sort_by_row_pointer(placements), _restore_token_ids, schema)
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the ids into pieces of `capacity` plus a remainder.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and
    `ids` as little-endian unsigned 32-bit integers. Null or empty text produces one piece containing `end_id`.
    Duplicate rows and null ids get no special handling. Only `doc_id` and `text` are read.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    split_fn = partial(_tokenize_and_split_batch, tokenizer_path, capacity, end_id)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(docs.select(doc_id(), sanitize_text()), split_fn, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, mixed_by: Sequence[str] | None = None
) -> DataFrame:
    """Bin-pack rows by `length`, adding a `sequence_id` and a contiguous `offset` within it, both zero-based.

    Every row is placed exactly once, including duplicates. Rows of equal length are ordered by a hash of the `mixed_by`
    columns (default: all), which mixes the corpus independently of its partitioning. Existing `sequence_id` and `offset`
    columns are replaced, and empty input gives empty output. Raises ValueError for lengths outside 1 to `capacity`.
    """
    input_df = pieces.drop("sequence_id", "offset")
    row, hash_key = (
        F.struct(*map(quoted, names))
        for names in (input_df.columns, mixed_by or input_df.columns)
    )
    # The partition id acts as a salt, so that duplicates of a row do not all end up in one task.
    sort_keys = {"row_hash": F.xxhash64(hash_key), "origin": F.spark_partition_id()}
    wrapped = input_df.select(
        F.col("length").cast("long"),
        row.alias("row"),
        *(sort_keys[name].alias(name) for name in sort_keys),
    )
    staged = materialize_as_parquet(wrapped, "pieces")

    histogram = dict(
        staged.groupBy(F.expr(f"IF(length BETWEEN 1 AND {capacity}, length, NULL)"))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    # Safe to broadcast: the plan has a few rows per length, so its size depends only on the capacity.
    plan = F.broadcast(
        create_local_dataframe(
            pieces.sparkSession, _places(histogram, capacity), _PLACEMENT_SCHEMA
        )
    )
    ranked = scan_groups(staged, ["length"], list(sort_keys), totals={"rank": F.lit(1)})
    return (
        ranked.join(plan, "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_bin AS sequence_id",
            "first_offset + (rank - first_rank) % per_bin * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, plus `doc_ids` and `lengths` for attention masking."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield combinations of lengths that cover the histogram, each with the number of bins that use it.

    Each bin takes the longest remaining piece plus the combination that best fills the remaining space. Removing
    pieces cannot enable a better fit, so the same combination is reused until one of its lengths runs out.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        combination = Counter(
            [longest, *solve_subset_sum(remaining, capacity - longest)]
        )
        remaining[longest] += 1
        n_bins = min(remaining[length] // n for length, n in combination.items())
        for length, n in combination.items():
            remaining[length] -= n * n_bins
            if not remaining[length]:
                del remaining[length]
        yield combination, n_bins


def solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> list[int]:
    """Return the lengths with the largest sum not exceeding `max_sum`, preferring earlier entries of `length_counts`.

    Uses an integer as a bitset: bit `s` is set if a subset of the lengths tried so far sums to `s`.
    """
    mask = (1 << max_sum + 1) - 1
    reachable, steps = 1, []
    for length, available in length_counts.items():
        if length > max_sum:
            continue
        for _ in range(min(available, max_sum // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> max_sum:
            break
    remaining_sum = reachable.bit_length() - 1
    selected = []
    for length, prev_reachable in reversed(steps):
        if not (prev_reachable >> remaining_sum) & 1:
            selected.append(length)
            remaining_sum -= length
    return selected[::-1]


def _places(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield a placement row for each length in each combination, with its rank range, first sequence and offset."""
    next_rank, sequence_id = Counter(), 0
    for combination, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, per_bin in combination.items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_bin * n_bins, per_bin, sequence_id, offset
            next_rank[length] += per_bin * n_bins
            offset += per_bin * length
        sequence_id += n_bins


def _restore_token_ids(batches: Batches) -> Iterator[Columns]:
    return (
        batch.drop_columns(ROW_POINTER_COLUMNS).columns
        for batch in restore_column("ids", batches)
    )


def _tokenize_and_split_batch(
    tokenizer_path: str, capacity: int, end_id: int, batch: pa.RecordBatch
) -> Columns:
    ids, n_ids = load_tokenizer(tokenizer_path).encode(batch["text"], end_id)
    doc_indices, piece_indices = explode_indices(-(-n_ids // capacity))
    starts = piece_indices * capacity
    lengths = np.minimum(n_ids[doc_indices] - starts, capacity)
    return (
        batch["doc_id"].take(doc_indices),
        piece_indices,
        starts,
        lengths,
        to_binary_array(ids, lengths),
    )
