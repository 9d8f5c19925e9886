from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakehaul.llm.packing import (
    tokenize_and_split,
    solve_subset_sum,
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_bins,
)
from lakehaul.llm.queries import TOKENIZER
from lakehaul.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    count_shuffles_by_column,
    with_conflicting_columns,
)
from tests.support import (
    to_multiset,
    max_partition_fraction,
    explain_plan,
    collect_dicts,
)


def group_and_validate_sequences(
    pieces: list[dict], capacity: int
) -> dict[int, list[dict]]:
    """Group pieces by sequence in offset order, asserting that each sequence is contiguous and within `capacity`."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, end = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert [piece["offset"] for piece in sequence_pieces] == offsets
        assert end <= capacity
    return sequences


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_matches_brute_force(lengths, capacity):
    selected = solve_subset_sum(Counter(lengths), capacity)
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert sum(selected) == max(total for total in sums if total <= capacity)
    assert Counter(selected) <= Counter(lengths)


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_bin_plan_assigns_each_piece_once_and_has_bounded_size(histogram):
    plan = list(plan_bins(histogram, 40))
    assigned_counts = Counter()
    for combination, n_bins in plan:
        assert sum(combination.elements()) <= 40
        assigned_counts.update(
            {length: n * n_bins for length, n in combination.items()}
        )
    assert assigned_counts == histogram
    assert len(plan) <= 5 * len(histogram)


def test_bin_plan_uses_fewer_bins_than_first_fit_decreasing():
    assert sum(n_bins for _, n_bins in plan_bins({4: 2, 3: 4}, 10)) == 2


def test_packs_every_token_exactly_once(spark, as_if_large):
    rows = [*make_edge_case_rows(), *((n, prose(n, 1 + n % 70)) for n in range(200))]
    capacity = 128
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )

    pieces_df = tokenize_and_split(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(TOKENIZER),
        capacity,
    )
    packed_df = pack_pieces(pieces_df, capacity)
    assert to_multiset(packed_df.select(pieces_df.columns)) == to_multiset(expected)
    sequences = group_and_validate_sequences(collect_dicts(packed_df), capacity)
    assert len(sequences) <= sum(piece[3] for piece in expected) // capacity + 2
    expected_ids = {
        sequence_id: b"".join(piece["ids"] for piece in pieces)
        for sequence_id, pieces in sequences.items()
    }
    assert (
        dict(
            to_multiset(
                assemble_sequences(packed_df).select("sequence_id", "ids")
            ).keys()
        )
        == expected_ids
    )


def test_pack_documents_preserves_pieces_and_shuffles_token_ids_once(
    spark, as_if_large
):
    docs = with_conflicting_columns(
        documents(
            spark,
            [*make_edge_case_rows(), *((3 * n, prose(n, 1 + n)) for n in range(90))],
        )
    )
    sequences_df = pack_documents(docs, resolve_tokenizer_path(TOKENIZER), 128)
    assert count_shuffles_by_column(sequences_df)["ids"] == 0
    assert explain_plan(sequences_df).count(") Exchange") == 2

    actual = []
    for _, doc_ids, lengths, ids in sequences_df.collect():
        assert len(ids) == 4 * sum(lengths) <= 4 * 128
        actual += zip(
            doc_ids,
            map(
                bytes,
                np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths[:-1], dtype=int)),
            ),
        )
    assert to_multiset(actual) == to_multiset(
        tokenize_and_split(docs, resolve_tokenizer_path(TOKENIZER), 128).select(
            "doc_id", "ids"
        )
    )


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(
    spark, as_if_large
):
    pieces_df = spark.range(300).selectExpr(
        "id AS row", "id % 17 + 1 AS length", "0 AS rank", "-1 AS offset"
    )
    packed_df = pack_pieces(pieces_df.coalesce(1), 20)
    assert packed_df.columns == ["row", "length", "rank", "sequence_id", "offset"]
    assert to_multiset(packed_df) == to_multiset(
        pack_pieces(pieces_df.repartition(5), 20)
    )


def test_duplicate_pieces_do_not_cause_partition_skew(spark, as_if_large):
    packed_df = pack_pieces(
        spark.range(0, 8_000, numPartitions=8).selectExpr("5 AS length"), 20
    )
    assert len(group_and_validate_sequences(collect_dicts(packed_df), 20)) == 2_000
    assert max_partition_fraction(packed_df) <= 0.5


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), resolve_tokenizer_path(TOKENIZER))
        ).collect()
        == []
    )
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(TOKENIZER)
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", ["0", "21", "CAST(NULL AS INT)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(spark.range(1).selectExpr(f"{length} AS length"), 20)
