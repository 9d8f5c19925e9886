from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from lakehaul.llm import simhash as index
from lakehaul.llm.components import EDGE_SCHEMA, connected_components
from lakehaul.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
    simhash,
)
from lakehaul.operators.frames import create_local_dataframe
from tests.llm.support import (
    documents,
    split_lowercase_words,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, session_settings

UINT64_MASK = 2**64 - 1


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    words = split_lowercase_words(text)
    starts = range(max(len(words) - shingle_size, 0) + 1 if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_size]).encode(), 42)
        for start in starts
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_components(fingerprints: set[int], max_distance: int) -> dict[int, int]:
    return reference_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
        ),
    )


def reference_groups(rows) -> list[tuple]:
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    roots = brute_force_components({fingerprint for _, fingerprint in hashed_rows}, 4)
    min_id_by_root = {
        roots[fingerprint]: doc_id
        for doc_id, fingerprint in sorted(
            (r for r in hashed_rows if r[0] is not None), reverse=True
        )
    }
    return [
        (doc_id, fingerprint, min_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in hashed_rows
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    long_text = prose(1, 1_500)
    near_duplicates = [(100 + n, f"{long_text} {prose(n, n)}") for n in range(12)]
    duplicates = [
        (200, prose(2)),
        (201, prose(2).upper()),
        (202, prose(2).replace(" ", " \t")),
    ]
    return [
        *make_edge_case_rows(),
        *near_duplicates,
        *duplicates,
        *((n, prose(50 + n)) for n in range(20)),
    ]


@given(
    st.lists(st.text("aBÉ \n\t", max_size=25), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_fingerprints_match_reference_implementation(texts, shingle_size):
    assert simhash(pa.array(texts), shingle_size).tolist() == [
        reference_simhash(text, shingle_size) for text in texts
    ]


@pytest.mark.parametrize(
    ("distance", "key_bytes", "block_size"),
    [(4, 1, 1024), (4, 2, 16), (4, 3, 1024), (4, 4, 50), (0, 8, 9), (7, 1, 99)],
)
def test_index_components_match_brute_force(spark, distance, key_bytes, block_size):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            # Flip each bit in a different byte to minimize the number of matching bytes.
            fingerprint ^= sum(
                1 << 8 * byte + rng.randrange(8)
                for byte in rng.sample(range(8), rng.randint(3, 5))
            )
            fingerprints.add(to_signed_int64(fingerprint))
    fingerprints |= {rng.getrandbits(24) for _ in range(300)}

    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        edges = link_fingerprints(
            fingerprints_df, distance, key_bytes, block_size
        ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == brute_force_components(fingerprints, distance)


def test_cross_block_comparison_skips_pairs_within_core_component(
    spark, as_if_large, monkeypatch
):
    # The core fingerprints share all their posting lists. Each border fingerprint matches exactly one of them; the outlier matches none.
    core = {n << 40 for n in range(512)}
    outlier = 0x1F << 56
    border = {77 << 40 | 0xF, 300 << 40 | 0xF0, 511 << 40 | 0xF00}
    fingerprints = {*core, *border, outlier}
    captured_tiles = []
    original_compare = index._compare
    monkeypatch.setattr(
        index,
        "_compare",
        lambda tiles, distance: captured_tiles.append(tiles)
        or original_compare(tiles, distance),
    )

    edges_df = link_fingerprints(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long"),
        key_bytes=1,
        block_size=16,
    )
    assert reference_connected_components(fingerprints, edges_df.collect()) == {
        **dict.fromkeys(core | border, 0),
        outlier: outlier,
    }
    within_block_rows, cross_block_rows = (tiles.collect() for tiles in captured_tiles)
    assert (
        {outlier}
        < {row.fingerprint for row in cross_block_rows if not row.in_core}
        <= {*border, outlier}
    )
    assert len(cross_block_rows) < 2 * len(within_block_rows)


def test_connected_components_with_few_edges_per_task(spark, as_if_large):
    path = random.Random(0).sample(range(-60, 60), 120)
    edges = [
        *pairwise(path),
        *((2_000, leaf) for leaf in range(1_000, 1_300)),
        (5_001, 5_000),
        (5_001, 5_000),
    ]
    edges = [(max(edge), min(edge)) for edge in edges]
    components_df = connected_components(
        create_local_dataframe(spark, edges, EDGE_SCHEMA).repartition(4),
        links_per_task=20,
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_multiset(components_df) == to_multiset(
        (node, root) for node, root in expected.items() if node != root
    )


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, corpus))
    )
    assert to_multiset(groups_df) == to_multiset(reference_groups(corpus))
    assert (
        groups_df.where("component_id = 100").select("fingerprint").distinct().count()
        > 1
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, as_if_large, corpus):
    docs = with_conflicting_columns(documents(spark, corpus))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_multiset(deduplicated_df) <= to_multiset(docs)
    representatives = {row for row in reference_groups(corpus) if row[0] == row[2]}
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        row[:1] for row in representatives
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_distance_too_large_to_guarantee_matching_byte(spark):
    with pytest.raises(ValueError):
        link_fingerprints(spark.range(1).toDF("fingerprint"), max_distance=8)
