from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark import Broadcast

from lakehaul.llm.decontamination import (
    OverlapRule,
    SeedIndex,
    drop_contaminated,
    find_contamination,
)
from lakehaul.operators.frames import create_local_dataframe
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import to_multiset

# Synthetic benchmark data.
BENCHMARK_ITEMS = [
    (n, prose(500 + n, length)) for n, length in enumerate([40, 40, 25, 13, 9, 7])
]
BENCHMARK_ITEMS += [
    BENCHMARK_ITEMS[0],
    (20, BENCHMARK_ITEMS[1][1] + " and more"),
    (21, None),
    (22, ""),
    (23, "la " * 30),
]


def reference_words(text: str | None) -> list[str]:
    return [
        normalized
        for word in split_on_whitespace(text)
        if (normalized := re.sub(r"[\W_]", "", word.lower()))
    ]


def reference_overlaps(text: str | None) -> tuple:
    """Compare each benchmark item with the text at every offset, looking for 12 matching words in a 16-word window."""
    words = reference_words(text)
    matched_ids = set()
    matched_positions = set()
    for item_id, item_words in (
        (item_id, reference_words(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        positions_by_word = defaultdict(list)
        matches_by_offset = defaultdict(list)
        for pos, word in enumerate(item_words if len(item_words) >= 8 else []):
            positions_by_word[word].append(pos)
        for pos, word in enumerate(words):
            for item_pos in positions_by_word[word]:
                matches_by_offset[pos - item_pos].append(pos)
        for matches in matches_by_offset.values():
            for window_matches in (
                [pos for pos in matches if start <= pos < start + 16]
                for start in matches
            ):
                if len(window_matches) >= min(12, len(item_words)):
                    matched_ids.add(item_id)
                    matched_positions.update(window_matches)
    return (
        bool(matched_ids),
        len(matched_ids),
        min(matched_ids, default=None),
        tuple(sorted(matched_positions)),
    )


def replace_every_nth_word(nth: int, text: str) -> str:
    return " ".join(
        "other" if pos % nth == 0 else word
        for pos, word in enumerate(split_on_whitespace(text))
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_local_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(0)
    first_item_words = split_on_whitespace(BENCHMARK_ITEMS[0][1])
    texts = [item for _, item in BENCHMARK_ITEMS] + [
        " | ".join(first_item_words).upper(),
        "la " * 3_000,
    ]
    texts += [" ".join(first_item_words[:11]), " ".join(first_item_words[11:22])]
    for seed in range(60):
        words = [
            word if rng.random() > seed / 120 else "other"
            for word in split_on_whitespace(rng.choice(BENCHMARK_ITEMS[:5])[1])
        ]
        texts.append(f"{prose(seed, seed)} {' '.join(words)} {prose(-seed, seed % 5)}")
    return [
        *enumerate(texts),
        (0, texts[0]),
        (0, "clean"),
        (None, texts[2]),
        *make_edge_case_rows(),
    ]


def test_seed_masks_cover_all_combinations_of_four_substitutions():
    rule = OverlapRule()
    seed_pattern = re.compile("|".join(mask.replace("0", ".") for mask in rule.masks))
    for replaced_positions in combinations(
        range(rule.window), rule.window - rule.min_matches
    ):
        assert seed_pattern.search(
            "".join(
                "0" if pos in replaced_positions else "1" for pos in range(rule.window)
            )
        )


@pytest.mark.parametrize("block_bytes", [2**20, 300])
def test_overlaps_match_brute_force_reference(spark, benchmark, corpus, block_bytes):
    docs_df = with_conflicting_columns(documents(spark, corpus).orderBy("doc_id"))
    results = find_contamination(
        docs_df, with_conflicting_columns(benchmark), block_bytes=block_bytes
    ).collect()
    assert to_multiset((*row[:-1], tuple(row[-1])) for row in results) == to_multiset(
        (doc_id, *reference_overlaps(text)) for doc_id, text in corpus
    )


def test_broadcasts_one_benchmark_block_at_a_time(spark, benchmark, monkeypatch):
    events = []
    original_init = SeedIndex.__init__
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        SeedIndex,
        "__init__",
        lambda *args: events.append("built") or original_init(*args),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: events.append("released") or original_destroy(broadcast),
    )
    result_df = find_contamination(
        documents(spark, BENCHMARK_ITEMS[:1]), benchmark, block_bytes=600
    )
    assert events == ["built", "released"] * 2
    assert result_df.first().contaminated


def test_detects_passage_with_every_fourth_word_replaced_but_not_every_second(
    spark, benchmark
):
    docs_df = documents(
        spark,
        [(nth, replace_every_nth_word(nth, BENCHMARK_ITEMS[0][1])) for nth in (2, 4)],
    )
    assert to_multiset(
        find_contamination(docs_df, benchmark).select("doc_id", "item_id")
    ) == to_multiset([(2, None), (4, 0)])


def test_drops_only_contaminated_rows(spark, as_if_large, benchmark, corpus):
    docs_df = with_conflicting_columns(documents(spark, corpus))
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.dtypes == docs_df.dtypes
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        row for row in corpus if not reference_overlaps(row[1])[0]
    )


def test_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark.where("false")
    ).count() == len(BENCHMARK_ITEMS)
