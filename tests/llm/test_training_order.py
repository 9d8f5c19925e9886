from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakehaul.llm import training_order
from lakehaul.llm.permutation import FeistelPermutation
from lakehaul.llm.tokenizing import resolve_tokenizer_path
from lakehaul.llm.training_order import TokenShards, write_training_shards
from tests.llm.support import (
    documents,
    map_with_lost_tasks,
    make_edge_case_rows,
    prose,
    count_shuffles_by_column,
    with_conflicting_columns,
)
from tests.support import to_multiset, local_path, collect_dicts

LOSSLESS, END = "byte_bpe_50k.json", 50256
CORPUS = [(n, prose(n, 5 + n)) for n in [*range(30), *range(50, 90, 3)]]


def write(docs, output_dir, key: str = "first") -> TokenShards:
    size_options = {"sequence_length": 64, "sequences_per_shard": 25}
    return write_training_shards(
        docs,
        str(output_dir),
        resolve_tokenizer_path(LOSSLESS),
        end_id=END,
        key=key,
        **size_options,
    )


def read_shard_bytes(shards: TokenShards) -> list[bytes]:
    return [
        path.read_bytes()
        for path in sorted(local_path(shards.folder).glob("shard-*.bin"))
    ]


@given(st.integers(0, 3_000), st.text(max_size=5))
def test_permutation_is_bijective(size, key):
    permutation = FeistelPermutation(size, key)
    indices = np.arange(size)
    slots = permutation.apply(indices)
    assert sorted(slots) == list(indices) == list(permutation.invert(slots))


def test_permutation_has_low_correlation_and_depends_on_key():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(len(indices), key).apply(indices) for key in "ab"
    )
    for left, right in [
        (indices, slots_a),
        (slots_a, slots_b),
        (slots_a[1:], slots_a[:-1]),
    ]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03


def test_permutation_handles_large_domain_without_lookup_table():
    permutation = FeistelPermutation(10**15 + 7, "key")
    indices = np.array([0, 1, 10**15 + 6])
    assert list(permutation.invert(permutation.apply(indices))) == list(indices)
    with pytest.raises(ValueError):
        permutation.apply(np.array([-1]))


def test_documents_round_trip_through_shards(spark, as_if_large, tmp_path):
    rows = CORPUS + make_edge_case_rows()
    shards = write(
        with_conflicting_columns(documents(spark, rows)), tmp_path / "with space"
    )
    sequences = sorted(
        collect_dicts(shards.sequences(spark)),
        key=lambda sequence: sequence["sequence_id"],
    )
    assert sorted(sequence["slot"] for sequence in sequences) == list(
        range(shards.layout.n_sequences)
    )
    assert {len(content) for content in read_shard_bytes(shards)[:-1]} == {25 * 64 * 2}

    stream = np.frombuffer(
        b"".join(sequence["ids"] for sequence in sequences), "<u2"
    ).tolist()
    n_tokens = sum(sequence["n_tokens"] for sequence in sequences)
    assert stream[:n_tokens].count(END) == len(rows)
    assert set(stream[n_tokens - 1 :]) == {END}
    decode = Tokenizer.from_file(resolve_tokenizer_path(LOSSLESS)).decode
    doc_spans = shards.documents(spark).collect()
    actual = [
        (doc_id, decode(stream[start : start + length - 1]))
        for doc_id, start, length in doc_spans
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_shards_depend_on_key_but_not_partitioning_or_task_failures(
    spark, tmp_path, monkeypatch
):
    baseline_bytes = read_shard_bytes(
        write(documents(spark, CORPUS).orderBy("doc_id"), tmp_path / "in_order")
    )
    assert (
        read_shard_bytes(
            write(documents(spark, CORPUS), tmp_path / "other_key", key="second")
        )
        != baseline_bytes
    )
    monkeypatch.setattr(training_order, "map_partitions", map_with_lost_tasks)
    assert (
        read_shard_bytes(
            write(documents(spark, CORPUS, n_partitions=5), tmp_path / "scattered")
        )
        == baseline_bytes
    )


def test_unsorted_doc_ids_do_not_trigger_full_document_shuffle(
    spark, as_if_large, tmp_path, monkeypatch
):
    map_partitions_spy = Mock(wraps=training_order.map_partitions)
    monkeypatch.setattr(training_order, "map_partitions", map_partitions_spy)
    write(documents(spark, CORPUS), tmp_path)
    shuffle_counts = sum(
        (
            count_shuffles_by_column(call.args[0])
            for call in map_partitions_spy.call_args_list
        ),
        Counter(),
    )
    assert (shuffle_counts["ids"], shuffle_counts["packed"]) == (0, 1)


def test_read_resumes_from_any_slot_and_write_rejects_existing_output(spark, tmp_path):
    write(documents(spark, CORPUS), tmp_path)
    shards = TokenShards.open(str(tmp_path))
    all_sequences = np.vstack(list(shards.read()))
    for slot in (1, 25, len(all_sequences) - 1):
        assert np.array_equal(np.vstack(list(shards.read(slot))), all_sequences[slot:])
    with pytest.raises(FileExistsError):
        write(documents(spark, CORPUS), tmp_path)


def test_empty_input_writes_no_shards(spark, tmp_path):
    shards = write(documents(spark, []), tmp_path)
    assert (
        read_shard_bytes(shards),
        shards.sequences(spark).count(),
        shards.documents(spark).count(),
    ) == ([], 0, 0)
