"""Write a corpus as pre-shuffled token shards that a trainer can read sequentially.

Documents are concatenated in id order into one token stream, which is split into fixed-length sequences.
A keyed permutation assigns each sequence a slot (its position in training order), and each slot range is one file:

    shard-000000.bin   sequences in slot order, as little-endian unsigned token ids with no delimiters
    documents/         Parquet index of each document's position in the stream
    layout.json        the `ShardLayout`; written last, so it also serves as the success marker

A slot's byte offset is a simple multiplication, so resuming from a training step needs no index or replay.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehaul.llm.bulky_columns import (
    ROW_POINTER_COLUMNS,
    sort_by_row_pointer,
    restore_column,
    offload_column,
)
from lakehaul.llm.documents import doc_id, sanitize_text
from lakehaul.llm.files import create_whole, open_random_access, require_empty_folder
from lakehaul.llm.permutation import FeistelPermutation
from lakehaul.llm.tokenizing import load_tokenizer
from lakehaul.llm.words import to_binary_array, get_bytes_and_offsets
from lakehaul.llm.workers import (
    SLICE_BYTES,
    Batches,
    Columns,
    find_equal_runs,
    map_partitions,
    slice_batches,
)
from lakehaul.operators.ordered import scan_groups
from lakehaul.scratch import materialize_as_parquet
from lakehaul.storage import Storage


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to locate a slot. The last sequence of the stream is padded with `end_id`."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_bytes: int
    end_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.id_bytes

    @property
    def permutation(self) -> FeistelPermutation:
        """The mapping from a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)


@dataclass(frozen=True)
class TokenShards:
    """A reader for a completed shard folder. Trainers only need `open` and `read`, which require no Spark session."""

    folder: str
    layout: ShardLayout

    @classmethod
    def open(cls, folder: str) -> TokenShards:
        with open_random_access(f"{folder}/layout.json") as file:
            return cls(folder, ShardLayout(**json.loads(file.read())))

    def shard_path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:06d}.bin"

    def read(
        self, first_slot: int = 0, end_slot: int | None = None
    ) -> Iterator[np.ndarray]:
        """Yield sequences in training order, starting at `first_slot`, as 2D arrays with one sequence per row."""
        layout, slot = self.layout, first_slot
        end_slot = (
            layout.n_sequences
            if end_slot is None
            else min(end_slot, layout.n_sequences)
        )
        while slot < end_slot:
            shard, index_in_shard = divmod(slot, layout.sequences_per_shard)
            shard_end = min((shard + 1) * layout.sequences_per_shard, end_slot)
            with open_random_access(self.shard_path(shard)) as file:
                file.seek(index_in_shard * layout.stride)
                while slot < shard_end:
                    batch_size = min(shard_end - slot, SLICE_BYTES // layout.stride + 1)
                    ids = np.frombuffer(
                        file.read(batch_size * layout.stride), f"<u{layout.id_bytes}"
                    )
                    yield ids.reshape(batch_size, layout.sequence_length)
                    slot += batch_size

    def sequences(self, spark: SparkSession) -> DataFrame:
        """Read the shards as one row per slot: its location, stream `sequence_id`, unpadded token count and `ids`."""
        shard_ids_df = spark.range(
            self.layout.n_shards, numPartitions=max(self.layout.n_shards, 1)
        )
        schema = "slot long, shard long, byte_offset long, sequence_id long, n_tokens long, ids binary"
        return map_partitions(shard_ids_df, partial(_read_shards, self), schema)

    def documents(self, spark: SparkSession) -> DataFrame:
        """Return one row per document: `doc_id`, its `start` offset in the token stream, and `n_tokens`."""
        return spark.read.parquet(f"{self.folder}/documents")


def write_training_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
) -> TokenShards:
    """Tokenize each full text once and write the sequences, permuted by `key`, to an empty `folder` on shared storage.

    Each document ends with `end_id`, which cannot be injected by a literal special token in the text. A null or empty
    text produces only that id. With unique ids, the output is independent of how `docs` is partitioned. Rows with
    duplicate or null ids are all written, nulls first, and `documents` records their offsets. Empty input produces
    no shards. Only `doc_id` and `text` are read. Task retries are idempotent: same bytes, same file name.

    Tokens are shuffled only once, to their slots, regardless of corpus size, id order or gaps in the ids.
    """
    if min(sequence_length, sequences_per_shard) < 1:
        raise ValueError("sequences and shards must not be empty")
    spark = docs.sparkSession
    folder = require_empty_folder(spark, folder)
    id_bytes = (
        2 if max(load_tokenizer(tokenizer_path, True).n_ids - 1, end_id) < 2**16 else 4
    )
    tokenize = partial(_tokenize, tokenizer_path, end_id, id_bytes)
    tokens_df = map_partitions(
        docs.select(doc_id(), sanitize_text()),
        tokenize,
        "doc_id long, n_tokens long, ids binary",
    )
    # Use a higher compression level, since these tokens share disk space with their shuffle files and the shards.
    token_counts_df = offload_column(tokens_df, "ids", zstd_level=9).withColumn(
        "tie_break", F.xxhash64(*ROW_POINTER_COLUMNS)
    )
    doc_offsets_df = materialize_as_parquet(
        scan_groups(
            token_counts_df,
            [],
            ["doc_id", "tie_break"],
            totals={"start": F.col("n_tokens")},
        ),
        "places",
    )
    n_tokens = doc_offsets_df.agg(F.sum("n_tokens")).first()[0] or 0

    shards = TokenShards(
        folder,
        ShardLayout(
            n_tokens, sequence_length, sequences_per_shard, id_bytes, end_id, key
        ),
    )
    split_fragments = partial(_split_into_fragments, shards.layout)
    pointers_df = sort_by_row_pointer(
        doc_offsets_df.select("start", *ROW_POINTER_COLUMNS)
    )
    fragments_df = map_partitions(
        pointers_df, split_fragments, "slot long, place long, packed binary"
    )
    n_tasks = max(
        min(
            shards.layout.n_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
        1,
    )
    partition_id = F.expr(
        f"CAST(slot DIV {sequences_per_shard} * {n_tasks} DIV {max(shards.layout.n_shards, 1)} AS INT)"
    )
    sorted_df = fragments_df.repartitionById(
        n_tasks, partition_id
    ).sortWithinPartitions("slot", "place")
    shard_sizes_df = map_partitions(
        sorted_df, partial(_write_shards, shards), "n_bytes long"
    )
    if (
        shard_sizes_df.agg(F.sum("n_bytes")).first()[0] or 0
    ) != shards.layout.n_sequences * shards.layout.stride:
        raise OSError(f"the shards in {folder} do not add up to the corpus")

    doc_offsets_df.select("doc_id", "start", "n_tokens").write.parquet(
        f"{folder}/documents"
    )
    Storage(spark, folder).create_once(
        f"{folder}/layout.json", json.dumps(asdict(shards.layout))
    )
    return shards


def _tokenize(
    tokenizer_path: str, end_id: int, id_bytes: int, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        ids, n_tokens = load_tokenizer(tokenizer_path, True).encode(
            batch["text"], end_id
        )
        yield batch["doc_id"], n_tokens, to_binary_array(
            ids.astype(f"<u{id_bytes}"), n_tokens
        )


def _split_into_fragments(layout: ShardLayout, batches: Batches) -> Iterator[Columns]:
    """Split contiguous runs of the stream at sequence boundaries, and compress the fragments for the shuffle."""
    compress = zstandard.ZstdCompressor().compress
    for batch in slice_batches(restore_column("ids", batches), "ids"):
        data, offsets = get_bytes_and_offsets(batch["ids"])
        shifts = batch["start"].to_numpy() * layout.id_bytes - offsets[:-1]
        stream_offsets, fragments = [], []
        for run in find_equal_runs(shifts):
            shift = int(shifts[run.start])
            lo = int(offsets[run.start]) + shift
            hi = int(offsets[run.stop]) + shift
            split_offsets = [
                lo,
                *range(lo - lo % layout.stride + layout.stride, hi, layout.stride),
                hi,
            ]
            stream_offsets += split_offsets[:-1]
            fragments += [
                compress(data[start - shift : end - shift])
                for start, end in zip(split_offsets, split_offsets[1:])
            ]
        sequence_ids, offsets_in_sequence = np.divmod(stream_offsets, layout.stride)
        yield layout.permutation.apply(sequence_ids), offsets_in_sequence, fragments


def _write_shards(shards: TokenShards, batches: Batches) -> Iterator[Columns]:
    layout = shards.layout
    decompress = zstandard.ZstdDecompressor().decompress
    shard_bytes = layout.sequences_per_shard * layout.stride

    def iter_fragments() -> Iterator[tuple[int, int, bytes]]:
        for batch in batches:
            slots = batch["slot"].to_numpy()
            offsets_in_sequence = batch["place"].to_numpy()
            stream_offsets = (
                layout.permutation.invert(slots) * layout.stride + offsets_in_sequence
            )
            for output_offset, stream_offset, compressed in zip(
                slots * layout.stride + offsets_in_sequence,
                stream_offsets,
                batch["packed"].to_pylist(),
            ):
                content = decompress(compressed)
                if stream_offset + len(content) == layout.n_tokens * layout.id_bytes:
                    n_pad_tokens = -layout.n_tokens % layout.sequence_length
                    content += (
                        layout.end_id.to_bytes(layout.id_bytes, "little") * n_pad_tokens
                    )
                yield *divmod(int(output_offset), shard_bytes), content

    for shard, shard_fragments in groupby(iter_fragments(), itemgetter(0)):
        n_bytes = 0
        with create_whole(shards.shard_path(shard)) as file:
            for _, offset, content in shard_fragments:
                if offset != n_bytes:
                    raise OSError(
                        f"shard {shard} lacks or repeats tokens at byte {n_bytes}"
                    )
                n_bytes += file.write(content)
        yield [[n_bytes]]


def _read_shards(shards: TokenShards, batches: Batches) -> Iterator[Columns]:
    layout = shards.layout
    for shard in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        slot = first_slot = shard * layout.sequences_per_shard
        for ids in shards.read(first_slot, first_slot + layout.sequences_per_shard):
            slots = np.arange(slot, slot + len(ids))
            sequence_ids = layout.permutation.invert(slots)
            n_tokens = np.minimum(
                layout.n_tokens - sequence_ids * layout.sequence_length,
                layout.sequence_length,
            )
            content = to_binary_array(
                ids.ravel(), np.full(len(ids), layout.sequence_length)
            )
            yield slots, np.full(len(ids), shard), (
                slots - first_slot
            ) * layout.stride, sequence_ids, n_tokens, content
            slot += len(ids)
