"""Cached batch tokenization, several times faster than tokenizing each text separately.

BPE tokenizers pre-tokenize text into words and never merge across those boundaries. Texts are therefore split
into chunks at such boundaries, each distinct chunk is tokenized once per worker, and the ids are concatenated.
"""

from __future__ import annotations

import os
from functools import lru_cache
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lakehaul.llm.words import to_binary_array, lookup_indices, get_bytes_and_offsets

_CACHE_BYTES = 48 * 2**20
_CHUNKS_PER_CALL = 4_096
# UTF-8 lead bytes of non-ASCII whitespace, plus the opening character of special tokens.
_UNSAFE_AFTER_SPACE = b"\xc2\xe1\xe2\xe3<"
# Split where the flags of two adjacent bytes share a bit: 1 splits before a word's leading space, 2 after a word.
_FIRST_BYTE_FLAGS = bytes(
    1 if byte in b" \n" else 2 if chr(byte) in ascii_letters + digits else 0
    for byte in range(256)
)
_SECOND_BYTE_FLAGS = bytes(
    (
        3
        if byte in b'.,;:!?")#$%&*'
        else 1 if byte > 0x20 and byte not in _UNSAFE_AFTER_SPACE else 0
    )
    for byte in range(256)
)
_PROBE_TEXT = (
    'It\'s a probe,  with 1234.5% "odd"\n\nlines.\nAnd Ünïcode… 語 (x).y!!\n\tend. \n'
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. `folder` defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkTokenizer:
    """A `tokenizers` wrapper with a chunk cache. Falls back to whole texts if the tokenizer splits words differently."""

    def __init__(self, path: str, specials_as_text: bool):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self.n_ids: int = self._tokenizer.get_vocab_size()
        self._chunks = self._ids = pa.array([], pa.large_binary())
        self._can_cut = True
        self._can_cut = [
            self.encode(pa.array([_PROBE_TEXT]), 0)[0][:-1].tobytes()
        ] == self._tokenize([_PROBE_TEXT])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit token ids, with `end_id` after each text, and the token count per text."""
        data, text_offsets = get_bytes_and_offsets(texts)
        split_offsets = self._cuts(data, text_offsets)
        chunks = to_binary_array(data, np.diff(split_offsets)).dictionary_encode()
        id_bytes, chunk_offsets = get_bytes_and_offsets(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        token_offsets = chunk_offsets[np.searchsorted(split_offsets, text_offsets)] // 4
        return (
            np.insert(id_bytes.view("<u4"), token_offsets[1:], end_id),
            np.diff(token_offsets) + 1,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut and len(data):
            raw = data.tobytes()
            first_flags, second_flags = (
                np.frombuffer(raw.translate(table), np.uint8)
                for table in (_FIRST_BYTE_FLAGS, _SECOND_BYTE_FLAGS)
            )
            shared_flags = first_flags & np.roll(second_flags, -1)
            shared_flags[text_offsets - 1] = 0
            is_boundary[:-1] = shared_flags == 1
            is_boundary[1:] |= shared_flags == 2
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids. The cache is two Arrow arrays, which use a fifth of the memory of a dict."""
        input_indices = lookup_indices(self._chunks, distinct_chunks)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[hits]] = hits

        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        new_ids = pa.array(
            self._tokenize(misses.cast(pa.large_string()).to_pylist()),
            pa.large_binary(),
        )
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, misses]
        ), pa.concat_arrays([self._ids, new_ids])
        token_ids = self._ids.take(cache_indices)
        # Frequent chunks tend to be cached early, so evict the newer half.
        while self._chunks.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._chunks, self._ids = (
                column[: len(column) // 2] for column in (self._chunks, self._ids)
            )
        return token_ids

    def _tokenize(self, texts: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode_batch_fast
        return [
            np.array(encoding.ids, "<u4").tobytes()
            for start in range(0, len(texts), _CHUNKS_PER_CALL)
            for encoding in encode(
                texts[start : start + _CHUNKS_PER_CALL], add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def load_tokenizer(path: str, specials_as_text: bool = False) -> ChunkTokenizer:
    """Return the worker's tokenizer, whose cache is reused across tasks. `path` must exist on every executor."""
    return ChunkTokenizer(path, specials_as_text)
