"""Vectorized tokenization and word, line and character statistics for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters are classified by their leading UTF-8 byte.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "punctuation": b".,;:!?'\"()-",
    "symbol": b"#*$%&|<>",
    "operator": b"+/=@[\\]^_`{}~",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "accented": bytes(range(0xC3, 0xCE)),
    "other_alphabet": bytes(range(0xCE, 0xE2)),
    "typographic": bytes([0xC2, 0xE2]),
    "ideograph": bytes(range(0xE3, 0xF0)),
    "pictograph": bytes(range(0xF0, 0xF5)),
}
_CLASS_OF_BYTE = np.array(
    [
        [byte in members for members in CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting `values` into segments of `lengths` elements."""
    offsets = (
        np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]) * values.itemsize
    )
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def character_counts(texts: pa.Array) -> np.ndarray:
    """Return character counts with one row per text and one column per class in `CHARACTER_CLASSES`."""
    data, offsets = get_bytes_and_offsets(texts)
    byte_counts = np.array(
        [
            np.bincount(data[lo:hi], minlength=256)
            for lo, hi in zip(offsets, offsets[1:])
        ],
        float,
    )
    return (byte_counts.reshape(-1, 256) @ _CLASS_OF_BYTE).astype(np.int64)


def lookup_indices(
    values: pa.Array, value_set: pa.Array, missing: int = -1
) -> np.ndarray:
    """Return the index of each value in `value_set`, or `missing` if it is not found."""
    return (
        pc.index_in(values, value_set.cast(values.type)).fill_null(missing).to_numpy()
    )


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded words or lines of a batch, in order. String operations run once per `vocabulary` entry."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def words(cls, texts: pa.Array) -> Terms:
        """Tokenize texts on ASCII whitespace."""
        return cls._of(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> Terms:
        """Split texts into non-blank lines."""
        return cls._of(pc.split_pattern(texts, "\n"))

    @classmethod
    def _of(cls, term_lists: pa.ListArray) -> Terms:
        encoded = term_lists.flatten().dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(term_lists)), term_lists.value_lengths().to_numpy()
        )
        terms = cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            text_indices,
            len(term_lists),
        )
        is_blank = pc.or_(
            pc.ascii_is_space(terms.vocabulary), pc.equal(terms.vocabulary, "")
        )
        return terms.where(~terms.each(is_blank))

    def each(self, vocabulary_values: pa.Array | np.ndarray) -> np.ndarray:
        """Look up a value for each term in an array indexed by vocabulary ID."""
        return np.asarray(vocabulary_values)[self.ids]

    def where(self, mask: np.ndarray) -> Terms:
        return (
            self
            if mask.all()
            else Terms(self.vocabulary, self.ids[mask], self.owners[mask], self.n_texts)
        )

    def counts(self) -> np.ndarray:
        """Count the terms in each text."""
        return np.diff(np.searchsorted(self.owners, np.arange(self.n_texts + 1)))

    def histogram(self, bins: np.ndarray, n_bins: int) -> np.ndarray:
        """Count terms per bin, with one row per text. `bins` maps each vocabulary entry to its bin."""
        flat_indices = self.owners * n_bins + self.each(bins)
        return np.bincount(flat_indices, minlength=self.n_texts * n_bins).reshape(
            -1, n_bins
        )

    def distinct_counts(self) -> np.ndarray:
        """Count the distinct terms in each text."""
        keys = np.sort(self.owners * len(self.vocabulary) + self.ids)
        return self.where(np.diff(keys, prepend=-1) != 0).counts()

    def repeated_counts(self, ngram_size: int) -> np.ndarray:
        """Count the terms in each text that are covered by an n-gram occurring more than once in that text."""
        n_ngrams = len(self.ids) - ngram_size + 1
        if n_ngrams < 2:
            return np.zeros(self.n_texts, np.int64)
        keys = self.owners[:n_ngrams]
        for offset in range(ngram_size):
            if (int(keys.max()) + 1) * len(self.vocabulary) >= 2**63:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * len(self.vocabulary) + self.ids[offset : offset + n_ngrams]
        ngram_starts = np.flatnonzero(
            self.owners[:n_ngrams] == self.owners[ngram_size - 1 :]
        )
        ngram_starts = ngram_starts[np.argsort(keys[ngram_starts])]
        duplicates = np.flatnonzero(np.diff(keys[ngram_starts]) == 0)
        covered = np.zeros(len(self.ids), bool)
        covered[
            np.add.outer(
                ngram_starts[np.concatenate([duplicates, duplicates + 1])],
                np.arange(ngram_size),
            )
        ] = True
        return self.where(covered).counts()
