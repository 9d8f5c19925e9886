"""The two feature views used to train the document quality classifier: text statistics and page metadata."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakehaul.llm.words import Terms, character_counts

_MAX_WORD_LENGTH = 14
_SOURCE_BINS, _LANG_BINS, _SIZE_BINS = 64, 16, 16


def metadata_view() -> Column:
    """Return one-hot feature indices for the page's source, language, size and line length. Uses no word content."""

    def log2_bin(value: Column) -> Column:
        return F.least(
            F.floor(F.log2(F.greatest(value, F.lit(1)))), F.lit(_SIZE_BINS - 1)
        )

    n_bytes = F.octet_length("text")
    n_lines = n_bytes - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    return F.array(
        F.pmod(F.xxhash64("source"), _SOURCE_BINS),
        F.pmod(F.xxhash64("lang"), _LANG_BINS) + _SOURCE_BINS,
        log2_bin(F.col("n_chars")) + (_SOURCE_BINS + _LANG_BINS),
        log2_bin(n_bytes / n_lines) + (_SOURCE_BINS + _LANG_BINS + _SIZE_BINS),
    ).cast("array<int>")


def text_view(texts: pa.Array) -> pa.ListArray:
    """Compute the character class distribution, word length distribution and repetition metrics of each text."""
    words = Terms.words(texts)
    lines = Terms.lines(texts)
    class_counts = character_counts(texts)
    n_words = np.maximum(words.counts(), 1)
    word_lengths = (
        np.clip(pc.utf8_length(words.vocabulary).to_numpy(), 1, _MAX_WORD_LENGTH) - 1
    )
    is_consecutive_repeat = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    ratios = np.column_stack(
        [
            class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1),
            words.histogram(word_lengths, _MAX_WORD_LENGTH) / n_words[:, None],
            words.distinct_counts() / n_words,
            words.repeated_counts(3) / n_words,
            words.where(is_consecutive_repeat).counts() / n_words,
            lines.distinct_counts() / np.maximum(lines.counts(), 1),
            1 / n_words,
        ]
    )
    # The square root stabilizes the variance across small and large ratios.
    features = np.sqrt(ratios).astype(np.float32).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(features) + 1, ratios.shape[1], dtype=np.int32), features
    )


def to_feature_matrices(
    text: pa.ListArray, metadata: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert both views to dense feature matrices with one row per document. Requires at least one document."""
    one_hot = np.zeros((len(metadata), _SOURCE_BINS + _LANG_BINS + 2 * _SIZE_BINS))
    np.put_along_axis(
        one_hot, metadata.flatten().to_numpy().reshape(len(metadata), -1), 1, axis=1
    )
    return text.flatten().to_numpy().reshape(len(text), -1).astype(float), one_hot
