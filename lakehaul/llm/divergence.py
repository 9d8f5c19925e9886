"""Quality filter that rejects documents whose character or common-word distribution matches no language.

The first pass over the corpus builds a reference distribution per language. The second compares each
document with the references using Jensen-Shannon distance. Document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehaul.llm.documents import doc_id, sanitize_text
from lakehaul.llm.words import (
    CHARACTER_CLASSES,
    Terms,
    character_counts,
    lookup_indices,
)
from lakehaul.llm.workers import (
    Batches,
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
)
from lakehaul.scratch import materialize

_MAX_LANGUAGES = 2_000
_SPACE, _SYMBOL = map(list(CHARACTER_CLASSES).index, ["space", "symbol"])
_VERDICT_SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, nearest_lang string, char_distance double, word_distance double"""


@dataclass(frozen=True)
class DivergenceRules:
    """Thresholds for the quality filter. Distances use base-2 logarithms, so they range from 0 to 1.

    A document fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of its words are in repeated trigrams. A language's common words are its
    `n_common_words` most frequent words of at most `max_word_letters` letters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.3
    max_word_distance: float = 0.3
    n_common_words: int = 16
    max_word_letters: int = 6
    min_reference_words: int = 1_000
    max_reference_symbols_per_word: float = 0.1

    def fails_base(self, n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class LanguageReference:
    """A language's histograms of character classes and `common_words`. The last word bin counts all other words."""

    lang: str
    class_counts: np.ndarray
    common_words: list[str]
    word_counts: np.ndarray


def fit_references(
    docs: DataFrame, rules: DivergenceRules = DivergenceRules()
) -> list[LanguageReference]:
    """Build a reference per `lang` from the documents that pass the base rules and the symbol-to-word ratio limit.

    Null languages and those with fewer than `min_reference_words` eligible words are skipped. Word frequency ties
    are broken alphabetically. Raises ValueError above 2,000 references, as `lang` is then not a language column.
    """
    texts = docs.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitize_text()
    )
    term_counts = map_partitions(
        texts,
        partial(_count_terms, rules),
        "lang string, kind string, term string, n long",
    )
    frequency_window = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "term")
    language_stats = materialize(
        term_counts.groupBy("lang", "kind", "term")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(frequency_window))
        .where(F.col("place") <= max(rules.n_common_words, len(CHARACTER_CLASSES)))
        .groupBy("lang")
        .agg(
            F.expr("sum(n) FILTER (WHERE kind = 'total') AS n_words"),
            F.expr(
                "collect_list(struct(term, n)) FILTER (WHERE kind = 'class') AS classes"
            ),
            F.expr(
                "collect_list(struct(place, term, n)) FILTER (WHERE kind = 'word') AS words"
            ),
        )
        .where(F.col("n_words") >= max(rules.min_reference_words, 1))
    )
    if language_stats.count() > _MAX_LANGUAGES:
        raise ValueError(f"the column lang has over {_MAX_LANGUAGES} frequent values")
    references = []
    for lang, n_words, classes, words in sorted(language_stats.collect()):
        common_counts = {
            term: n for _, term, n in sorted(words)[: rules.n_common_words]
        }
        class_counts = np.array([dict(classes)[name] for name in CHARACTER_CLASSES])
        word_counts = np.array(
            [*common_counts.values(), n_words - sum(common_counts.values())]
        )
        references.append(
            LanguageReference(lang, class_counts, list(common_counts), word_counts)
        )
    return references


def evaluate_documents(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: DivergenceRules = DivergenceRules(),
) -> DataFrame:
    """Return one row per input row with its base metrics, distances to the nearest language, and a `kept` flag.

    A document is kept if it passes the base rules and its two distances fall inside the ellipse defined by their
    thresholds. It is rejected if either distance exceeds its threshold, or if both come close. Distances are
    measured to the nearest language rather than the declared one, so a wrong or null `lang` is tolerated. Three
    safeguards reduce false rejections: texts shorter than `min_words` get null distances; thresholds are widened
    by the sampling noise expected for the text's length; and texts whose declared language has no
    reference are checked against the base rules only.

    Null text is treated as empty and fails the base rules. Texts are not truncated, duplicate rows are preserved, ties
    go to the earlier reference, and empty input gives empty output. Only `doc_id`, `text` and `lang` are read.
    """
    texts = docs.select(doc_id(), F.col("lang").cast("string"), sanitize_text())
    return map_slices(
        texts, partial(_evaluate_batch, list(references), rules), _VERDICT_SCHEMA
    )


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance between each row of `counts` and the histogram `expected`."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = expected / expected.sum()
    return np.sqrt(np.maximum(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0))


def _adjust_limit_for_sample_size(
    limit: float, n_bins: int, sample_size: np.ndarray
) -> np.ndarray:
    """Widen a distance limit by twice the expected divergence between a sample and its source distribution."""
    return np.sqrt(
        limit**2 + 2 * (n_bins - 1) / (8 * np.log(2) * np.maximum(sample_size, 1))
    )


def _normalize_vocabulary(words: Terms) -> pa.Array:
    return pc.utf8_lower(
        pc.ascii_trim(words.vocabulary, CHARACTER_CLASSES["punctuation"].decode())
    )


def _count_terms(rules: DivergenceRules, batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        words = Terms.words(batch["text"])
        class_counts = character_counts(batch["text"])
        n_words = words.counts()
        vocabulary = _normalize_vocabulary(words)
        is_eligible = ~rules.fails_base(n_words, words.repeated_counts(3))
        is_eligible &= (
            class_counts[:, _SYMBOL] <= rules.max_reference_symbols_per_word * n_words
        )
        is_short = pc.less_equal(pc.utf8_length(vocabulary), rules.max_word_letters)
        words = words.where(words.each(pc.and_(is_short, pc.utf8_is_alpha(vocabulary))))
        langs = batch["lang"].dictionary_encode()
        for lang_index, lang in enumerate(langs.dictionary):
            doc_mask = is_eligible & (langs.indices.to_numpy() == lang_index)
            counts = np.bincount(words.ids[doc_mask[words.owners]])
            observed_ids = np.flatnonzero(counts)
            for kind, terms, n in [
                ("total", [""], [n_words[doc_mask].sum()]),
                ("class", list(CHARACTER_CLASSES), class_counts[doc_mask].sum(axis=0)),
                ("word", vocabulary.take(observed_ids), counts[observed_ids]),
            ]:
                yield pa.repeat(lang, len(n)), pa.repeat(kind, len(n)), terms, n


def _compute_distances(
    references: list[LanguageReference], words: Terms, class_counts: np.ndarray
) -> np.ndarray:
    """Return the character and word distances as an array of shape (n_references, n_texts, 2)."""
    vocabulary = _normalize_vocabulary(words)
    distances = []
    for reference in references:
        other_bin = len(reference.common_words)
        bins = lookup_indices(
            vocabulary, pa.array(reference.common_words, pa.string()), missing=other_bin
        )
        word_distance = jensen_shannon_distance(
            words.histogram(bins, other_bin + 1), reference.word_counts
        )
        distances.append(
            np.column_stack(
                [
                    jensen_shannon_distance(class_counts, reference.class_counts),
                    word_distance,
                ]
            )
        )
    return np.array(distances)


def _evaluate_batch(
    references: list[LanguageReference], rules: DivergenceRules, batch: pa.RecordBatch
) -> Columns:
    words = Terms.words(batch["text"])
    lines = Terms.lines(batch["text"])
    class_counts = character_counts(batch["text"])
    n_words = words.counts()
    n_repeat_words = words.repeated_counts(3)
    n_chars = class_counts.sum(axis=1)
    n_dup_lines = lines.counts() - lines.distinct_counts()
    base_failed = rules.fails_base(n_words, n_repeat_words)
    base_cols = [
        batch["doc_id"],
        n_words,
        n_chars - class_counts[:, _SPACE],
        class_counts[:, _SYMBOL],
        n_dup_lines,
        n_repeat_words,
    ]
    if not references:
        return [*base_cols, base_failed, ~base_failed, *[pa.nulls(len(batch))] * 3]

    distances = _compute_distances(references, words, class_counts)
    nearest = distances.sum(axis=2).argmin(axis=0)
    char_distance, word_distance = distances[nearest, np.arange(len(batch))].T
    char_limit = _adjust_limit_for_sample_size(
        rules.max_char_distance, len(CHARACTER_CLASSES), n_chars
    )
    word_limit = _adjust_limit_for_sample_size(
        rules.max_word_distance, rules.n_common_words + 1, n_words
    )
    diverges = np.hypot(char_distance / char_limit, word_distance / word_limit) > 1

    langs = pa.array([reference.lang for reference in references])
    divergence_applies = np.asarray(batch["lang"].is_null()) | (
        lookup_indices(batch["lang"], langs) >= 0
    )
    too_short = n_words < rules.min_words
    return [
        *base_cols,
        base_failed,
        ~base_failed & ~(diverges & divergence_applies),
        langs.take(pa.array(nearest, mask=too_short)),
        pa.array(char_distance, mask=too_short),
        pa.array(word_distance, mask=too_short),
    ]
