"""Heuristic quality rules based on repetition counts and distance from per-language reference distributions.

A language's reference consists of a character class histogram and a histogram of its most frequent
words, with an extra bin for all other words. Both are computed over the whole corpus. Documents are
compared with them using the Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint).
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_divide,
    when,
)

from tickloom.llm.corpus import select_texts
from tickloom.llm.words import (
    CHARACTER_CLASSES,
    CLASS_OF_BYTE,
    Words,
    as_bytes,
    slice_batches,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Quality rule thresholds. Distance limits apply only to texts long enough to give a meaningful histogram."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.25
    characters_to_judge: int = 100
    max_word_distance: float = 0.2
    words_to_judge: int = 50


class LanguageReference(NamedTuple):
    """Reference histograms for one language. The last entry of ``word_counts`` counts all other words."""

    character_counts: list[int]
    common_words: list[str]
    word_counts: list[int]


def build_language_references(
    docs: DataFrame, common_words: int = 16, min_words: int = 2_000
) -> dict[str, LanguageReference]:
    """Build a reference for each language with at least ``min_words`` words.

    Word counts are pre-aggregated in each task before the shuffle. A null language has no reference.
    References are collected into one mapping because a document without its own is compared with all of them.
    """

    def count_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for language, rows in _group_by_language(batch):
                for kind, (items, counts) in _compute_reference_counts(
                    rows["text"]
                ).items():
                    labels = [
                        pa.repeat(label, len(items)) for label in (language, kind)
                    ]
                    yield pa.record_batch(
                        [*labels, items, counts], ["lang", "kind", "item", "n"]
                    )

    labelled_texts = select_texts(docs, "lang").where(col("lang").isNotNull())
    partial_counts = labelled_texts.mapInArrow(
        count_items, "lang string, kind string, item string, n bigint"
    )
    rank = row_number().over(
        Window.partitionBy("lang", "kind").orderBy(desc("n"), "item")
    )
    top_items = (
        partial_counts.groupBy("lang", "kind", "item")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
        .where(col("rank") <= max(common_words, len(CHARACTER_CLASSES)))
        .where((col("kind") != "word") | (col("rank") <= common_words))
    )

    def build_count_map(kind: str) -> Column:
        return map_from_entries(
            collect_list(when(col("kind") == kind, struct("item", "n")))
        )

    languages = top_items.groupBy("lang").agg(
        build_count_map("class").alias("classes"),
        build_count_map("word").alias("words"),
        build_count_map("all")["words"].alias("total"),
    )
    eligible_languages = languages.where(col("total") >= min_words).collect()
    return {
        language: LanguageReference(
            [classes[name] for name in CHARACTER_CLASSES],
            sorted(words),
            [*(words[word] for word in sorted(words)), total - sum(words.values())],
        )
        for language, classes, words, total in sorted(
            eligible_languages, key=lambda row: (-row.total, row.lang)
        )
    }


def apply_rules(
    docs: DataFrame,
    references: Mapping[str, LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, five counts, ``base_failed``, ``kept`` and both distances for each row. Requires no shuffle.

    The counts cover words, characters in words, ``SYMBOLS``, non-blank lines that duplicate an earlier
    line, and words in repeated n-grams of length ``REPEAT_WINDOW``.
    ``base_failed`` flags texts that are too short (including empty ones) or too repetitive.

    A document whose language is null or has no reference is compared with the nearest reference. If there
    are no references or the text has no words, the distances are null and only the count rules apply.
    """

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for language, rows in _group_by_language(batch):
                candidates = (
                    [references[language]]
                    if language in references
                    else list(references.values())
                )
                words = Words.of(rows["text"])
                byte_counts = _count_bytes(rows["text"])
                columns = [
                    rows["doc_id"],
                    words.per_text(),
                    words.per_text(pc.utf8_length(words.distinct).to_numpy()),
                    byte_counts[:, list(SYMBOLS)].sum(axis=1),
                    list(map(_count_duplicate_lines, as_bytes(rows["text"]))),
                    _count_repeated_ngram_words(words),
                    *_compute_distances(words, byte_counts @ CLASS_OF_BYTE, candidates),
                ]
                yield pa.record_batch(
                    columns,
                    ["doc_id", *_COUNT_COLUMNS, "character_distance", "word_distance"],
                )

    count_schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    metrics = select_texts(docs, "lang").mapInArrow(
        compute_metrics,
        f"doc_id bigint, {count_schema}, character_distance double, word_distance double",
    )
    n_words = col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    word_bins = max(
        (len(reference.word_counts) for reference in references.values()), default=1
    )
    character_bins = len(CHARACTER_CLASSES)
    is_character_outlier = _exceeds_limit(
        "character_distance",
        thresholds.max_character_distance,
        character_bins,
        "word_chars",
    )
    is_character_outlier &= col("word_chars") >= thresholds.characters_to_judge
    is_word_outlier = _exceeds_limit(
        "word_distance", thresholds.max_word_distance, word_bins, "n_words"
    )
    is_word_outlier &= n_words >= thresholds.words_to_judge
    flags = [
        base_failed.alias("base_failed"),
        (~(base_failed | is_character_outlier | is_word_outlier)).alias("kept"),
    ]
    return metrics.select(
        "doc_id", *_COUNT_COLUMNS, *flags, "character_distance", "word_distance"
    )


def jensen_shannon(histograms: np.ndarray, reference: list[int]) -> np.ndarray:
    """Return the Jensen-Shannon distance of each histogram from the reference counts, or NaN for an empty histogram."""
    totals = histograms.sum(axis=1, keepdims=True)
    observed = histograms / np.maximum(totals, 1)
    expected = np.divide(reference, sum(reference))
    divergence = (
        _entropy((observed + expected) / 2)
        - (_entropy(observed) + _entropy(expected)) / 2
    )
    return np.where(totals[:, 0] > 0, np.sqrt(np.maximum(divergence, 0)), np.nan)


def _entropy(probabilities: np.ndarray) -> np.ndarray:
    return -(
        probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
    ).sum(axis=-1)


def _exceeds_limit(
    distance_col: str, limit: float, bins: int, length_col: str
) -> Column:
    """Check whether the distance exceeds ``limit`` after allowing for sampling noise.

    A sample from the reference itself diverges by about (bins - 1) / (8 n ln 2), so twice that is
    added to the squared limit.
    """
    sampling_noise = try_divide(lit((bins - 1) / (8 * math.log(2))), col(length_col))
    return coalesce(col(distance_col) ** 2 > limit**2 + 2 * sampling_noise, lit(False))


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    encoded = batch["lang"].dictionary_encode(null_encoding="encode")
    for code, language in enumerate(encoded.dictionary.to_pylist()):
        yield language, batch.filter(pc.equal(encoded.indices, code))


def _count_bytes(texts: pa.Array) -> np.ndarray:
    return np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in as_bytes(texts)
        ]
    )


def _compute_reference_counts(texts: pa.Array) -> dict[str, tuple]:
    """Return the reference items and counts for texts in one language. Only alphabetic words qualify as common words."""
    words = Words.of(texts)
    normalised = words.plain_forms().dictionary_encode()
    counts = np.bincount(
        normalised.indices.to_numpy()[words.codes], minlength=len(normalised.dictionary)
    )
    is_alpha = pc.utf8_is_alpha(normalised.dictionary)
    return {
        "word": (
            normalised.dictionary.filter(is_alpha),
            pa.array(counts).filter(is_alpha),
        ),
        "class": (
            list(CHARACTER_CLASSES),
            _count_bytes(texts).sum(axis=0) @ CLASS_OF_BYTE,
        ),
        "all": (["words"], [len(words.codes)]),
    }


def _compute_distances(
    words: Words, character_counts: np.ndarray, candidates: list[LanguageReference]
) -> list[pa.Array]:
    """Return each text's character and word distances from the candidate reference that minimises their sum."""
    normalised, nearest = words.plain_forms(), np.full((2, words.n_texts), np.inf)
    for reference in candidates:
        bins = len(reference.word_counts)
        bin_idx = (
            pc.index_in(normalised, pa.array(reference.common_words, normalised.type))
            .fill_null(bins - 1)
            .to_numpy()
        )
        histograms = np.bincount(
            words.text_no * bins + bin_idx[words.codes], minlength=words.n_texts * bins
        )
        character_distances = jensen_shannon(
            character_counts, reference.character_counts
        )
        word_distances = jensen_shannon(
            histograms.reshape(-1, bins), reference.word_counts
        )
        nearest = np.where(
            character_distances + word_distances < nearest.sum(axis=0),
            [character_distances, word_distances],
            nearest,
        )
    return [pa.array(distances, mask=np.isinf(distances)) for distances in nearest]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_ngram_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated n-grams, using prefix doubling to assign collision-free n-gram ids."""

    def rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)[1]

    ngram_ids = rank_pairs(words.text_no, words.codes)
    length = 1
    while step := min(length, REPEAT_WINDOW - length):
        ngram_ids = rank_pairs(ngram_ids[:-step], ngram_ids[step:])
        length = length + step
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    n_covered = np.minimum(np.diff(starts, append=len(words.codes)), REPEAT_WINDOW)
    return np.bincount(words.text_no[starts], n_covered, words.n_texts).astype(np.int64)
