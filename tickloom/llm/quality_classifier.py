"""Grade documents with ordinal regression on hashed text features, and filter them by predicted quality.

A document's features are its hashed words and word stems, plus the relative frequencies of its word
shapes. A shape encodes the character classes in a word and whether it repeats the previous word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, min_by, when, xxhash64

from tickloom.llm.corpus import text_key, select_texts, clean_text
from tickloom.llm.ordinal import OrdinalModel, fit_ordinal
from tickloom.llm.words import (
    CLASS_OF_BYTE,
    Words,
    as_bytes,
    slice_batches,
    get_raw_bytes,
    iter_slice_bounds,
)

TOP_GRADE = 2

WORD_FEATURES = 2**20
_STEM_CHARACTERS = 4
_SHAPE_CLASSES = 6
_SHAPES = 2 ** (_SHAPE_CLASSES + 1)
N_FEATURES = WORD_FEATURES + _SHAPES

# A document has hundreds of words but only a few shapes, so shape features are scaled up to be learned first.
_SHAPE_SCALE = 30.0


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Convert binary labels to ``doc_id`` and ``grade``: 0 is low quality, 1 high quality but toxic, 2 high quality and non-toxic.

    The grade is null when the labels do not determine it.
    """
    high_quality_grade = when(col("toxic") == 0, 2).when(col("toxic") == 1, 1)
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, high_quality_grade)
    return labels.select("doc_id", grade.alias("grade"))


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    top_grade: int = TOP_GRADE,
    max_rows: int = 10_000,
    l1: float = 1.0,
) -> OrdinalModel:
    """Fit the model on the full text of at most ``max_rows`` rated documents, sampled by a hash of their ids.

    ``ratings`` has ``doc_id`` and a ``grade`` from 0 to ``top_grade``; other rows are ignored. A document
    with multiple ratings uses the lowest. With no ratings, the model predicts the top grade for every document.
    """
    valid_ratings = ratings.select("doc_id", "grade").where(
        col("grade").between(0, top_grade)
    )
    doc_grades = valid_ratings.groupBy("doc_id").agg(
        F.min("grade").cast("bigint").alias("grade")
    )
    doc_grades = doc_grades.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_grades = doc_grades.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    examples = select_texts(docs, text_key()).join(broadcast(sampled_grades), "doc_id")

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features, values = _extract_features(batch["text"])
            yield batch.drop_columns("text").append_column(
                "features", features
            ).append_column("values", values)

    schema = "doc_id bigint, text_key bigint, grade bigint, features array<int>, values array<float>"
    features_by_doc = examples.mapInArrow(featurise, schema).groupBy("doc_id", "grade")
    deduplicated = features_by_doc.agg(
        *(min_by(name, "text_key").alias(name) for name in ("features", "values"))
    )
    table = deduplicated.toArrow().sort_by("doc_id")
    features = table["features"].combine_chunks()
    values = table["values"].combine_chunks()
    return fit_ordinal(
        features, values, table["grade"].to_numpy(), N_FEATURES, top_grade, l1
    )


def grade(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = TOP_GRADE,
    min_probability: float = 0.5,
) -> DataFrame:
    """Grade each row, returning ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` and ``kept``.

    The tail probability is P(grade >= ``min_grade``); a document is kept if it is at least ``min_probability``.
    Grades depend only on the text. A text with no words scores 0.
    """
    graded = select_texts(docs).select(
        "doc_id", _predict_grade(model, min_grade).alias("grading")
    )
    return graded.select(
        "doc_id",
        "grading.*",
        (col("grading.tail_probability") >= min_probability).alias("kept"),
    )


def select(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = TOP_GRADE,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that :func:`grade` keeps, preserving all columns. Requires no shuffle."""
    return docs.where(
        _predict_grade(model, min_grade)["tail_probability"] >= min_probability
    )


def _predict_grade(model: OrdinalModel, min_grade: int) -> Column:
    if not 0 <= min_grade <= len(model.thresholds):
        raise ValueError(
            f"the model has grades 0 to {len(model.thresholds)}, not {min_grade}"
        )
    nonzero_indices = np.flatnonzero(model.weights)
    weights = model.weights[nonzero_indices]
    thresholds = model.thresholds

    @arrow_udf("score double, expected_grade double, tail_probability double")
    def predict(texts: pa.Array) -> pa.Array:
        executor_model = OrdinalModel(
            np.bincount(nonzero_indices, weights, N_FEATURES), thresholds
        )
        scores = np.zeros(len(texts))
        for start, stop in iter_slice_bounds(texts):
            scores[start:stop] = executor_model.scores(
                *_extract_features(texts[start:stop])
            )
        tail_probabilities = executor_model.tails(scores)
        columns = [
            scores,
            tail_probabilities[:, 1:].sum(axis=1),
            tail_probabilities[:, min_grade],
        ]
        return pa.StructArray.from_arrays(
            columns, ["score", "expected_grade", "tail_probability"]
        )

    return predict(clean_text())


def _hash_word_forms(forms: pa.Array) -> np.ndarray:
    return (
        np.fromiter(map(xxhash.xxh32_intdigest, as_bytes(forms)), np.uint32)
        % WORD_FEATURES
    )


def _extract_features(texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the sparse feature indices and values for each text."""
    words = Words.of(texts)
    normalised = words.plain_forms()
    stems = pc.utf8_slice_codeunits(normalised, 0, _STEM_CHARACTERS).dictionary_encode()
    hashed_features = [
        _hash_word_forms(normalised)[words.codes],
        _hash_word_forms(stems.dictionary)[stems.indices.to_numpy()][words.codes],
    ]
    data, bounds = get_raw_bytes(words.distinct)
    class_bits = np.packbits(
        CLASS_OF_BYTE[:, :_SHAPE_CLASSES], axis=1, bitorder="little"
    )[:, 0]
    shapes = np.bitwise_or.reduceat(
        np.append(class_bits[data], np.uint8(0)), bounds[:-1]
    )[words.codes]
    shapes[1:][(np.diff(words.codes) == 0) & (np.diff(words.text_no) == 0)] |= (
        1 << _SHAPE_CLASSES
    )

    row_start = words.text_no.astype(np.int64) * N_FEATURES
    occurrences = np.concatenate(
        [
            *(row_start + indices for indices in hashed_features),
            row_start + WORD_FEATURES + shapes,
        ]
    )
    flat_indices, counts = np.unique(occurrences, return_counts=True)
    text_idx, features = np.divmod(flat_indices, N_FEATURES)
    values = np.where(
        features < WORD_FEATURES,
        1.0,
        _SHAPE_SCALE * counts / words.per_text()[text_idx],
    )
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return (
        pa.ListArray.from_arrays(offsets, features.astype(np.int32)),
        pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
    )
