"""Tests for the ordinal quality classifier: gradients, parameter recovery and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    make_document_rows,
    table,
)
from tests.support.rows import make_df, to_pandas, values
from tickloom.llm import quality_classifier
from tickloom.llm.corpus import load
from tickloom.llm.ordinal import (
    OrdinalModel,
    fit_ordinal,
    compute_log_likelihood_gradients,
)


def to_list_arrays(matrix: np.ndarray) -> tuple[pa.Array, pa.Array]:
    return pa.array(
        [range(matrix.shape[1])] * len(matrix), pa.list_(pa.int32())
    ), pa.array(matrix.tolist())


def of_grade(seed: int) -> str:
    """Generate synthetic text of grade ``seed % 3``: corrupted (0), with a made-up insult (1) or clean (2)."""
    return [prose(seed).replace(" ", "$$$ "), f"{prose(seed)} Blorgface!", prose(seed)][
        seed % 3
    ]


def test_log_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = to_list_arrays(rng.normal(size=(40, 2)))
    grades = np.arange(40) % 4
    params = np.array([0.3, -0.7, -1, 0.2, 2])

    def compute_log_likelihood(theta: np.ndarray) -> float:
        model = OrdinalModel(theta[:2], theta[2:])
        return np.log(
            -np.diff(model.tails(model.scores(*features)))[np.arange(40), grades]
        ).sum()

    numerical_gradient = [
        (compute_log_likelihood(params + step) - compute_log_likelihood(params - step))
        / 2e-6
        for step in np.eye(5) * 1e-6
    ]
    gradients = compute_log_likelihood_gradients(
        OrdinalModel(params[:2], params[2:]), *features, grades
    )
    assert np.concatenate(gradients) == pytest.approx(numerical_gradient, abs=1e-5)


def test_fit_recovers_known_weights_and_thresholds_for_five_grades():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(6000, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-2.0, -0.5, 1.0, 3.0]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=6000))
    model = fit_ordinal(
        *to_list_arrays(features), grades, n_features=3, top_grade=4, l1=1.0
    )
    assert model.weights == pytest.approx(weights, abs=0.4)
    assert model.thresholds == pytest.approx(thresholds, abs=0.6)


def test_predicts_grades_of_held_out_documents(spark):
    docs = documents(spark, make_document_rows(map(of_grade, range(360))))
    ratings = make_df(
        spark,
        "doc_id bigint, grade int",
        [(doc_id, doc_id % 3) for doc_id in range(300)],
    )
    model = quality_classifier.fit(docs, ratings, max_rows=240)
    graded = to_pandas(quality_classifier.grade(docs.where("doc_id >= 300"), model))
    assert (graded.expected_grade.round() == graded.doc_id % 3).all()
    assert (graded.kept == (graded.doc_id % 3 == 2)).all()
    selected = quality_classifier.select(docs, model, min_grade=1)
    assert selected.columns == docs.columns and selected.count() == 240
    refit_model = quality_classifier.fit(docs.repartition(5), ratings, max_rows=240)
    assert np.array_equal(refit_model.weights, model.weights)


def test_held_out_accuracy_on_sample_corpus(spark, sample_tables):
    docs, labels = (
        load(spark, str(sample_tables / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    ratings = quality_classifier.grades_from_flags(labels)
    is_held_out = col("doc_id") % 4 == 0
    graded = quality_classifier.grade(
        docs, quality_classifier.fit(docs, ratings.where(~is_held_out))
    )
    keep_rates = (
        to_pandas(graded.join(ratings.where(is_held_out), "doc_id"))
        .groupby("grade")
        .kept.mean()
    )
    assert keep_rates[0] < 0.03 and keep_rates[1] < 0.3 and keep_rates[2] > 0.99


def test_inconclusive_labels_yield_null_grade(spark):
    labels = table(
        spark,
        "labels",
        [(0, 0, None), (1, 1, 1), (2, 1, 0), (3, 1, None), (4, None, 0)],
    )
    assert values(
        quality_classifier.grades_from_flags(labels), "grade", by="doc_id"
    ) == [0, 1, 2, None, None]


@pytest.mark.parametrize(
    "rated",
    [[], [(0, 0), (1, None), (None, 1), (2, 7), (19, 2), (20, 2), (20, 1), (500, 0)]],
)
def test_handles_edge_case_rows_with_invalid_or_missing_ratings(spark, rated):
    docs = documents(spark, make_edge_case_rows())
    model = quality_classifier.fit(
        docs, make_df(spark, "doc_id bigint, grade int", rated)
    )
    graded = to_pandas(quality_classifier.grade(docs, model))
    assert (
        len(graded) == len(make_edge_case_rows())
        and graded.expected_grade.between(0, 2).all()
    )
    assert (graded[graded.doc_id <= 2].score == 0).all()
    assert rated or graded.kept.all()


def test_handles_empty_table(spark):
    docs = documents(spark, [])
    model = quality_classifier.fit(
        docs, make_df(spark, "doc_id bigint, grade int", [(1, 2)])
    )
    assert quality_classifier.grade(docs, model).isEmpty()
