"""Test raking against its target marginals and against iterative proportional fitting (IPF) on a dense table."""

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.support import documents, make_edge_case_rows, prose, make_document_rows
from tests.support.rows import make_df, to_pandas, values
from tickloom.llm.mixing import DIMENSIONS, Mixture, mix, rake, sample

WEIGHTS = {
    "topic": {"art": 1, "law": 1},
    "lang": {"de": 2, "en": 3},
    "source": {"books": 3, "news": 3, "web": 4},
}


def make_skewed_docs(spark, n_docs: int = 12_000):
    rng = random.Random(0)

    def make_row(doc_id: int) -> tuple:
        source = rng.choices(["books", "news", "web"], [1, 1, 4])[0]
        lang = rng.choices(["de", "en"], [1, 4 if source == "web" else 1])[0]
        return (
            doc_id,
            "",
            lang,
            source,
            rng.choices(["art", "law"], [2, 1])[0],
            rng.randint(50, 150),
        )

    schema = "doc_id bigint, text string, lang string, source string, subject string, length int"
    return make_df(spark, schema, map(make_row, range(n_docs)))


def test_sampling_rates_match_dense_ipf(session):
    tokens = np.random.default_rng(0).integers(100, 900, (2, 2, 3))
    fitted = tokens.astype(float)
    for axis, name in [*enumerate(DIMENSIONS)] * 200:
        marginal = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        shares = np.reshape(list(WEIGHTS[name].values()), marginal.shape) / sum(
            WEIGHTS[name].values()
        )
        fitted *= 0.1 * tokens.sum() * shares / marginal
    levels = product(*(WEIGHTS[name] for name in DIMENSIONS))
    schema = "cell struct<topic: string, lang: string, source: string>, tokens bigint"
    rates_df = rake(
        make_df(session, schema, zip(levels, tokens.ravel().tolist())),
        Mixture(0.1, WEIGHTS),
    )
    assert values(rates_df, "probability", by="cell") == pytest.approx(
        (fitted / tokens).ravel(), rel=1e-3
    )


def test_sample_matches_all_target_marginals(spark):
    mixed = to_pandas(
        mix(
            make_skewed_docs(spark),
            Mixture(0.2, WEIGHTS),
            topic="subject",
            tokens="length",
        )
    )
    for name, weights in WEIGHTS.items():
        targets = [
            0.2 * mixed.n_tokens.sum() * weight / sum(weights.values())
            for weight in weights.values()
        ]
        for inclusion, tolerance in ((mixed.probability, 1e-3), (mixed.kept, 0.1)):
            assert list(
                (mixed.n_tokens * inclusion).groupby(mixed[name]).sum()
            ) == pytest.approx(targets, rel=tolerance)


def test_keeps_all_of_scarce_source_and_drops_unweighted_source(spark):
    mixture = Mixture(0.5, {"source": {"books": 1, "web": 1, "absent": 5}})
    mixed = to_pandas(
        mix(make_skewed_docs(spark, 600), mixture, topic="subject", tokens="length")
    )
    assert (
        mixed[mixed.source == "books"].kept.all()
        and not mixed[mixed.source == "news"].kept.any()
    )
    web_docs = mixed[mixed.source == "web"]
    assert (web_docs.n_tokens * web_docs.probability).sum() == pytest.approx(
        mixed.n_tokens.sum() / 4, rel=0.1
    )


def test_edge_case_sampling_is_independent_of_order_and_partitioning(spark):
    mixed_df = mix(documents(spark, make_edge_case_rows()))
    results = values(mixed_df, by="doc_id lang")
    shuffled_results = values(
        mix(documents(spark, make_edge_case_rows()[::-1]).repartition(5)),
        by="doc_id lang",
    )
    assert [row[:5] + row[6:] for row in results] == [
        row[:5] + row[6:] for row in shuffled_results
    ]
    assert len(results) == len(make_edge_case_rows()) == len(set(results)) + 1
    assert results[0][:3] == (None, "", "")
    assert values(mixed_df.where("doc_id <= 4"), "n_tokens", by="doc_id") == [
        1,
        1,
        1,
        2,
        3,
    ]
    assert all(0 < probability <= 1 for probability in values(mixed_df, "probability"))


def test_sample_returns_kept_rows_with_all_input_columns(spark):
    docs = documents(
        spark,
        make_edge_case_rows()
        + make_document_rows((prose(seed, 2000) for seed in range(60)), 100),
    )
    sampled_df = sample(docs, Mixture(seed=3))
    assert sampled_df.columns == docs.columns
    kept_ids = [
        values(mix(docs, Mixture(seed=seed)).where("kept"), "doc_id", by="doc_id")
        for seed in (3, 4)
    ]
    assert values(sampled_df, "doc_id", by="doc_id") == kept_ids[0] != kept_ids[1]


def test_handles_empty_input_and_rejects_invalid_mixtures(spark):
    assert mix(documents(spark, [])).isEmpty()
    for kwargs in (
        {"share": 2},
        {"weights": {"colour": {}}},
        {"weights": {"lang": {"en": -1}}},
    ):
        with pytest.raises(ValueError):
            Mixture(**kwargs)
