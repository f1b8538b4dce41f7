"""Tests for the models: held-out accuracy, absence of look-ahead bias, determinism and edge cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import make_bars, make_df, minute, to_pandas, values
from tickloom.models import activity, direction, ranges, regimes
from tickloom.operators.bars import ohlcv
from tickloom.operators.history import last_by, deduplicate_bars
from tickloom.plans import bars_sql, models
from tickloom.sources.inputs import load
from tickloom.workspace import checkpoint


@pytest.fixture(params=["odd", "sample"])
def tables(request, odd_tables):
    return (
        odd_tables
        if request.param == "odd"
        else str(request.getfixturevalue("sample_tables") / "sf0.1")
    )


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_direction_scores_every_held_out_bar_and_beats_chance(spark, tables):
    bars = run_sql(bars_sql.MULTI_TIMEFRAME_BARS, tables).to_pandas()
    bars = bars[bars.timeframe == "3min"].sort_values(["symbol", "bar_ts"])
    bars["next"] = bars.groupby("symbol").close.shift(-1)
    held_out = bars[(bars.bar_ts >= models.TRAINING_CUT) & bars.next.notna()]

    scored = to_pandas(models.direction_model(spark, tables)).sort_values(
        ["symbol", "bar_ts"]
    )
    assert scored.bar_ts.tolist() == held_out.bar_ts.tolist()
    assert scored.went_up.tolist() == (held_out.next > held_out.close).tolist()
    assert scored.p_up.between(0, 1).all()
    assert compute_auc(scored.went_up, scored.p_up) >= 0.53


def test_range_forecast_beats_naive_baseline(spark, tables):
    candles = pd.read_parquet(f"{tables}/candles.parquet").query("timeframe == '15min'")
    cleaned = candles.sort_values(["symbol", "bar_ts", "candle_id"]).drop_duplicates(
        ["symbol", "bar_ts"], keep="last"
    )
    cleaned = cleaned.query("high >= low > 0").assign(
        width=lambda pdf: pdf.high / pdf.low - 1
    )
    cleaned["before"] = cleaned.groupby("symbol").width.shift()
    held_out = cleaned[(cleaned.bar_ts >= models.TRAINING_CUT) & cleaned.before.notna()]

    result = to_pandas(models.range_forecast(spark, tables)).sort_values(
        ["symbol", "bar_ts"]
    )
    np.testing.assert_array_equal(
        result[["actual_range", "previous_range"]], held_out[["width", "before"]]
    )
    assert (result.forecast >= 0).all()
    mae = (
        result[["forecast", "previous_range"]]
        .sub(result.actual_range, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast <= 0.95 * mae.previous_range


def test_range_forecast_accuracy_is_scale_invariant(spark, tables):
    candles = deduplicate_bars(
        load(spark, tables, "candles").where("timeframe = '15min'"),
        last_by("candle_id"),
    )
    mae_ratios = []
    for scale in (1, 30):
        examples = ranges.examples(
            candles.withColumn(
                "high", candles.low + (candles.high - candles.low) * scale
            )
        )
        examples = checkpoint(examples)
        held_out = examples.where(examples.bar_ts >= models.TRAINING_CUT)
        result = to_pandas(
            ranges.forecast(ranges.fit(examples, models.TRAINING_CUT), held_out)
        )
        mae = (
            result[["forecast", "previous_range"]]
            .sub(result.actual_range, axis=0)
            .abs()
            .mean()
        )
        mae_ratios.append(mae.forecast / mae.previous_range)
    assert mae_ratios[1] == pytest.approx(mae_ratios[0], abs=0.01)
    assert mae_ratios[1] <= 0.95


def test_saved_direction_model_has_no_lookahead(spark, odd_tables, tmp_path):
    bars = ohlcv(load(spark, odd_tables, "ticks"), 3)
    all_examples = direction.build_examples(bars)
    early_examples = direction.build_examples(bars.where(bars.bar_ts < minute(3000)))
    direction.fit(early_examples, cut=minute(2000)).save(f"{tmp_path}/model")
    early_scores = direction.score(
        LogisticRegressionModel.load(f"{tmp_path}/model"), early_examples
    )
    all_scores = direction.score(
        direction.fit(all_examples, cut=minute(2000)), all_examples
    )
    columns = ["symbol", "bar_ts", "p_up"]
    assert_same_rows(
        all_scores.where(all_scores.bar_ts < minute(3000)).select(columns),
        early_scores.select(columns),
    )


def test_saved_range_model_has_no_target_leakage(spark, tmp_path):
    def make_examples(last_high):
        highs = [100 + index % 5 / 4 for index in range(40)] + [last_high]
        rows = [
            ("ACME", minute(15 * index), high, 100) for index, high in enumerate(highs)
        ]
        return ranges.examples(
            make_df(
                spark, "symbol string, bar_ts timestamp, high double, low double", rows
            )
        )

    ranges.fit(make_examples(101), cut=minute(400)).save(f"{tmp_path}/model")
    model = LinearRegressionModel.load(f"{tmp_path}/model")
    narrow, wide = (
        values(ranges.forecast(model, make_examples(high)), "forecast", by="bar_ts")
        for high in (100, 104)
    )
    assert narrow == wide


def test_activity_clusters_converge_with_lower_inertia_than_single_cluster(
    spark, tables
):
    ticks = pd.read_parquet(f"{tables}/ticks.parquet")
    local_ts = ticks.ts.dt.tz_convert("Asia/Kolkata")
    bucket = (local_ts.dt.hour * 60 + local_ts.dt.minute - 555) // 15
    counts = pd.crosstab(
        ticks.symbol[bucket.between(0, 24) & (local_ts.dt.weekday < 5)], bucket
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = (
        to_pandas(models.activity_clusters(spark, tables))
        .set_index("symbol")
        .sort_index()
    )
    assert result.n_ticks.to_dict() == counts.sum(axis=1).to_dict()
    centroids = profiles.groupby(result.cluster_no).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        result.distance,
        distances[np.arange(len(result)), result.cluster_no],
        atol=1e-12,
    )
    assert (result.distance <= distances.min(axis=1) + 0.005).all()
    assert (result.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_is_partition_invariant_and_finds_rare_profiles(spark):
    shares = [0.5] * 200 + [0.5001, 0.0, 1.0]
    rows = [(str(index), 1, [share, 1 - share]) for index, share in enumerate(shares)]
    profiles = make_df(
        spark, "symbol string, n_ticks bigint, profile array<double>", rows
    )
    clustered = activity.cluster_profiles(profiles)
    assert set(values(clustered, "cluster_no")) == {0, 1, 2, 3}
    assert_same_rows(activity.cluster_profiles(profiles.repartition(3)), clustered)


@pytest.mark.parametrize("calm_move", [0.0002, 0.1])
def test_regime_model_generalizes_across_series_and_scales(spark, calm_move):
    def simulate_series(seed, scale):
        rng = np.random.default_rng(seed)
        regime_params = {
            regimes.RANGING: (0, 1),
            regimes.TRENDING: (1, 0.5),
            regimes.TURBULENT: (0, 6),
        }
        true_labels = np.repeat([regimes.RANGING, *regime_params] * 6, 60)
        closes = 500 * np.exp(
            scale
            * np.cumsum([rng.normal(*regime_params[regime]) for regime in true_labels])
        )
        return regimes.compute_regime_metrics(make_bars(spark, closes)), true_labels

    model = regimes.RegimeModel.fit(simulate_series(1, 0.0002)[0])
    metrics, true_labels = simulate_series(2, calm_move)
    predictions = np.array(values(model.label(metrics), "regime", by="bar_ts"))
    is_past_transition = np.arange(len(true_labels)) % 60 >= 20
    for regime in set(true_labels):
        assert (predictions == regime)[
            is_past_transition & (true_labels == regime)
        ].mean() >= 0.8


def test_every_edge_case_bar_is_assigned_a_regime(spark, odd_tables):
    labels = values(models.market_regimes(spark, odd_tables), "regime")
    assert len(labels) == len(run_sql(bars_sql.BARS_WITH_INDICATORS, odd_tables))
    assert set(labels) == {regimes.TRENDING, regimes.RANGING, regimes.TURBULENT}


def test_regime_defaults_to_ranging_with_insufficient_training_data(spark):
    metrics = regimes.compute_regime_metrics(make_bars(spark, [1, 2, 3]))
    assert (
        values(regimes.RegimeModel.fit(metrics).label(metrics), "regime")
        == [regimes.RANGING] * 3
    )
