"""Tests for tiled correlation and for grouping symbols by connected components."""

import tracemalloc
from functools import reduce
from importlib import import_module

import numpy as np
import pandas as pd
import pytest

from tests.support.rows import make_df, minute, values
from tickloom.functions.moments import Moments
from tickloom.operators.components import find_connected_components
from tickloom.operators.correlation import (
    find_top_correlated_peers,
    find_correlation_groups,
)


@pytest.fixture(scope="module")
def matrix():
    """Time-by-symbol returns: a correlated chain, independent series, a duplicate, and two ineligible series."""
    rng = np.random.default_rng(5)
    factors = rng.normal(size=(120, 40))
    columns = {
        f"chain{index:02}": factors[:, index : index + 5].sum(axis=1)
        for index in range(20)
    }
    columns |= {f"loner{index}": factors[:, 30 + index] for index in range(6)}
    returns = pd.DataFrame(columns).mask(rng.random((120, len(columns))) < 0.2)
    return returns.assign(
        twin=returns.loner0, steady=0.1, brief=returns.chain00[:29]
    ).sort_index(axis=1)


@pytest.fixture
def returns(spark, matrix):
    rows = [
        (symbol, minute(1000 * time), value)
        for (time, symbol), value in matrix.stack().items()
    ]
    return make_df(spark, "symbol string, bar_ts timestamp, log_return double", rows)


@pytest.fixture(scope="module")
def chains():
    """1,500 symbols, randomly assigned to 100 chains."""
    return (
        np.random.default_rng(7)
        .permutation([f"S{index:04}" for index in range(1500)])
        .reshape(100, 15)
        .tolist()
    )


@pytest.fixture(scope="module")
def wide_matrix(chains):
    """Time-by-symbol returns with correlated neighbours. Chain 0 has identical series and chain 1 starts late."""
    factors = np.random.default_rng(8).normal(size=(len(chains), 90, 20))
    factors[1, :35] = np.nan
    columns = {
        symbol: chain_factors[:, index : index + 5].sum(axis=1)
        for chain, chain_factors in zip(chains, factors)
        for index, symbol in enumerate(chain)
    }
    return pd.DataFrame(
        columns | dict.fromkeys(chains[0], factors[0, :, 0])
    ).sort_index(axis=1)


@pytest.fixture
def wide_returns(spark, wide_matrix):
    returns_pdf = (
        wide_matrix.rename(index=lambda time: minute(300 * time)).stack().reset_index()
    )
    return spark.createDataFrame(
        returns_pdf, "bar_ts timestamp, symbol string, log_return double"
    )


@pytest.fixture
def task_megabytes(spark, monkeypatch):
    """Accumulator that sums the peak memory, in MB, of all mapInArrow tasks."""
    total_peak_mb = spark.sparkContext.accumulator(0.0)
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def trace_memory(func):
        def wrapper(batches):
            # Arrow imports pandas on first use, which would count against a new worker's first task.
            import_module("pandas")
            tracemalloc.start()
            try:
                yield from func(batches)
                total_peak_mb.add(tracemalloc.get_traced_memory()[1] / 1e6)
            finally:
                tracemalloc.stop()

        return wrapper

    monkeypatch.setattr(
        dataframe_cls,
        "mapInArrow",
        lambda df, func, schema: map_in_arrow(df, trace_memory(func), schema),
    )
    return total_peak_mb


@pytest.mark.parametrize("blocks", [1, 7])
def test_top_peers_match_full_correlation_matrix(matrix, returns, blocks):
    corr = matrix.corr(min_periods=30)
    expected = [
        (symbol, peer, pytest.approx(corr[symbol][peer]))
        for symbol in corr
        for peer in corr[symbol].drop(symbol).dropna().round(6).nlargest(5).index
    ]
    assert (
        values(
            find_top_correlated_peers(returns, blocks=blocks),
            "symbol",
            "peer",
            "correlation",
            by="symbol place",
        )
        == expected
    )


@pytest.mark.parametrize("blocks", [1, 7])
def test_correlation_groups_are_transitive_across_tiles(matrix, returns, blocks):
    adjacency = (matrix.corr(min_periods=30).round(6) >= 0.6).to_numpy() | np.eye(
        matrix.shape[1], dtype=bool
    )
    reachability = np.linalg.matrix_power(adjacency, len(adjacency))
    expected = [
        (symbol, matrix.columns[row.argmax()], row.sum())
        for symbol, row in zip(matrix, reachability)
    ]
    assert max(size for *_, size in expected) == 20
    assert (
        values(
            find_correlation_groups(
                returns, returns.select("symbol").distinct(), blocks=blocks
            ),
            by="symbol",
        )
        == expected
    )


@pytest.mark.parametrize(("blocks", "tiles"), [(1, 1), (2, 3)])
def test_grouping_wide_tiles_uses_bounded_memory(
    chains, wide_returns, task_megabytes, blocks, tiles
):
    groups = find_correlation_groups(
        wide_returns, wide_returns.select("symbol").distinct(), blocks=blocks
    )
    assert values(groups, by="symbol") == sorted(
        (symbol, min(chain), 15) for chain in chains for symbol in chain
    )
    assert 0 < task_megabytes.value < 30 * tiles


@pytest.mark.parametrize(("blocks", "tiles"), [(1, 1), (2, 3)])
def test_ranking_wide_tiles_uses_bounded_memory(
    wide_matrix, wide_returns, task_megabytes, blocks, tiles
):
    corr = wide_matrix.corr(min_periods=30)
    counts = wide_matrix.count()
    expected = [
        (
            symbol,
            rank,
            peer,
            min(counts[symbol], counts[peer]),
            pytest.approx(corr[symbol][peer]),
        )
        for symbol in corr
        for rank, peer in enumerate(
            corr[symbol].drop(symbol).round(6).nlargest(5).index, 1
        )
    ]
    assert (
        values(
            find_top_correlated_peers(wide_returns, blocks=blocks), by="symbol place"
        )
        == expected
    )
    assert 0 < task_megabytes.value < 30 * tiles


def test_empty_blocks_do_not_duplicate_peers(returns):
    peers = find_top_correlated_peers(
        returns.where("symbol IN ('loner0', 'loner1', 'twin')"), blocks=3
    )
    assert values(peers.where("symbol = 'loner1'"), "peer", by="place") == [
        "loner0",
        "twin",
    ]
    assert peers.count() == 6


def test_merged_moments_match_full_correlation_and_preserve_zero_variance():
    rows = np.random.default_rng(2).normal(size=(4, 60))
    rows[0, 40:], rows[1, :40], rows[2] = np.nan, 0.1, 1e3 + 1e-4 * rows[2]
    moments = reduce(
        Moments.merged,
        (
            Moments.of(chunk, chunk)
            for chunk in np.array_split(rows, [1, 8, 45], axis=1)
        ),
    )
    expected = pd.DataFrame(rows.T).corr().to_numpy()
    assert np.isnan(expected[0, 1])
    np.testing.assert_allclose(moments.correlation(min_shared=30), expected, atol=1e-8)


def test_chain_and_star_components_use_min_node_as_root(spark):
    chain = np.random.default_rng(1).permutation(300).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    roots = dict(
        values(find_connected_components(make_df(spark, "node int, root int", edges)))
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1100), 2000], 1000
    )
