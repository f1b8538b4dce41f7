"""Tests that splitting long series into chunks does not change results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support.compare import assert_same_rows
from tests.support.rows import make_df, values
from tickloom.operators import series as series_module
from tickloom.operators.ema import with_emas
from tickloom.operators.joins import join_as_of
from tickloom.operators.series import (
    PIECE,
    PIECE_ROWS_SETTING,
    Series,
    running_max,
    latest,
    total,
)


@pytest.fixture
def rows(spark):
    """Return two short series and one long series with a run of nulls that spans several chunks."""
    lengths = {"long": 400, "short": 5, "single": 1}
    return make_df(
        spark,
        "key string, position bigint, value double",
        [
            (
                key,
                3 * index,
                (
                    None
                    if index % 7 == 0 or 100 < index < 180
                    else float(index * 37 % 101)
                ),
            )
            for key, length in lengths.items()
            for index in range(length)
        ],
    )


def around(rows, window):
    return rows.withColumn("near", F.sum("value").over(window.rowsBetween(-25, 12)))


STEPS = {
    "running": lambda series, value: series.running(
        a=total(value), b=running_max(value), c=latest(value)
    ).result(),
    "preceding": lambda series, value: series.preceding(
        a=total(value), b=running_max(value), c=latest(value)
    ).result(),
    "wider than a piece": lambda series, _: series.windowed(
        around, behind=25, ahead=12
    ).result(),
    "after emptying pieces": lambda series, value: series.where(value > 95)
    .previous(before=value)
    .result(),
    "last": lambda series, _: series.last(30),
    "ema": lambda series, value: with_emas(
        series, fast=(value, 3), slow=(value, 200)
    ).result(),
    "ema then a filter": lambda series, value: with_emas(series, ema=(value, 9))
    .result()
    .where("position > 600"),
    "as of": lambda series, _: join_as_of(
        series, series.rows.selectExpr("key", "position * 2 - 4 AS position"), ["value"]
    ),
}


@pytest.mark.parametrize("step", STEPS)
def test_chunked_series_match_unchunked_series(rows, short_pieces, step):
    chunked = Series.of(rows, ["key"], ["position"])
    unchunked = Series.whole(rows, ["key"], ["position"])
    assert chunked.is_cut
    assert_same_rows(
        STEPS[step](chunked, col("value")), STEPS[step](unchunked, col("value"))
    )


def test_downstream_filter_does_not_change_ema(rows):
    ema_df = with_emas(
        Series.whole(rows, ["key"], ["position"]), ema=(col("value"), 50)
    ).rows
    last_ema = values(ema_df, "ema", by="position")[-1]
    assert values(ema_df.where("position = 1197"), "ema") == [last_ema]


def test_skewed_key_is_split_into_balanced_chunks(spark):
    session = spark.newSession()
    session.conf.set(PIECE_ROWS_SETTING, 1000)
    rows = session.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 600) AS key", "id * id AS position"
    )
    chunk_sizes = Counter(
        values(Series.of(rows, ["key"], ["position"]).rows, "key", PIECE)
    )
    assert chunk_sizes.total() == 90_000
    assert max(chunk_sizes.values()) < 2500
    assert {key for key, chunk_id in chunk_sizes if chunk_id is not None} == {-1}


def test_split_limit_caps_chunk_count_without_dropping_rows(
    rows, short_pieces, monkeypatch
):
    monkeypatch.setattr(series_module, "MAX_CUTS", 3)
    chunk_ids = values(Series.of(rows, ["key"], ["position"]).rows, PIECE)
    assert len(chunk_ids) == 406
    assert 2 <= len(set(chunk_ids) - {None}) <= 4


def test_short_series_are_not_chunked(rows):
    assert not Series.of(rows, ["key"], ["position"]).is_cut
