"""Tests for aggregating ticks and finer-grained bars into OHLCV bars."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import at, make_df, make_ticks, to_pandas, values
from tickloom.market import FIFTEEN_MINUTE, THREE_MINUTE, Timeframe
from tickloom.operators import bars
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.schemas import OHLCV
from tickloom.sources.inputs import load


def test_buckets_late_and_out_of_order_ticks_by_event_time_without_filling_gaps(spark):
    ticks = make_ticks(
        spark,
        ("09:15:05", 100, 10),
        ("09:15:40", 104, 5),
        ("09:15:20", 98, 5),
        ("09:16:00", 101, 0),
        ("09:18:30", 110, 20),
        ("09:15:50", 103, 10),
    )
    assert values(bars.ohlcv(ticks, 1), "bar_ts", *OHLCV, by="bar_ts") == [
        (at("09:15"), 100, 104, 98, 103, 30),
        (at("09:16"), 101, 101, 101, 101, 0),
        (at("09:18"), 110, 110, 110, 110, 20),
    ]
    assert values(bars.ohlcv(ticks, 3), *OHLCV, by="bar_ts") == [
        (100, 104, 98, 101, 30),
        (110, 110, 110, 110, 20),
    ]


def test_null_price_tick_adds_volume_but_does_not_create_bar(spark):
    ticks = make_ticks(
        spark,
        ("09:15:00", None, 2),
        ("09:15:10", 0, None),
        ("09:15:20", None, 3),
        ("09:16", None, 9),
    )
    assert values(bars.ohlcv(ticks, 1), *OHLCV) == [(0, 0, 0, 0, 5)]


@pytest.mark.parametrize("minutes", [1, 35, 37, 1440])
def test_seq_breaks_timestamp_ties_across_full_bigint_range(spark, minutes):
    seqs = [-(2**63), -(2**32), -1, 0, 2**32 - 1, 2**32, 2**63 - 1]
    pairs = list(zip(seqs, seqs[1:]))
    rows = [
        (seq, str(index), at("09:15"), price, 1, at("09:15"))
        for index, pair in enumerate(pairs)
        for price, seq in enumerate(pair)
    ]
    rows += [(seqs[-1], "time", at("09:15"), 0, 1, at("09:15"))]
    rows += [(seqs[0], "time", at("09:15:00.000001"), 1, 1, at("09:15"))]
    assert values(
        bars.ohlcv(make_df(spark, "ticks", rows), minutes), "open", "close"
    ) == [(0, 1)] * (len(pairs) + 1)


def test_multi_ohlcv_matches_ohlcv_for_non_divisible_timeframes(spark, odd_tables):
    ticks = load(spark, odd_tables, "ticks")
    timeframes = [
        Timeframe("4min", "FOUR_MINUTE", 4),
        Timeframe("50min", "FIFTY_MINUTE", 50),
    ]
    all_bars = bars.multi_ohlcv(ticks, timeframes)
    for timeframe in timeframes:
        timeframe_bars = all_bars.where(all_bars.timeframe == timeframe.label).drop(
            "timeframe", "n_ticks"
        )
        assert_same_rows(
            timeframe_bars, bars.ohlcv(ticks.repartition(5), timeframe.minutes)
        )


def test_minute_bar_roll_up_matches_direct_aggregation(spark, odd_tables):
    ticks = filter_priced_ticks(load(spark, odd_tables, "ticks"))
    timeframes = [THREE_MINUTE, FIFTEEN_MINUTE]
    rolled_up_bars = bars.roll_up(bars.ohlcv(ticks, 1), timeframes)
    assert_same_rows(
        rolled_up_bars.drop("n_bars"),
        bars.multi_ohlcv(ticks, timeframes).drop("n_ticks"),
    )


def test_daily_bars_align_to_midnight_in_named_time_zone(spark, odd_tables):
    ticks = filter_priced_ticks(load(spark, odd_tables, "ticks"))
    zone = "America/New_York"
    sorted_ticks = to_pandas(ticks).sort_values(["ts", "seq"])
    expected = sorted_ticks.groupby(
        ["symbol", sorted_ticks.ts.dt.tz_convert(zone).dt.normalize()]
    ).price.agg(["first", "last"])
    daily_bars = bars.local_ohlcv(ticks, [1440], zone)
    assert set(values(daily_bars, "symbol", "bar_ts", "open", "close")) == set(
        expected.reset_index().itertuples(index=False)
    )


def test_local_ohlcv_rejects_bars_longer_than_one_day(spark):
    with pytest.raises(ValueError, match="from a minute to a day"):
        bars.local_ohlcv(make_ticks(spark), [1441])
