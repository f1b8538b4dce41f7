"""Tests for time bucketing, time zone handling and market hours."""

from datetime import UTC, datetime, time

import pytest
from pyspark.sql.functions import col

from tests.support.rows import at, make_df, values
from tickloom.functions import clock
from tickloom.market import MARKET, Market, Timeframe

NEW_YORK = "America/New_York"


def evaluate(spark, expression, inputs, schema="ts timestamp"):
    return values(
        make_df(spark, schema, [(value,) for value in inputs]).select(expression)
    )


def test_bucket_start_is_inclusive_and_handles_pre_epoch_timestamps(spark):
    timestamps = [
        at("09:18"),
        at("09:20:59.999999"),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    ]
    expected_starts = [
        at("09:18"),
        at("09:18"),
        datetime(1969, 12, 31, 23, 57, tzinfo=UTC),
    ]
    assert evaluate(spark, clock.bucket_start("ts", 3), timestamps) == expected_starts


def test_local_buckets_align_to_local_hour_and_midnight(spark):
    assert evaluate(
        spark, clock.local_bucket_start("ts", 60, MARKET.zone), [at("09:59")]
    ) == [at("09:00")]
    assert evaluate(
        spark, clock.local_bucket_start("ts", 1440, MARKET.zone), [at("02:00")]
    ) == [at("00:00")]


def test_daily_bucket_spans_25_hours_when_dst_ends(spark):
    last_minute, midnight = map(
        datetime.fromisoformat, ["2025-11-02 23:59-05:00", "2025-11-02 00:00-04:00"]
    )
    assert evaluate(
        spark, clock.local_bucket_start("ts", 1440, NEW_YORK), [last_minute]
    ) == [midnight]


def test_session_includes_open_and_excludes_close_and_weekend(spark):
    timestamps = [
        at("09:14:59.999"),
        at("09:15"),
        at("15:29:59.999"),
        at("15:30"),
        at("10:00", day=8),
    ]
    assert evaluate(spark, clock.in_session("ts", MARKET), timestamps) == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_lookback_never_starts_before_10am(spark):
    start_times = evaluate(
        spark,
        clock.lookback_start("ts", MARKET.zone),
        [at("14:37"), at("11:05"), at("09:30")],
    )
    assert start_times == [at("12:00"), at("10:00"), at("10:00")]


@pytest.mark.parametrize(
    ("zone", "text"),
    [
        ("+05:30", "2025-02-05 09:05:07+05:30"),
        ("-03:30", "2025-02-05 00:05:07-03:30"),
        (NEW_YORK, "2025-02-04 22:35:07-05:00"),
    ],
)
def test_formatted_timestamps_round_trip_with_or_without_offset(spark, zone, text):
    assert evaluate(spark, clock.format_with_offset("ts", zone), [at("09:05:07")]) == [
        text
    ]
    parsed = evaluate(
        spark,
        clock.parse_wall_time(col("text"), zone),
        [text, text[:19]],
        "text string",
    )
    assert parsed == [at("09:05:07")] * 2


def test_parse_instant_requires_valid_date_seconds_and_offset(spark):
    texts = [
        "2025-02-05T03:45:00Z",
        "2025-02-30T03:45:00Z",
        "2025-02-05T03:45Z",
        "2025-02-05T03:45:00",
        "now",
    ]
    assert evaluate(spark, clock.parse_instant(col("text")), texts, "text string") == [
        at("09:15"),
        *[None] * 4,
    ]


def test_rejects_invalid_markets_and_timeframes():
    with pytest.raises(ValueError, match="open before it closes"):
        Market(opens=time(16), closes=time(9))
    with pytest.raises(ValueError, match="at least a minute"):
        Timeframe("0min", "ZERO_MINUTE", 0)
