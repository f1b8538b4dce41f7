"""Aggregate ticks into OHLCV bars and roll bars up to coarser timeframes.

A *partial bar* aggregates a subset of a bar's ticks: the OHLCV values, the tick count, the first
arrival's sequence number, and the opening and closing ticks. Partial bars can be merged in any order,
so bars can be pre-aggregated before a shuffle, rolled up, and updated incrementally by a stream.
"""

from collections.abc import Sequence
from math import gcd, lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    when,
)

from tickloom.functions import clock
from tickloom.functions.numbers import zero_if_null
from tickloom.functions.timeframes import explode_timeframes
from tickloom.market import MARKET, TIMEFRAMES, Market, Timeframe
from tickloom.schemas import BAR_KEY, OHLCV, PRICES, double_columns_ddl

PARTIAL_BAR_SCHEMA = (
    f"{double_columns_ddl(OHLCV)}, n_ticks bigint, first_seq bigint, open_volume double, "
    "open_ts timestamp, open_seq bigint, close_ts timestamp, close_seq bigint"
)

_SYMBOL_DAY_KEY = ("symbol", "trade_date")

# The longest bucket whose microsecond offsets fit in 31 bits, leaving 32 bits for ``seq``.
_PACKED_MINUTES = 35

# Sort keys for the opening or closing ticks of partial bars, as SQL templates over {ts} and {seq}.
# Numeric keys allow hash aggregation, whereas a struct would force sort aggregation. The first key
# is correct for any input, but is the slowest.
_TIME_SEQ_SORT_KEY = (
    "CAST(unix_micros({ts}) AS DECIMAL(19)) * " + str(2**64) + " + {seq}"
)
_ORDER_BY_TIME = "{ts}"
_SHIFTED_TIME_OFFSET = "shiftleft(unix_micros({ts}) - unix_micros(bar_ts), 32)"
_ORDER_BY_TIME_SEQ_LOW = _SHIFTED_TIME_OFFSET + " + ({seq} & 4294967295)"
_ORDER_BY_TIME_SEQ_HIGH = _SHIFTED_TIME_OFFSET + " + _high_half"

_MERGE_AGG_EXPRS = (
    "min_by(open, _opened) AS open",
    "max(high) AS high",
    "min(low) AS low",
    "max_by(close, _closed) AS close",
    "sum(volume) AS volume",
    "sum(n_ticks) AS n_ticks",
    "min(first_seq) AS first_seq",
    "min_by(open_volume, _opened) AS open_volume",
    "min(open_ts) AS open_ts",
    "min_by(open_seq, _opened) AS open_seq",
    "max(close_ts) AS close_ts",
    "max_by(close_seq, _closed) AS close_seq",
)


def to_partial_bars(ticks: DataFrame) -> DataFrame:
    """Convert each tick to a partial bar. A tick with a null price contributes only volume and tick count."""
    return ticks.withColumns(
        {
            **dict.fromkeys(PRICES, col("price")),
            **dict.fromkeys(["volume", "open_volume"], zero_if_null("volume")),
            **dict.fromkeys(["first_seq", "open_seq", "close_seq"], col("seq")),
            **dict.fromkeys(
                ["open_ts", "close_ts"], expr("if(price IS NULL, NULL, ts)")
            ),
            "n_ticks": lit(1),
        }
    )


def merge_partial_bars(
    partial_bars: DataFrame,
    keys: Sequence[Column | str],
    sort_key: str = _TIME_SEQ_SORT_KEY,
) -> DataFrame:
    """Merge partial bars into one row per ``keys``."""
    sort_columns = {
        "_opened": expr(sort_key.format(ts="open_ts", seq="open_seq")),
        "_closed": expr(sort_key.format(ts="close_ts", seq="close_seq")),
    }
    return (
        partial_bars.withColumns(sort_columns)
        .groupBy(*keys)
        .agg(*map(expr, _MERGE_AGG_EXPRS))
    )


def _packed_bucket_minutes(minutes: int) -> int:
    return max(
        length for length in range(1, _PACKED_MINUTES + 1) if minutes % length == 0
    )


def preaggregate_ticks(
    ticks: DataFrame, minutes: int, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Pre-aggregate ticks into a few partial bars per ``keys`` and bucket, each with ``bar_ts`` inside the bucket.

    The time offset within a short bucket and the low 32 bits of ``seq`` pack into one bigint, a sort
    key three times as fast as a decimal. The high 32 bits are added to the grouping key and resolved
    in the next merge.
    """
    bucket_columns = {
        "bar_ts": clock.bucket_start("ts", _packed_bucket_minutes(minutes)),
        "_high_half": expr("shiftright(bigint(seq), 32)"),
    }
    return merge_partial_bars(
        to_partial_bars(ticks).withColumns(bucket_columns),
        [*keys, *bucket_columns],
        _ORDER_BY_TIME_SEQ_LOW,
    )


def _merge_preaggregated(
    partial_bars: DataFrame, keys: Sequence[str], bar_ts: Column, max_minutes: int
) -> DataFrame:
    """Merge pre-aggregated partial bars into bars that start at ``bar_ts`` and span at most ``max_minutes``."""
    sort_key = (
        _ORDER_BY_TIME_SEQ_HIGH
        if max_minutes <= _PACKED_MINUTES
        else _TIME_SEQ_SORT_KEY
    )
    return merge_partial_bars(
        partial_bars.withColumn("bar_ts", bar_ts), [*keys, "bar_ts"], sort_key
    )


def aggregate_by_bucket(
    ticks: DataFrame, minutes: int, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return one partial bar per ``keys`` and epoch-aligned bucket ``bar_ts``, including those with no price."""
    return _merge_preaggregated(
        preaggregate_ticks(ticks, minutes, keys),
        keys,
        clock.bucket_start("bar_ts", minutes),
        minutes,
    )


def aggregate_by_timeframe(
    ticks: DataFrame, timeframes: Sequence[Timeframe], keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return one partial bar per ``keys``, timeframe and bucket.

    Ticks are pre-aggregated once, then repartitioned by intervals of the timeframes' least common
    multiple, so rows are exploded by timeframe only after the last shuffle.
    """
    lengths = [timeframe.minutes for timeframe in timeframes]
    base_bars = (
        preaggregate_ticks(ticks, gcd(*lengths), keys)
        .withColumn("_stretch", clock.bucket_start("bar_ts", lcm(*lengths)))
        .repartition(*keys, "_stretch")
    )
    bar_ts = clock.bucket_start("bar_ts", col("bar_minutes"))
    partial_bars = _merge_preaggregated(
        explode_timeframes(base_bars, timeframes),
        [*keys, "_stretch", "timeframe"],
        bar_ts,
        max(lengths),
    )
    return partial_bars.drop("_stretch")


def filter_priced_bars(partial_bars: DataFrame) -> DataFrame:
    """Keep only the partial bars that have a price."""
    return partial_bars.where(isnotnull("close"))


def ohlcv(ticks: DataFrame, minutes: int) -> DataFrame:
    """Build fixed-length bars per symbol. Open and close are ordered by ``ts``, then ``seq``; gaps are not filled."""
    return filter_priced_bars(aggregate_by_bucket(ticks, minutes)).select(
        "symbol", "bar_ts", *OHLCV
    )


def closes(ticks: DataFrame, minutes: int) -> DataFrame:
    """Return only the close prices from :func:`ohlcv`."""
    return ohlcv(ticks, minutes).select("symbol", "bar_ts", "close")


def multi_ohlcv(
    ticks: DataFrame,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Build bars for multiple timeframes from one set of ticks, with a tick count per bar."""
    bars = filter_priced_bars(aggregate_by_timeframe(ticks, timeframes, keys))
    return bars.select(*keys, "timeframe", "bar_ts", *OHLCV, "n_ticks")


def local_ohlcv(
    ticks: DataFrame, lengths: Sequence[int], zone: str = MARKET.zone
) -> DataFrame:
    """Build bars of the given lengths in minutes, up to a day, aligned to midnight in ``zone``."""
    if not all(1 <= length <= clock.MINUTES_PER_DAY for length in lengths):
        raise ValueError(
            f"bars counted from midnight last from a minute to a day, got {list(lengths)}"
        )
    # Every region-based time zone has a UTC offset that is a multiple of 15 minutes.
    offset = clock.parse_offset_minutes(zone)
    base_minutes = _packed_bucket_minutes(
        gcd(15 if offset is None else offset, clock.MINUTES_PER_DAY, *lengths)
    )
    dated_bars = preaggregate_ticks(ticks, base_minutes).withColumn(
        "trade_date", clock.local_date("bar_ts", zone)
    )
    base_bars = _merge_preaggregated(
        dated_bars.repartition(*_SYMBOL_DAY_KEY),
        _SYMBOL_DAY_KEY,
        col("bar_ts"),
        base_minutes,
    )
    partial_bars = base_bars.withColumn(
        "bar_minutes", explode(lit(sorted(set(lengths))))
    )
    bar_ts = clock.local_bucket_start("bar_ts", col("bar_minutes"), zone).alias(
        "bar_ts"
    )
    bars = filter_priced_bars(
        merge_partial_bars(
            partial_bars, [*_SYMBOL_DAY_KEY, "bar_minutes", bar_ts], _ORDER_BY_TIME
        )
    )
    return bars.select("symbol", "bar_minutes", "bar_ts", *OHLCV)


def aggregate_by_day(ticks: DataFrame, zone: str = MARKET.zone) -> DataFrame:
    """Return one partial bar per symbol and local ``trade_date``."""
    dated_ticks = ticks.withColumn("trade_date", clock.local_date("ts", zone))
    return merge_partial_bars(
        preaggregate_ticks(dated_ticks, _PACKED_MINUTES, _SYMBOL_DAY_KEY),
        _SYMBOL_DAY_KEY,
    )


def session_ohlcv(ticks: DataFrame, market: Market = MARKET) -> DataFrame:
    """Build daily bars over market hours, with the previous session's close and the opening gap."""
    bars = filter_priced_bars(
        aggregate_by_day(ticks.where(clock.in_session("ts", market)), market.zone)
    )
    prev_close = lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    bars = bars.select("symbol", "trade_date", *OHLCV, prev_close.alias("prev_close"))
    return bars.withColumn("gap", col("open") - col("prev_close"))


def build_session_grid(
    ticks: DataFrame, minutes: int, market: Market = MARKET
) -> DataFrame:
    """Return a row for every bucket of each session in which a symbol has ticks, aligned to the market open.

    A bucket without a price has ``traded`` false and forward-fills the day's latest close, if any.
    """
    session_ticks = ticks.where(clock.in_session("ts", market)).withColumns(
        {
            "trade_date": clock.local_date("ts", market.zone),
            "slot": clock.floor_div(clock.session_minute("ts", market), minutes),
        }
    )
    partial_bars = preaggregate_ticks(
        session_ticks, _PACKED_MINUTES, [*_SYMBOL_DAY_KEY, "slot"]
    ).repartition(*_SYMBOL_DAY_KEY)
    slot_bars = merge_partial_bars(partial_bars, [*_SYMBOL_DAY_KEY, "slot"])

    # Fill gaps: each populated slot emits the empty slots after it, and the day's first also emits those before it.
    day_window = Window.partitionBy(*_SYMBOL_DAY_KEY).orderBy("slot")
    slots_per_day = -(-market.session_minutes // minutes)
    slot_ranges = slot_bars.withColumns(
        {
            "_from": when(row_number().over(day_window) == 1, 0).otherwise(col("slot")),
            "_to": lead("slot", default=slots_per_day).over(day_window) - 1,
            "_latest": last("close", ignorenulls=True).over(day_window),
        }
    )
    grid = slot_ranges.withColumn("_at", explode(sequence("_from", "_to")))
    grid_slot = col("_at")
    source_slot = col("slot")
    return grid.select(
        "symbol",
        clock.at_local_minute(
            "trade_date", market.open_minute + grid_slot * minutes, market.zone
        ).alias("bar_ts"),
        when(grid_slot >= source_slot, col("_latest")).alias("close"),
        when(grid_slot == source_slot, col("volume")).otherwise(0.0).alias("volume"),
        ((grid_slot == source_slot) & col("close").isNotNull()).alias("traded"),
    )


def rollup_aggregates(time_col: str) -> list[Column]:
    """Return aggregates that combine bars with distinct ``time_col`` values. Each ignores nulls in its own column."""

    def time_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), col(time_col))

    return [
        min_by("open", time_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", time_if_not_null("close")).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def roll_up(bars: DataFrame, timeframes: Sequence[Timeframe]) -> DataFrame:
    """Roll bars up to coarser timeframes. The input must be unique by symbol and ``bar_ts``."""
    source_bars = explode_timeframes(
        bars.select("symbol", col("bar_ts").alias("member_ts"), *OHLCV), timeframes
    )
    return (
        source_bars.withColumn(
            "bar_ts", clock.bucket_start("member_ts", col("bar_minutes"))
        )
        .groupBy(*BAR_KEY)
        .agg(*rollup_aggregates("member_ts"), count("*").alias("n_bars"))
    )
