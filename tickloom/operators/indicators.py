"""EMA, RSI and VWAP over bar series.

Window frames are row-based, so time gaps are ignored. RSI uses simple averages of the last ``period``
changes, not Wilder's smoothing, and treats a series' first change as 0. VWAP uses the close and is
cumulative from the start of the series; add a key column to reset it per day or per load.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    get,
    inline,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tickloom.functions import clock
from tickloom.functions.numbers import divide_if_positive, zero_if_null
from tickloom.market import MARKET
from tickloom.operators.ema import continue_emas, with_emas
from tickloom.operators.handover import BoundaryState, compute_boundary_states
from tickloom.operators.series import PIECE, Series, total
from tickloom.schemas import SERIES_KEY, double_columns_ddl


@dataclass(frozen=True)
class IndicatorRules:
    """Configuration for the indicators to compute.

    With ``warmup``, an EMA is null until the bar count reaches its span, RSI until there are ``period``
    actual changes, and VWAP unless cumulative volume is positive. This only masks the output; it does
    not change where each calculation starts.
    """

    spans: tuple[int, ...] = (9, 20, 50)
    period: int = 14
    warmup: bool = False

    def __post_init__(self) -> None:
        if not self.spans or min(*self.spans, self.period) < 1:
            raise ValueError(
                f"spans and period must be at least 1, got {self.spans} and {self.period}"
            )

    @property
    def emas(self) -> dict[str, int]:
        """The span of each EMA column."""
        return {f"ema{span}": span for span in self.spans}

    @property
    def rsi(self) -> str:
        """The name of the RSI column."""
        return f"rsi{self.period}"

    @property
    def names(self) -> list[str]:
        """The names of all indicator columns."""
        return [*self.emas, self.rsi, "vwap"]

    @property
    def totals(self) -> list[str]:
        """The state columns that depend on a series' full history."""
        return ["bar_no", "turnover", "traded", *self.emas]

    @property
    def totals_schema(self) -> str:
        """The DDL schema string for :attr:`totals`."""
        return f"bar_no bigint, {double_columns_ddl(self.totals[1:])}"


BATCH_RULES = IndicatorRules()
LIVE_RULES = IndicatorRules(warmup=True)


def gain(delta: Column) -> Column:
    """Return ``delta`` if it is positive, otherwise 0 (including for null)."""
    return when(delta > 0, delta).otherwise(0.0)


def rsi_from_totals(gains: Column, losses: Column) -> Column:
    """Compute RSI from total gains and losses: 100 with only gains, 0 with only losses, null with neither."""
    return when(losses > 0, try_divide(100 * gains, gains + losses)).when(
        gains > 0, 100.0
    )


def with_changes(series: Series, period: int, close: str = "close") -> Series:
    """Add ``delta`` and the rolling sums of gains (``rises``) and losses (``falls``) over ``period`` rows.

    The sums are null until the series has ``period`` rows.
    """
    return series.windowed(
        lambda df, window: _mask_incomplete_windows(
            _with_gain_loss_totals(df, window, period, close), period
        ),
        behind=period,
    )


def _with_gain_loss_totals(
    df: DataFrame, window: WindowSpec, period: int, close: str
) -> DataFrame:
    frame = window.rowsBetween(1 - period, Window.currentRow)
    delta = col("delta")
    rolling_sums = {
        "rises": F.sum(gain(delta)).over(frame),
        "falls": F.sum(gain(-delta)).over(frame),
    }
    df = df.withColumns(
        {
            "delta": col(close) - lag(close).over(window),
            "_row_no": row_number().over(window),
        }
    )
    return df.withColumns(rolling_sums)


def _mask_incomplete_windows(df: DataFrame, period: int) -> DataFrame:
    masked_sums = {
        name: when(col("_row_no") >= period, col(name)) for name in ("rises", "falls")
    }
    return df.withColumns(masked_sums).drop("_row_no")


def with_rsi(series: Series, period: int = BATCH_RULES.period) -> Series:
    """Add the columns of :func:`with_changes` and ``rsi``."""
    return with_changes(series, period).with_columns(
        rsi=rsi_from_totals(col("rises"), col("falls"))
    )


def with_indicator_state(
    series: Series, rules: IndicatorRules, anchor: Column | None = None
) -> Series:
    """Add the indicator state columns: ``delta``, ``rises``, ``falls`` and ``rules.totals``.

    To resume a series without its full history, start from a row that already holds its totals,
    has a non-null close, and satisfies ``anchor``. Rows at least ``rules.period`` after it match
    a full recomputation.
    """

    def seed_at_anchor(name: str, value: Column) -> Column:
        return value if anchor is None else when(anchor, col(name)).otherwise(value)

    close, volume = col("close"), col("volume")
    sum_inputs = {"bar_no": lit(1), "turnover": close * volume, "traded": volume}
    sum_inputs = {
        name: seed_at_anchor(name, value) for name, value in sum_inputs.items()
    }
    ema_specs = {
        name: (seed_at_anchor(name, close), span) for name, span in rules.emas.items()
    }
    boundary_states = compute_boundary_states(
        series, ema_specs, list(sum_inputs.values()), (close, rules.period)
    )

    cumulative_window = series.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = _with_gain_loss_totals(series.rows, series.window, rules.period, "close")
    df = df.withColumns(
        {
            name: F.sum(value).over(cumulative_window)
            for name, value in sum_inputs.items()
        }
    )
    if boundary_states:
        df = _apply_boundary_states(df, boundary_states, list(sum_inputs), rules.period)
    return continue_emas(
        replace(series, rows=_mask_incomplete_windows(df, rules.period)),
        ema_specs,
        boundary_states,
    )


def _apply_boundary_states(
    df: DataFrame,
    boundary_states: dict[int, BoundaryState],
    sum_columns: list[str],
    period: int,
) -> DataFrame:
    """Combine each chunk's local results with the state carried over from earlier chunks."""
    padded_closes = (
        np.append(np.full(period, np.nan), state.recent)[-period - 1 :]
        for state in boundary_states.values()
    )
    deltas = np.diff(list(padded_closes))
    # Entry k sums the gains or losses, up to and including the chunk's first row, in the window frame of row k + 1.
    gains, losses = (
        np.fmax(sign * deltas, 0.0)[:, ::-1].cumsum(axis=1)[:, ::-1] for sign in (1, -1)
    )
    boundary_data = {
        PIECE: pa.array(boundary_states, pa.int32()),
        "_rows": [state.n_rows for state in boundary_states.values()],
        "_totals": pa.array(
            (state.sums for state in boundary_states.values()), pa.list_(pa.float64())
        ),
        "_delta": pa.array(deltas[:, -1], from_pandas=True),
        "_rises": gains.tolist(),
        "_falls": losses.tolist(),
    }
    row_no, dtypes = col("_row_no"), dict(df.dtypes)

    def add_offset(name: str, offset: Column) -> Column:
        return coalesce(offset + col(name), offset, col(name)).cast(dtypes[name])

    adjusted_columns = {
        **{
            name: add_offset(name, get("_totals", index))
            for index, name in enumerate(sum_columns)
        },
        **{
            name: add_offset(name, get(f"_{name}", row_no - 1))
            for name in ("rises", "falls")
        },
        "delta": when(row_no == 1, col("_delta")).otherwise(col("delta")),
        "_row_no": row_no + coalesce("_rows", lit(0)),
    }
    boundary_df = broadcast(df.sparkSession.createDataFrame(pa.table(boundary_data)))
    return (
        df.join(boundary_df, PIECE, "left")
        .withColumns(adjusted_columns)
        .select(*df.columns)
    )


def indicators_from_state(rules: IndicatorRules) -> list[Column]:
    """Build indicator expressions from ``close``, ``volume`` and the columns of :func:`with_indicator_state`."""

    def mask_warmup(min_bars: int, value: Column) -> Column:
        return when(col("bar_no") >= min_bars, value) if rules.warmup else value

    divide = divide_if_positive if rules.warmup else try_divide
    is_complete = col("close").isNotNull() & col("volume").isNotNull()
    return [
        *(
            mask_warmup(span, col(name)).alias(name)
            for name, span in rules.emas.items()
        ),
        mask_warmup(
            rules.period + 1, rsi_from_totals(col("rises"), col("falls"))
        ).alias(rules.rsi),
        when(is_complete, divide(col("turnover"), col("traded"))).alias("vwap"),
    ]


def enrich_series(series: Series, rules: IndicatorRules = BATCH_RULES) -> Series:
    """Add the EMAs, RSI and VWAP to series of bars."""
    return with_indicator_state(series, rules).transform(
        lambda df: df.select(*series.rows.columns, *indicators_from_state(rules))
    )


def with_indicators(
    bars: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = ("bar_ts",),
    rules: IndicatorRules = BATCH_RULES,
) -> DataFrame:
    """Add the EMAs, RSI and VWAP to bars, partitioned by ``keys``, in one shuffle."""
    return enrich_series(Series.of(bars, keys, order), rules).result()


def compute_rsi_components(
    bars: DataFrame, period: int = BATCH_RULES.period, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute RSI with its intermediate values: price change, gain, loss, average gain and average loss."""
    series = with_rsi(
        Series.of(bars.select(*keys, "bar_ts", "close"), keys, ["bar_ts"]), period
    )
    return series.rows.select(
        *keys,
        "bar_ts",
        "delta",
        gain(col("delta")).alias("gain"),
        gain(-col("delta")).alias("loss"),
        (col("rises") / period).alias("avg_gain"),
        (col("falls") / period).alias("avg_loss"),
        col("rsi").alias(f"rsi{period}"),
    )


def compute_emas_by_span(
    bars: DataFrame, spans: Sequence[int], keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Compute the EMAs for all spans in one pass, then unpivot to one row per bar and span."""
    emas = IndicatorRules(tuple(spans)).emas
    series = Series.of(bars.select(*keys, "bar_ts", "close"), keys, ["bar_ts"])
    wide = with_emas(
        series, **{name: (col("close"), span) for name, span in emas.items()}
    )
    ema_structs = [
        struct(lit(span).alias("span"), col(name).alias("ema"))
        for name, span in emas.items()
    ]
    return wide.rows.select(*keys, "bar_ts", inline(array(*ema_structs)))


def with_daily_vwap(
    bars: DataFrame, keys: Sequence[str] = ("symbol",), zone: str = MARKET.zone
) -> DataFrame:
    """Add ``vwap``, which never resets, and ``day_vwap``, which resets at local midnight."""
    turnover = col("close") * col("volume")
    volume = col("volume")
    series = Series.of(bars, keys, ["bar_ts"]).running(
        turnover=total(turnover), traded=total(volume)
    )
    daily_window = (
        Window.partitionBy(*keys, "_date")
        .orderBy("bar_ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return series.rows.withColumn("_date", clock.local_date("bar_ts", zone)).select(
        *bars.columns,
        try_divide("turnover", "traded").alias("vwap"),
        try_divide(
            F.sum(turnover).over(daily_window), F.sum(volume).over(daily_window)
        ).alias("day_vwap"),
    )


def compute_overall_vwap(
    bars: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute one VWAP per series, null unless total volume is positive. Bars with a null close still add volume."""
    volume = F.sum(zero_if_null("volume"))
    turnover = F.sum(zero_if_null(col("close") * col("volume")))
    return bars.groupBy(*keys).agg(
        count("*").alias("n_bars"),
        volume.alias("volume"),
        divide_if_positive(turnover, volume).alias("vwap"),
    )


def compute_tick_indicators(
    ticks: DataFrame, spans: Sequence[int] = BATCH_RULES.spans
) -> DataFrame:
    """Compute per-symbol EMAs and VWAP at each tick with a non-null price, ordered by ``ts``, then ``seq``."""
    emas = IndicatorRules(tuple(spans)).emas
    price = col("price")
    volume = zero_if_null("volume")
    trades = ticks.where(price.isNotNull()).select(
        "symbol", "ts", "seq", "price", "volume"
    )
    series = (
        Series.of(trades, ["symbol"], ["ts", "seq"], stored=True)
        .running(turnover=total(price * volume), traded=total(volume))
        .with_columns(vwap=divide_if_positive(col("turnover"), col("traded")))
        .drop("volume", "turnover", "traded")
    )
    smoothed = with_emas(series, **{name: (price, span) for name, span in emas.items()})
    return smoothed.rows.select("seq", "symbol", *emas, "vwap")
