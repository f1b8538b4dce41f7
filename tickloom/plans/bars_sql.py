"""DuckDB reference queries for :mod:`tickloom.plans.bars`."""

from tickloom.plans import shared_sql as sql

BARS_WITH_INDICATORS = f"""
SELECT symbol, bar_ts, {sql.OHLCV}, {sql.INDICATORS} FROM {sql.with_indicators(sql.tick_bars(15), "symbol")}
"""

MULTI_TIMEFRAME_BARS = (
    f"SELECT {sql.BAR_KEY}, {sql.OHLCV}, n_ticks FROM {sql.timeframe_bars('ticks')}"
)

_TICKS_WITH_BAR_LENGTHS = "ticks, (VALUES (5), (45), (60), (1440)) lengths(bar_minutes)"
_LOCAL_START = sql.from_local(sql.bucket(sql.local("ts"), "bar_minutes"))

CUSTOM_TIMEFRAME_BARS = f"""
SELECT symbol, bar_minutes, bar_ts, {sql.OHLCV} FROM {sql.bars(_TICKS_WITH_BAR_LENGTHS, _LOCAL_START, "symbol, bar_minutes")}
"""

_SESSION_TICKS = f"(SELECT * FROM ticks WHERE {sql.in_session('ts')})"

SESSION_BARS = f"""
SELECT symbol, bar_ts AS trade_date, {sql.OHLCV},
    lag(close) OVER (PARTITION BY symbol ORDER BY bar_ts) AS prev_close, open - prev_close AS gap
FROM {sql.bars(_SESSION_TICKS, sql.local_date("ts"))}
"""

FILLED_BAR_GRID = f"""
WITH grid AS (
    SELECT symbol, trade_date, {sql.from_local("trade_date + to_minutes(555 + 3 * slot)")} AS bar_ts
    FROM (SELECT DISTINCT symbol, {sql.local_date("ts")} AS trade_date FROM {_SESSION_TICKS}),
        range(125) slots(slot)
), buckets AS (
    SELECT symbol, {sql.bucket("ts", 3)} AS bar_ts, sum(volume) AS total,
        last(price ORDER BY ts, seq) FILTER (price IS NOT NULL) AS last_price
    FROM {_SESSION_TICKS} GROUP BY ALL
)
SELECT symbol, bar_ts,
    last_value(last_price IGNORE NULLS) OVER (PARTITION BY symbol, trade_date ORDER BY bar_ts) AS close,
    coalesce(total, 0) AS volume, last_price IS NOT NULL AS traded
FROM grid LEFT JOIN buckets USING (symbol, bar_ts)
"""

BAR_ROLLUP = f"""
SELECT symbol, coarse.timeframe, {sql.bucket("c.bar_ts", "length")} AS bar_ts,
    first(open ORDER BY c.bar_ts) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY c.bar_ts) FILTER (close IS NOT NULL) AS close, sum(volume) AS volume,
    count(*) AS n_bars
FROM {sql.FIRST_CANDLES} c, (VALUES ('3min', 3), ('15min', 15)) coarse(timeframe, length)
WHERE c.timeframe = '1min' GROUP BY 1, 2, 3
"""
