"""DuckDB SQL equivalents of the queries in :mod:`tickloom.plans.indicators`."""

from tickloom.plans import shared_sql as sql

CANDLE_INDICATORS = f"""
SELECT {sql.BAR_KEY}, close, {sql.INDICATORS} FROM {sql.with_indicators(sql.FIRST_CANDLES, "symbol, timeframe")}
"""

INDICATORS_PER_LOAD = f"""
SELECT candle_id, run_id, {sql.BAR_KEY}, {sql.INDICATORS}
FROM {sql.with_indicators("candles", "run_id, symbol, timeframe", "candle_id")}
"""

INDICATORS_WARMUP = f"""
SELECT symbol, bar_ts, {sql.OHLCV}, {sql.INDICATORS} FROM {sql.with_live_indicators(sql.tick_bars(1), "symbol")}
"""

_TWO_DECIMALS = ", ".join(
    f"coalesce(round({name}::VARCHAR::DECIMAL(38, 18), 2)::VARCHAR, 'None')"
    for name in f"{sql.OHLCV}, {sql.INDICATORS}".split(", ")
)

BAR_LINES = f"""
SELECT symbol, bar_ts,
    printf('[CANDLE 1min] %s %s | O:%s H:%s L:%s C:%s V:%s | EMA9:%s EMA20:%s EMA50:%s RSI14:%s VWAP:%s',
        symbol, strftime({sql.local("bar_ts")}, '%Y-%m-%d %H:%M:%S'), {_TWO_DECIMALS}) AS line
FROM ({INDICATORS_WARMUP})
"""

_RIBBON_SPANS = [5, 9, 12, 20, 26, 50, 100, 200]

EMA_RIBBON = f"""
SELECT symbol, bar_ts, unnest({_RIBBON_SPANS}) AS span, unnest([{", ".join(f"e{span}" for span in _RIBBON_SPANS)}]) AS ema
FROM {sql.with_indicator_state(sql.tick_bars(3), "symbol", spans=_RIBBON_SPANS)}
"""

RSI_COMPONENTS = f"""
SELECT {sql.BAR_KEY}, delta, if(delta > 0, delta, 0) AS gain, if(delta < 0, -delta, 0) AS loss,
    if(n >= 14, rises / 14, NULL) AS avg_gain, if(n >= 14, falls / 14, NULL) AS avg_loss, rsi14
FROM {sql.with_rsi(sql.FIRST_CANDLES, "symbol, timeframe")}
"""

SESSION_VWAP = f"""
SELECT symbol, bar_ts, close,
    sum(close * volume) OVER ever / nullif(sum(volume) OVER ever, 0) AS vwap,
    sum(close * volume) OVER today / nullif(sum(volume) OVER today, 0) AS day_vwap
FROM {sql.tick_bars(1)}
WINDOW ever AS (PARTITION BY symbol ORDER BY bar_ts),
    today AS (PARTITION BY symbol, {sql.local_date("bar_ts")} ORDER BY bar_ts)
"""

VWAP_TOTAL = f"""
SELECT symbol, timeframe, count(*) AS n_bars, coalesce(sum(b.volume), 0) AS volume,
    if(sum(b.volume) > 0, coalesce(sum(close * b.volume), 0) / sum(b.volume), NULL) AS vwap
FROM {sql.FIRST_STORED} b GROUP BY 1, 2
"""

_TRADES = f"(SELECT seq, symbol, ts, price AS close, coalesce(volume, 0) AS volume FROM {sql.PRICED_TICKS})"

TICK_INDICATORS = f"""
SELECT seq, symbol, e9 AS ema9, e20 AS ema20, e50 AS ema50, if(traded > 0, turnover / traded, NULL) AS vwap
FROM {sql.with_indicator_state(_TRADES, "symbol", "ts, seq")}
"""

_OPENING_EMAS = ", ".join(
    f"coalesce(lag(b.e{span}) OVER w * {span - 1} / {span + 1} + open * 2 / {span + 1}, open) AS e{span}"
    for span in (9, 20, 50)
)

OPEN_BARS = f"""
SELECT {sql.BAR_KEY}, open AS price, open_volume AS volume, {sql.LIVE_INDICATORS}
FROM (
    SELECT {sql.BAR_KEY}, open, open_volume, n, {_OPENING_EMAS},
        sum(if(delta > 0, delta, 0)) OVER recent + greatest(open - lag(close) OVER w, 0) AS rises,
        sum(if(delta < 0, -delta, 0)) OVER recent + greatest(lag(close) OVER w - open, 0) AS falls,
        lag(b.turnover, 1, 0) OVER w + open * open_volume AS turnover,
        lag(b.traded, 1, 0) OVER w + open_volume AS traded
    FROM {sql.with_indicator_state(sql.timeframe_bars(sql.PRICED_TICKS), "symbol, timeframe")} b
    WINDOW w AS (PARTITION BY series_no ORDER BY n),
        recent AS (PARTITION BY series_no ORDER BY n ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING))
"""

_BARS_AS_OF_RUN = sql.bars(
    "ticks JOIN fetch_runs ON ts <= as_of", sql.bucket("ts", 1), "run_id, symbol"
)

INDICATORS_AS_OF = f"""
SELECT run_id, symbol, bar_ts, n AS n_bars, close, {sql.INDICATORS}
FROM {sql.with_live_indicators(_BARS_AS_OF_RUN, "run_id, symbol")} QUALIFY n = max(n) OVER (PARTITION BY series_no)
"""

_FULL_AND_BUFFERED_TICKS = f"""(
    SELECT *, 'full' AS basis FROM {sql.PRICED_TICKS}
    UNION ALL
    SELECT *, 'buffer' FROM {sql.PRICED_TICKS}
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) <= 2000)"""

BUFFER_INDICATORS = f"""
SELECT symbol, timeframe, basis, n AS n_bars, bar_ts, {sql.INDICATORS}
FROM {sql.with_live_indicators(sql.timeframe_bars(_FULL_AND_BUFFERED_TICKS, "symbol, basis"), "symbol, timeframe, basis")}
QUALIFY n = max(n) OVER (PARTITION BY series_no)
"""


def _bars_with_end_ts(minutes: int) -> str:
    enriched = sql.with_indicators(sql.tick_bars(minutes), "symbol")
    return f"(SELECT *, bar_ts + INTERVAL {minutes} MINUTE AS end_ts FROM {enriched})"


TIMEFRAME_ALIGNMENT = f"""
SELECT a.symbol, a.bar_ts, a.close, a.ema20 AS ema20_1min, a.rsi14 AS rsi14_1min,
    b.ema20 AS ema20_3min, b.rsi14 AS rsi14_3min, c.ema20 AS ema20_15min, c.rsi14 AS rsi14_15min
FROM {_bars_with_end_ts(1)} a
ASOF LEFT JOIN {_bars_with_end_ts(3)} b ON a.symbol = b.symbol AND a.end_ts >= b.end_ts
ASOF LEFT JOIN {_bars_with_end_ts(15)} c ON a.symbol = c.symbol AND a.end_ts >= c.end_ts
"""

TICK_INDICATOR_JOIN = f"""
SELECT seq, t.symbol, price, bar_ts, ema20, rsi14, vwap
FROM ticks t ASOF LEFT JOIN {_bars_with_end_ts(15)} b ON t.symbol = b.symbol AND t.ts >= b.end_ts
"""
