"""DuckDB SQL equivalents of the queries in :mod:`tickloom.plans.signals`."""

from tickloom.plans import shared_sql as sql
from tickloom.plans.bars_sql import BARS_WITH_INDICATORS

_WITH_EMAS = sql.with_indicator_state(
    sql.tick_bars(3), "symbol", spans=(5, 9, 12, 20, 26, 50)
)
_WITH_RSI = sql.with_rsi(sql.tick_bars(3), "symbol")

EMA_CROSSOVERS = f"""
SELECT symbol, bar_ts, direction, close, e9 AS ema9, e20 AS ema20
FROM {sql.find_crossovers(_WITH_EMAS, "symbol", "e9", "e20")}
"""

CROSSOVER_SPAN_SWEEP = f"""
WITH paired AS (
    SELECT * FROM (
        SELECT *, unnest([20, 26, 50]) AS slow_span, unnest([e20, e26, e50]) AS slow
        FROM (
            SELECT *, unnest([5, 9, 12, 20]) AS fast_span, unnest([e5, e9, e12, e20]) AS fast FROM {_WITH_EMAS}))
    WHERE fast_span < slow_span
), trades AS (
    SELECT symbol, fast_span, slow_span,
        close - lag(close) OVER (PARTITION BY symbol, fast_span, slow_span ORDER BY bar_ts) AS result
    FROM {sql.find_crossovers("paired", "symbol, fast_span, slow_span", "fast", "slow")} QUALIFY direction = 'down'
)
SELECT symbol, fast_span, slow_span, count(result) AS n_trades, count(*) FILTER (result > 0) AS n_wins,
    coalesce(sum(result), 0) AS profit
FROM (SELECT DISTINCT symbol, fast_span, slow_span FROM paired)
LEFT JOIN trades USING (symbol, fast_span, slow_span) GROUP BY ALL
"""

RSI_EPISODES = f"""
WITH zoned AS (
    SELECT *, CASE WHEN round(rsi14, 6) >= 70 THEN 'overbought' WHEN round(rsi14, 6) <= 30 THEN 'oversold' END
        AS zone
    FROM {_WITH_RSI}
), spells AS (
    SELECT *, n - row_number() OVER (PARTITION BY symbol, zone ORDER BY n) AS spell_no
    FROM zoned WHERE zone IS NOT NULL
)
SELECT symbol, min(bar_ts) AS start_ts, max(bar_ts) AS end_ts, zone, count(*) AS n_bars,
    if(zone = 'overbought', max(rsi14), min(rsi14)) AS extreme_rsi
FROM spells GROUP BY symbol, zone, spell_no
"""

RSI_FORWARD_RETURNS = f"""
SELECT least(floor(round(rsi14, 6) / 10) * 10, 90)::INT AS rsi_band, horizon, count(*) AS n_cases,
    count(*) FILTER (later / close - 1 > 0) AS n_up, avg(later / close - 1) AS mean_return
FROM (
    SELECT *, lead(close, horizon) OVER (PARTITION BY symbol, horizon ORDER BY n) AS later
    FROM {_WITH_RSI}, (VALUES (1), (5), (20)) horizons(horizon))
WHERE rsi14 IS NOT NULL AND close > 0 AND later IS NOT NULL GROUP BY ALL
"""


def _trend_condition(operator: str) -> str:
    pairs = [("close", "ema9"), ("ema9", "ema20"), ("ema20", "ema50"), ("rsi14", "50")]
    predicate = " AND ".join(
        f"round({left}, 4) {operator} round({right}, 4)" for left, right in pairs
    )
    return (
        f"{predicate} AND (vwap IS NULL OR round(close, 4) {operator} round(vwap, 4))"
    )


TREND_SCREENER = f"""
SELECT symbol, {sql.local_date("bar_ts")} AS trade_date,
    CASE WHEN {_trend_condition(">")} THEN 'bullish' WHEN {_trend_condition("<")} THEN 'bearish' END AS trend,
    bar_ts, close, rsi14
FROM ({BARS_WITH_INDICATORS}) WHERE symbol IN (SELECT symbol FROM instruments)
QUALIFY bar_ts = max(bar_ts) OVER (PARTITION BY symbol, trade_date) AND trend IS NOT NULL
"""
