"""DuckDB SQL equivalents of the queries in :mod:`tickloom.plans.market`."""

from tickloom.plans import shared_sql as sql
from tickloom.plans.bars_sql import SESSION_BARS

TOP_MOVERS = f"""
SELECT trade_date, if(change > 0, 'gainer', 'loser') AS side,
    row_number() OVER (PARTITION BY trade_date, change > 0 ORDER BY abs(round(change, 9)) DESC, symbol)::INT
        AS place,
    symbol, close, change
FROM (SELECT *, close / prev_close - 1 AS change FROM ({SESSION_BARS}) WHERE close > 0 AND prev_close > 0)
WHERE change <> 0 QUALIFY place <= 10
"""

MARKET_BREADTH = f"""
SELECT *, sum(n_up - n_down) OVER (PARTITION BY exchange_name ORDER BY bar_ts)::BIGINT AS advance_decline
FROM (
    SELECT exchange_name, bar_ts, count(*) AS n_symbols,
        count(*) FILTER (delta > 0) AS n_up, count(*) FILTER (delta < 0) AS n_down,
        count(*) FILTER (close - ema50 > 1e-9 * abs(ema50)) AS n_above_ema50,
        count(*) FILTER (round(rsi14, 6) >= 70) AS n_overbought
    FROM {sql.with_indicators(sql.tick_bars(15), "symbol")} JOIN instruments USING (symbol) GROUP BY ALL)
"""

DAILY_RISK = f"""
SELECT symbol, trade_date, count(*) AS n_bars, sqrt(coalesce(sum(step * step), 0)) AS volatility,
    max(drawdown) AS max_drawdown
FROM (
    SELECT symbol, {sql.local_date("bar_ts")} AS trade_date,
        ln(close / lag(close) OVER today) AS step, 1 - close / max(close) OVER today AS drawdown
    FROM {sql.tick_bars(1)} WHERE close > 0 WINDOW today AS (PARTITION BY symbol, trade_date ORDER BY bar_ts))
GROUP BY ALL
"""

_RETURNS = f"""(
    SELECT symbol, bar_ts, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY bar_ts)) AS r
    FROM {sql.tick_bars(15)} WHERE close > 0 QUALIFY r IS NOT NULL)"""

_PAIRS = f"""(
    WITH moves AS MATERIALIZED {_RETURNS}
    SELECT a.symbol, b.symbol AS peer, count(*) AS n_shared,
        if(min(b.r) < max(b.r), covar_pop(a.r, b.r) / var_pop(b.r), NULL) AS beta,
        if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
    FROM moves a JOIN moves b ON a.bar_ts = b.bar_ts AND a.symbol <> b.symbol
    GROUP BY ALL HAVING count(*) >= 30)"""

BENCHMARK_BETA = f"""
SELECT symbol, peer AS benchmark, n_shared, beta, correlation FROM {_PAIRS}
WHERE peer = (SELECT symbol FROM ticks GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)
"""

CORRELATED_PEERS = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 6) DESC, peer)::INT AS place,
    peer, n_shared, correlation
FROM {_PAIRS} WHERE correlation IS NOT NULL QUALIFY place <= 5
"""

CORRELATION_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT symbol, peer FROM {_PAIRS} WHERE round(correlation, 6) >= 0.6
), reach AS (
    SELECT DISTINCT symbol, symbol AS reached FROM ticks
    UNION
    SELECT reach.symbol, peer FROM reach JOIN links ON links.symbol = reached
)
SELECT symbol, min(reached) AS group_symbol, count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM reach GROUP BY symbol
"""
