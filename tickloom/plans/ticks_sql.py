"""DuckDB SQL equivalents of the queries in :mod:`tickloom.plans.ticks`."""

from tickloom.plans import shared_sql as sql

TICK_VALIDATION = f"""
SELECT seq, symbol, CASE
    WHEN price IS NULL THEN 'no_price'
    WHEN price <= 0 THEN 'bad_price'
    WHEN volume < 0 THEN 'bad_volume'
    WHEN ts > ingest_ts + INTERVAL 60 SECOND THEN 'future'
    WHEN NOT {sql.in_session("ts")} THEN 'off_hours'
    ELSE 'ok' END AS verdict
FROM ticks
"""

LATEST_PRICE = f"""
SELECT token, symbol, ts, seq, price FROM instruments LEFT JOIN {sql.PRICED_TICKS} USING (symbol)
QUALIFY row_number() OVER (PARTITION BY token ORDER BY ts DESC, seq DESC) = 1
"""

LAST_TICKS = """
SELECT seq, symbol, row_number() OVER (PARTITION BY symbol ORDER BY seq DESC)::INT AS recency, ts, price, volume
FROM ticks QUALIFY recency <= 2000
"""

LATENESS_PROFILE = f"""
SELECT symbol, delay_seconds, count(*) AS n_ticks, count(*) FILTER (is_late) AS n_late,
    count(DISTINCT bar_ts) FILTER (is_late) AS n_bars_hit
FROM (
    SELECT symbol, delay_seconds, {sql.bucket("ts", 1)} AS bar_ts,
        max(ts) OVER earlier >= bar_ts + to_seconds(60 + delay_seconds) AS is_late
    FROM ticks, (VALUES (0), (5), (60), (300), (1800)) delays(delay_seconds)
    WINDOW earlier AS (
        PARTITION BY symbol, delay_seconds ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY ALL
"""

VOLUME_BY_PRICE = f"""
WITH levels AS (
    SELECT symbol, {sql.local_date("ts")} AS trade_date, price, sum(volume) AS traded
    FROM ticks WHERE price > 0 AND volume > 0 GROUP BY ALL
), climbing AS (
    SELECT *, 2 * sum(traded) OVER (PARTITION BY symbol, trade_date ORDER BY price)
        >= sum(traded) OVER (PARTITION BY symbol, trade_date) AS holds_half
    FROM levels
)
SELECT symbol, trade_date, sum(traded) AS volume, sum(price * traded) / sum(traded) AS vwap,
    first(price ORDER BY traded DESC, price) AS busiest_price, min(price) FILTER (holds_half) AS median_price
FROM climbing GROUP BY ALL
"""

PRICE_SPIKE_CLIPPING = f"""
WITH RECURSIVE passes AS (
    SELECT seq, symbol, {sql.local_date("ts")} AS trade_date, price, 0 AS round_no, false AS is_out
    FROM {sql.PRICED_TICKS}
    UNION ALL
    SELECT * FROM (
        SELECT seq, symbol, trade_date, price, round_no + 1,
            abs(price - avg(price) OVER today) > 4 * stddev_pop(price) OVER today + 1e-6 AS goes
        FROM passes WHERE NOT is_out WINDOW today AS (PARTITION BY symbol, trade_date))
    QUALIFY bool_or(goes) OVER (PARTITION BY symbol, trade_date)
)
SELECT seq, symbol, price, round_no FROM passes WHERE is_out
"""

STUCK_PRICES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_ts) AS n FROM {sql.tick_bars(1)}
), flat AS (
    SELECT *, n - row_number() OVER (PARTITION BY symbol, high ORDER BY n) AS spell_no FROM numbered WHERE high = low
)
SELECT symbol, min(bar_ts) AS start_ts, max(bar_ts) AS end_ts, high AS price, count(*) AS n_bars
FROM flat GROUP BY symbol, high, spell_no HAVING count(*) >= 10
"""
