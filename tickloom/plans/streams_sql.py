"""DuckDB SQL equivalents of the queries in :mod:`tickloom.plans.streams`, run in batch over the full input."""

from tickloom.plans import shared_sql as sql
from tickloom.plans.feed_sql import SUBSCRIBED_TICKS
from tickloom.plans.files_sql import CSV_READ
from tickloom.plans.history_sql import BARS_UNION
from tickloom.plans.ticks_sql import LAST_TICKS

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _with_watermarks(ticks: str) -> str:
    """Cross join ticks with timeframes, adding the bucket ``own_ts`` and prior maximum bucket ``mark_ts``."""
    return f"""(
        SELECT *, {sql.bucket("ts", "bar_minutes")} AS own_ts,
            max(own_ts) OVER (PARTITION BY symbol, timeframe ORDER BY seq {_PRECEDING_ROWS_FRAME}) AS mark_ts
        FROM {ticks}, timeframes)"""


def _closed_bars(ticks: str) -> str:
    """Aggregate on-time ticks into closed bars; ``closed_by`` is the ``seq`` of the next bar's first tick."""
    on_time_ticks = f"(SELECT * FROM {_with_watermarks(ticks)} WHERE mark_ts IS NULL OR own_ts >= mark_ts)"
    return f"""(
        SELECT *, lead(first_seq) OVER (PARTITION BY symbol, timeframe ORDER BY bar_ts) AS closed_by
        FROM {sql.bars(on_time_ticks, "own_ts", "symbol, timeframe")} QUALIFY closed_by IS NOT NULL)"""


_LIVE_TICKS = f"""(
    SELECT symbol, ts, price, volume, row_number() OVER (PARTITION BY symbol ORDER BY msg_id, pos) AS seq
    FROM ({SUBSCRIBED_TICKS}) WHERE price IS NOT NULL)"""

_BUFFERS = f"""(
    SELECT o.seq AS opener, timeframe, bar_minutes, t.*
    FROM {_with_watermarks(_LIVE_TICKS)} o
    JOIN {_LIVE_TICKS} t ON t.symbol = o.symbol AND t.seq BETWEEN o.seq - 1999 AND o.seq
    WHERE mark_ts IS NULL OR own_ts > mark_ts)"""

_BUFFER_EMAS = ", ".join(
    f"list_reduce(list(close ORDER BY bar_ts), lambda e, x: e + (x - e) * 2 / {span + 1}) AS e{span}"
    for span in (9, 20, 50)
)

LIVE_OPEN_BARS = f"""
WITH buffered AS (
    SELECT *, close - lag(close) OVER (PARTITION BY symbol, timeframe, opener ORDER BY bar_ts) AS delta,
        row_number() OVER (PARTITION BY symbol, timeframe, opener ORDER BY bar_ts DESC) AS recency
    FROM {sql.bars(_BUFFERS, sql.bucket("ts", "bar_minutes"), "symbol, timeframe, opener")}
), states AS (
    SELECT symbol, timeframe, max(bar_ts) AS last_ts, count(*) AS n, {_BUFFER_EMAS},
        arg_max(close, bar_ts) AS price, arg_max(volume, bar_ts) AS quantity,
        sum(if(recency <= 14 AND delta > 0, delta, 0)) AS rises,
        sum(if(recency <= 14 AND delta < 0, -delta, 0)) AS falls,
        sum(close * volume) AS turnover, sum(volume) AS traded
    FROM buffered GROUP BY symbol, timeframe, opener
)
SELECT symbol, timeframe, last_ts AS bar_ts, price AS open, price AS high, price AS low, price AS close,
    quantity AS volume, {sql.LIVE_INDICATORS}
FROM states
"""

LIVE_CLOSED_BARS = f"""
SELECT {sql.BAR_KEY}, {sql.OHLCV}, {sql.INDICATORS}
FROM {sql.with_live_indicators(_closed_bars(_LIVE_TICKS), "symbol, timeframe")}
"""

LIVE_RESUME = f"""
SELECT symbol, timeframe, own_ts AS bar_ts, seq, price, coalesce(volume, 0) AS volume
FROM {_with_watermarks(sql.PRICED_TICKS)}
LEFT JOIN (
    SELECT symbol, timeframe, max(bar_ts) AS written_ts FROM ({CSV_READ}) WHERE layout = 'live' GROUP BY ALL)
    USING (symbol, timeframe)
WHERE coalesce(own_ts > greatest(mark_ts, written_ts), true)
"""

STREAM_BARS = f"""
WITH plausible AS (SELECT * FROM ticks WHERE abs(epoch_us(ts) - epoch_us(ingest_ts)) <= 120000000)
SELECT symbol, bar_ts, {sql.OHLCV} FROM {sql.bars("plausible", sql.bucket("ts", 1))}
WHERE bar_ts + INTERVAL 6 MINUTE <= (SELECT max(ts) FROM plausible)
"""

STREAM_MULTI_BARS = (
    f"SELECT {sql.BAR_KEY}, {sql.OHLCV} FROM {sql.timeframe_bars('ticks')}"
)

STREAM_QUOTE_BOARD = f"""
SELECT symbol, ts, close AS price, open AS day_open, high AS day_high, low AS day_low, volume AS day_volume
FROM {sql.bars(sql.PRICED_TICKS, sql.local_date("ts"))}
JOIN (SELECT symbol, max(ts) AS ts FROM {sql.PRICED_TICKS} GROUP BY symbol) USING (symbol)
WHERE bar_ts = {sql.local_date("ts")}
"""

STREAM_CANDLE_MERGE = f"SELECT {sql.BAR_KEY}, run_id, {sql.OHLCV} FROM ({BARS_UNION}) WHERE version_no = 1"

_ACCEPTED_CANDLES = f"""(
    SELECT {sql.BAR_KEY}, close, coalesce(volume, 0) AS volume FROM candles WHERE close IS NOT NULL
    QUALIFY coalesce(
        bar_ts > max(bar_ts) OVER (PARTITION BY symbol, timeframe ORDER BY candle_id {_PRECEDING_ROWS_FRAME}), true))"""

STREAM_INDICATORS = f"""
SELECT {sql.BAR_KEY}, close, {sql.INDICATORS}
FROM {sql.with_live_indicators(_ACCEPTED_CANDLES, "symbol, timeframe")}
"""

_CLOSED_MINUTE_BARS = (
    f"(SELECT * FROM {_closed_bars(sql.PRICED_TICKS)} WHERE timeframe = '1min')"
)

STREAM_CROSSOVER_ALERTS = f"""
SELECT symbol, bar_ts, direction, closed_by AS trigger_seq, close, e9 AS ema9, e20 AS ema20
FROM {sql.find_crossovers(sql.with_indicator_state(_CLOSED_MINUTE_BARS, "symbol"), "symbol", "e9", "e20")}
"""

STREAM_TICK_DEDUP = """
SELECT seq, symbol, ts, price, volume FROM ticks
WINDOW copies AS (PARTITION BY symbol, ts, price, volume ORDER BY ingest_ts, seq)
QUALIFY coalesce(ingest_ts > lag(ingest_ts) OVER copies + INTERVAL 10 MINUTE, true)
"""

STREAM_LATE_TICKS = f"""
SELECT seq, timeframe, symbol, own_ts AS bar_ts, mark_ts, price
FROM {_with_watermarks(sql.PRICED_TICKS)} WHERE own_ts < mark_ts
"""

STREAM_TICK_BUFFER = f"""
SELECT symbol, count(*) AS n_ticks, seen - count(*) AS n_evicted, min(seq) AS first_seq, max(seq) AS last_seq,
    min(ts) AS min_ts, max(ts) AS max_ts, min(price) AS low, max(price) AS high,
    coalesce(sum(volume), 0) AS volume
FROM ({LAST_TICKS}) JOIN (SELECT symbol, count(*) AS seen FROM ticks GROUP BY symbol) USING (symbol)
GROUP BY symbol, seen
"""

STREAM_FEED_OUTAGES = f"""
SELECT exchange_type, lag(ingest_ts) OVER today AS silent_from, ingest_ts AS silent_to
FROM feed_messages WHERE exchange_type IS NOT NULL AND {sql.in_session("ingest_ts")}
WINDOW today AS (PARTITION BY exchange_type, {sql.local_date("ingest_ts")} ORDER BY ingest_ts)
QUALIFY silent_to > silent_from + INTERVAL 2 MINUTE
"""
