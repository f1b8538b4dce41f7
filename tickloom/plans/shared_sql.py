"""DuckDB SQL fragments shared by the reference queries.

The reference queries define expected results and favour clarity over scalability. Each fragment
is a parenthesised subquery or an expression. Timestamps are compared as epoch microseconds, so
results do not depend on the connection's time zone.
"""

from collections.abc import Sequence

OHLCV = "open, high, low, close, volume"
INDICATORS = "ema9, ema20, ema50, rsi14, vwap"
BAR_KEY = "symbol, timeframe, bar_ts"
PRICED_TICKS = "(SELECT * FROM ticks WHERE price IS NOT NULL)"


def local(ts: str) -> str:
    """Convert ``ts`` to a naive timestamp in market local time."""
    return f"make_timestamp(epoch_us({ts}) + 19800000000)"


def from_local(local_ts: str) -> str:
    """Convert a naive timestamp in market local time to a ``TIMESTAMPTZ``."""
    return f"make_timestamptz(epoch_us({local_ts}) - 19800000000)"


def local_date(ts: str) -> str:
    """Extract the date of ``ts`` in market local time."""
    return f"{local(ts)}::DATE"


def in_session(ts: str) -> str:
    """Build a predicate that checks whether ``ts`` is within market hours."""
    local_time = f"{local(ts)}::TIME"
    return f"(isodow({local(ts)}) <= 5 AND {local_time} >= TIME '09:15:00' AND {local_time} < TIME '15:30:00')"


def bucket(ts: str, minutes: str | int) -> str:
    """Floor ``ts`` to the start of its epoch-aligned bucket."""
    width_us = f"({minutes} * 60000000::BIGINT)"
    return f"make_timestamptz(epoch_us({ts}) - (epoch_us({ts}) % {width_us} + {width_us}) % {width_us})"


def bars(ticks: str, bucket_expr: str, keys: str = "symbol") -> str:
    """Aggregate ``ticks`` into OHLCV bars, grouped by ``keys`` and ``bucket_expr``."""
    return f"""(
        SELECT {keys}, {bucket_expr} AS bar_ts,
            first(price ORDER BY ts, seq) FILTER (price IS NOT NULL) AS open,
            max(price) AS high, min(price) AS low,
            last(price ORDER BY ts, seq) FILTER (price IS NOT NULL) AS close,
            sum(coalesce(volume, 0)) AS volume, count(*) AS n_ticks, min(seq) AS first_seq,
            first(coalesce(volume, 0) ORDER BY ts, seq) AS open_volume
        FROM {ticks} GROUP BY ALL HAVING count(price) > 0)"""


def tick_bars(minutes: int) -> str:
    """Aggregate the ``ticks`` table into bars of the given duration."""
    return bars("ticks", bucket("ts", minutes))


def timeframe_bars(ticks: str, keys: str = "symbol") -> str:
    """Aggregate ``ticks`` into bars for every timeframe."""
    return bars(
        f"{ticks}, timeframes", bucket("ts", "bar_minutes"), f"{keys}, timeframe"
    )


def deduplicate_bars(source: str, order_by: str) -> str:
    """Deduplicate ``source`` on the bar key, keeping the first row by ``order_by``."""
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {BAR_KEY} ORDER BY {order_by}) = 1)"


FIRST_STORED = deduplicate_bars("stored_bars", "row_id")
FIRST_CANDLES = deduplicate_bars("candles", "candle_id")
LAST_CANDLES = deduplicate_bars("candles", "candle_id DESC")


def with_indicator_state(
    source: str, keys: str, order_by: str = "bar_ts", spans: Sequence[int] = (9, 20, 50)
) -> str:
    """Add the row number ``n``, ``delta``, ``rises``, ``falls``, running sums and raw EMAs to ``source``."""

    def build_ema_update(span: int) -> str:
        alpha = f"(2 / {span + 1}::DOUBLE)"
        decay = f"pow(1 - {alpha}, walk.idle + 1)"
        updated_ema = (
            f"walk.e{span} + (r.close - walk.e{span}) * {alpha} / ({decay} + {alpha})"
        )
        return f", coalesce({updated_ema}, walk.e{span}, r.close)"

    return f"""(
        WITH RECURSIVE numbered AS MATERIALIZED (
            SELECT *, dense_rank() OVER (ORDER BY {keys}) AS series_no, row_number() OVER w AS n,
                close - lag(close) OVER w AS delta
            FROM {source} WINDOW w AS (PARTITION BY {keys} ORDER BY {order_by})
        ), walk AS (
            SELECT series_no, n, 0 AS idle {"".join(f", close AS e{span}" for span in spans)}
            FROM numbered WHERE n = 1
            UNION ALL
            SELECT r.series_no, r.n, if(r.close IS NULL, walk.idle + 1, 0) {"".join(map(build_ema_update, spans))}
            FROM walk JOIN numbered r ON r.series_no = walk.series_no AND r.n = walk.n + 1
        )
        SELECT *,
            sum(if(delta > 0, delta, 0)) OVER (w ROWS 13 PRECEDING) AS rises,
            sum(if(delta < 0, -delta, 0)) OVER (w ROWS 13 PRECEDING) AS falls,
            sum(close * volume) OVER (w ROWS UNBOUNDED PRECEDING) AS turnover,
            sum(volume) OVER (w ROWS UNBOUNDED PRECEDING) AS traded
        FROM numbered {"JOIN walk USING (series_no, n)" if spans else ""}
        WINDOW w AS (PARTITION BY series_no ORDER BY n))"""


BATCH_RSI = "if(n >= 14, 100 * rises / nullif(rises + falls, 0), NULL)"

LIVE_INDICATORS = """
    if(n >= 9, e9, NULL) AS ema9, if(n >= 20, e20, NULL) AS ema20, if(n >= 50, e50, NULL) AS ema50,
    if(n >= 15, 100 * rises / nullif(rises + falls, 0), NULL) AS rsi14,
    if(traded > 0, turnover / traded, NULL) AS vwap"""


def with_rsi(source: str, keys: str) -> str:
    """Add the indicator state (excluding EMAs) and ``rsi14`` to ``source``."""
    return f"(SELECT *, {BATCH_RSI} AS rsi14 FROM {with_indicator_state(source, keys, spans=())})"


def with_indicators(source: str, keys: str, order_by: str = "bar_ts") -> str:
    """Add the indicator state and all five indicators to ``source``."""
    return f"""(
        SELECT *, e9 AS ema9, e20 AS ema20, e50 AS ema50, {BATCH_RSI} AS rsi14,
            if(close * volume IS NULL, NULL, turnover / nullif(traded, 0)) AS vwap
        FROM {with_indicator_state(source, keys, order_by)})"""


def with_live_indicators(source: str, keys: str) -> str:
    """Add the indicator state and all five indicators (null during warm-up) to ``source``."""
    return f"(SELECT *, {LIVE_INDICATORS} FROM {with_indicator_state(source, keys)})"


def find_crossovers(source: str, keys: str, fast: str, slow: str) -> str:
    """Select the rows where ``fast`` crosses ``slow``, with the crossover ``direction``."""
    return f"""(
        SELECT * FROM (
            SELECT *, if({fast} > {slow}, 'up', 'down') AS direction
            FROM {source} WHERE abs({fast} - {slow}) > 1e-9 * abs({slow}))
        QUALIFY direction <> lag(direction) OVER (PARTITION BY {keys} ORDER BY bar_ts))"""


def number(text: str) -> str:
    """Parse ``text`` as a double, returning null if it is invalid or non-finite."""
    value = f"TRY_CAST(regexp_extract({text}, '^\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?)\\s*$', 1) AS DOUBLE)"
    return f"if(isfinite({value}), {value}, NULL)"


def json_text_if_truthy(document: str, field: str) -> str:
    """Extract a JSON field as text, returning null if it is missing, null, false, 0 or empty."""
    json_type = f"json_type({document}, '$.{field}')"
    text = f"json_extract_string({document}, '$.{field}')"
    is_falsy = f"{text} IN ('false', '[]', '{{}}') OR TRY_CAST({text} AS DOUBLE) = 0"
    return f"CASE WHEN {json_type} = 'VARCHAR' THEN nullif({text}, '') WHEN {is_falsy} THEN NULL ELSE {text} END"
