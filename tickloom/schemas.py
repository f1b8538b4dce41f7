"""Input table schemas and shared column groups for bars."""

from collections.abc import Iterable

SERIES_KEY = ("symbol", "timeframe")
BAR_KEY = (*SERIES_KEY, "bar_ts")
PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")
INDICATORS = ("ema9", "ema20", "ema50", "rsi14", "vwap")


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema string that declares each column in ``names`` as a double."""
    return ", ".join(f"{name} double" for name in names)


BAR_KEY_SCHEMA = "symbol string, timeframe string, bar_ts timestamp"
BAR_SCHEMA = f"{BAR_KEY_SCHEMA}, {double_columns_ddl(OHLCV)}"
ENRICHED_BAR_SCHEMA = f"{BAR_SCHEMA}, {double_columns_ddl(INDICATORS)}"

INPUT_SCHEMAS = {
    "ticks": "seq bigint, symbol string, ts timestamp, price double, volume double, ingest_ts timestamp",
    "feed_messages": "msg_id bigint, ingest_ts timestamp, exchange_type int, payload string",
    "candle_responses": (
        "response_id bigint, run_id bigint, symbol string, timeframe string, "
        "payload string, error_text string"
    ),
    "candles": f"candle_id bigint, run_id bigint, {BAR_SCHEMA}",
    "stored_bars": f"row_id bigint, {BAR_SCHEMA}",
    "bar_files": "file_name string, line_no bigint, line_text string",
    "instruments": "token string, symbol string, exchange_name string, exchange_type int",
    "subscriptions": "subscription_id bigint, exchange_type int, tokens array<string>",
    "fetch_runs": "run_id bigint, as_of timestamp",
    "timeframes": "timeframe string, interval_name string, bar_minutes int",
}
