"""DuckDB reference queries for :mod:`tickloom.plans.feed`."""

from tickloom.plans import shared_sql as sql

_MESSAGES = """(
    SELECT *, CASE json_type(document)
        WHEN 'OBJECT' THEN [document] WHEN 'ARRAY' THEN json_extract(document, '$[*]') ELSE [] END AS items
    FROM (
        SELECT msg_id, ingest_ts, exchange_type, TRY_CAST(payload AS JSON) AS document, count(*) AS deliveries
        FROM feed_messages GROUP BY ALL))"""

_RAW_TICKS = f"""(
    SELECT msg_id, pos::INT AS pos, exchange_type, ingest_ts,
        if(json_type(item, '$.token') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), item ->> '$.token', NULL) AS token,
        if(json_type(item, '$.name') = 'VARCHAR', item ->> '$.name', NULL) AS own_name,
        coalesce({sql.json_text_if_truthy("item", "last_traded_price")}, {sql.json_text_if_truthy("item", "ltp")}, '0')
            AS price_text,
        coalesce({sql.json_text_if_truthy("item", "volume")}, '0') AS volume_text,
        coalesce({sql.json_text_if_truthy("item", "exchange_timestamp")}, {sql.json_text_if_truthy("item", "time")})
            AS time_text
    FROM (SELECT *, unnest(items) AS item, unnest(range(len(items))) AS pos FROM {_MESSAGES})
    WHERE json_type(item) = 'OBJECT')"""

_NAMED_TICKS = f"""(
    SELECT t.*, coalesce(i.symbol, own_name, 'UNKNOWN') AS symbol, {sql.number("price_text")} AS price,
        {sql.number("volume_text")} AS volume, {sql.number("time_text")} AS given
    FROM {_RAW_TICKS} t LEFT JOIN instruments i ON t.token = i.token)"""

FEED_TO_TICKS = f"""
SELECT msg_id, pos, exchange_type, token, symbol,
    if(given > 0 AND given < 1e11, make_timestamptz((given * 1e6)::BIGINT), ingest_ts) AS ts,
    price, volume, ingest_ts
FROM {_NAMED_TICKS}
"""

TICK_UNIT_REPAIR = f"""
SELECT msg_id, pos, symbol, coalesce(make_timestamptz((given * micros)::BIGINT), ingest_ts) AS ts,
    coalesce(unit, 'ingest') AS time_source, price / 100 AS price
FROM {_NAMED_TICKS}
LEFT JOIN (VALUES ('seconds', 0, 1e11, 1e6), ('milliseconds', 1e11, 1e14, 1e3)) units(unit, low, high, micros)
    ON given > 0 AND given >= low AND given < high
"""

FEED_MESSAGE_REPORT = f"""
SELECT {sql.local_date("ingest_ts")} AS trade_date,
    CASE json_type(document) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'other' END AS kind,
    count(*) AS n_messages, sum(deliveries - 1)::BIGINT AS n_redelivered,
    sum(objects)::BIGINT AS n_ticks, sum(len(items) - objects)::BIGINT AS n_skipped
FROM (SELECT *, len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) AS objects FROM {_MESSAGES})
GROUP BY ALL
"""

_SUBSCRIBED_PAIRS = "(SELECT DISTINCT subscription_id, exchange_type, unnest(tokens) AS token FROM subscriptions)"

SUBSCRIBED_TICKS = f"SELECT * FROM ({FEED_TO_TICKS}) SEMI JOIN {_SUBSCRIBED_PAIRS} USING (exchange_type, token)"

SUBSCRIPTION_COVERAGE = f"""
SELECT exchange_type, token, symbol,
    coalesce(asked, 0) AS n_subscriptions, coalesce(heard, 0) AS n_ticks, last_seen
FROM instruments
FULL JOIN (SELECT exchange_type, token, count(*) AS asked FROM {_SUBSCRIBED_PAIRS} GROUP BY ALL)
    USING (exchange_type, token)
FULL JOIN (
    SELECT exchange_type, token, count(*) AS heard, max(ingest_ts) AS last_seen FROM {_RAW_TICKS} GROUP BY ALL)
    USING (exchange_type, token)
WHERE exchange_type IS NOT NULL AND token IS NOT NULL
"""
