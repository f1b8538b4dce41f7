"""Tests for parsing raw feed messages into typed ticks. All payloads, including corrupted ones, are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql.functions import size

from tests.support.compare import assert_same_rows
from tests.support.faults import inject_task_failure
from tests.support.rows import at, make_df, values
from tickloom.functions import json_values
from tickloom.functions.numbers import parse_number, format_two_decimals
from tickloom.jobs.ingest import ingest_feed
from tickloom.operators import feed
from tickloom.sources.inputs import load
from tickloom.sources.table import Table

ARRIVAL_TIME = at("12:00")
OPEN_EPOCH_SECONDS = at("09:15").timestamp()


@pytest.fixture
def instruments(spark):
    return make_df(spark, "instruments", [("700", "ACME", "MAIN", 1)])


def make_messages(spark, *payloads):
    serialized = [
        json.dumps(payload) if isinstance(payload, dict | list) else payload
        for payload in payloads
    ]
    return make_df(
        spark,
        "feed_messages",
        [(msg_id, ARRIVAL_TIME, 1, text) for msg_id, text in enumerate(serialized)],
    )


def parse_ticks(spark, instruments, *payloads):
    return feed.typed_ticks(
        feed.explode_messages(make_messages(spark, *payloads)), instruments
    )


def test_only_top_level_objects_are_parsed_as_ticks(spark, instruments):
    ticks = parse_ticks(
        spark,
        instruments,
        "Connection closed",
        None,
        [7, "{}", {}, [{}], None, {}],
        {},
        '{"ltp":1',
    )
    assert values(ticks, "msg_id", "pos", by="msg_id pos") == [(2, 2), (2, 5), (3, 0)]


def test_symbol_resolves_from_token_with_name_fallback(spark, instruments):
    payloads = [
        {"token": 700, "name": "X"},
        {"token": "700 ", "name": 'a "b" \\'},
        {"token": 700.5, "name": 5},
        {},
    ]
    assert values(
        parse_ticks(spark, instruments, *payloads), "token", "symbol", by="msg_id"
    ) == [
        ("700", "ACME"),
        ("700 ", 'a "b" \\'),
        (None, "UNKNOWN"),
        (None, "UNKNOWN"),
    ]


def test_price_falls_back_on_falsy_values_but_not_string_zero(spark, instruments):
    primary_prices = [0, 0.0, "", False, [], {}, None, "0", "abc", True, " 5 ", 0.5]
    ticks = parse_ticks(
        spark,
        instruments,
        *({"last_traded_price": price, "ltp": 7} for price in primary_prices),
        {},
    )
    assert values(ticks, "price", by="msg_id") == [7] * 7 + [0, None, None, 5, 0.5, 0]


def test_invalid_timestamp_falls_back_to_arrival_time_not_secondary_field(
    spark, instruments
):
    payloads = [
        {"exchange_timestamp": raw_ts, "time": OPEN_EPOCH_SECONDS + 0.5, "ltp": 250}
        for raw_ts in (0, OPEN_EPOCH_SECONDS * 1000, "x", -1)
    ]
    assert values(parse_ticks(spark, instruments, *payloads), "ts", by="msg_id") == [
        at("09:15:00.5"),
        *[ARRIVAL_TIME] * 3,
    ]
    normalized = feed.parse_normalized_ticks(
        feed.explode_messages(make_messages(spark, payloads[1])), instruments
    )
    assert values(normalized, "ts", "time_source", "price") == [
        (at("09:15"), "milliseconds", 2.5)
    ]


def test_duplicate_json_key_uses_last_value(spark, instruments):
    assert values(parse_ticks(spark, instruments, '{"ltp":1,"ltp":2}'), "price") == [2]


def test_fuzzed_payload_validity_matches_strict_json_parser(spark):
    rng = Random(7)
    seed_payloads = [
        '[{"a":"x\\"y\\\\"},1.5e3,"{}",[null]]',
        ' {"a":[1,{"b":"\\u0022"}],"c":true}',
        '[],["end"]]',
    ]
    payloads = []
    for _ in range(3000):
        chars = list(rng.choice(seed_payloads))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                "\"\\{}[],: 0\n'", k=rng.randint(0, 2)
            )
        payloads.append("".join(chars))

    def get_expected_kind_and_size(payload):
        try:
            document = json.loads(payload)
        except ValueError:
            return "other", 0
        return {dict: ("object", 1), list: ("array", len(document))}[type(document)]

    parsed = json_values.with_values(
        make_messages(spark, *payloads), "payload"
    ).withColumn("size", size("values"))
    actual = values(parsed, "payload", "kind", "size", by="msg_id")
    assert actual == [
        (payload, *get_expected_kind_and_size(payload)) for payload in payloads
    ]


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid_cases = {"1.5": 1.5, " -2e2\r": -200, ".5": 0.5, "+4.": 4}
    invalid_cases = [
        "",
        " ",
        "NaN",
        "nan",
        "Infinity",
        "-inf",
        "1e999",
        "1d",
        "2f",
        "0x1p3",
        "1,5",
        "1_000",
        "1 2",
        None,
    ]
    df = make_df(
        spark, "text string", [(text,) for text in [*valid_cases, *invalid_cases]]
    )
    assert values(df.select(parse_number(df.text))) == [
        *valid_cases.values(),
        *[None] * len(invalid_cases),
    ]


def test_format_two_decimals_rounds_half_away_from_zero_without_exponent(spark):
    df = make_df(spark, "x double", [(0.125,), (-0.125,), (1.5e7,), (-0.001,), (None,)])
    assert values(df.select(format_two_decimals(df.x))) == [
        "0.13",
        "-0.13",
        "15000000.00",
        "0.00",
        None,
    ]


def test_ingest_deduplicates_overlapping_loads_despite_task_failures(
    spark, odd_tables, tmp_path
):
    messages = load(spark, odd_tables, "feed_messages")
    instruments = load(spark, odd_tables, "instruments")
    ingest_feed(messages.where("msg_id > 0"), instruments, str(tmp_path))
    table = ingest_feed(inject_task_failure(messages), instruments, str(tmp_path))

    entries = feed.explode_messages(messages)
    assert_same_rows(table.read(), feed.typed_ticks(entries, instruments))
    non_tick_messages = feed.filter_messages_without_ticks(entries)
    assert_same_rows(
        Table(spark, f"{tmp_path}/quarantine", non_tick_messages.schema).read(),
        non_tick_messages,
    )
    assert "pong" in values(non_tick_messages, "payload")
    assert list(tmp_path.glob("ticks/*/trade_date=2025-02-05/*.parquet"))
