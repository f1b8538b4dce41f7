"""Tests for candle response classification, retries and decoding, using synthetic payloads."""

import json

from tests.support.rows import at, make_df, values
from tickloom.jobs.ingest import decode_responses
from tickloom.operators import responses
from tickloom.schemas import OHLCV
from tickloom.sources.table import Table

TIME = "2025-02-05T09:15:00+05:30"
BUSY = {"status": False, "errorcode": "AB1004"}
OK_RESPONSE = {"status": True, "data": [[TIME, 1, 2, "x", "1.5"]]}


def make_responses(spark, *requests):
    """Build a responses DataFrame. Each request is a list of attempts, given as payloads or client error messages."""
    attempts = [
        (run_id, attempt)
        for run_id, request in enumerate(requests)
        for attempt in request
    ]
    rows = [
        (
            response_id,
            run_id,
            "ACME",
            "1min",
            *((None, body) if isinstance(body, str) else (json.dumps(body), None)),
        )
        for response_id, (run_id, body) in enumerate(attempts)
    ]
    return make_df(spark, "candle_responses", rows)


def test_classifies_all_response_outcomes(spark):
    attempts = [
        OK_RESPONSE,
        {"status": 1, "data": []},
        BUSY,
        {"message": ["a"], "errorcode": 7},
        [OK_RESPONSE],
        "Rate exceeded",
        "down",
    ]
    classified_df = responses.classify_responses(make_responses(spark, attempts))
    assert values(
        classified_df, "outcome", "code", "message", "n_candles", by="response_id"
    ) == [
        ("ok", None, None, 1),
        ("empty", None, None, 0),
        ("retryable", "AB1004", "Unknown API error", 0),
        ("error", "7", '["a"]', 0),
        ("error", "Unknown", "Unknown API error", 0),
        ("retryable", None, "Rate exceeded", 0),
        ("error", None, "down", 0),
    ]


def test_request_outcome_uses_at_most_three_attempts(spark):
    requests = (
        [BUSY, OK_RESPONSE, "down"],
        [BUSY] * 3 + [OK_RESPONSE],
        [BUSY] * 2,
        ["down", OK_RESPONSE],
    )
    resolved_df = responses.resolve_request_outcomes(make_responses(spark, *requests))
    expected = [(2, "ok"), (3, "exhausted"), (2, "pending"), (1, "error")]
    assert values(resolved_df, "attempts", "outcome", by="run_id") == expected


def test_invalid_values_become_null_and_malformed_candles_quarantine_the_response(
    spark, tmp_path
):
    malformed = [
        {"status": True, "data": [*OK_RESPONSE["data"], candle]}
        for candle in (TIME, None, {}, ["noon"], [TIME] * 7)
    ]
    for _ in range(2):
        candles_df = decode_responses(
            make_responses(spark, [OK_RESPONSE, BUSY, *malformed]), str(tmp_path)
        )
    assert values(candles_df, "response_id", "bar_ts", *OHLCV) == [
        (0, at("09:15"), 1, 2, None, 1.5, None)
    ]
    quarantine_df = Table(
        spark, str(tmp_path), "response_id bigint, reason string"
    ).read()
    assert (
        values(quarantine_df, "reason", by="response_id")
        == ["retryable"] + ["unreadable"] * 5
    )
