"""Classify candle API responses, identify requests to retry, and parse the returned candles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    from_json,
    get,
    json_array_length,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    struct,
    transform,
    when,
)

from tickloom.functions import clock, json_values
from tickloom.functions.columns import with_computed
from tickloom.functions.numbers import parse_number, zero_if_null
from tickloom.schemas import OHLCV, SERIES_KEY
from tickloom.workspace import repartition_if_small

# The API's error code for a busy server, the keyword that identifies a rate-limit client error,
# the defaults for a missing code or message, and the maximum number of attempts per request.
RETRYABLE_CODE = "AB1004"
RATE_LIMIT_KEYWORD = "rate"
UNKNOWN_CODE = "Unknown"
UNKNOWN_MESSAGE = "Unknown API error"
MAX_ATTEMPTS = 3

REQUEST_KEY = ("run_id", *SERIES_KEY)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` (ok, empty, retryable or error), ``code``, ``message`` and ``n_candles``.

    Responses classified as ok also get their ``data`` as a JSON value. The client's ``error_text``
    takes precedence over the payload, and an unparseable payload counts as a failure.
    """
    document = when(col("kind") == "object", get("values", 0))
    body = json_values.extract_fields(
        document, ("status", "message", "errorcode", "data")
    )
    data = col("_body.data")
    parsed = with_computed(
        with_computed(
            json_values.with_values(repartition_if_small(responses), "payload"),
            _body=body,
        ),
        _refused=json_values.null_if_falsy(col("_body.status")).isNull(),
        _code=coalesce(json_values.as_text(col("_body.errorcode")), lit(UNKNOWN_CODE)),
        _message=coalesce(
            json_values.as_text(col("_body.message")), lit(UNKNOWN_MESSAGE)
        ),
        _length=when(json_values.is_array(data), json_array_length(data)),
    )

    def classify_failure(is_retryable: Column) -> Column:
        return when(is_retryable, "retryable").otherwise("error")

    is_client_error = col("error_text").isNotNull()
    is_api_error = ~is_client_error & col("_refused")
    outcome = (
        when(
            is_client_error,
            classify_failure(col("error_text").rlike(f"(?i){RATE_LIMIT_KEYWORD}")),
        )
        .when(is_api_error, classify_failure(col("_code") == RETRYABLE_CODE))
        .when(col("_length") > 0, "ok")
        .otherwise("empty")
    )
    is_ok = col("outcome") == "ok"
    return parsed.withColumn("outcome", outcome).select(
        *responses.columns,
        "outcome",
        when(is_api_error, col("_code")).alias("code"),
        when(is_api_error, col("_message"))
        .otherwise(col("error_text"))
        .alias("message"),
        when(is_ok, col("_length")).otherwise(0).alias("n_candles"),
        when(is_ok, data).alias("data"),
    )


def resolve_request_outcomes(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the first non-retryable attempt for each request, ignoring any beyond ``max_attempts``.

    If all are retryable, return the last one as ``exhausted``, or as ``pending`` if attempts remain.
    """
    attempt = col("attempts")
    is_retryable = col("outcome") == "retryable"
    attempts = (
        classify_responses(responses)
        .select(*REQUEST_KEY, "response_id", "outcome")
        .withColumn(
            "attempts",
            row_number().over(Window.partitionBy(*REQUEST_KEY).orderBy("response_id")),
        )
        .where(attempt <= max_attempts)
    )
    outcome = when(~is_retryable, col("outcome")).when(
        attempt == max_attempts, "exhausted"
    )
    result = struct(
        "response_id", "attempts", outcome.otherwise("pending").alias("outcome")
    )
    final_result = coalesce(
        min_by(result, when(~is_retryable, attempt)), max_by(result, attempt)
    )
    return (
        attempts.groupBy(*REQUEST_KEY)
        .agg(final_result.alias("deciding"))
        .select(*REQUEST_KEY, "deciding.*")
    )


def examine(responses: DataFrame) -> DataFrame:
    """Apply :func:`classify_responses` and add the parsed ``candles`` and their ``times``.

    A response with any malformed candle is marked ``unreadable``.
    """

    def parse_candle_timestamp(candle: Column) -> Column:
        timestamp = clock.parse_instant(json_values.as_string(get(candle, 0)))
        return when(array_size(candle) <= 1 + len(OHLCV), timestamp)

    with_candles = with_computed(
        classify_responses(responses), candles=from_json("data", "array<array<string>>")
    ).drop("data")
    with_times = with_computed(
        with_candles, times=transform("candles", parse_candle_timestamp)
    )
    is_malformed = zero_if_null(array_size(array_compact("times"))) < col("n_candles")
    return with_times.withColumn(
        "outcome", when(is_malformed, "unreadable").otherwise(col("outcome"))
    )


def decode(parsed_responses: DataFrame) -> DataFrame:
    """Explode the ok responses from :func:`examine` into one typed bar per candle; invalid values become null."""
    candles = parsed_responses.where(col("outcome") == "ok").select(
        "response_id",
        *SERIES_KEY,
        posexplode(arrays_zip("times", "candles")).alias("pos", "entry"),
    )
    return candles.select(
        "response_id",
        "pos",
        *SERIES_KEY,
        col("entry.times").alias("bar_ts"),
        *(
            parse_number(get("entry.candles", index)).alias(name)
            for index, name in enumerate(OHLCV, 1)
        ),
    )


def get_rejected_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return the responses that yield no candles, with their raw payload and rejection ``reason``."""
    return parsed_responses.where(col("outcome") != "ok").select(
        "response_id",
        *REQUEST_KEY,
        col("outcome").alias("reason"),
        "code",
        "message",
        "payload",
    )
