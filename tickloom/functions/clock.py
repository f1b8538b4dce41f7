"""Time buckets, local dates and market hours.

Everything here works on epoch microseconds and an explicit zone, so no result depends on the
session's time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    from_utc_timestamp,
    greatest,
    lit,
    lpad,
    pmod,
    sequence,
    timestamp_micros,
    to_utc_timestamp,
    transform,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from tickloom.market import Market

MICROS_PER_SECOND = 1_000_000
MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MINUTES_PER_DAY = MICROS_PER_DAY // MINUTE

_FIXED_OFFSET_PATTERN = re.compile(r"([+-])(\d\d):(\d\d)")
_ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_WALL_TIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d([+-]\d\d:\d\d)?\z"


def parse_offset_minutes(zone: str) -> int | None:
    """Minutes east of UTC for a zone written like ``+05:30``; None for a region."""
    match = _FIXED_OFFSET_PATTERN.fullmatch(zone)
    if match is None:
        return None
    sign, hours, minutes = match.groups()
    return int(f"{sign}1") * (int(hours) * 60 + int(minutes))


def floor_to(value: Column, step: Column | int) -> Column:
    """The greatest multiple of ``step`` at or below a whole number, negative ones included."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, step: Column | int) -> Column:
    """Exact floor division of whole numbers."""
    return call_function("div", floor_to(value, step), lit(step))


def minutes_to_micros(minutes: Column | int) -> Column:
    """A number of minutes as microseconds."""
    return (
        lit(minutes * MINUTE)
        if isinstance(minutes, int)
        else minutes.cast("bigint") * MINUTE
    )


def add_minutes(ts: Column | str, minutes: Column | int) -> Column:
    """The instant ``minutes`` after ``ts``."""
    return timestamp_micros(unix_micros(ts) + minutes_to_micros(minutes))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``, negative if ``end`` is the earlier."""
    return unix_micros(end) - unix_micros(start)


def bucket_start(ts: Column | str, minutes: Column | int) -> Column:
    """Start of the epoch-aligned bucket that holds ``ts``."""
    return timestamp_micros(floor_to(unix_micros(ts), minutes_to_micros(minutes)))


def bucket_range(first: Column | str, last: Column | str, minutes: int) -> Column:
    """Starts of all epoch-aligned buckets from the one holding ``first`` to the one holding ``last``."""
    step = minutes * MINUTE
    starts = sequence(floor_to(unix_micros(first), step), unix_micros(last), lit(step))
    return transform(starts, lambda start: timestamp_micros(start))


def to_wall_micros(ts: Column | str, zone: str) -> Column:
    """What a clock in ``zone`` shows at ``ts``, as microseconds from 1970-01-01 00:00."""
    offset = parse_offset_minutes(zone)
    if offset is None:
        return unix_micros(from_utc_timestamp(ts, zone))
    return unix_micros(ts) + offset * MINUTE


def from_wall_micros(wall: Column, zone: str) -> Column:
    """The instant at which a clock in ``zone`` shows ``wall``."""
    offset = parse_offset_minutes(zone)
    if offset is None:
        return to_utc_timestamp(timestamp_micros(wall), zone)
    return timestamp_micros(wall - offset * MINUTE)


def local_date(ts: Column | str, zone: str) -> Column:
    """The date in ``zone`` at ``ts``."""
    return date_from_unix_date(
        floor_div(to_wall_micros(ts, zone), MICROS_PER_DAY).cast("int")
    )


def minute_of_day(ts: Column | str, zone: str) -> Column:
    """The whole minutes since midnight that a clock in ``zone`` shows at ``ts``."""
    return floor_div(pmod(to_wall_micros(ts, zone), lit(MICROS_PER_DAY)), MINUTE)


def at_local_minute(date: Column | str, minute: Column | int, zone: str) -> Column:
    """The instant at which a clock in ``zone`` shows ``minute`` minutes past midnight on ``date``."""
    return from_wall_micros(
        unix_date(date).cast("bigint") * MICROS_PER_DAY + minutes_to_micros(minute),
        zone,
    )


def local_bucket_start(ts: Column | str, minutes: Column | int, zone: str) -> Column:
    """Start of the bucket that holds ``ts`` when buckets are counted from local midnight.

    A bucket of a day is the whole local date, also when a clock change makes that longer.
    """
    length = minutes_to_micros(minutes)
    if parse_offset_minutes(zone) is None:
        since_midnight = micros_between(
            at_local_minute(local_date(ts, zone), 0, zone), ts
        )
        length = when(length < MICROS_PER_DAY, length).otherwise(2 * MICROS_PER_DAY)
    else:
        since_midnight = pmod(to_wall_micros(ts, zone), lit(MICROS_PER_DAY))
    return timestamp_micros(unix_micros(ts) - since_midnight % length)


def session_minute(ts: Column | str, market: Market) -> Column:
    """Whole minutes from that day's open to ``ts``, negative before the open."""
    return minute_of_day(ts, market.zone) - market.open_minute


def in_session(ts: Column | str, market: Market) -> Column:
    """Whether the market is open at ``ts``."""
    on_weekday = weekday(local_date(ts, market.zone)) < 5
    return (
        session_minute(ts, market).between(0, market.session_minutes - 1) & on_weekday
    )


def lookback_start(
    as_of: Column | str, zone: str, hours: int = 2, earliest_hour: int = 10
) -> Column:
    """Where a fetch at ``as_of`` begins: the full hour ``hours`` back, but not before ``earliest_hour``.

    Early in the day this lies after ``as_of``, which makes the range empty.
    """
    hour = greatest(
        floor_div(minute_of_day(as_of, zone), 60) - hours, lit(earliest_hour)
    )
    return at_local_minute(local_date(as_of, zone), hour * 60, zone)


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")


def _format_hours_minutes(minutes: Column) -> Column:
    return concat(
        _pad_two_digits(floor_div(minutes, 60)), lit(":"), _pad_two_digits(minutes % 60)
    )


def format_minute(ts: Column | str, zone: str) -> Column:
    """Local time as ``yyyy-MM-dd HH:mm``."""
    date = local_date(ts, zone).cast("string")
    return concat(date, lit(" "), _format_hours_minutes(minute_of_day(ts, zone)))


def format_second(ts: Column | str, zone: str) -> Column:
    """Local time as ``yyyy-MM-dd HH:mm:ss``."""
    second = floor_div(pmod(to_wall_micros(ts, zone), lit(MINUTE)), MICROS_PER_SECOND)
    return concat(format_minute(ts, zone), lit(":"), _pad_two_digits(second))


def format_with_offset(ts: Column | str, zone: str) -> Column:
    """Local time as ``yyyy-MM-dd HH:mm:ss+HH:mm``."""
    offset = floor_div(to_wall_micros(ts, zone) - unix_micros(ts), MINUTE)
    sign = when(offset < 0, "-").otherwise("+")
    return concat(format_second(ts, zone), sign, _format_hours_minutes(F.abs(offset)))


def parse_instant(text: Column) -> Column:
    """An ISO date and time with seconds and an offset or ``Z``; null for any other text."""
    return when(text.rlike(_ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_wall_time(text: Column, zone: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, taken in ``zone`` unless an offset follows; null for any other text."""
    has_offset = F.length(text) > len("yyyy-MM-dd HH:mm:ss")
    zoned = when(has_offset, text).otherwise(concat(text, lit(f" {zone}")))
    return when(text.rlike(_WALL_TIME_PATTERN), zoned.try_cast("timestamp"))
