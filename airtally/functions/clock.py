"""UTC conversions between compact timestamp strings and epoch milliseconds.

All conversions use date arithmetic, so results are independent of the session time zone.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    replace,
    sequence,
    transform,
    unix_date,
    unix_millis,
    when,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3])[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"\A(?!0000)[0-9]{{8}}{_HOUR_MINUTE_PATTERN}[0-5][0-9]{{4}}"


def _parse_date_prefix(text: Column) -> Column:
    return concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    ).try_cast("date")


def parse_day(day: Column) -> Column:
    """Parse `yyyyMMdd` as a date, returning null if it is invalid or outside years 1 to 9999."""
    return when(day.rlike(r"\A(?!0000)[0-9]{8}\z"), _parse_date_prefix(day))


def parse_epoch_ms(text: Column, allow_suffix: bool = False) -> Column:
    """Parse `yyyyMMddHHmmssSSS` as epoch milliseconds, returning null if it is invalid or outside years 1 to 9999.

    With `allow_suffix`, characters after the 17 digits are ignored, such as the serial number in a request ID.
    """
    instant = (
        unix_date(_parse_date_prefix(text)).cast("bigint") * DAY_MS
        + text.substr(9, 2).try_cast("int") * HOUR_MS
        + text.substr(11, 2).try_cast("int") * MINUTE_MS
        + text.substr(13, 5).try_cast("int")
    )
    return when(
        text.rlike(_TIMESTAMP_PATTERN if allow_suffix else rf"{_TIMESTAMP_PATTERN}\z"),
        instant,
    )


def has_valid_time_of_day(minute: Column) -> Column:
    """Check whether `yyyyMMddHHmm` has a valid hour and minute. The date is not validated."""
    return minute.substr(9, 4).rlike(_HOUR_MINUTE_PATTERN)


def floor_to(value: Column, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of `step`."""
    return value - pmod(value, lit(step))


def hour_of_day(instant: Column) -> Column:
    """Extract the hour (0 to 23) from epoch milliseconds."""
    return (pmod(instant, lit(DAY_MS)) / HOUR_MS).cast("int")


def epoch_ms_to_date(instant: Column) -> Column:
    """Convert epoch milliseconds to a date."""
    return date_from_unix_date((floor_to(instant, DAY_MS) / DAY_MS).cast("int"))


def midnight_ms(day: datetime.date) -> int:
    """Return the start of `day` in epoch milliseconds."""
    return (day - datetime.date(1970, 1, 1)).days * DAY_MS


def date_key(date: Column) -> Column:
    """Format a date as `yyyyMMdd`."""
    return replace(date.cast("string"), lit("-"))


def day_key(instant: Column) -> Column:
    """Format epoch milliseconds as `yyyyMMdd`."""
    return date_key(epoch_ms_to_date(instant))


def day_keys_between(start_ms: Column, end_ms: Column) -> Column:
    """Return the `yyyyMMdd` keys for all days from `start_ms` to `end_ms`, inclusive. Expects `start_ms <= end_ms`."""
    return transform(sequence(floor_to(start_ms, DAY_MS), end_ms, lit(DAY_MS)), day_key)


def hour_key(instant: Column) -> Column:
    """Format epoch milliseconds as `yyyyMMddHH`."""
    return concat(day_key(instant), _pad_two_digits(hour_of_day(instant)))


def minute_key(instant: Column) -> Column:
    """Format epoch milliseconds as `yyyyMMddHHmm`."""
    minute = (pmod(instant, lit(HOUR_MS)) / MINUTE_MS).cast("int")
    return concat(hour_key(instant), _pad_two_digits(minute))


def sent_ms() -> Column:
    """Return a message's `sent_at` truncated to epoch milliseconds."""
    return unix_millis("sent_at")


def sent_day() -> Column:
    """Return the day key of a message's `sent_at`, aliased as `sent_day`."""
    return day_key(sent_ms()).alias("sent_day")


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
