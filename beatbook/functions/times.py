"""Wall-clock date and time expressions, independent of the session and system time zones."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    replace,
    substring,
    substring_index,
    timestamp_add,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from beatbook.functions import ColumnOrName, as_column

# Timestamp formats of the original and newer extract layouts, and the date format of the
# published table.
TIME_PATTERN = "M/d/yyyy h:mm:ss a"
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"
DATE_PATTERN = "yyyy-M-d"

MICROS = 1_000_000
HOUR = 3600
DAY = 24 * HOUR

# Without these checks, Spark's parser would accept signed years and any number of leading zeros.
_FORMAT_REGEXES = {
    TIME_PATTERN: r"^\d\d?/\d\d?/\d{4} (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]\z",
    ISO_PATTERN: r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}\z",
}
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_EPOCH_WEEKDAY = 3


def _parse_utc_timestamp(text: ColumnOrName, pattern: str) -> Column:
    """Parse `text` as UTC to preserve times that fall in a DST gap in the session time zone."""
    text = as_column(text)
    parsed = try_to_timestamp(concat(text, lit("Z")), lit(pattern + "X"))
    return (
        when(text.rlike(_FORMAT_REGEXES[pattern]), parsed)
        if pattern in _FORMAT_REGEXES
        else parsed
    )


def epoch_seconds(text: ColumnOrName, pattern: str = TIME_PATTERN) -> Column:
    """Parse `text` with `pattern` into seconds since the Unix epoch, or null if invalid."""
    return unix_seconds(_parse_utc_timestamp(text, pattern))


def parse_timestamp(text: ColumnOrName, pattern: str = TIME_PATTERN) -> Column:
    """Parse `text` with `pattern` into a TIMESTAMP_NTZ, or null if invalid."""
    return timestamp_from_epoch(
        unix_micros(_parse_utc_timestamp(text, pattern)), "MICROSECOND"
    )


def parse_either_timestamp(text: ColumnOrName) -> Column:
    """Like `parse_timestamp`, but also accepts the ISO timestamps of the newer layout."""
    return coalesce(parse_timestamp(text), parse_timestamp(text, ISO_PATTERN))


def year_text(text: ColumnOrName) -> Column:
    """Extract the four-digit year from a string known to match `TIME_PATTERN`."""
    return substring(substring_index(text, "/", -1), 1, 4)


def parse_date(text: ColumnOrName, pattern: str = TIME_PATTERN) -> Column:
    """Parse `text` with `pattern` into a date, or null if invalid.

    For `TIME_PATTERN`, the format regex already validates the time of day, so only the date part
    is parsed. This takes half as long as a full parse.
    """
    if pattern != TIME_PATTERN:
        return parse_timestamp(text, pattern).cast("date")
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    parsed_date = concat_ws("-", year_text(text), month_and_day).try_cast("date")
    return when(as_column(text).rlike(_FORMAT_REGEXES[pattern]), parsed_date)


def format_date(timestamp: ColumnOrName, pattern: str = DATE_PATTERN) -> Column:
    """Format the date part of `timestamp`, without zero padding by default (e.g. 2020-1-5)."""
    return date_format(as_column(timestamp).cast("date"), pattern)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return ((as_column(timestamp) - expr(_EPOCH)).cast("decimal(18, 6)") * MICROS).cast(
        "long"
    )


def timestamp_from_epoch(elapsed: ColumnOrName, unit: str = "SECOND") -> Column:
    """Convert `elapsed` units since the Unix epoch to a TIMESTAMP_NTZ."""
    return timestamp_add(unit, elapsed, expr(_EPOCH))


def epoch_period(seconds: ColumnOrName, period_seconds: int) -> Column:
    """Bucket epoch seconds into periods of `period_seconds` and return the period index."""
    return floor(as_column(seconds) / period_seconds)


def epoch_day(text: ColumnOrName) -> Column:
    """Parse a timestamp string into days since the Unix epoch, or null if invalid."""
    return unix_date(parse_date(text))


def hour_of_day(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to the hour of the day (0-23)."""
    return pmod(epoch_period(seconds, HOUR), 24).cast("int")


def weekday_index(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to the day of the week (Monday is 0)."""
    return pmod(epoch_period(seconds, DAY) + _EPOCH_WEEKDAY, 7).cast("int")


def epoch_week(day: ColumnOrName) -> Column:
    """Return the index of the Monday-to-Sunday week that contains an `epoch_day`."""
    return floor((as_column(day) + _EPOCH_WEEKDAY) / 7).cast("int")


def week_start(week: ColumnOrName) -> Column:
    """Return the start date (Monday) of an `epoch_week`."""
    return date_from_unix_date(as_column(week) * 7 - _EPOCH_WEEKDAY)


def date_to_epoch_day(day: date) -> int:
    """Convert a Python date to its `epoch_day`."""
    return (day - date(1970, 1, 1)).days


def date_to_epoch_week(day: date) -> int:
    """Convert a Python date to its `epoch_week`."""
    return (date_to_epoch_day(day) + _EPOCH_WEEKDAY) // 7
