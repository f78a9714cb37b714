"""Parsing and field extraction for timestamps without a time zone.

Flight times are local to their airport and all other times are UTC, so nothing here may depend on
the session time zone. That rules out `date_format` and `unix_timestamp`, which would shift a
timestamp that falls in the session time zone's daylight-saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and of 9999-12-31 23:59:59.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
SECONDS_PER_DAY = 86_400
FETCH_SLOT_SECONDS = 30 * 60

_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_DATE = rf"\A({_DAY})\z"
ISO_TIME = rf"\A({_DAY}[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|[+-]\d\d:?\d\d)?\z"
_SERVICE_TIMESTAMP = rf"\A({_DAY} \d\d:\d\d:\d\d) UTC\z"
_PARTITION_TIME = r"\A(\d\d)-(\d\d)-((?!0000)\d{4})/(\d\d)-(\d\d)\z"


def timestamp_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal with the wall-clock time of `value`."""
    return F.lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def parse_iso_time(text: Column | str) -> Column:
    """Parse a timestamp such as `2026-03-15 10:05`. Seconds are optional; offsets are ignored."""
    return F.regexp_extract(text, ISO_TIME, 1).try_cast("timestamp_ntz")


def parse_iso_date(text: Column | str) -> Column:
    """Parse an ISO date such as `2026-03-15`."""
    return F.regexp_extract(text, _ISO_DATE, 1).try_cast("date")


def parse_service_time(text: Column | str) -> Column:
    """Read the search service's own stamps, such as `2025-10-01 08:30:00 UTC`."""
    return F.regexp_extract(text, _SERVICE_TIMESTAMP, 1).try_cast("timestamp_ntz")


def parse_partition_time(date: Column | str, time: Column | str) -> Column:
    """Parse the partition values `dd-MM-yyyy` and `HH-mm` into a sortable timestamp."""
    partition_path = F.regexp_extract(
        F.concat(date, F.lit("/"), time), _PARTITION_TIME, 0
    )
    return F.regexp_replace(partition_path, _PARTITION_TIME, "$3-$2-$1 $4:$5").try_cast(
        "timestamp_ntz"
    )


def parse_folder_date(date: Column | str) -> Column:
    """Parse a `dd-MM-yyyy` partition value into a date."""
    return parse_partition_time(date, F.lit("00-00")).cast("date")


def format_date_partition(timestamp: Column | str) -> Column:
    """Format a timestamp as a `dd-MM-yyyy` partition value."""
    return F.format_string(
        "%02d-%02d-%04d", F.dayofmonth(timestamp), F.month(timestamp), F.year(timestamp)
    )


def format_time_partition(timestamp: Column | str) -> Column:
    """Format a timestamp as an `HH-mm` partition value."""
    return F.format_string("%02d-%02d", F.hour(timestamp), F.minute(timestamp))


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp; null outside the years 1 to 9999."""
    timestamp = F.timestamp_add(
        "SECOND", seconds, timestamp_literal(datetime(1970, 1, 1))
    )
    return F.when(seconds.between(*EPOCH_RANGE), timestamp)


def epoch_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date; null outside the years 1 to 9999."""
    utc_date = F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))
    return F.when(seconds.between(*EPOCH_RANGE), utc_date)


def to_epoch(timestamp: Column | str) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    days = F.unix_date(F.to_date(timestamp)).cast("bigint")
    return days * SECONDS_PER_DAY + minute_of_day(timestamp) * 60 + F.second(timestamp)


def to_micros(column_name: str) -> Column:
    """Return microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    seconds = (F.col(column_name) - timestamp_literal(datetime(1970, 1, 1))).cast(
        "decimal(19,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def minute_of_day(timestamp: Column | str) -> Column:
    """Return whole minutes since midnight."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def fetch_slot(timestamp: Column | str) -> Column:
    """Return the index of the 30-minute slot containing a timestamp, counted from the epoch."""
    return F.floor(to_epoch(timestamp) / FETCH_SLOT_SECONDS)


def fetch_slot_start(slot: Column) -> Column:
    """Return the start timestamp of the 30-minute slot with the given index."""
    return from_epoch(slot * FETCH_SLOT_SECONDS)


def month_key(timestamp: Column | str) -> Column:
    """Return the month key as a yyyyMM integer."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def date_key(timestamp: Column | str) -> Column:
    """Return the date dimension key as a yyyyMMdd integer."""
    return month_key(timestamp) * 100 + F.dayofmonth(timestamp)


def time_key(timestamp: Column | str) -> Column:
    """Return the time dimension key as an HHmmss integer."""
    return F.hour(timestamp) * 10_000 + F.minute(timestamp) * 100 + F.second(timestamp)
