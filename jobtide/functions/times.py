"""Date and time conversions that are independent of the session and system time zones."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.binding import let

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Earlier listing times are treated as bad data, such as zeros or values in epoch seconds.
FIRST_PLAUSIBLE_YEAR = 2000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# ISO 8601: a calendar date with optional time and fraction. A time may have an offset.
_ISO_LOCAL = r"\d{4}-\d\d-\d\d(?:[T ]\d\d(?::\d\d(?::\d\d(?:[.,]\d++)?)?)?)?+"
_ISO_OFFSET = r"(?<!-\d\d)(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)"
_ISO_TIME = rf"\A(?!0000)({_ISO_LOCAL})({_ISO_OFFSET})?\z"
_ISO_SECONDS = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def epoch_ms(value: datetime | date) -> int:
    """Convert a date or datetime to epoch milliseconds, assuming UTC if it has no time zone."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return duration_ms(value - _EPOCH)


def duration_ms(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return epoch_ms(day) // DAY_MS


def timestamp_literal(value: datetime | date) -> Column:
    """Convert a date or datetime to a timestamp literal."""
    return F.timestamp_millis(F.lit(epoch_ms(value)))


def now_ms(now: datetime | None) -> Column:
    """Return ``now`` in epoch milliseconds, defaulting to the query or micro-batch start time."""
    return F.unix_millis(
        F.current_timestamp() if now is None else timestamp_literal(now)
    )


def within_years(ms: Column, first_year: int = 1970) -> Column:
    """Check whether a time falls between the start of ``first_year`` and the end of 9999."""
    return within_days(ms, date(first_year, 1, 1), date.max)


def is_plausible_time(ms: Column, now: datetime) -> Column:
    """Check that a listing time is neither in the future nor too early (e.g. in epoch seconds)."""
    return ms.between(epoch_ms(date(FIRST_PLAUSIBLE_YEAR, 1, 1)), epoch_ms(now))


def within_days(ms: Column, start_date: date, end_date: date) -> Column:
    """Check whether a time is in an inclusive UTC date range. Allows Parquet predicate pushdown."""
    return (ms >= epoch_ms(start_date)) & (ms < epoch_ms(end_date) + DAY_MS)


def day_number(ms: Column) -> Column:
    """Convert epoch milliseconds to UTC days since 1970-01-01."""
    return F.floor(ms / DAY_MS)


def epoch_day_to_date(day: Column) -> Column:
    """Convert days since 1970-01-01 to a date."""
    return F.date_from_unix_date(day.try_cast("int"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_day_to_date(day_number(F.unix_millis(timestamp)))


def listing_date(ms: Column) -> Column:
    """Return the UTC date of a listing time, or null outside the years 1970 to 9999."""
    return F.when(within_years(ms), epoch_day_to_date(day_number(ms)))


def week_start(ms: Column) -> Column:
    """Return the Monday on or before the UTC date of a listing time."""
    day = listing_date(ms)
    return F.date_sub(day, F.weekday(day))


def epoch_ms_to_iso(
    ms: Column, zone: str = "UTC", now: datetime | None = None
) -> Column:
    """Format epoch milliseconds as ``YYYY-MM-DDThh:mm:ss`` in ``zone``, floored to the second.

    Null, 0 and times outside the years 1 to 9999 fall back to ``now``.
    """
    valid_ms = F.when((ms != 0) & within_years(ms, first_year=1), ms).otherwise(
        now_ms(now)
    )
    utc_ts = F.timestamp_add("SECOND", F.floor(valid_ms / 1000), _epoch_timestamp_ntz())
    local_ts = (
        utc_ts
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)
    )
    return F.replace(local_ts.cast("string"), F.lit(" "), F.lit("T"))


def parse_iso(text: Column, zone: str = "UTC") -> Column:
    """Parse an ISO 8601 string to floored epoch milliseconds, returning null if it is invalid.

    Strings without an offset are interpreted as local time in ``zone``.
    """

    def parts_to_epoch_ms(parts: Column) -> Column:
        local_ts = F.replace(parts[0], F.lit(","), F.lit(".")).try_cast("timestamp_ntz")
        source_zone = F.when(parts[1] == "", zone).otherwise("UTC")
        converted_ts = F.convert_timezone(source_zone, F.lit("UTC"), local_ts)
        micros = F.timestamp_diff("MICROSECOND", _epoch_timestamp_ntz(), converted_ts)
        return F.unix_millis(F.timestamp_micros(micros)) - _offset_ms(parts[1])

    parsed = let(
        F.array(*[F.regexp_extract(text, _ISO_TIME, group) for group in (1, 2)]),
        parts_to_epoch_ms,
    )
    if zone != "UTC":
        return parsed
    # Fast path: whole seconds in UTC need no regex extraction or per-row time zone lookup.
    since_epoch = text.try_cast("timestamp_ntz") - _epoch_timestamp_ntz()
    return F.when(text.rlike(_ISO_SECONDS), since_epoch.cast("long") * 1000).otherwise(
        parsed
    )


def iso_to_epoch_ms(
    text: Column, zone: str = "UTC", now: datetime | None = None
) -> Column:
    """Parse with ``parse_iso``, falling back to ``now`` for missing or invalid values."""
    return F.coalesce(parse_iso(text, zone), now_ms(now))


def _epoch_timestamp_ntz() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _offset_ms(offset: Column) -> Column:
    signed_hhmm = F.rpad(F.replace(offset, F.lit(":")), 5, "0").try_cast("long")
    minutes = (signed_hhmm / 100).cast("long") * 60 + signed_hhmm % 100
    return F.when(offset.isin("", "Z"), 0).otherwise(minutes * MINUTE_MS)
