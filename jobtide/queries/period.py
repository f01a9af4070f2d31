"""Reporting period for the built-in queries. Dates are fixed to keep results reproducible."""

from datetime import date, datetime, timedelta, timezone

FIRST_DAY = date(2023, 12, 4)
LAST_DAY = date(2024, 1, 30)
NOW = datetime(2024, 1, 31, tzinfo=timezone.utc)

NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)
MID_JANUARY = datetime(2024, 1, 16, tzinfo=timezone.utc)
LAST_WEEK = NOW - timedelta(days=7)

# Models are trained on data received before this cutoff and tested on the last two weeks.
END_OF_TRAINING = NOW - timedelta(days=14)

# UTC offset of the job market's local time zone.
LOCAL_OFFSET = timedelta(hours=7)
