"""UTC date and timestamp expressions, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinmart.functions.numbers import SEED, seeded_hash

FIRST_EVENT_TIME = datetime(2023, 1, 1, 8, tzinfo=timezone.utc)
SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def date_parts(date: Column) -> dict[str, Column]:
    """Extract the year, month, day and weekday (Sunday = 0) from a date."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "weekday": F.dayofweek(date) - 1,
    }


def random_event_time(
    key: Column, seed: int = SEED, days: int = 365, start: datetime = FIRST_EVENT_TIME
) -> Column:
    """Return `start` plus a uniform whole-day offset in [0, `days`), deterministic per key and seed."""
    day_offset = F.pmod(seeded_hash(key, seed), F.lit(days))
    return F.timestamp_seconds(day_offset * SECONDS_PER_DAY + int(start.timestamp()))


def load_stamp(load_time: datetime | None = None) -> Column:
    """Return a timestamp literal shared by all rows of a load. Defaults to now; naive datetimes are read as UTC."""
    load_time = load_time or datetime.now(timezone.utc)
    return F.lit(
        load_time if load_time.tzinfo else load_time.replace(tzinfo=timezone.utc)
    )
