"""Date, week and change-time expressions for feed messages, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    trunc,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def change_time() -> Column:
    """Return the time the sender updated a record, falling back to the time its message was received."""
    return coalesce("updated_at", "received_at")
