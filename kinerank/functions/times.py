"""Date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, 24 * 3600).cast("int"))
