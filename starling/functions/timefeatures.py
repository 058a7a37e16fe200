"""Calendar features from epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_year(epoch_seconds: Column) -> Column:
    """UTC calendar year of an epoch-seconds column (NULL stays NULL).

    A time too large for a date, such as one in microseconds, has no year: NULL.
    Goes through a day number and a DATE, so the result never depends on
    ``spark.sql.session.timeZone`` the way ``year(timestamp_seconds(ts))`` does.
    """
    days = F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return F.year(F.date_from_unix_date(days))
