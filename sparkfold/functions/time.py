"""Calendar values that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_month(column: str) -> Column:
    """First day of the month in which a timestamp lies, in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86400).cast("int"))
    return F.trunc(day, "month").cast("date")
