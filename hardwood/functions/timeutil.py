"""Time-zone-safe date extraction."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_date(ts: Column | str, spark: SparkSession | None = None) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    session = spark or SparkSession.getActiveSession()
    tz = session.conf.get("spark.sql.session.timeZone", "UTC") if session else "UTC"
    if tz in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return F.to_date(c)
    return F.to_date(F.to_utc_timestamp(c, tz))
