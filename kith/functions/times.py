"""Time buckets and instants that do not depend on the session time zone.

The change log is stamped in UTC and its days and hours are UTC days and
hours. ``to_date`` and ``date_trunc`` follow the session time zone, so the
buckets here are computed from epoch seconds instead, and naive datetimes
are read as UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def utc_instant(value: dt.datetime | str) -> Column:
    """A timestamp literal for ``value``; a naive value is taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return F.lit(value)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))
