"""Calendar buckets, all on DATE / TIMESTAMP_NTZ so no session zone applies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(d) -> Column:
    """The Monday on or before the date."""
    return F.trunc(_col(d), "week")


def month_start(d) -> Column:
    """The first day of the date's month."""
    return F.trunc(_col(d), "month")


def effective_ts(ts="event_ts", d="date") -> Column:
    """The event time, or midnight at the start of the delivery day when unknown."""
    return F.coalesce(_col(ts), _col(d).cast("timestamp_ntz"))


def utc_stamp(moment) -> Column:
    """A UTC ``datetime`` as a ``TIMESTAMP_NTZ`` literal, whatever the machine's time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
