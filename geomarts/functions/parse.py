"""Parsing of the loosely typed text fields the feeds deliver."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A user id held as text: 1 to 18 ASCII digits, blanks around it allowed.
USER_ID_TEXT = r"^\s*([0-9]{1,18})\s*\z"

# An event time held as text: date, blank, time, optional 1-9 fraction digits.
EVENT_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_user_id(text) -> Column:
    """Text id to BIGINT, NULL unless it is 1-18 digits with optional blanks."""
    t = _col(text)
    return F.when(t.rlike(USER_ID_TEXT), F.regexp_extract(t, USER_ID_TEXT, 1).cast("bigint"))


def parse_event_ts(text) -> Column:
    """Event time text to ``TIMESTAMP_NTZ`` (UTC).

    Accepts ``YYYY-MM-DD HH:MM:SS`` with an optional fraction of 1 to 9
    digits; digits after the sixth are dropped, not rounded.  Any other shape,
    or an impossible date or time, gives NULL.
    """
    t = _col(text)
    return F.when(t.rlike(EVENT_TS_TEXT), F.substring(t, 1, 26).try_cast("timestamp_ntz"))
