"""Date-text expressions.

Order events carry their time as text (``yyyy-MM-dd HH:mm:ss``, no zone).
Nothing validates it on the way in, so the silver date parts are plain
slices of the text: malformed input is sliced the same way and never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only date text counted as a real event time.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_token(date, index: int) -> Column:
    """Token ``index`` (0 or 1) of the text split on single spaces.

    Token 0 is the text before the first space (all of it when there is
    none); token 1 runs from the first space to the next one, NULL when the
    text has no space.
    """
    return F.get(F.split(_col(date), " ", -1), index)


def date_parts(date="date") -> dict[str, Column]:
    """``day``, ``month``, ``year`` and ``time`` text of a date column.

    day, month and year are characters 9-10, 6-7 and 1-4 of token 0; a short
    token gives a shorter or empty string.  time is token 1.
    """
    token0 = date_token(date, 0)
    return {
        "day": F.substring(token0, 9, 2),
        "month": F.substring(token0, 6, 2),
        "year": F.substring(token0, 1, 4),
        "time": date_token(date, 1),
    }


def is_event_time(date="date") -> Column:
    """True when the text is exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time.

    NULL input gives false.
    """
    c = _col(date)
    parsed = F.try_to_timestamp(c, F.lit(EVENT_TIME_FORMAT))
    return F.coalesce(c.rlike(EVENT_TIME_PATTERN) & parsed.isNotNull(), F.lit(False))


def valid_event_time(date="date") -> Column:
    """The date text when it is a valid event time, else NULL."""
    c = _col(date)
    return F.when(is_event_time(c), c)


def utc_day(instant) -> Column:
    """UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(instant)) / F.lit(86_400_000_000)).cast("int"))
