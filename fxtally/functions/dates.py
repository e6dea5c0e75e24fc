"""Day rules.

Two different day rules apply, and neither depends on the session time
zone:

* an event's day is the calendar day of its instant in UTC;
* a quote's day is the date written in its RFC 3339 text, in the quote's
  own offset (``2024-04-15T23:30:00-05:00`` is April 15).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# Event time as landed: date, 'T' or space, time, optional fraction,
# optional 'Z' or +-HH:MM offset.  No offset means UTC.
EVENT_TS_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?$"
)

# RFC 3339 date-time with a mandatory zone designator.
RFC3339_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[Tt ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:[Zz]|[+-]\d{2}:\d{2})$"
)


def event_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def parse_event_ts(text: Column) -> Column:
    """Strictly parse landed event-time text to a timestamp (UTC instant).

    Accepts ``YYYY-MM-DD HH:MM:SS[.fff]`` (UTC), a trailing ``Z`` and a
    ``+-HH:MM`` offset.  Returns NULL for NULL and for unreadable text;
    callers decide whether that is an error.
    """
    date = F.regexp_extract(text, EVENT_TS_PATTERN, 1)
    clock = F.regexp_extract(text, EVENT_TS_PATTERN, 2)
    zone = F.regexp_extract(text, EVENT_TS_PATTERN, 3)
    zone = F.when(zone.isin("", "Z"), F.lit("+00:00")).otherwise(zone)
    canonical = F.concat(date, F.lit("T"), clock, zone)
    return F.when(text.rlike(EVENT_TS_PATTERN), canonical.try_cast("timestamp"))


def try_quote_date(time_text: Column) -> Column:
    """Date written in an RFC 3339 quote time, in its own offset; NULL when it isn't one."""
    day = F.regexp_extract(time_text, RFC3339_PATTERN, 1)
    valid = time_text.rlike(RFC3339_PATTERN) & time_text.try_cast("timestamp").isNotNull()
    return F.when(valid, F.to_date(day, "yyyy-MM-dd"))


def quote_date(time_text: Column) -> Column:
    """As :func:`try_quote_date`, but raises when a text is not valid RFC 3339."""
    failed = F.raise_error(F.concat(F.lit("invalid RFC 3339 quote time: "), time_text))
    return F.when(time_text.isNotNull(), F.coalesce(try_quote_date(time_text), failed))


def request_dates(start: str, end: str) -> Column:
    """Array of every day from ``start`` to ``end`` inclusive (``YYYY-MM-DD`` text).

    The text must be exactly four, two and two digits and name a real day;
    ``2024-4-5`` and ``2024-02-30`` raise.
    """
    for value in (start, end):
        if not isinstance(value, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
            raise ValueError(f"date must be YYYY-MM-DD: {value!r}")
        dt.date.fromisoformat(value)  # raises on a day that does not exist
    return F.sequence(F.to_date(F.lit(start), "yyyy-MM-dd"), F.to_date(F.lit(end), "yyyy-MM-dd"))
