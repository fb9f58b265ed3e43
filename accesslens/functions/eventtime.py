"""Parse event-time text into a UTC timestamp.

Accepted text, after trimming surrounding white space: ``yyyy-MM-dd``, then
``T`` or one space, then ``HH:mm:ss``, an optional fraction of 1 to 6 digits
and an optional zone, ``Z`` or ``+HH:MM`` / ``-HH:MM``. Text without a zone
is UTC; offsets are converted to UTC. Anything else, including epoch digits
and impossible dates, gives NULL. The result never depends on the session
time zone, because a zone is always present when the text is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of accepted event-time text: date, separator, time, fraction, zone.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"
)
# Characters trimmed from both ends of event-time text.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_white_space(text: Column) -> Column:
    return F.trim(text, F.lit(WHITE_SPACE))


def parse_event_time(text: Column) -> Column:
    """The UTC instant named by ``text``, or NULL when it is not accepted.

    The strict pattern decides what is accepted; Spark's native string to
    timestamp conversion then reads it, with ``Z`` appended when the text
    has no zone so that the session time zone never applies. Impossible
    dates and times convert to NULL.
    """
    trimmed = trim_white_space(text)
    has_zone = trimmed.endswith("Z") | F.substring(trimmed, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    return F.when(trimmed.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.lit(86_400 * 1_000_000)
    whole_days = (micros - F.pmod(micros, day)) / day
    return F.date_from_unix_date(whole_days.cast("int"))
