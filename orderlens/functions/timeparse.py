"""Reading the event time of an order.

Accepted forms, after surrounding white space is removed: ``yyyy-MM-dd``,
optionally followed by a space or ``T`` and ``HH:mm:ss`` with up to six
fractional digits, optionally followed by ``Z`` or ``+hh:mm``/``-hh:mm``.
Text without a zone is UTC. Anything else, including impossible dates, is
null, so one bad message never stops a stream.

The text is rewritten into ISO form with an explicit zone before the cast, so
the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = (
    r"^\s*(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?))?(Z|[+-]\d{2}:\d{2})?\s*$"
)

# The usual form, which needs no rewriting but a zone.
PLAIN_EVENT_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_event_time(text: Column | str) -> Column:
    """Timestamp of an event-time text, or null when the text is not in an accepted form."""
    c = F.col(text) if isinstance(text, str) else text
    date = F.regexp_extract(c, EVENT_TIME_PATTERN, 1)
    clock = F.regexp_extract(c, EVENT_TIME_PATTERN, 2)
    zone = F.regexp_extract(c, EVENT_TIME_PATTERN, 3)
    iso = F.concat(
        date,
        F.lit("T"),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    plain = F.concat(c, F.lit("Z")).try_cast("timestamp")
    return F.when(c.rlike(PLAIN_EVENT_TIME), plain).when(c.rlike(EVENT_TIME_PATTERN), iso.try_cast("timestamp"))
