"""Event time parsing.

Clients send ``datetime`` in three shapes, all UTC: ``yyyy-MM-dd HH:mm:ss``,
ISO 8601 with milliseconds and ``Z``, or whole epoch milliseconds. Parsing
yields ``timestamp_ntz`` UTC wall time and never depends on the session time
zone; anything else, including impossible dates, is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_MILLIS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
_EPOCH_MILLIS = r"^[0-9]{1,15}$"
_DATEHOUR = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def event_time(datetime: Column | str) -> Column:
    """Parse an event ``datetime`` into UTC wall time (``timestamp_ntz``) or null."""
    d = _c(datetime)
    millis = d.try_cast("bigint")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (
        F.when(d.rlike(_PLAIN), d.try_cast("timestamp_ntz"))
        .when(d.rlike(_ISO_MILLIS), F.substring(d, 1, 23).try_cast("timestamp_ntz"))
        .when(d.rlike(_EPOCH_MILLIS), F.timestamp_add("MILLISECOND", millis, epoch))
    )


def datehour_start(datehour: Column | str) -> Column:
    """The arrival hour ``yyyy-MM-dd-HH`` as the ``timestamp_ntz`` of its start, or null."""
    h = _c(datehour)
    text = F.concat(F.substring(h, 1, 10), F.lit(" "), F.substring(h, 12, 2), F.lit(":00:00"))
    return F.when(h.rlike(_DATEHOUR), text.try_cast("timestamp_ntz"))


def event_hour(datetime: Column | str) -> Column:
    """The hour an event happened, formatted like ``datehour``; null when unparsable."""
    return F.date_format(event_time(datetime), "yyyy-MM-dd-HH")
