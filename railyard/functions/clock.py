"""Clock times of the timetable: ``HHmmss`` strings that pass midnight.

Times are kept as text in the timetable (so ``044100`` keeps its zero) and
turned into seconds only to compute with them.  A journey never lasts 12 hours,
so a journey whose times spread over more than 12 hours crossed midnight, and
its early-morning times belong to the next day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_S = 86400
HALF_DAY_S = 43200
# Service-day cut: departures before 03:00 belong to the previous service day.
SERVICE_DAY_START_S = 10800

_HHMMSS = r"^([0-9]{2})([0-9]{2})([0-9]{2})$"


def seconds(hhmmss: Column) -> Column:
    """``HH*3600 + MM*60 + SS`` of an ``HHmmss`` string; null when null or malformed.

    Only the check is a regular expression.  The parts are cut out by position, which is
    many times faster where the text is itself computed, as in parsed messages.
    """
    h, m, s = (F.substring(hhmmss, start, 2).cast("int") for start in (1, 3, 5))
    return F.when(hhmmss.rlike(_HHMMSS), h * 3600 + m * 60 + s)


def hour(hhmmss: Column) -> Column:
    """Hour of an ``HHmmss`` string as 0-23; null when malformed."""
    return F.when(hhmmss.rlike(_HHMMSS), F.substring(hhmmss, 1, 2).cast("int"))


def forward_difference(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, plus a day when negative (the span passes midnight)."""
    d = later - earlier
    return F.when(d < 0, d + DAY_S).otherwise(d)


def service_seconds(hhmmss: Column) -> Column:
    """Seconds into the service day: times before 03:00 count after midnight (plus 86400)."""
    t = seconds(hhmmss)
    return F.when(t < SERVICE_DAY_START_S, t + DAY_S).otherwise(t)


def unwrap(t: Column, t_min: Column, t_max: Column) -> Column:
    """Add a day to times before noon when the journey's times spread over more than 12 hours."""
    crossed = (t_max - t_min) > HALF_DAY_S
    return F.when(crossed & (t < HALF_DAY_S), t + DAY_S).otherwise(t)


def iso_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; null unless it has exactly that shape and is a real date."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
