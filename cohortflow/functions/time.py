"""Hour offsets relative to each stay's own ICU admission.

Times are zone-less (``timestamp_ntz``), so calendar dates and hours of day are
read as written and no daylight-saving shift can occur.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime.date(1970, 1, 1)


def clock_hour(ts: Column) -> Column:
    """Index of the clock hour that holds ``ts``: days since 1970-01-01 times 24 plus hour of day.

    The difference of two indexes counts clock-hour boundaries crossed, so it
    can be computed for events before they are joined to their stay.
    """
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH)).cast("long")
    return (days * 24 + F.hour(ts)).cast("long")


def hour_offset(ts: Column, origin: Column) -> Column:
    """Signed clock-hour boundaries crossed from ``origin`` to ``ts``; 10:59 to 14:00 is 4."""
    return clock_hour(ts) - clock_hour(origin)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds between two zone-less times, without regard to any clock change in the session's zone."""
    gap = end - start
    part = lambda name: F.extract(F.lit(name), gap)
    return part("DAY").cast("long") * 86_400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")


def elapsed_hour_offset(ts: Column, origin: Column) -> Column:
    """Whole elapsed hours from ``origin`` to ``ts``, rounded down; 59 minutes is 0, -61 minutes is -2."""
    return F.floor(elapsed_seconds(origin, ts) / 3600).cast("long")
