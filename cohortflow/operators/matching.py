"""One-to-one matching of stays by distance, without using a stay twice."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCHED = "dialysed_icustay_id long, control_icustay_id long, distance long"


def nearest_pairs(rows: pd.DataFrame, distances: range) -> pd.DataFrame:
    """Pairs of one group in order of distance, then of the dialysed stay's id, then of the control's.

    ``rows`` has icustay_id, dialysed, x, y (whole numbers) and hour: from when the stay is dialysed,
    or until when a control was observed.
    """
    controls: dict[tuple[int, int], list[tuple[int, int]]] = {}
    free = []
    for stay, dialysed, x, y, hour in rows[["icustay_id", "dialysed", "x", "y", "hour"]].sort_values("icustay_id").itertuples(index=False):
        if dialysed:
            free.append((stay, x, y, hour))
        else:
            controls.setdefault((x, y), []).append((stay, hour))
    found = []
    for distance in distances:
        left = []
        for stay, x, y, start in free:
            best = None
            for dx in range(-distance, distance + 1):
                for dy in {distance - abs(dx), abs(dx) - distance}:
                    own = controls.get((x + dx, y + dy), ())
                    at = next((i for i, (_, until) in enumerate(own) if until >= start), None)
                    if at is not None and (best is None or own[at] < best[0][best[1]]):
                        best = own, at
            if best is None:
                left.append((stay, x, y, start))
            else:
                found.append((stay, best[0].pop(best[1])[0], distance))
        free = left
    return pd.DataFrame(found, columns=["dialysed_icustay_id", "control_icustay_id", "distance"])


def matched_pairs(stays: DataFrame, same: list[str], furthest: int, keep) -> DataFrame:
    """Each dialysed stay with the nearest control that no better pair uses.

    ``stays`` has icustay_id, dialysed, x, y, hour and the columns that must be the ``same``.  Stays are
    ``furthest`` apart at most, by the sum of their differences in x and y.

    Stays with the same x and y are matched first, in a task for each such cell: no nearer
    control exists.  Few dialysed stays are left over in data with many controls.  They are matched
    in a task for each value of ``same``, which reads only controls that a left-over stay can still
    take.  ``keep(rows, name)`` saves a result and reads it again.
    """
    cell = [*same, "x", "y"]
    crowded = stays.where("dialysed").select(*cell).distinct()
    at_once = keep(
        stays.join(crowded, cell, "left_semi").groupBy(*cell).applyInPandas(lambda rows: nearest_pairs(rows, range(1)), MATCHED), "matched_at_once"
    )
    used = at_once.select(F.explode(F.array("dialysed_icustay_id", "control_icustay_id")).alias("icustay_id"))
    free = keep(stays.join(used, "icustay_id", "left_anti"), "unmatched_stays")
    steps = [F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in range(-furthest, furthest + 1) for dy in range(abs(dx) - furthest, furthest - abs(dx) + 1)]
    waiting = free.where("dialysed").groupBy(*cell).agg(F.min("hour").alias("from_hour"))
    reach = (
        waiting.select(*same, "x", "y", "from_hour", F.inline(F.array(*steps)))
        .groupBy(*same, (F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y"))
        .agg(F.min("from_hour").alias("from_hour"))
    )
    controls = free.where("not dialysed").join(reach, cell).where("hour >= from_hour").select(*free.columns)
    later = free.where("dialysed").union(controls).groupBy(*same).applyInPandas(lambda rows: nearest_pairs(rows, range(1, furthest + 1)), MATCHED)
    return at_once.union(later)
