"""How a stay's urine output and creatinine develop: lasting shifts, and typical courses."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.clinical import composite_outcome
from cohortflow.operators import features as fe
from cohortflow.plans.study import Study

TIE = 1e-9
COURSES, DAYS = 4, 7
SETTLED = 1e-6  # gain in mean log-likelihood
LEAST_VARIANCE = 1e-12


def segments(y: np.ndarray, penalty: float) -> list[int]:
    """Where the segments of ``y`` begin that have the least squared deviation from their means plus ``penalty`` each.

    Of equal solutions, that with fewer segments wins, then that with the earlier cut.
    """
    n = len(y)
    y = y - y.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (y, y**2))
    best, number, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        inside = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(inside, 0) + penalty + best[ends]
        near = ends[total <= total.min() + TIE]
        end = near[number[near].argmin()]
        best[start], number[start], following[start] = total[end - start - 1], number[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _levels(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("los_icu_hour")
    hours, y = rows["los_icu_hour"].to_numpy(), np.log(rows["urineout"].to_numpy())
    starts = segments(y, np.log(len(y)))
    ends = [*starts[1:], len(y)]
    level = np.exp([y[a:b].mean() for a, b in zip(starts, ends, strict=True)])
    return pd.DataFrame({
        "icustay_id": rows["icustay_id"].iloc[0],
        "first_hour": hours[starts],
        "last_hour": hours[np.array(ends) - 1],
        "hours": np.subtract(ends, starts),
        "level": level,
        "change": [None, *(level[1:] / level[:-1])],
    })


def urine_change_points(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Spans of each cohort stay in which its hourly urine kept to one level, and how far it moved from the span before.

    A stay is searched as a whole, in time that grows with the square of its charted hours.
    """
    series = Study(spark, input_dir, output_dir).saved("urine_series").where("los_icu_hour >= 0 and urineout > 0")
    schema = "icustay_id long, first_hour long, last_hour long, hours long, level double, change double"
    return series.select("icustay_id", "los_icu_hour", "urineout").groupBy("icustay_id").applyInPandas(_levels, schema)


def _numbered(df: DataFrame, keep, *order: str) -> DataFrame:
    """``df`` with the place of each row in ``order``, from 0, as ``place``; no task sorts all rows."""
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("own", F.monotonically_increasing_id())
    rows = keep(rows, "course_rows")
    part = F.shiftright("own", 33)
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).withColumn("before", before)  # one row for each partition
    return rows.join(F.broadcast(runs), part == F.col("part")).withColumn("place", F.col("own") - F.shiftleft("part", 33) + F.col("before")).drop("own", "part", "n", "before")


def fitted_courses(rows: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[float]]:
    """Shares, daily means and outcome shares of the courses in ``rows`` (y: seven days, place, outcome), and the likelihoods.

    Expectation-maximisation: a round reads the rows once, and a task returns the sums over its stays.
    """
    size = COURSES * (3 * DAYS + 3) + 1

    def sums_with(model: tuple | None) -> np.ndarray:
        def sums(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(size)
            for batch in batches:
                y = np.array(batch["y"].tolist(), float).reshape(-1, DAYS)
                seen, outcome = ~np.isnan(y), batch["outcome"].to_numpy(float)
                y = np.where(seen, y, 0)
                if model is None:
                    member = np.eye(COURSES)[COURSES * batch["place"].to_numpy() // n]
                else:
                    share, mean, variance = model
                    with np.errstate(divide="ignore"):
                        fit = np.log(share) - (seen[:, None] * ((y[:, None] - mean) ** 2 / variance + np.log(2 * np.pi * variance))).sum(axis=2) / 2
                    each = np.logaddexp.reduce(fit, axis=1)
                    member = np.exp(fit - each[:, None])
                    total[-1] += each.sum()
                known = ~np.isnan(outcome)
                parts = member.sum(axis=0), member.T @ seen, member.T @ y, member.T @ y**2, member[known].sum(axis=0), member[known].T @ outcome[known]
                total[:-1] += np.concatenate([part.ravel() for part in parts])
            yield pd.DataFrame({"place": range(size), "value": total})

        found = rows.select("y", "place", "outcome").mapInPandas(sums, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
        return found.toPandas().sort_values("place")["value"].to_numpy()

    total, likelihoods = sums_with(None), []
    while True:
        split = np.cumsum([COURSES, *[COURSES * DAYS] * 3, COURSES])
        members, seen, y, squares = np.split(total[:-1], split)[:4]
        seen, y, squares = (part.reshape(COURSES, DAYS) for part in (seen, y, squares))
        days = seen.sum(axis=0)
        with np.errstate(invalid="ignore", divide="ignore"):
            mean = np.nan_to_num(np.where(seen > 0, y / seen, y.sum(axis=0) / days))
        variance = max((squares - 2 * mean * y + mean**2 * seen).sum() / days.sum(), LEAST_VARIANCE)
        share = members / members.sum()
        total = sums_with((share, mean, variance))
        likelihoods.append(total[-1] / n)
        if len(likelihoods) > 1 and likelihoods[-1] - likelihoods[-2] < SETTLED:
            known, happened = np.split(total[:-1], split)[4:]
            with np.errstate(invalid="ignore", divide="ignore"):
                return share, np.where(days > 0, mean, np.nan), happened / known, likelihoods


def creatinine_courses(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Four typical courses of creatinine over the first week, against each stay's baseline.

    Columns: course, day, share (of the stays), ratio (to the baseline) and outcome_share (of dialysis or death).
    No stays give no rows.
    """
    study = Study(spark, input_dir, output_dir)

    def keep(rows: DataFrame, name: str) -> DataFrame:
        study.store.save(rows, name)
        return study.store.load(name)

    hour = F.col("los_icu_hour")
    outcome = composite_outcome(F.col("dialysis_flag"), F.col("death_hosp")).alias("outcome")
    daily = (
        study.saved("creatinine_series")
        .where(hour <= 24 * DAYS)
        .groupBy("icustay_id", fe.day_index(hour).alias("day"))
        .agg(F.log(F.avg("creatinine") / F.first("creatinine_baseline")).alias("y"))
        .groupBy("icustay_id")
        .agg(F.avg("y").alias("mean"), *[F.max(F.when(F.col("day") == d, F.col("y"))).alias(f"y{d}") for d in range(1, DAYS + 1)])
        .select("icustay_id", "mean", F.array(*[F.coalesce(f"y{d}", F.lit(float("nan"))) for d in range(1, DAYS + 1)]).alias("y"))
        .join(study.saved("cohort_demographics").select("icustay_id", outcome), "icustay_id")
    )
    rows = keep(_numbered(daily, keep, "mean", "icustay_id"), "courses_by_stay")
    n = rows.count()
    found = []
    if n:
        share, mean, outcomes, _ = fitted_courses(rows, n)
        value = lambda x: None if np.isnan(x) else float(x)
        found = [(c + 1, d + 1, float(share[c]), value(np.exp(mean[c, d])), value(outcomes[c])) for c in range(COURSES) for d in range(DAYS)]
    return spark.createDataFrame(found, "course long, day long, share double, ratio double, outcome_share double")
