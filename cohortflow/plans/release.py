"""A training table that may leave the hospital: nobody stands alone by what describes them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.plans.study import FEATURE_COLUMNS, Study

LEAST = 10  # stays that share each combination of descriptors
GENDERS = {None: 0, "F": 1, "M": 2}  # in the order in which groups are cut
RANGES = ["gender", "age_low", "age_high", "los_low", "los_high"]


def _best_cut(values: np.ndarray, counts: np.ndarray, least: int) -> int | None:
    """The value up to which the lower part reaches, so that the smaller part is largest."""
    different, place = np.unique(values, return_inverse=True)
    below = np.cumsum(np.bincount(place, counts))[:-1]
    smaller = np.minimum(below, counts.sum() - below)
    if not len(smaller) or smaller.max() < least:
        return None
    return different[smaller.argmax()]


def median_groups(cells: np.ndarray, counts: np.ndarray, least: int) -> np.ndarray:
    """The group of each row of ``cells`` when groups are cut in halves by one column after the other."""
    group = np.zeros(len(cells), int)
    waiting, n = [(np.arange(len(cells)), 0)], 0
    while waiting:
        own, turn = waiting.pop()
        for k in range(cells.shape[1]):
            column = (turn + k) % cells.shape[1]
            cut = _best_cut(cells[own, column], counts[own], least)
            if cut is not None:
                low = cells[own, column] <= cut
                waiting += [(own[low], column + 1), (own[~low], column + 1)]
                break
        else:
            group[own] = n
            n += 1
    return group


def shareable_cohort(spark: SparkSession, input_dir: str, output_dir: str | None = None, least: int = LEAST) -> DataFrame:
    """The training table without ids and times, with gender, age and length of stay blurred until ``least`` stays share them.

    All stays begin as one group, which is cut in halves by gender, age and days in hospital in turn.  The
    cuts need only the number of stays for each combination of these, which are as many as the values allow,
    however many stays there are.  Rows come in random order.
    """
    described = Study(spark, input_dir, output_dir).saved("model_features").withColumns({
        "sex": F.when(F.col("gender") == "F", GENDERS["F"]).when(F.col("gender") == "M", GENDERS["M"]).otherwise(GENDERS[None]),
        "years": F.floor("age"),
        "days": F.floor("los_hospital_day"),
    })
    cell = ["sex", "years", "days"]

    def blurred(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if sum(part["n"].sum() for part in parts) < least:
            return
        cells = pd.concat(parts, ignore_index=True)
        of = cells.groupby(median_groups(cells[cell].to_numpy(), cells["n"].to_numpy(), least))
        names = {place: name for name, place in GENDERS.items()}
        one = of["sex"].transform("nunique") == 1
        cells["gender"] = [names[sex] if alone else None for sex, alone in zip(cells["sex"], one, strict=True)]
        for name, column in {"age": "years", "los": "days"}.items():
            cells[f"{name}_low"], cells[f"{name}_high"] = of[column].transform("min"), of[column].transform("max")
        yield cells[[*cell, *RANGES]]

    counts = described.groupBy(*cell).agg(F.count("*").alias("n")).coalesce(1)
    ranges = counts.mapInPandas(blurred, "sex int, years long, days long, gender string, age_low long, age_high long, los_low long, los_high long")
    outcomes = ["dialysis_flag", "death_hosp", "dialysis_or_death"]
    return described.drop("gender").join(ranges, cell).select(*RANGES, *outcomes, *FEATURE_COLUMNS).orderBy(F.rand())
