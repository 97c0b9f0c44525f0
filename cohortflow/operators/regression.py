"""Regressions with half the squared coefficients as penalty, fitted by Newton's method.

Each step reads the rows once, and a task returns only sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 50


def newton(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The lowest point of a convex loss of ``n`` coefficients, and the curvature there.

    ``evaluate`` gives loss, gradient and curvature.  A step that raises the loss is halved.
    """
    beta = np.zeros(n)
    loss, gradient, curvature = evaluate(beta)
    for _ in range(STEPS):
        step = -np.linalg.solve(curvature, gradient)
        if np.abs(step).max() < 1e-9:
            return beta, curvature
        new = evaluate(beta + step)
        while not new[0] <= loss + 1e-9 * abs(loss):
            step = step / 2
            if np.abs(step).max() < 1e-12:
                raise ArithmeticError("no step lowers the loss")
            new = evaluate(beta + step)
        beta, (loss, gradient, curvature) = beta + step, new
    raise ArithmeticError(f"the regression didn't settle in {STEPS} steps")


def ridge_logistic(rows: DataFrame, outcome: str, terms: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients of a logistic regression (intercept first, without penalty) and its curvature.

    None if ``outcome`` doesn't take both values.
    """
    outcomes = rows.agg(F.min(outcome), F.max(outcome)).first()
    if outcomes[0] == outcomes[1]:
        return None
    n = len(terms) + 1
    penalty = np.diag([0.0] + [1.0] * len(terms))

    def evaluate(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def sums(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((n + 2, n))
            for batch in batches:
                x = np.column_stack([np.ones(len(batch)), batch[terms].to_numpy(float)])
                y, z = batch[outcome].to_numpy(float), x @ beta
                p = np.exp(-np.logaddexp(0, -z))
                total[0, 0] += (np.logaddexp(0, z) - y * z).sum()
                total[1] += (p - y) @ x
                total[2:] += (x * (p * (1 - p))[:, None]).T @ x
            yield pd.DataFrame({"place": range(total.size), "value": total.ravel()})

        found = rows.select(outcome, *terms).mapInPandas(sums, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
        total = found.toPandas().sort_values("place")["value"].to_numpy().reshape(n + 2, n)
        return total[0, 0] + beta @ penalty @ beta / 2, total[1] + penalty @ beta, total[2:] + penalty

    return newton(evaluate, n)


def ridge_hazards(rows: DataFrame, day: str, event: str, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of a proportional-hazards regression on rows for each subject and day at risk, and its curvature.

    An event is compared with all rows of its day.  A step collects one row of sums for each day.
    """
    n = len(terms)
    upper = np.triu_indices(n)
    names = [f"s{i}" for i in range(1 + n + len(upper[0]))]
    happened = [F.sum(F.when(F.col(event) == 1, F.col(t))).alias(t) for t in terms]
    events = rows.groupBy(day).agg(F.sum(event).alias("events"), *happened).where("events > 0").toPandas().sort_values(day)
    at_events = events[terms].sum().to_numpy(float)
    counted = rows.where(F.col(day).isin([int(d) for d in events[day]])).select(day, *terms)

    def evaluate(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def sums(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                x = batch[terms].to_numpy(float)
                weight = np.exp(x @ beta)
                parts = np.column_stack([weight, x * weight[:, None], x[:, upper[0]] * x[:, upper[1]] * weight[:, None]])
                yield pd.DataFrame(parts, columns=names).groupby(batch[day].to_numpy()).sum().rename_axis(day).reset_index()

        loss, gradient, curvature = beta @ beta / 2 - beta @ at_events, beta - at_events, np.eye(n)
        if len(events):
            found = counted.mapInPandas(sums, f"{day} long, " + ", ".join(f"{name} double" for name in names)).groupBy(day)
            total = found.agg(*[F.sum(name).alias(name) for name in names]).toPandas().sort_values(day)[names].to_numpy()
            times = events["events"].to_numpy(float)
            mean = total[:, 1 : 1 + n] / total[:, :1]
            square = np.zeros((len(total), n, n))
            square[:, upper[0], upper[1]] = square[:, upper[1], upper[0]] = total[:, 1 + n :] / total[:, :1]
            loss += times @ np.log(total[:, 0])
            gradient = gradient + times @ mean
            curvature = curvature + np.einsum("d,dij->ij", times, square - mean[:, :, None] * mean[:, None, :])
        return loss, gradient, curvature

    return newton(evaluate, n)
