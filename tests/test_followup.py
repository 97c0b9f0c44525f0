"""The regressions against their own losses, on made-up rows."""

from __future__ import annotations

import numpy as np

from cohortflow.operators.regression import newton, ridge_hazards, ridge_logistic


def test_regression_is_where_the_penalised_loss_is_flat(spark):
    random = np.random.default_rng(5)
    x = random.normal(size=(300, 2))
    y = (random.random(300) < 1 / (1 + np.exp(-(0.5 + x @ [1.0, -2.0])))).astype(int)
    rows = spark.createDataFrame([(int(o), *map(float, r)) for o, r in zip(y, x, strict=True)], "y int, a double, b double")
    beta, curvature = ridge_logistic(rows, "y", ["a", "b"])

    def loss(b):
        z = b[0] + x @ b[1:]
        return np.sum(np.log1p(np.exp(z)) - y * z) + 0.5 * np.sum(b[1:] ** 2)

    for i in range(3):
        step = np.eye(3)[i] * 1e-4
        up, here, down = loss(beta + step), loss(beta), loss(beta - step)
        assert abs(up - down) / 2e-4 < 1e-4
        assert abs((up - 2 * here + down) / 1e-8 - curvature[i, i]) < 1e-2 * curvature[i, i]


def test_one_outcome_gives_no_regression(spark):
    rows = spark.createDataFrame([(1, 0.5), (1, 1.5)], "y int, a double")
    assert ridge_logistic(rows, "y", ["a"]) is None
    assert ridge_logistic(rows.where("y = 0"), "y", ["a"]) is None


def test_hazards_are_where_the_penalised_loss_is_flat(spark):
    random = np.random.default_rng(7)
    x = random.normal(size=(80, 2))
    last = random.integers(1, 9, 80)
    died = random.random(80) < 0.6
    rows = [(day, int(died[i] and day == last[i]), *map(float, x[i])) for i in range(80) for day in range(1, last[i] + 1)]
    df = spark.createDataFrame(rows, "day long, died int, a double, b double").repartition(3)
    beta, curvature = ridge_hazards(df, "day", "died", ["a", "b"])

    def loss(b):
        total = b @ b / 2
        for i in np.flatnonzero(died):
            total -= x[i] @ b - np.log(np.exp(x[last >= last[i]] @ b).sum())
        return total

    for i in range(2):
        step = np.eye(2)[i] * 1e-4
        up, here, down = loss(beta + step), loss(beta), loss(beta - step)
        assert abs(up - down) / 2e-4 < 1e-4
        assert abs((up - 2 * here + down) / 1e-8 - curvature[i, i]) < 1e-2 * curvature[i, i]
    assert (ridge_hazards(df.where("died = 0"), "day", "died", ["a", "b"])[0] == 0).all()


def test_steps_that_raise_the_loss_are_halved():
    def evaluate(b):  # the plain method runs away from here: log cosh is nearly straight far out
        z = b - 3
        return float(np.logaddexp(z, -z).sum()), np.tanh(z), np.diag(1 / np.cosh(z) ** 2)

    beta, _ = newton(evaluate, 1)
    assert abs(beta[0] - 3) < 1e-6
