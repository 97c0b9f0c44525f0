"""Near-duplicate vectors against all cosines, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from cohortflow.llm import lattice_duplicates as ld


def test_nearest_lattice_points_are_nearest():
    x = np.random.default_rng(2).standard_normal((300, 8)) * 2
    near = ld.nearest_lattice_points(x)
    assert len(np.unique(ld.STEPS, axis=0)) == 240 and np.allclose((ld.STEPS**2).sum(axis=1), 2)
    distance = ((x - near) ** 2).sum(axis=1)
    for step in ld.STEPS:
        assert (((x - near - step) ** 2).sum(axis=1) >= distance - 1e-9).all()
    assert distance.max() <= 1 + 1e-9  # no point of space is further from the lattice


def test_pairs_at_the_threshold_share_a_cell():
    rng = np.random.default_rng(3)
    a, b = (rng.standard_normal((5000, 64)) for _ in range(2))
    a = ld.unit_vectors(a)
    b = ld.unit_vectors(b - (a * b).sum(axis=1, keepdims=True) * a)
    near = 0.95 * a + (1 - 0.95**2) ** 0.5 * b
    keys = [ld.cell_keys(x).reshape(len(x), -1) for x in (a, near)]
    assert (keys[0][:, :, None] == keys[1][:, None, :]).any(axis=(1, 2)).mean() > 0.995


@pytest.mark.parametrize("block", [1000, 7])
def test_links_and_components_match_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(ld, "BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 32))
    spread = rng.choice([0.02, 0.05, 0.2, 0.35], 400)[:, None]
    vectors = centres[rng.integers(0, 60, 400)] * rng.uniform(0.5, 2, (400, 1)) + spread * rng.standard_normal((400, 32))
    vectors[200:260] = vectors[100]
    vectors[260:300] = vectors[100] + 0.03 * rng.standard_normal((40, 32))
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None, *[1.0] * 31]), (904, []), (905, vectors[0][:31].tolist()), (None, vectors[0].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<double>, size string").repartition(4)
    got = {r["vec_id"]: tuple(r)[1:] for r in ld.near_duplicate_vectors(df).collect()}

    unit = ld.unit_vectors(vectors)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    component = np.arange(400)
    while True:
        new = np.minimum(component, np.where(linked, component, 400).min(axis=1))
        if (new == component).all():
            break
        component = new
    assert len(got) == len(rows)
    wrong = [i for i in range(400) if got[i] != (linked[i].sum(), component[i], component[i] == i)]
    assert wrong == [] and linked.sum() > 4000
    assert all(got[i] == (0, i, True) for i, _ in odd)


def test_no_vectors_give_no_rows(spark):
    assert ld.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, vector array<float>")).count() == 0
