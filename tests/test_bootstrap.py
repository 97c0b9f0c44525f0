"""Bootstrap interval of the stage AUC: repeatable, centred on the exact AUC, degenerate when
the stage separates the outcome perfectly."""

from __future__ import annotations

import os

from cohortflow.plans import analysis


def test_bootstrap_is_repeatable_and_brackets_the_exact_auc(spark, data_root, scratch_dir):
    input_dir = os.path.join(data_root, "sf0.001")
    first = {r["score"]: r for r in analysis.stage_auc_bootstrap(spark, input_dir, scratch_dir, replicates=200).collect()}
    again = {r["score"]: r for r in analysis.stage_auc_bootstrap(spark, input_dir, scratch_dir, replicates=200).collect()}
    exact = {r["score"]: r for r in analysis.stage_auc(spark, input_dir, scratch_dir).collect()}
    assert first == again
    assert set(first) == {"2d", "7d"}
    for score, row in first.items():
        assert row["n_pos"] == exact[score]["n_pos"] and row["n_neg"] == exact[score]["n_neg"]
        if exact[score]["auc"] is None:
            continue
        assert abs(row["auc"] - exact[score]["auc"]) < 1e-12
        # replicates that drew an empty class have no AUC and are not counted
        assert 0 < row["replicates"] <= 200
        assert row["ci_low"] <= row["auc"] <= row["ci_high"]
        assert 0.0 <= row["ci_low"] and row["ci_high"] <= 1.0


def test_auc_from_cells_matches_pair_counting(spark):
    # Made-up cells: stage, positives, negatives.
    cells = [(0, 1, 5), (1, 2, 3), (2, 0, 1), (3, 4, 0)]
    df = spark.createDataFrame([("s", *c) for c in cells], "score string, stage bigint, pos bigint, neg bigint")
    from cohortflow.operators.evaluation import auc_from_cells

    got = auc_from_cells(df, ["score"], "stage", "pos", "neg").collect()[0]
    wins = sum(
        p * n * (1.0 if sp > sn else 0.5 if sp == sn else 0.0)
        for sp, p, _ in cells
        for sn, _, n in cells
    )
    assert got["n_pos"] == 7 and got["n_neg"] == 9
    assert abs(got["auc"] - wins / (7 * 9)) < 1e-12
