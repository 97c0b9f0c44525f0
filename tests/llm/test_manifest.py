"""The Merkle manifest against a plain tree, on made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import manifest as mf

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top, and for each node the siblings before and after it at each level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places, strict=True):
            first = place // 3 * 3
            path.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
        nodes = [H(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        places = [place // 3 for place in places]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_plain_tree(spark, levels):
    rng = random.Random(levels)
    sizes = {None: 1, "": 2, "é": 4, "web": 65, "a": 27, "Z": 3}
    rows = [(source, f"leaf {source} {i}") for source, n in sizes.items() for i in range(n)]
    rng.shuffle(rows)
    leaves = [(i, source, H(text), H(text) if i % 3 else H("harmed"), "x") for i, (source, text) in enumerate(rows)]
    df = spark.createDataFrame(leaves, "doc_id long, source string, leaf string, presented string, index string").repartition(5)
    got = {r["doc_id"]: r for r in mf.manifest(df, levels).collect()}

    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in leaves if r[1] == s)) for s in order}
    trees = {s: plain_tree([r[2] for r in members[s]]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    assert len(got) == len(leaves)
    for s, own in zip(order, above, strict=True):
        for (doc_id, _, leaf, presented, _), path in zip(members[s], trees[s][1], strict=True):
            node = presented
            for before, after in path + own:
                node = H(before, node, after)
            want = (doc_id, leaf, trees[s][0], root, H(*(b + a for b, a in path + own)), node, presented == leaf)
            assert tuple(got[doc_id][c] for c in ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")) == want


def test_row_digests_tell_nulls_and_lengths_apart(spark):
    rows = spark.createDataFrame([(1, None, "é"), (1, "", "é"), (None, "-", "")], "a long, b string, c string")
    got = [r[0] for r in rows.select(mf.row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [H("1:1-2:é"), H("1:10:2:é"), H("-1:-0:")]


def test_one_leaf_is_its_own_root_and_no_rows_have_none(spark):
    schema = "doc_id long, source string, leaf string, presented string"
    assert mf.manifest(spark.createDataFrame([], schema)).count() == 0
    row = mf.manifest(spark.createDataFrame([(7, "a", "x", "x")], schema)).first()
    assert (row["subroot"], row["root"], row["proof_sha256"], row["verified"]) == ("x", "x", H(""), True)
