"""A Merkle manifest of a document table: one digest vouches for every row.

The rows of each source form a tree in order of id, and the sources' tops form one more.  A
node is the digest of up to three neighbours.  With the siblings along its way to the root, anyone can
check a single row without the others.

The leaves of a source are dealt out in superblocks of consecutive rows.

1. Each superblock is reduced to its top node.  These nodes are reduced in the same way, until a
   source has one.
2. Each superblock's siblings further up are sent back to it.  Leaves and outer siblings meet
   in one task, which finishes the reduction, joins the proofs and folds the presented leaves.
"""

from __future__ import annotations

import hashlib
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved

CHILDREN = 3
LEVELS = 6  # of a superblock

NODES = "tree string, index long, total long, node string"
PATHS = "tree string, index long, top string, path array<struct<before:string,after:string>>"
PROVED = "doc_id {}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """The digest of a row: of each value its length in bytes and the value, or ``-`` for null."""
    parts = [F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")) for v in values]
    return F.sha2(F.concat(*[F.coalesce(part, F.lit("-")) for part in parts]), 256)


def levels_above(n: int) -> int:
    """How often ``n`` neighbours are reduced until one is left."""
    levels = 0
    while n > 1:
        n, levels = -(-n // CHILDREN), levels + 1
    return levels


def _reduced(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of each level, from the given ones up."""
    found = [nodes]
    for _ in range(levels):
        below = found[-1]
        found.append([digest("".join(below[i : i + CHILDREN])) for i in range(0, len(below), CHILDREN)])
    return found


def _siblings(level: list[str], i: int) -> tuple[str, str]:
    first = i - i % CHILDREN
    return "".join(level[first:i]), "".join(level[i + 1 : first + CHILDREN])


def _top(key: tuple, rows: pd.DataFrame, *, levels: int) -> pd.DataFrame:
    total = int(rows["total"].iloc[0])
    nodes = rows.sort_values("index")["node"].tolist()
    top = _reduced(nodes, min(levels, levels_above(total)))[-1][0]
    return pd.DataFrame([(key[0], key[1], -(-total // CHILDREN**levels), top)], columns=["tree", "index", "total", "node"])


def _inner_paths(key: tuple, rows: pd.DataFrame, outer: pd.DataFrame, *, levels: int) -> pd.DataFrame:
    rows = rows.sort_values("index")
    inner = _reduced(rows["node"].tolist(), min(levels, levels_above(int(rows["total"].iloc[0]))))
    found = []
    for i, index in enumerate(rows["index"]):
        path = [_siblings(level, i // CHILDREN**k) for k, level in enumerate(inner[:-1])]
        path = [{"before": before, "after": after} for before, after in path] + list(outer["path"].iloc[0])
        found.append((key[0], index, outer["top"].iloc[0], path))
    return pd.DataFrame(found, columns=["tree", "index", "top", "path"])


def _proved(_: tuple, rows: pd.DataFrame, outer: pd.DataFrame, *, levels: int) -> pd.DataFrame:
    """Proof of each leaf of a superblock, and the root that its presented leaf leads to."""
    rows = rows.sort_values("index")
    above = [(step["before"], step["after"]) for step in outer["path"].iloc[0]]
    subroot, root = outer["subroot"].iloc[0], outer["top"].iloc[0]
    inner = _reduced(rows["node"].tolist(), min(levels, levels_above(int(rows["total"].iloc[0]))))
    steps = [[_siblings(level, i) for i in range(len(level))] for level in inner[:-1]]
    proofs = ["".join(before + after for before, after in above)]
    for level in reversed(steps):  # what lies further up is the same for all below a node
        proofs = [before + after + proofs[i // CHILDREN] for i, (before, after) in enumerate(level)]
    found = []
    for i, (doc_id, leaf, presented) in enumerate(zip(rows["doc_id"], rows["node"], rows["presented"], strict=True)):
        node = presented
        for level in steps:
            before, after = level[i]
            node, i = digest(before + node + after), i // CHILDREN
        for before, after in above:
            node = digest(before + node + after)
        found.append((doc_id, leaf, subroot, root, node, node == root))
    result = pd.DataFrame(found, columns=["doc_id", "leaf", "subroot", "root", "folded_root", "verified"])
    return result.assign(proof_sha256=[digest(proof) for proof in proofs])


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``index`` in their tree, from 0, and its ``total``; no task holds a whole tree."""
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = saved(rows.withColumn("place", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("place", 33)
    runs = rows.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return (
        rows.withColumn("part", part)
        .join(runs, ["tree", "part"])
        .withColumn("index", F.col("place") + F.col("shift"))
        .drop("part", "place", "shift")
    )


def _by_superblock(nodes: DataFrame, levels: int):
    return nodes.groupBy("tree", F.floor(F.col("index") / CHILDREN**levels).alias("block"))


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    blocks = _by_superblock(nodes.select("tree", "index", "total", "node"), levels)
    return saved(blocks.applyInPandas(partial(_top, levels=levels), NODES), "superblocks")


def _paths(nodes: DataFrame, levels: int) -> DataFrame:
    """The top of each node's tree and the siblings on the way there."""
    if nodes.where("total > 1").isEmpty():
        return nodes.select("tree", "index", F.col("node").alias("top"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    outer = _paths(_tops(nodes, levels), levels).groupBy("tree", "index")
    return saved(_by_superblock(nodes, levels).cogroup(outer).applyInPandas(partial(_inner_paths, levels=levels), PATHS), "paths")


def manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The proof of each leaf, and whether the leaf presented for it leads to the root.

    ``leaves`` has doc_id, source, leaf (digest of the row when the manifest was made) and presented
    (its digest now).  Returns doc_id, leaf, subroot (of its source), root, proof_sha256, folded_root and
    verified.  A null source is one of its own and comes first.  Rows that repeat a doc_id are leaves
    of their own.  No rows have no root.  A superblock spans ``levels`` levels of the tree.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = saved(_numbered(leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("node"), "presented"), "doc_id", "node"), "numbered-leaves")
    blocks = _paths(_tops(rows, levels), levels)
    subroots = blocks.where("index = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("node"))
    sources = saved(_numbered(subroots, "source"), "sources")
    above = _paths(sources, levels).withColumnRenamed("path", "above").join(sources.select("index", "source"), "index")
    outer = blocks.withColumnRenamed("top", "subroot").join(above.select(F.col("source").alias("tree"), "top", "above"), "tree")
    outer = outer.select("tree", "index", "subroot", "top", F.concat("path", "above").alias("path"))
    schema = PROVED.format(leaves.schema["doc_id"].dataType.simpleString())
    return _by_superblock(rows, levels).cogroup(outer.groupBy("tree", "index")).applyInPandas(partial(_proved, levels=levels), schema)


def verified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every second row has lost its line ends."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    digest_of = partial(row_digest, F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"))
    leaf, text = digest_of(F.col("text")), F.col("text")
    harmed = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & text.contains("\n")
    presented = F.when(harmed, digest_of(F.replace(text, F.lit("\n"), F.lit("")))).otherwise(leaf)
    return manifest(docs.select("doc_id", "source", leaf.alias("leaf"), presented.alias("presented")))
