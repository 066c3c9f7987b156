"""Iterative graph walks over edge DataFrames.

Hierarchies (reporting lines, org units, entitlement links) have unbounded depth, so they are walked
one level per iteration: a join of the frontier with the edges, then an anti-join against what is
already known. Every iteration's frontier is checkpointed, which keeps the plan short and makes the
loop survive the loss of an executor. The loop ends when a frontier is empty, so it runs as many
iterations as the longest path, and cycles stop because nothing new is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.session import checkpoint_dir


def _materialize(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def walk_up(edges: DataFrame) -> DataFrame:
    """Chains of single-parent links.

    ``edges`` has columns ``node`` and ``parent`` with at most one row per node. For every node the
    result lists each ``ancestor`` met by following parents, with its ``level`` (1 for the parent),
    until a node has no parent row or the next ancestor is already on the chain (the node itself
    included), so a self-link yields nothing and a cycle is walked once.
    """
    links = edges.select("node", "parent").where(F.col("parent").isNotNull())
    frontier = _materialize(
        links.where(F.col("node") != F.col("parent")).select(
            "node", F.col("parent").alias("ancestor"), F.lit(1).alias("level"),
            F.array("node", "parent").alias("chain")))
    found = [frontier]
    while not frontier.isEmpty():
        step = (
            frontier.alias("f")
            .join(links.alias("e"), F.col("f.ancestor") == F.col("e.node"))
            .where(~F.array_contains(F.col("f.chain"), F.col("e.parent")))
            .select(F.col("f.node"), F.col("e.parent").alias("ancestor"),
                    (F.col("f.level") + 1).alias("level"),
                    F.concat(F.col("f.chain"), F.array(F.col("e.parent"))).alias("chain"))
        )
        frontier = _materialize(step)
        found.append(frontier)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.drop("chain")


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All-pairs reachability with shortest distance, within a partition key.

    ``edges`` has ``grp``, ``parent`` and ``child``. The result has ``grp``, ``ancestor``,
    ``descendant`` and ``distance`` (fewest edges, at least 1) for every pair joined by a directed
    path. Breadth-first: each round extends the previous round's new pairs by one edge and keeps
    only pairs not yet known, so the first time a pair is found is its shortest distance.
    """
    links = edges.select("grp", "parent", "child").distinct()
    frontier = _materialize(links.select(
        "grp", F.col("parent").alias("ancestor"), F.col("child").alias("descendant"),
        F.lit(1).alias("distance")))
    known = frontier
    while True:
        step = (
            frontier.alias("f")
            .join(links.alias("e"), (F.col("f.grp") == F.col("e.grp"))
                  & (F.col("f.descendant") == F.col("e.parent")))
            .select(F.col("f.grp"), F.col("f.ancestor"), F.col("e.child").alias("descendant"),
                    (F.col("f.distance") + 1).alias("distance"))
            .dropDuplicates(["grp", "ancestor", "descendant"])
            .join(known, ["grp", "ancestor", "descendant"], "left_anti")
        )
        frontier = _materialize(step)
        if frontier.isEmpty():
            return known
        known = _materialize(known.unionByName(frontier))


def walk_down(nodes: DataFrame, label: str) -> DataFrame:
    """Root-to-node label paths in a forest given as ``node``, ``parent``, ``label`` rows.

    Roots are nodes with a NULL parent; depth is 0 there. Walking down from the roots visits each
    reachable node once, so nodes on a cycle or under a missing parent are never reached and are
    left out. The result has ``node``, ``path`` (labels joined by ``label``) and ``depth``.
    """
    frontier = _materialize(
        nodes.where(F.col("parent").isNull())
        .select("node", F.col("label").alias("path"), F.lit(0).alias("depth")))
    found = [frontier]
    while not frontier.isEmpty():
        step = (
            nodes.alias("n")
            .join(frontier.alias("f"), F.col("n.parent") == F.col("f.node"))
            .select(F.col("n.node"), F.concat(F.col("f.path"), F.lit(label), F.col("n.label"))
                    .alias("path"), (F.col("f.depth") + 1).alias("depth"))
        )
        frontier = _materialize(step)
        found.append(frontier)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
