"""Graph operators on DataFrames: connected components by label propagation and PageRank
over graphs made of independent groups (teams)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.session import ensure_checkpoint_dir


def components_of_memberships(memberships: DataFrame, node: str, group: list[str]) -> DataFrame:
    """Connected components of nodes linked through shared groups.

    ``memberships`` lists (node, group) pairs; two nodes are linked when they share a group.
    Rather than emitting every pair of a group's members, labels travel node -> group -> node:
    a group takes the smallest label of its members, a node the smallest label of its groups,
    and a node then jumps to its label's own label (pointer jumping), which shortens chains.
    Rounds repeat until no label changes; each round's labels are checkpointed to cut lineage.
    Returns (node, component) with component = the smallest node id of the component.
    """
    ensure_checkpoint_dir(memberships.sparkSession)
    members = memberships.select(node, *group).distinct().checkpoint()
    labels = members.select(node).distinct().withColumn("label", F.col(node)).checkpoint()
    while True:
        group_label = members.join(labels, node).groupBy(*group).agg(F.min("label").alias("glabel"))
        hop = members.join(group_label, group).groupBy(node).agg(F.min("glabel").alias("label"))
        jump = hop.alias("a").join(hop.alias("b"), F.col("a.label") == F.col(f"b.{node}"), "left") \
            .select(F.col(f"a.{node}").alias(node),
                    F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        new = jump.checkpoint()
        changed = new.alias("n").join(labels.alias("o"), node) \
            .where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels.select(node, F.col("label").alias("component"))


def _team_pagerank_solver(damping: float):
    """Per-group PageRank solver, built in a factory so Spark ships it to workers by value."""
    def solve(pdf):
        import numpy as np
        import pandas as pd
        names = list(dict.fromkeys(list(pdf["src"]) + list(pdf["dst"])))
        index = {name: i for i, name in enumerate(names)}
        n = len(names)
        weights = np.zeros((n, n))
        for s, d, w in zip(pdf["src"], pdf["dst"], pdf["weight"]):
            weights[index[s], index[d]] += float(w)
        out = weights.sum(axis=1)
        transition = np.divide(weights, out[:, None], out=np.zeros_like(weights),
                               where=out[:, None] > 0)
        x = np.linalg.solve(np.eye(n) - damping * transition.T, np.ones(n))
        return pd.DataFrame({"group": [pdf["group"].iloc[0]] * n, "node": names, "x": x})
    return solve


def grouped_pagerank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of a weighted directed graph whose edges never cross groups.

    ``edges`` has (group, src, dst, weight).  With teleport (1 - d)/N and the rank of nodes
    without out-edges spread over all N nodes, the ranks satisfy r = c * x where, per group,
    x solves (I - d P^T) x = 1 (P the group's row-normalised weights) and c is one global
    scalar, 1 / sum(x), because both the teleport and the dangling mass add the same amount to
    every node.  So each group is solved on its own (one task per group, sized by that group's
    nodes) and a single global sum normalises.  Returns (group, node, rank), ranks summing to 1.
    """
    schema = T.StructType([T.StructField("group", edges.schema["group"].dataType),
                           T.StructField("node", T.StringType()),
                           T.StructField("x", T.DoubleType())])
    solved = edges.groupBy("group").applyInPandas(_team_pagerank_solver(damping), schema)
    total = solved.agg(F.sum("x")).scalar()
    return solved.select("group", "node", (F.col("x") / total).alias("rank"))
