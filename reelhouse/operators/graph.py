"""Graph algorithms over a bipartite link table, as iterative DataFrame jobs.

Two nodes of the left side (actors) are linked when they share a right-side
node (a film).  The link table itself is never expanded into pairs: a film
with many actors would otherwise emit a quadratic number of rows.

Each round's result is written once to the shared work folder (under
``spark.checkpoint.dir``) and read back, so lineage stays short and a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.links import components
from reelhouse.sources.store import materialize


def _edges(links: DataFrame, left: str, right: str) -> DataFrame:
    return links.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(left, component): the smallest left id reachable through shared right nodes.

    Every left node is linked with the smallest one of each of its right nodes,
    which joins the same groups as all pairs would.  The rounds grow with the
    logarithm of a group's diameter, and no round gathers a group on its label.
    """
    edges = materialize(_edges(links, left, right), "edges")
    smallest = edges.groupBy(right).agg(F.min(left).alias("_least"))
    groups = components(edges.join(smallest, right), left, "_least").select(F.col("node").alias(left), "root")
    return edges.select(left).distinct().join(groups, left, "left").select(left, F.coalesce("root", left).alias("component"))


def hop_distances(links: DataFrame, left: str, right: str, source: DataFrame, max_rounds: int = 100000) -> DataFrame:
    """(left, distance): least number of shared-right-node links from the source nodes.

    Breadth-first search: each round expands the frontier to its right nodes
    not seen before, then to their left nodes not yet reached.  Each round's
    new nodes are written once; the reached and seen sets are unions of those
    small per-round tables, so nothing is rewritten.  Unreached nodes are absent.
    """
    edges = materialize(_edges(links, left, right), "edges")
    frontier = materialize(source.select(left).distinct(), "frontier")
    reached = frontier.withColumn("distance", F.lit(0))
    seen_right = edges.select(right).limit(0)
    for d in range(1, max_rounds + 1):
        new_right = materialize(edges.join(frontier, left, "left_semi").select(right).distinct()
                                .join(seen_right, right, "left_anti"), "right")
        seen_right = seen_right.unionByName(new_right)
        frontier = materialize(edges.join(new_right, right, "left_semi").select(left).distinct()
                               .join(reached.select(left), left, "left_anti"), "frontier")
        if frontier.isEmpty():
            return reached
        reached = reached.unionByName(frontier.withColumn("distance", F.lit(d)))
    raise RuntimeError(f"search did not finish in {max_rounds} rounds")
