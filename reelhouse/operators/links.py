"""Connected components of links between rows, without collecting links or groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.store import materialize


def _is_settled(links: DataFrame) -> bool:
    """True when every node has one smaller neighbour and that one has none: all groups are stars."""
    parents = links.groupBy("node").agg(F.min("root").alias("root"), F.max("root").alias("other"))
    if not parents.where("root <> other").isEmpty():
        return False
    return links.join(parents.select(F.col("node").alias("root")), "root", "left_semi").isEmpty()


def components(links: DataFrame, a: str, b: str, max_rounds: int = 60) -> DataFrame:
    """(node, root): for every linked node but the smallest of its group, that smallest node.

    Alternates two steps until all groups are stars: every node hands its
    smallest neighbour to its larger neighbours, then to its smaller ones.
    The number of rounds grows with the logarithm of a group's diameter, the
    links never grow, and every round is written to the shared folder.
    """
    links = materialize(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct(), "links")
    for _ in range(max_rounds):
        if _is_settled(links):
            return links
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min("root").alias("least")).select(
            "node", F.least("least", "node").alias("least"))
        larger = both.join(smallest, "node").where("root > node").select(
            F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        larger = materialize(larger, "links")
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        links = materialize(
            larger.join(smallest, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
            .unionByName(smallest.withColumnRenamed("least", "root")).distinct(), "links")
    raise RuntimeError(f"groups did not settle in {max_rounds} rounds")
