"""Co-star network of actors: who is connected to whom through shared films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.graph import connected_components, hop_distances
from reelhouse.operators.relational import top_k
from reelhouse.sources.tables import Tables


def actor_collaboration_components(spark: SparkSession, source) -> DataFrame:
    """(actor_id, component): actors grouped by shared films; component is the least actor_id."""
    links = Tables.of(spark, source)["film_actor"]
    return connected_components(links, "actor_id", "film_id").select(
        "actor_id", F.col("component").cast("bigint"))


def busiest_actor(film_actor: DataFrame) -> DataFrame:
    """One row: the actor with the most film_actor rows (ties by smaller id)."""
    counts = film_actor.groupBy("actor_id").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, 1, [F.desc("n"), F.asc("actor_id")]).select("actor_id")


def actor_separation(spark: SparkSession, source, actor_id: int | None = None) -> DataFrame:
    """(actor_id, distance): shared-film steps from the chosen actor to every reachable actor."""
    links = Tables.of(spark, source)["film_actor"]
    if actor_id is None:
        start = busiest_actor(links)
    else:
        start = spark.createDataFrame([(int(actor_id),)], "actor_id bigint")
    return hop_distances(links, "actor_id", "film_id", start).select(
        "actor_id", F.col("distance").cast("int"))
