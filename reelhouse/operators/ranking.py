"""An inverted index over texts and BM25-ranked search for many queries at once.

An index folder holds finished indexes in order of their making, the newest of
which is used::

    <index>/postings-<tag>/   (term, key, times, length), sorted by term, so that
                              a search reads only the row groups with its terms
    <index>/totals/           versions of one row: texts, terms, name of the postings

An index that was stopped half way has no totals and is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import STOP_WORDS, term_positions
from reelhouse.operators.relational import scalar
from reelhouse.session import join
from reelhouse.sources.store import read_parquet, write_parquet
from reelhouse.sources.versioned import latest_version_path, next_version_path

# How fast a term's repetitions stop counting, and how much long texts are held back.
_REPEATS, _LENGTH = 1.2, 0.75


def write_index(texts: DataFrame, path: str, stop_words=STOP_WORDS) -> None:
    """Index ``texts`` (key, text); a text without terms counts but is never found."""
    spark, name = texts.sparkSession, f"postings-{uuid.uuid4().hex[:12]}"
    terms = term_positions(texts, "key", F.lower("text"), stop_words).select("key", "term", F.size("positions").alias("times"))
    lengths = terms.groupBy("key").agg(F.sum("times").alias("length"))
    postings = terms.join(lengths, "key").select("term", "key", "times", "length")
    write_parquet(postings.repartitionByRange("term", "key").sortWithinPartitions("term", "key"), join(path, name))
    counted = scalar(read_parquet(spark, join(path, name), postings.schema), F.coalesce(F.sum("times"), F.lit(0)))
    totals = spark.createDataFrame([(texts.count(), counted, name)], "texts long, terms long, postings string")
    write_parquet(totals, next_version_path(spark, join(path, "totals")))


def has_index(spark: SparkSession, path: str) -> bool:
    return latest_version_path(spark, join(path, "totals")) is not None


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 10, stop_words=STOP_WORDS) -> DataFrame:
    """(query_id, rank, key, score): the ``k`` best texts for every query (query_id, text).

    A query's repeated terms count once.  Equal scores go by the smaller key.
    A query that no text matches has no rows.
    """
    totals = read_parquet(spark, latest_version_path(spark, join(path, "totals"))).first()
    asked = term_positions(queries.withColumnRenamed("query_id", "_query"), "_query", F.lower("text"), stop_words).select("_query", "term")
    # Only the terms asked for are read and counted.
    postings = read_parquet(spark, join(path, totals["postings"]))
    matching = postings.join(asked.select("term").distinct(), "term", "left_semi")
    holders = matching.groupBy("term").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (totals["texts"] - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weights = asked.join(holders, "term").select("_query", "term", rarity.alias("rarity"))
    mean = totals["terms"] / totals["texts"] if totals["terms"] else 1.0
    held_back = _REPEATS * (1 - _LENGTH + _LENGTH * F.col("length") / F.lit(mean))
    scores = matching.join(weights, "term").groupBy("_query", "key").agg(F.round(F.sum(
        F.col("rarity") * (_REPEATS + 1) * F.col("times") / (F.col("times") + held_back)), 6).alias("score"))
    # Every task keeps the best k of each query before the rest is shuffled.
    best = Window.partitionBy("_query").orderBy(F.desc("score"), "key")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.col("_query").alias("query_id"), "rank", "key", "score")
