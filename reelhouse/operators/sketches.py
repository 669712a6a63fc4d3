"""Approximate aggregates with stated error bounds.

Distinct counts use mergeable HyperLogLog sketches (Spark's ``hll_sketch_agg``,
which stays exact-sized for small groups and needs bounded memory for large
ones).  Quantiles use a log-bucket histogram in the manner of DDSketch
(Masson, Rim and Lee, VLDB 2019): each value falls in a bucket whose bounds
differ by a factor ``gamma``, the histogram is an ordinary grouped count, and
the bucket holding the q-quantile is found with a running sum.  The returned
bucket midpoint is within ``alpha`` relative error of every value in the
bucket, hence of the exact quantile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def approx_distinct(df: DataFrame, key: str | Sequence[str], value: str, alias: str,
                    lg_config_k: int = 14) -> DataFrame:
    """(key, alias): HyperLogLog estimate of distinct ``value`` per key, as double."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_config_k)).cast("double").alias(alias))


def approx_distinct_rolled_up(df: DataFrame, fine_key: str, value: str, mapping: DataFrame, key: str,
                              alias: str, lg_config_k: int = 14) -> DataFrame:
    """(key, alias): distinct ``value`` per coarse ``key``, via one sketch per ``fine_key``.

    Rows are first reduced to one HyperLogLog sketch per fine key (combined
    map-side, so hot values cost nothing extra); only the sketches are joined
    to ``mapping`` (fine_key -> key) and merged per key.
    """
    sketches = df.groupBy(fine_key).agg(F.hll_sketch_agg(F.col(value), lg_config_k).alias("_sk"))
    rolled = sketches.join(mapping.select(fine_key, key), fine_key).groupBy(key).agg(
        F.hll_union_agg("_sk").alias("_sk"))
    return rolled.select(key, F.hll_sketch_estimate("_sk").cast("double").alias(alias))


def relative_quantiles(df: DataFrame, key: str, value: Column, quantiles: Sequence[tuple[str, float]],
                       alpha: float = 0.01) -> DataFrame:
    """(key, one column per quantile) within ``alpha`` relative error.

    The q-quantile is the smallest value d with at least q * n values <= d.
    Negative values and zero are handled by their own buckets, ordered
    before and between the positive ones.
    """
    gamma = (1 + alpha) / (1 - alpha)
    log_gamma = math.log(gamma)
    v = value
    idx = F.ceil(F.log(F.abs(v)) / F.lit(log_gamma)).cast("int")
    sign = F.signum(v).cast("int")
    # Order: negatives by decreasing magnitude, then zero, then positives.
    order_key = F.when(sign < 0, -idx).when(sign > 0, idx).otherwise(F.lit(0))
    hist = (
        df.select(key, sign.alias("_s"), F.when(sign == 0, F.lit(0)).otherwise(order_key).alias("_k"))
        .where(F.col("_s").isNotNull())
        .groupBy(key, "_s", "_k").agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy(key).orderBy("_s", "_k").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(key)
    cum = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn("_tot", F.sum("_n").over(total))
    # Representative value of a bucket: 2 * gamma^i / (gamma + 1), signed.
    mag = F.lit(2.0) * F.pow(F.lit(gamma), (F.col("_s") * F.col("_k")).cast("double")) / F.lit(gamma + 1)
    rep = F.when(F.col("_s") == 0, F.lit(0.0)).otherwise(F.col("_s") * mag)
    aggs = []
    for name, q in quantiles:
        # Integer comparison of cum / tot >= q, with q in parts per million.
        ppm = int(round(q * 1_000_000))
        hit = F.col("_cum") * F.lit(1_000_000) >= F.col("_tot") * F.lit(ppm)
        aggs.append(F.min_by(rep, F.when(hit, F.struct("_s", "_k"))).alias(name))
    return cum.groupBy(key).agg(*aggs)
