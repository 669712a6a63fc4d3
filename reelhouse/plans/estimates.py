"""Approximate answers with bounded error, for questions asked over very large extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.sketches import approx_distinct_rolled_up, relative_quantiles
from reelhouse.sources.tables import Tables


def approx_renters_per_film(spark: SparkSession, source, lg_config_k: int = 14) -> DataFrame:
    """(film_id, renters_estimate): HyperLogLog estimate of distinct renters per rented film."""
    t = Tables.of(spark, source)
    rentals = t.current("rental").select("inventory_id", "customer_id")
    return approx_distinct_rolled_up(rentals, "inventory_id", "customer_id", t["inventory"], "film_id",
                                     "renters_estimate", lg_config_k)


def approx_rental_duration_quantiles(spark: SparkSession, source, alpha: float = 0.01) -> DataFrame:
    """(store_id, p50, p90, p99) of hours kept for returned rentals, within ``alpha`` relative error."""
    t = Tables.of(spark, source)
    returned = t.current("rental").where(F.col("return_date").isNotNull()).join(
        t["inventory"].select("inventory_id", "store_id"), "inventory_id")
    micros = F.timestamp_diff("MICROSECOND", F.col("rental_date"), F.col("return_date"))
    hours = micros.cast("double") / F.lit(3_600_000_000.0)
    return relative_quantiles(returned, "store_id", hours, [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)], alpha)


# Exact answers of the two estimates, used to check their error.
EXACT_RENTERS_PER_FILM_SQL = """
WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
)
SELECT i.film_id, count(DISTINCT r.customer_id) AS renters
FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY i.film_id
"""

EXACT_RENTAL_DURATION_QUANTILES_SQL = """
WITH cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
), d AS (
  SELECT i.store_id, (epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3600000000.0 AS hours
  FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id
  WHERE r.return_date IS NOT NULL
), ranked AS (
  SELECT store_id, hours, row_number() OVER (PARTITION BY store_id ORDER BY hours) AS rn,
         count(*) OVER (PARTITION BY store_id) AS n
  FROM d
)
SELECT store_id, min(hours) FILTER (WHERE rn * 100 >= 50 * n) AS p50,
       min(hours) FILTER (WHERE rn * 100 >= 90 * n) AS p90,
       min(hours) FILTER (WHERE rn * 100 >= 99 * n) AS p99
FROM ranked GROUP BY store_id
"""
