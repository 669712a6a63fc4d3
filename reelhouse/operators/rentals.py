"""Shared rental-domain aggregates with eager aggregation.

Reports over rentals and payments aggregate at the finest key first (per copy,
per rental) and only then join the dimension tables.  Each step shrinks the
data before it is shuffled again, which Catalyst does not do on its own.

The functions take the *current* rentals (one row per rental_id) and the
*unique* payments (one row per payment_id), as given by
:meth:`reelhouse.sources.tables.Tables.current`, so a job that asks several
questions derives them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.expressions import MONEY


def open_copies(cur: DataFrame) -> DataFrame:
    """Distinct inventory_id of copies with a current rental still open."""
    return cur.where(F.col("return_date").isNull()).select("inventory_id").distinct()


def copy_status(inventory: DataFrame, cur: DataFrame) -> DataFrame:
    """Every inventory row with ``out``: true when a current rental of it is open."""
    out = open_copies(cur).withColumn("out", F.lit(True))
    return (
        inventory.join(out, "inventory_id", "left")
        .withColumn("out", F.coalesce(F.col("out"), F.lit(False)))
    )


def rentals_per_copy(cur: DataFrame) -> DataFrame:
    """(inventory_id, rentals): current rentals counted per copy."""
    return cur.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))


def payments_per_rental(pay: DataFrame, *extra_keys) -> DataFrame:
    """(rental_id, *extra_keys, payments, revenue) over unique payments."""
    return (
        pay.groupBy("rental_id", *extra_keys)
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("revenue"))
    )


def revenue_per_copy(pay: DataFrame, cur: DataFrame, *extra_keys) -> DataFrame:
    """(inventory_id, *extra_keys, payments, revenue): payments of current rentals per copy.

    Payments whose rental is missing drop out at the inner join.
    """
    per_rental = payments_per_rental(pay, *extra_keys)
    return (
        per_rental.join(cur.select("rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id", *extra_keys)
        .agg(F.sum("payments").alias("payments"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )


def activity_per_copy(pay: DataFrame, cur: DataFrame) -> DataFrame:
    """(inventory_id, rentals, revenue): current rentals and their payments per copy."""
    per_rental = payments_per_rental(pay).select("rental_id", "revenue")
    return (
        cur.select("rental_id", "inventory_id").join(per_rental, "rental_id", "left")
        .groupBy("inventory_id")
        .agg(F.count(F.lit(1)).alias("rentals"),
             F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))
    )
