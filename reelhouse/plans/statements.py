"""Account statements: what a customer was charged and paid, entry by entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.expressions import MONEY, whole_days
from reelhouse.operators.running import SLICE_ROWS, running_sum
from reelhouse.plans.sql import CURRENT_RENTALS_CTE, UNIQUE_PAYMENTS_CTE
from reelhouse.sources.tables import Tables


def statement_entries(t: Tables) -> DataFrame:
    """(customer_id, kind, id, time, amount): every fee, late fee and payment of the customers in renter.

    A rental gives its fee and late fee in one pass.  Late days cost 1.00 each; payments count negative.
    """
    rentals = (
        t.current("rental").join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
        .join(t["film"].select("film_id", "rental_duration", "rental_rate"), "film_id")
        .withColumn("late", whole_days("rental_date", "return_date") - F.col("rental_duration"))
    )

    def entry(kind, time, amount):
        return F.struct(F.lit(kind).alias("kind"), F.col(time).alias("time"), amount.cast(MONEY).alias("amount"))

    fee = entry("fee", "rental_date", F.col("rental_rate"))
    late = entry("late fee", "return_date", F.col("late"))
    charges = rentals.select(
        "customer_id", F.col("rental_id").alias("id"),
        F.explode(F.when(F.col("late") > 0, F.array(fee, late)).otherwise(F.array(fee))).alias("entry"))
    payments = t.current("payment").select(
        "customer_id", F.lit("payment").alias("kind"), F.col("payment_id").alias("id"),
        F.col("payment_date").alias("time"), (-F.col("amount")).cast(MONEY).alias("amount"))
    entries = charges.select("customer_id", "entry.kind", "id", "entry.time", "entry.amount").unionByName(payments)
    return entries.join(t["renter"].select("customer_id"), "customer_id", "left_semi")


def customer_statement(spark: SparkSession, source, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Every customer's entries with the balance after each, in order of time, kind and id.

    The last balance of a customer is their balance in :func:`reelhouse.plans.ledger.customer_balance`.
    """
    entries = statement_entries(Tables.of(spark, source))
    return running_sum(entries, "customer_id", "time", ["kind", "id"], "amount", "balance", slice_rows).select(
        "customer_id", "kind", "id", "time", "amount", "balance")


CUSTOMER_STATEMENT_SQL = f"""
WITH {CURRENT_RENTALS_CTE}, {UNIQUE_PAYMENTS_CTE},
r AS (
  SELECT cur.*, f.rental_rate, date_sub('day', cur.rental_date, cur.return_date) - f.rental_duration AS late
  FROM cur JOIN inventory i ON i.inventory_id = cur.inventory_id JOIN film f ON f.film_id = i.film_id
), entries AS (
  SELECT customer_id, 'fee' AS kind, rental_id AS id, rental_date AS time, CAST(rental_rate AS DECIMAL(15,2)) AS amount FROM r
  UNION ALL
  SELECT customer_id, 'late fee', rental_id, return_date, CAST(late AS DECIMAL(15,2)) FROM r WHERE late > 0
  UNION ALL
  SELECT customer_id, 'payment', payment_id, payment_date, CAST(-amount AS DECIMAL(15,2)) FROM pay
)
SELECT customer_id, kind, id, time, amount,
       CAST(sum(amount) OVER (PARTITION BY customer_id ORDER BY time, kind, id) AS DECIMAL(15,2)) AS balance
FROM entries WHERE customer_id IN (SELECT customer_id FROM renter)
"""
