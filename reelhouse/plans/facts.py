"""Tables built for further analysis: rental facts, film documents, stock by day and customer cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.expressions import MONEY
from reelhouse.operators.relational import lookup_nested
from reelhouse.operators.rentals import payments_per_rental
from reelhouse.plans.sql import CURRENT_RENTALS_CTE, UNIQUE_PAYMENTS_CTE
from reelhouse.session import new_run_dir
from reelhouse.sources.documents import read_collection, write_collection
from reelhouse.sources.store import ensure_not_input, read_parquet
from reelhouse.sources.tables import Tables

# A busy customer's rentals meet this many copies of the customer's location, in as many tasks.
_SPREAD = 16


def _month(c: str) -> Column:
    return F.trunc(c, "month")


def rental_facts(t: Tables) -> DataFrame:
    """One wide row per current rental; what a missing row would have told is null."""
    names = (
        t["film_category"].join(F.broadcast(t["category"].select("category_id", "name")), "category_id")
        .groupBy("film_id").agg(F.sort_array(F.collect_list("name")).alias("categories"))
    )
    copies = (
        t["inventory"].select("inventory_id", "store_id", "film_id")
        .join(t["film"].select("film_id", "title", "rental_rate"), "film_id", "left").join(names, "film_id", "left")
    )
    cities = F.broadcast(t["nation"].join(F.broadcast(t["region"]), F.col("n_regionkey") == F.col("r_regionkey"), "left").select(
        F.col("n_nationkey").cast("bigint").alias("city_id"), F.col("n_name").alias("city"), F.col("r_name").alias("country")))
    places = (
        t["renter"].select("customer_id", "address_id").join(t["address"].select("address_id", "city_id"), "address_id")
        .join(cities, "city_id").select("customer_id", "city", "country")
        .withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    )
    paid = payments_per_rental(t.current("payment")).select("rental_id", F.col("revenue").alias("paid"))
    return (
        t.current("rental").withColumn("spread", F.pmod(F.xxhash64("rental_id"), F.lit(_SPREAD)).cast("int"))
        .join(copies, "inventory_id", "left").join(places, ["customer_id", "spread"], "left").join(paid, "rental_id", "left")
        .select(
            "rental_id", _month("rental_date").alias("month"), "rental_date", "return_date", "customer_id", "staff_id",
            "store_id", "film_id", "title", "rental_rate",
            F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
            "city", "country", F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid"))
    )


def build_rental_facts(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write the rental facts in one folder per month, so that a month can be read alone, and read them back.

    Rows are gathered by month before the write; a month too large for one task is split over several.
    """
    facts = rental_facts(Tables.of(spark, source))
    target = target or new_run_dir(spark, "rental_facts")
    ensure_not_input(facts, target)
    facts.hint("rebalance", F.col("month")).write.partitionBy("month").parquet(target)
    return read_parquet(spark, target, facts.schema).select(facts.columns)


BUILD_RENTAL_FACTS_SQL = f"""
WITH {CURRENT_RENTALS_CTE}, {UNIQUE_PAYMENTS_CTE},
names AS (
  SELECT l.film_id, list(c.name ORDER BY c.name) AS categories
  FROM film_category l JOIN category c USING (category_id) GROUP BY l.film_id
), paid AS (SELECT rental_id, sum(amount) AS paid FROM pay GROUP BY rental_id)
SELECT r.rental_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month, r.rental_date, r.return_date,
       r.customer_id, r.staff_id, i.store_id, i.film_id, f.title, f.rental_rate, coalesce(names.categories, []) AS categories,
       n.n_name AS city, g.r_name AS country, CAST(coalesce(paid.paid, 0) AS DECIMAL(15,2)) AS paid
FROM cur r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id LEFT JOIN names ON names.film_id = i.film_id
LEFT JOIN renter c ON c.customer_id = r.customer_id LEFT JOIN address a ON a.address_id = c.address_id
LEFT JOIN nation n ON n.n_nationkey = a.city_id LEFT JOIN region g ON g.r_regionkey = n.n_regionkey
LEFT JOIN paid ON paid.rental_id = r.rental_id
"""


def film_documents(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write every film as one document with its categories, cast and copies per store; return the collection.

    Links to missing categories or actors are left out.  A film has few of each, so its lists are short.
    """
    t = Tables.of(spark, source)
    categories = t["film_category"].select("film_id", "category_id").join(
        F.broadcast(t["category"].select("category_id", "name")), "category_id")
    cast = t["film_actor"].select("film_id", "actor_id").join(t["actor"].drop("last_update"), "actor_id")
    stock = t["inventory"].groupBy("film_id", "store_id").agg(F.count(F.lit(1)).alias("copies"))
    films = lookup_nested(t["film"], categories, "film_id", "film_id", "categories", ["category_id", "name"])
    films = lookup_nested(films, cast, "film_id", "film_id", "actors", ["actor_id", "first_name", "last_name"])
    films = lookup_nested(films, stock, "film_id", "film_id", "stock", ["store_id", "copies"])
    target = target or new_run_dir(spark, "film_documents")
    write_collection(films, target, "film")
    return read_collection(spark, target, "film")


def customer_rental_documents(spark: SparkSession, source, width: int = 100_000) -> DataFrame:
    """One document per customer and range of ``width`` rental ids, with the customer's rentals in that range.

    However busy a customer is, no document holds more than ``width`` rentals.
    A customer without rentals has one document with an empty list and no range.
    """
    t = Tables.of(spark, source)
    nested = t.current("rental").groupBy("customer_id", F.floor(F.col("rental_id") / width).alias("id_range")).agg(
        F.array_sort(F.collect_list(F.struct("rental_id", "rental_date", "inventory_id", "return_date", "staff_id"))).alias("rentals"))
    empty = F.array().cast(nested.schema["rentals"].dataType)
    return t["renter"].select("customer_id").join(nested, "customer_id", "left").withColumn("rentals", F.coalesce("rentals", empty))


def daily_copies_out(spark: SparkSession, source, first_day: str = "2022-01-01", last_day: str = "2025-12-31") -> DataFrame:
    """Per store and day: its copies, and how many of them are out at the midnight that ends the day.

    Rentals become stretches of days.  Of those that start on one day a copy
    needs only the longest, so a copy has no more rows than the span has days.
    Overlapping stretches are then trimmed, and the daily number is a running
    sum of copies going out and coming back.
    """
    t = Tables.of(spark, source)
    first, last = (F.lit(d).cast("date") for d in (first_day, last_day))
    stretches = t.current("rental").select(
        "inventory_id", F.greatest(F.to_date("rental_date"), first).alias("start"),
        F.least(F.coalesce(F.date_sub(F.to_date("return_date"), 1), last), last).alias("end"),
    ).where("start <= end").groupBy("inventory_id", "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy("inventory_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    apart = stretches.withColumn("start", F.greatest("start", F.date_add(F.max("end").over(before), 1))).where("start <= end")
    copies = t["inventory"].select("inventory_id", "store_id")
    moves = apart.join(copies, "inventory_id").select("store_id", F.inline(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("moved")),
        F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("moved")))))
    moves = moves.groupBy("store_id", "day").agg(F.sum("moved").alias("moved"))
    calendar = copies.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "day", F.explode(F.sequence(first, last)))
    so_far = Window.partitionBy("store_id").orderBy("day")
    return calendar.join(moves, ["store_id", "day"], "left").select(
        "store_id", "day", "copies", F.sum(F.coalesce("moved", F.lit(0))).over(so_far).alias("copies_out"))


DAILY_COPIES_OUT_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
days AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
out AS (
  SELECT i.store_id, d.day, count(DISTINCT i.inventory_id) AS n
  FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN days d ON r.rental_date < d.day + INTERVAL 1 DAY
    AND coalesce(r.return_date, TIMESTAMP '9999-01-01') >= d.day + INTERVAL 1 DAY
  GROUP BY i.store_id, d.day
), stock AS (SELECT store_id, count(*) AS copies FROM inventory GROUP BY store_id)
SELECT s.store_id, d.day, s.copies, coalesce(out.n, 0) AS copies_out
FROM stock s CROSS JOIN days d LEFT JOIN out ON out.store_id = s.store_id AND out.day = d.day
"""


def customer_cohorts(spark: SparkSession, source) -> DataFrame:
    """Of the customers who first rented in one month, how many rent in each later month."""
    months = Tables.of(spark, source).current("rental").select("customer_id", _month("rental_date").alias("month")).distinct()
    counts = (
        months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"))
    )
    # Every customer of a cohort rents in its first month.
    size = F.first("customers").over(Window.partitionBy("cohort").orderBy("month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort", "month", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("share"))


CUSTOMER_COHORTS_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
started AS (SELECT customer_id, CAST(date_trunc('month', min(rental_date)) AS DATE) AS cohort FROM cur GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM started GROUP BY cohort)
SELECT s.cohort, CAST(date_trunc('month', r.rental_date) AS DATE) AS month, count(DISTINCT r.customer_id) AS customers,
       any_value(z.cohort_size) AS cohort_size, count(DISTINCT r.customer_id) / any_value(z.cohort_size) AS share
FROM cur r JOIN started s ON s.customer_id = r.customer_id JOIN sizes z ON z.cohort = s.cohort
GROUP BY s.cohort, CAST(date_trunc('month', r.rental_date) AS DATE)
"""
