"""Catalogue, revenue and ranking reports.

Each report is a function ``(spark, source, **params) -> DataFrame`` where
``source`` is a folder of Parquet tables or a :class:`Tables`.  Rankings break
ties by ascending key so results are deterministic; names are looked up after
the ranking (top-k before join), so the dimension join touches k rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.expressions import MONEY
from reelhouse.operators.relational import page_rows, top_k
from reelhouse.operators.rentals import rentals_per_copy
from reelhouse.plans.sql import CURRENT_RENTALS_CTE, UNIQUE_PAYMENTS_CTE
from reelhouse.sources.tables import Tables


def catalog_totals(spark: SparkSession, source) -> DataFrame:
    """One row: number of film rows and of inventory rows (one scan each, no join)."""
    t = Tables.of(spark, source)
    films = t["film"].select(F.lit(1).alias("f"), F.lit(0).alias("i"))
    copies = t["inventory"].select(F.lit(0).alias("f"), F.lit(1).alias("i"))
    both = films.unionByName(copies)
    return both.agg(
        F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("total_films"),
        F.coalesce(F.sum("i"), F.lit(0)).cast("bigint").alias("total_inventory"),
    )


CATALOG_TOTALS_SQL = """
SELECT (SELECT count(*) FROM film) AS total_films,
       (SELECT count(*) FROM inventory) AS total_inventory
"""


def films_per_store(spark: SparkSession, source, by: str = "title") -> DataFrame:
    """Distinct film titles (or film ids, ``by='film_id'``) held per store.

    Copies are first reduced to distinct (store, film) pairs, so the join to
    film sees one row per pair rather than one per copy.
    """
    t = Tables.of(spark, source)
    pairs = t["inventory"].select("store_id", "film_id").distinct()
    films = t["film"].select("film_id", "title")
    joined = pairs.join(films, "film_id")
    return joined.groupBy("store_id").agg(F.count_distinct(by).alias("films_per_store"))


FILMS_PER_STORE_SQL = """
SELECT i.store_id, count(DISTINCT f.title) AS films_per_store
FROM inventory i JOIN film f ON f.film_id = i.film_id
GROUP BY i.store_id
"""


def top_actors(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k actors with the most film_actor rows, ties by smaller actor_id."""
    t = Tables.of(spark, source)
    counts = t["film_actor"].groupBy("actor_id").agg(F.count(F.lit(1)).alias("film_count"))
    ranked = top_k(counts, k, [F.desc("film_count"), F.asc("actor_id")])
    names = t["actor"].select("actor_id", "first_name", "last_name")
    return (
        ranked.join(names, "actor_id", "left")
        .select("actor_id", "first_name", "last_name", "film_count")
        .orderBy(F.desc("film_count"), "actor_id")
    )


TOP_ACTORS_SQL = """
WITH c AS (
  SELECT actor_id, count(*) AS film_count FROM film_actor GROUP BY actor_id
  ORDER BY film_count DESC, actor_id LIMIT 10
)
SELECT c.actor_id, a.first_name, a.last_name, c.film_count
FROM c LEFT JOIN actor a ON a.actor_id = c.actor_id
"""


def revenue_per_staff(spark: SparkSession, source) -> DataFrame:
    """Exact payment totals per staff member, largest first, with names."""
    t = Tables.of(spark, source)
    totals = (
        t.current("payment").groupBy("staff_id")
        .agg(F.sum("amount").cast(MONEY).alias("total_revenue"))
    )
    staff = t["staff"].select("staff_id", "first_name", "last_name")
    return (
        totals.join(staff, "staff_id", "left")
        .select("staff_id", "first_name", "last_name", "total_revenue")
        .orderBy(F.desc("total_revenue"), "staff_id")
    )


REVENUE_PER_STAFF_SQL = f"""
WITH {UNIQUE_PAYMENTS_CTE}
SELECT p.staff_id, s.first_name, s.last_name, CAST(sum(p.amount) AS DECIMAL(15,2)) AS total_revenue
FROM pay p LEFT JOIN staff s ON s.staff_id = p.staff_id
GROUP BY p.staff_id, s.first_name, s.last_name
"""


def top_customers_by_rentals(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k customers with the most current rentals, with names (null if unknown)."""
    t = Tables.of(spark, source)
    counts = t.current("rental").groupBy("customer_id").agg(F.count(F.lit(1)).alias("rental_count"))
    ranked = top_k(counts, k, [F.desc("rental_count"), F.asc("customer_id")])
    names = t["renter"].select("customer_id", "first_name", "last_name")
    return (
        ranked.join(names, "customer_id", "left")
        .select("customer_id", "first_name", "last_name", "rental_count")
        .orderBy(F.desc("rental_count"), "customer_id")
    )


TOP_CUSTOMERS_BY_RENTALS_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
c AS (
  SELECT customer_id, count(*) AS rental_count FROM cur GROUP BY customer_id
  ORDER BY rental_count DESC, customer_id LIMIT 10
)
SELECT c.customer_id, r.first_name, r.last_name, c.rental_count
FROM c LEFT JOIN renter r ON r.customer_id = c.customer_id
"""


def top_customers_by_spending(spark: SparkSession, source, k: int = 10, join_first: bool = False) -> DataFrame:
    """The k customers who paid the most, with name and home store.

    By default the ranking comes first and customers missing from renter are
    then dropped (fewer than k rows can result); ``join_first=True`` ranks only
    known customers.
    """
    t = Tables.of(spark, source)
    totals = t.current("payment").groupBy("customer_id").agg(
        F.sum("amount").cast(MONEY).alias("total_spent"))
    renter = t["renter"].select("customer_id", "first_name", "last_name", "store_id")
    order = [F.desc("total_spent"), F.asc("customer_id")]
    if join_first:
        ranked = top_k(totals.join(renter, "customer_id"), k, order)
    else:
        ranked = top_k(totals, k, order).join(renter, "customer_id")
    return ranked.select("customer_id", "first_name", "last_name", "store_id", "total_spent").orderBy(*order)


TOP_CUSTOMERS_BY_SPENDING_SQL = f"""
WITH {UNIQUE_PAYMENTS_CTE},
s AS (
  SELECT customer_id, CAST(sum(amount) AS DECIMAL(15,2)) AS total_spent FROM pay GROUP BY customer_id
  ORDER BY total_spent DESC, customer_id LIMIT 10
)
SELECT s.customer_id, r.first_name, r.last_name, r.store_id, s.total_spent
FROM s JOIN renter r ON r.customer_id = s.customer_id
"""


def film_rental_counts(t: Tables) -> DataFrame:
    """(film_id, total_rentals) over current rentals of existing copies of existing films."""
    per_copy = rentals_per_copy(t.current("rental"))
    per_film = (
        per_copy.join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id").agg(F.sum("rentals").alias("total_rentals"))
    )
    return per_film.join(t["film"].select("film_id"), "film_id", "left_semi")


def most_rented_films(spark: SparkSession, source, k: int | None = 10) -> DataFrame:
    """The k films with the most current rentals (all copies), ties by film_id.

    Rentals are counted per copy, then per film, and only then joined to film:
    the joins see one row per copy and per film, not one per rental.
    """
    t = Tables.of(spark, source)
    ranked = top_k(film_rental_counts(t), k, [F.desc("total_rentals"), F.asc("film_id")])
    return (
        ranked.join(t["film"].select("film_id", "title"), "film_id")
        .select("film_id", "title", "total_rentals")
        .orderBy(F.desc("total_rentals"), "film_id")
    )


MOST_RENTED_FILMS_SQL = f"""
WITH {CURRENT_RENTALS_CTE}
SELECT f.film_id, f.title, count(*) AS total_rentals
FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
GROUP BY f.film_id, f.title
ORDER BY total_rentals DESC, f.film_id LIMIT 10
"""


def top_categories(spark: SparkSession, source, k: int = 3, by: str = "name") -> DataFrame:
    """The k categories with the most current rentals.

    A rental counts once per category row of its film.  ``by='name'`` merges
    ids that share a name exactly as stored; ``by='category_id'`` keeps ids
    apart (then the result carries ``category_id``).
    """
    t = Tables.of(spark, source)
    per_film = film_rental_counts(t)
    links = t["film_category"].select("film_id", "category_id")
    per_cat = per_film.join(links, "film_id").groupBy("category_id").agg(
        F.sum("total_rentals").alias("total_rentals"))
    cats = F.broadcast(t["category"].select("category_id", F.col("name").alias("category")))
    joined = per_cat.join(cats, "category_id")
    if by == "name":
        grouped = joined.groupBy("category").agg(F.sum("total_rentals").cast("bigint").alias("total_rentals"))
        order = [F.desc("total_rentals"), F.asc("category")]
        return top_k(grouped, k, order).select("category", "total_rentals")
    grouped = joined.select("category_id", "category", F.col("total_rentals").cast("bigint"))
    return top_k(grouped, k, [F.desc("total_rentals"), F.asc("category_id")])


TOP_CATEGORIES_SQL = f"""
WITH {CURRENT_RENTALS_CTE}
SELECT c.name AS category, count(*) AS total_rentals
FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
JOIN film_category fc ON fc.film_id = f.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY c.name
ORDER BY total_rentals DESC, category LIMIT 3
"""


def staff_credentials(spark: SparkSession, source) -> DataFrame:
    """Each staff member's id, name and stored password hash."""
    t = Tables.of(spark, source)
    return t["staff"].select("staff_id", "first_name", "last_name", "password")


STAFF_CREDENTIALS_SQL = "SELECT staff_id, first_name, last_name, password FROM staff"


def copies_per_store(spark: SparkSession, source) -> DataFrame:
    """Inventory copies (not distinct films) per store, copies of missing films dropped."""
    t = Tables.of(spark, source)
    inv = t["inventory"].join(t["film"].select("film_id"), "film_id", "left_semi")
    return inv.groupBy("store_id").agg(F.count(F.lit(1)).alias("total_films"))


COPIES_PER_STORE_SQL = """
SELECT i.store_id, count(*) AS total_films
FROM inventory i JOIN film f ON f.film_id = i.film_id
GROUP BY i.store_id
"""


def short_films(film: DataFrame, max_length: int = 60) -> DataFrame:
    """Films strictly shorter than ``max_length`` minutes; a null length is not short."""
    return film.where(F.col("length") < max_length)


def short_film_count(spark: SparkSession, source, max_length: int = 60) -> DataFrame:
    """One row: the number of films shorter than ``max_length`` minutes."""
    t = Tables.of(spark, source)
    return short_films(t["film"], max_length).agg(F.count(F.lit(1)).alias("short_films"))


SHORT_FILM_COUNT_SQL = "SELECT count(*) AS short_films FROM film WHERE length < 60"


def short_film_rentals(spark: SparkSession, source, max_length: int = 60) -> DataFrame:
    """One row: current rentals of copies of films shorter than ``max_length``."""
    t = Tables.of(spark, source)
    short = short_films(t["film"], max_length).select("film_id")
    copies = t["inventory"].select("inventory_id", "film_id").join(short, "film_id", "left_semi")
    counted = rentals_per_copy(t.current("rental")).join(copies, "inventory_id", "left_semi")
    return counted.agg(F.coalesce(F.sum("rentals"), F.lit(0)).cast("bigint").alias("total_short_film_rentals"))


SHORT_FILM_RENTALS_SQL = f"""
WITH {CURRENT_RENTALS_CTE}
SELECT count(*) AS total_short_film_rentals
FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
WHERE f.length < 60
"""


def customer_preview(spark: SparkSession, source, offset: int = 0, limit: int = 10) -> DataFrame:
    """A page of the customer list view, ordered by customer id."""
    from reelhouse.plans.views import customer_list

    return page_rows(customer_list(spark, source), [F.asc("id")], offset, limit)
