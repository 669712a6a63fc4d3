"""Stock, balance and revenue questions answered for every key in one job.

The rental model's stored functions answer for one copy or one customer per
call.  Here each becomes a set operation over all keys (with optional key
filters): open rentals are found once and joined, never looked up per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.expressions import MONEY, add_days, full_name, month_three_back, whole_days
from reelhouse.operators.relational import lookup_nested
from reelhouse.operators.rentals import activity_per_copy, copy_status, open_copies
from reelhouse.operators.versions import unique_payments
from reelhouse.plans.sql import CURRENT_RENTALS_CTE, OPEN_COPIES_CTE, UNIQUE_PAYMENTS_CTE
from reelhouse.sources.tables import Tables


def _filter(df: DataFrame, **eq) -> DataFrame:
    for c, v in eq.items():
        if v is not None:
            df = df.where(F.col(c) == F.lit(v))
    return df


def inventory_in_stock(spark: SparkSession, source, inventory_id: int | None = None) -> DataFrame:
    """(inventory_id, in_stock) for every copy; a never-rented copy is in stock."""
    t = Tables.of(spark, source)
    inv = _filter(t["inventory"].select("inventory_id"), inventory_id=inventory_id)
    return copy_status(inv, t.current("rental")).select("inventory_id", (~F.col("out")).alias("in_stock"))


INVENTORY_IN_STOCK_SQL = f"""
WITH {CURRENT_RENTALS_CTE}, {OPEN_COPIES_CTE}
SELECT i.inventory_id, o.inventory_id IS NULL AS in_stock
FROM inventory i LEFT JOIN open_inv o ON o.inventory_id = i.inventory_id
"""


def film_in_stock(spark: SparkSession, source, film_id: int | None = None,
                  store_id: int | None = None) -> DataFrame:
    """Copies in stock per film and store (anti join against open rentals)."""
    t = Tables.of(spark, source)
    inv = _filter(t["inventory"], film_id=film_id, store_id=store_id)
    return inv.join(open_copies(t.current("rental")), "inventory_id", "left_anti").select(
        "film_id", "store_id", "inventory_id")


FILM_IN_STOCK_SQL = f"""
WITH {CURRENT_RENTALS_CTE}, {OPEN_COPIES_CTE}
SELECT film_id, store_id, inventory_id FROM inventory
WHERE inventory_id NOT IN (SELECT inventory_id FROM open_inv)
"""


def film_not_in_stock(spark: SparkSession, source, film_id: int | None = None,
                      store_id: int | None = None) -> DataFrame:
    """Copies currently rented out per film and store (semi join to open rentals)."""
    t = Tables.of(spark, source)
    inv = _filter(t["inventory"], film_id=film_id, store_id=store_id)
    return inv.join(open_copies(t.current("rental")), "inventory_id", "left_semi").select(
        "film_id", "store_id", "inventory_id")


FILM_NOT_IN_STOCK_SQL = f"""
WITH {CURRENT_RENTALS_CTE}, {OPEN_COPIES_CTE}
SELECT film_id, store_id, inventory_id FROM inventory
WHERE inventory_id IN (SELECT inventory_id FROM open_inv)
"""


def inventory_held_by_customer(spark: SparkSession, source) -> DataFrame:
    """(inventory_id, customer_id) of the latest open rental of each copy, else null."""
    t = Tables.of(spark, source)
    holders = (
        t.current("rental").where(F.col("return_date").isNull())
        .groupBy("inventory_id")
        .agg(F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id"))
    )
    return t["inventory"].select("inventory_id").join(holders, "inventory_id", "left")


INVENTORY_HELD_BY_CUSTOMER_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
h AS (
  SELECT inventory_id, customer_id FROM cur WHERE return_date IS NULL
  QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) = 1
)
SELECT i.inventory_id, h.customer_id FROM inventory i LEFT JOIN h ON h.inventory_id = i.inventory_id
"""


def store_film_availability(spark: SparkSession, source) -> DataFrame:
    """Per store and film: copies held, copies out and copies available."""
    t = Tables.of(spark, source)
    status = copy_status(t["inventory"].select("inventory_id", "film_id", "store_id"), t.current("rental"))
    return (
        status.groupBy("store_id", "film_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_if("out").alias("out"))
        .withColumn("available", F.col("copies") - F.col("out"))
    )


STORE_FILM_AVAILABILITY_SQL = f"""
WITH {CURRENT_RENTALS_CTE}, {OPEN_COPIES_CTE}
SELECT i.store_id, i.film_id, count(*) AS copies, count(o.inventory_id) AS out,
       count(*) - count(o.inventory_id) AS available
FROM inventory i LEFT JOIN open_inv o ON o.inventory_id = i.inventory_id
GROUP BY i.store_id, i.film_id
"""


def _rentals_with_film(t: Tables) -> DataFrame:
    """Current rentals joined to their copy and film (missing copies or films drop out)."""
    inv = t["inventory"].select("inventory_id", "film_id")
    film = t["film"].select("film_id", "rental_duration", "rental_rate", "title")
    return t.current("rental").join(inv, "inventory_id").join(film, "film_id")


def late_fees(spark: SparkSession, source, fee_per_day: str = "1.00") -> DataFrame:
    """Returned rentals kept longer than allowed, with whole days late and the fee."""
    t = Tables.of(spark, source)
    r = _rentals_with_film(t).where(F.col("return_date").isNotNull())
    kept = whole_days("rental_date", "return_date")
    out = r.select("rental_id", "customer_id", kept.alias("days_kept"), "rental_duration")
    out = out.withColumn("days_late", F.col("days_kept") - F.col("rental_duration"))
    return out.where(F.col("days_late") > 0).select(
        "rental_id", "customer_id", "days_kept", "days_late",
        (F.col("days_late").cast(MONEY) * F.lit(fee_per_day).cast("decimal(5,2)")).cast(MONEY).alias("fee"),
    )


LATE_FEES_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
k AS (
  SELECT r.rental_id, r.customer_id, date_sub('day', r.rental_date, r.return_date) AS days_kept,
         f.rental_duration
  FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE r.return_date IS NOT NULL
)
SELECT rental_id, customer_id, days_kept, days_kept - rental_duration AS days_late,
       CAST(days_kept - rental_duration AS DECIMAL(15,2)) AS fee
FROM k WHERE days_kept - rental_duration > 0
"""


DEFAULT_BALANCE_AS_OF = "2025-12-31 23:59:59"


def customer_balance(spark: SparkSession, source, as_of: str = DEFAULT_BALANCE_AS_OF) -> DataFrame:
    """Rental fees plus late fees minus payments per renter, up to ``as_of``.

    Fees and payments are aggregated per customer separately and then joined
    to renter, so the skewed house account is combined map-side first.
    """
    t = Tables.of(spark, source)
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    r = _rentals_with_film(t).where(F.col("rental_date") <= cutoff)
    days = whole_days("rental_date", "return_date")
    late = F.when(F.col("return_date").isNull(), F.lit(0)).otherwise(
        F.greatest(days - F.col("rental_duration"), F.lit(0)))
    fees = r.groupBy("customer_id").agg(
        F.sum("rental_rate").cast(MONEY).alias("rental_fees"),
        F.sum(late).cast(MONEY).alias("late_fees"),
    )
    paid = (
        t.current("payment").where(F.col("payment_date") <= cutoff)
        .groupBy("customer_id").agg(F.sum("amount").cast(MONEY).alias("payments"))
    )
    zero = F.lit(0).cast(MONEY)
    out = (
        t["renter"].select("customer_id")
        .join(fees, "customer_id", "left").join(paid, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("rental_fees", zero).alias("rental_fees"),
            F.coalesce("late_fees", zero).alias("late_fees"),
            F.coalesce("payments", zero).alias("payments"),
        )
    )
    return out.withColumn(
        "balance", (F.col("rental_fees") + F.col("late_fees") - F.col("payments")).cast(MONEY))


CUSTOMER_BALANCE_SQL = f"""
WITH {CURRENT_RENTALS_CTE}, {UNIQUE_PAYMENTS_CTE},
fees AS (
  SELECT r.customer_id, sum(f.rental_rate) AS rental_fees,
         sum(CASE WHEN r.return_date IS NULL THEN 0
                  ELSE greatest(date_sub('day', r.rental_date, r.return_date) - f.rental_duration, 0) END) AS late_fees
  FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE r.rental_date <= TIMESTAMP '2025-12-31 23:59:59'
  GROUP BY r.customer_id
), paid AS (
  SELECT customer_id, sum(amount) AS payments FROM pay
  WHERE payment_date <= TIMESTAMP '2025-12-31 23:59:59' GROUP BY customer_id
)
SELECT c.customer_id,
       CAST(coalesce(fees.rental_fees, 0) AS DECIMAL(15,2)) AS rental_fees,
       CAST(coalesce(fees.late_fees, 0) AS DECIMAL(15,2)) AS late_fees,
       CAST(coalesce(paid.payments, 0) AS DECIMAL(15,2)) AS payments,
       CAST(coalesce(fees.rental_fees, 0) + coalesce(fees.late_fees, 0) - coalesce(paid.payments, 0)
            AS DECIMAL(15,2)) AS balance
FROM renter c LEFT JOIN fees ON fees.customer_id = c.customer_id
LEFT JOIN paid ON paid.customer_id = c.customer_id
"""


def rewards_report(spark: SparkSession, source, as_of: str | dt.date = "2025-12-15",
                   min_monthly_purchases: int = 3, min_dollar_amount_purchased: str = "20.00") -> DataFrame:
    """Renters whose payment count and total in the month three months back exceed both thresholds."""
    if int(min_monthly_purchases) <= 0:
        raise ValueError("min_monthly_purchases must be greater than 0")
    if float(min_dollar_amount_purchased) <= 0:
        raise ValueError("min_dollar_amount_purchased must be greater than 0")
    t = Tables.of(spark, source)
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    first, last = month_three_back(day)
    # A plain time range reaches the scan; repeats are identical, so they may be removed after it.
    start, end = (F.lit(str(d)).cast("timestamp_ntz") for d in (first, last + dt.timedelta(days=1)))
    in_month = unique_payments(t["payment"].where((F.col("payment_date") >= start) & (F.col("payment_date") < end)))
    qualifying = (
        in_month.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
        .where((F.col("n") > min_monthly_purchases)
               & (F.col("total") > F.lit(str(min_dollar_amount_purchased)).cast("decimal(15,2)")))
        .select("customer_id")
    )
    return t["renter"].join(qualifying, "customer_id", "left_semi")


REWARDS_REPORT_SQL = f"""
WITH {UNIQUE_PAYMENTS_CTE},
q AS (
  SELECT customer_id FROM pay
  WHERE CAST(payment_date AS DATE) BETWEEN DATE '2025-09-01' AND DATE '2025-09-30'
  GROUP BY customer_id HAVING count(*) > 3 AND sum(amount) > 20.00
)
SELECT * FROM renter WHERE customer_id IN (SELECT customer_id FROM q)
"""


def store_scorecard(spark: SparkSession, source) -> DataFrame:
    """One row per store: copies, current rentals, copies out and revenue of its copies."""
    t = Tables.of(spark, source)
    status = copy_status(t["inventory"].select("inventory_id", "store_id"), t.current("rental"))
    stock = status.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_if("out").alias("copies_out"))
    activity = (
        activity_per_copy(t.current("payment"), t.current("rental"))
        .join(t["inventory"].select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id").agg(F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue"))
    )
    zero = F.lit(0)
    return (
        t["store"].select("store_id")
        .join(stock, "store_id", "left").join(activity, "store_id", "left")
        .select(
            "store_id",
            F.coalesce("copies", zero).cast("bigint").alias("copies"),
            F.coalesce("rentals", zero).cast("bigint").alias("rentals"),
            F.coalesce("copies_out", zero).cast("bigint").alias("copies_out"),
            F.coalesce("revenue", zero).cast(MONEY).alias("revenue"),
        )
    )


STORE_SCORECARD_SQL = f"""
WITH {CURRENT_RENTALS_CTE}, {UNIQUE_PAYMENTS_CTE}, {OPEN_COPIES_CTE},
stock AS (
  SELECT i.store_id, count(*) AS copies, count(o.inventory_id) AS copies_out
  FROM inventory i LEFT JOIN open_inv o ON o.inventory_id = i.inventory_id GROUP BY i.store_id
), rents AS (
  SELECT i.store_id, count(*) AS rentals FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id
  GROUP BY i.store_id
), rev AS (
  SELECT i.store_id, sum(p.amount) AS revenue FROM pay p JOIN cur r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY i.store_id
)
SELECT s.store_id, coalesce(stock.copies, 0) AS copies, coalesce(rents.rentals, 0) AS rentals,
       coalesce(stock.copies_out, 0) AS copies_out,
       CAST(coalesce(rev.revenue, 0) AS DECIMAL(15,2)) AS revenue
FROM store s LEFT JOIN stock ON stock.store_id = s.store_id
LEFT JOIN rents ON rents.store_id = s.store_id LEFT JOIN rev ON rev.store_id = s.store_id
"""


DEFAULT_OVERDUE_AS_OF = "2026-01-01 00:00:00"


def overdue_rentals(spark: SparkSession, source, as_of: str = DEFAULT_OVERDUE_AS_OF) -> DataFrame:
    """Open rentals past their due date, with customer name, phone and film title."""
    t = Tables.of(spark, source)
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    r = _rentals_with_film(t).where(F.col("return_date").isNull())
    r = r.withColumn("due_date", add_days("rental_date", "rental_duration")).where(F.col("due_date") < cutoff)
    renter = t["renter"].select("customer_id", "address_id",
                                full_name("first_name", "last_name").alias("customer"))
    phones = t["address"].select("address_id", "phone")
    return (
        r.join(renter, "customer_id", "left").join(phones, "address_id", "left")
        .select("rental_id", "customer_id", "customer", "phone", "title", "rental_date", "due_date",
                whole_days(F.col("due_date"), cutoff).alias("days_overdue"))
    )


OVERDUE_RENTALS_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
o AS (
  SELECT r.rental_id, r.customer_id, f.title, r.rental_date,
         r.rental_date + f.rental_duration * INTERVAL 1 DAY AS due_date
  FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE r.return_date IS NULL
)
SELECT o.rental_id, o.customer_id, c.first_name || ' ' || c.last_name AS customer, a.phone, o.title,
       o.rental_date, o.due_date, date_sub('day', o.due_date, TIMESTAMP '2026-01-01 00:00:00') AS days_overdue
FROM o LEFT JOIN renter c ON c.customer_id = o.customer_id
LEFT JOIN address a ON a.address_id = c.address_id
WHERE o.due_date < TIMESTAMP '2026-01-01 00:00:00'
"""


def unpaid_rentals(spark: SparkSession, source) -> DataFrame:
    """Returned current rentals that no payment row names."""
    t = Tables.of(spark, source)
    returned = t.current("rental").where(F.col("return_date").isNotNull())
    paid = t["payment"].select("rental_id")
    return returned.join(paid, "rental_id", "left_anti").select(
        "rental_id", "customer_id", "rental_date", "return_date")


UNPAID_RENTALS_SQL = f"""
WITH {CURRENT_RENTALS_CTE}
SELECT rental_id, customer_id, rental_date, return_date FROM cur
WHERE return_date IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM payment)
"""


def never_rented_copies(spark: SparkSession, source) -> DataFrame:
    """Inventory rows that no rental row (any version) names."""
    t = Tables.of(spark, source)
    return t["inventory"].select("inventory_id", "film_id", "store_id").join(
        t["rental"].select("inventory_id"), "inventory_id", "left_anti")


NEVER_RENTED_COPIES_SQL = """
SELECT inventory_id, film_id, store_id FROM inventory
WHERE inventory_id NOT IN (SELECT inventory_id FROM rental)
"""


def monthly_store_revenue(spark: SparkSession, source) -> DataFrame:
    """Payments and exact revenue per owning store and calendar month."""
    t = Tables.of(spark, source)
    pay = t.current("payment").select("rental_id", "amount", F.trunc(F.to_date("payment_date"), "month").alias("month"))
    rentals = t.current("rental").select("rental_id", "inventory_id")
    # A rental has hardly more than one payment a month, so nothing is gained by adding these up first.
    per_copy = pay.join(rentals, "rental_id").groupBy("inventory_id", "month").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))
    return (
        per_copy.join(t["inventory"].select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id", "month")
        .agg(F.sum("payments").cast("bigint").alias("payments"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )


MONTHLY_STORE_REVENUE_SQL = f"""
WITH {CURRENT_RENTALS_CTE}, {UNIQUE_PAYMENTS_CTE}
SELECT i.store_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(15,2)) AS revenue
FROM pay p JOIN cur r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY i.store_id, month
"""


def category_rentals_and_sales(spark: SparkSession, source) -> DataFrame:
    """Per category id: rentals and payments of its films, zero for categories with none."""
    t = Tables.of(spark, source)
    per_film = (
        activity_per_copy(t.current("payment"), t.current("rental"))
        .join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id").agg(F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue"))
        .join(t["film"].select("film_id"), "film_id", "left_semi")
    )
    per_cat = (
        per_film.join(t["film_category"].select("film_id", "category_id"), "film_id")
        .groupBy("category_id").agg(F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue"))
    )
    return (
        t["category"].select("category_id", "name").join(per_cat, "category_id", "left")
        .select("category_id", "name",
                F.coalesce("rentals", F.lit(0)).cast("bigint").alias("total_rentals"),
                F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("total_sales"))
    )


CATEGORY_RENTALS_AND_SALES_SQL = f"""
WITH {CURRENT_RENTALS_CTE}, {UNIQUE_PAYMENTS_CTE},
rc AS (
  SELECT fc.category_id, count(*) AS n FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id JOIN film_category fc ON fc.film_id = f.film_id
  GROUP BY fc.category_id
), sc AS (
  SELECT fc.category_id, sum(p.amount) AS s FROM pay p JOIN cur r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id JOIN film_category fc ON fc.film_id = f.film_id
  GROUP BY fc.category_id
)
SELECT c.category_id, c.name, coalesce(rc.n, 0) AS total_rentals,
       CAST(coalesce(sc.s, 0) AS DECIMAL(15,2)) AS total_sales
FROM category c LEFT JOIN rc ON rc.category_id = c.category_id LEFT JOIN sc ON sc.category_id = c.category_id
"""


# rental_ids per sorted piece of a customer's array (see lookup_nested's chunk_width).
NESTED_RENTAL_ID_RANGE = 1_000_000


def customer_rentals_nested(spark: SparkSession, source, chunk_width: int | None = NESTED_RENTAL_ID_RANGE) -> DataFrame:
    """Each renter with its current rentals embedded as an array sorted by rental_id.

    The arrays are sorted in rental_id ranges first, so the house account's
    large array is sorted by many tasks and only concatenated by one.
    """
    t = Tables.of(spark, source)
    cur = t.current("rental").select(
        "customer_id", "rental_id", "rental_date", "inventory_id", "return_date", "staff_id")
    return lookup_nested(t["renter"].select("customer_id"), cur, "customer_id", "customer_id", "rentals",
                         ["rental_id", "rental_date", "inventory_id", "return_date", "staff_id"],
                         chunk_width=chunk_width)

