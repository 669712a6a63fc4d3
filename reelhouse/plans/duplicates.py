"""Customers who signed up more than once under slightly different names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import plain_name, shortened
from reelhouse.sources.store import materialize

_PLACE = ["city_id", "district"]
# Customers whose names' forms are made in one task.
_NAMES_PER_TASK = 20_000


def match_duplicate_customers(renter: DataFrame, address: DataFrame, max_distance: int = 2) -> DataFrame:
    """(customer_id, duplicate_id, distance): pairs in one city and district whose names differ by few edits.

    Different names of a place are compared once, however many customers bear
    them, and only if they become equal by taking out up to ``max_distance``
    characters from each; no pair within the distance is missed.  So the work
    follows the number of similar names, not the size of a district.
    A customer without an address row or a name matches nothing.
    """
    named = materialize(
        renter.where("first_name IS NOT NULL AND last_name IS NOT NULL")
        .select("customer_id", "address_id", plain_name(F.col("first_name"), F.col("last_name")).alias("name"))
        .join(address.select("address_id", *_PLACE).hint("merge"), "address_id").select("customer_id", *_PLACE, "name").distinct(), "names")
    names = named.select(*_PLACE, "name").repartition(named.count() // _NAMES_PER_TASK + 1, *_PLACE, "name").distinct()
    # Hashes are enough to find candidates: the distance decides.  A name has a hundred forms and more, which the
    # size of the table does not tell, so they must not be sent whole to every task.
    forms = names.select(*_PLACE, "name", F.explode(F.transform(shortened(F.col("name"), max_distance), lambda s: F.xxhash64(s))).alias("form"))
    similar = (
        forms.join(forms.withColumnRenamed("name", "other").hint("merge"), [*_PLACE, "form"]).where("name <= other")
        .select(*_PLACE, "name", "other").distinct()
        .withColumn("distance", F.levenshtein("name", "other")).where(F.col("distance") <= max_distance)
    )
    pairs = similar.join(named.withColumnRenamed("customer_id", "a").hint("merge"), [*_PLACE, "name"]).join(
        named.select(F.col("customer_id").alias("b"), *_PLACE, F.col("name").alias("other")).hint("merge"), [*_PLACE, "other"])
    # Customers of the same name meet in both orders.
    return pairs.where((F.col("name") < F.col("other")) | (F.col("a") < F.col("b"))).select(
        F.least("a", "b").alias("customer_id"), F.greatest("a", "b").alias("duplicate_id"), F.col("distance").cast("int")).where(
        "customer_id < duplicate_id")
