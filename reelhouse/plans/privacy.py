"""Erasing the personal data of customers who have left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.changes import update_where
from reelhouse.plans.sql import CURRENT_RENTALS_CTE
from reelhouse.session import join, new_run_dir
from reelhouse.sources.store import materialize, read_parquet, write_parquet
from reelhouse.sources.tables import Tables

ERASED = "erased"


def _flagged(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    return df.join(keys.select(key).distinct().withColumn("_erase", F.lit(True)), key, "left").select(*df.columns, "_erase")


def erase_inactive_customers(spark: SparkSession, source, target: str | None = None, stamp: str = "2026-01-05 00:00:00") -> DataFrame:
    """Blank the names and email of inactive customers who hold no copy, and addresses only they used.

    Changed rows are stamped.  The new renter and address tables are written
    under ``target``; rows keep their keys, so rentals and payments still
    count.  Returns the new renter table.
    """
    t = Tables.of(spark, source)
    target = target or new_run_dir(spark, "erase_inactive_customers")
    time = F.lit(stamp).cast("timestamp_ntz")
    holding = t.current("rental").where("return_date IS NULL").select("customer_id")
    leaving = t["renter"].where("NOT activebool").join(holding, "customer_id", "left_anti")
    flagged = _flagged(t["renter"], leaving, "customer_id")
    renter = materialize(update_where(flagged, {"first_name": ERASED, "last_name": ERASED, "email": None}, F.col("_erase"),
                                      "last_update", time), "flagged-renter")
    write_parquet(renter.drop("_erase"), join(target, "renter"))

    used = renter.where("_erase IS NULL").select("address_id")
    for other in ("staff", "store"):
        used = used.unionByName(t[other].select("address_id"))
    unused = renter.where("_erase").select("address_id").join(used, "address_id", "left_anti")
    addresses = update_where(_flagged(t["address"], unused, "address_id"), {
        "address": "", "phone": "", "address2": None, "postal_code": None}, F.col("_erase"), "last_update", time)
    write_parquet(addresses.drop("_erase"), join(target, "address"))
    return read_parquet(spark, join(target, "renter"), t["renter"].schema)


ERASE_INACTIVE_CUSTOMERS_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
gone AS (
  SELECT customer_id FROM renter
  WHERE NOT activebool AND customer_id NOT IN (SELECT customer_id FROM cur WHERE return_date IS NULL)
)
SELECT r.customer_id, r.store_id, if(g.customer_id IS NULL, r.first_name, 'erased') AS first_name,
       if(g.customer_id IS NULL, r.last_name, 'erased') AS last_name, if(g.customer_id IS NULL, r.email, NULL) AS email,
       r.address_id, r.activebool, r.create_date,
       if(g.customer_id IS NULL, r.last_update, TIMESTAMP '2026-01-05 00:00:00') AS last_update, r.active
FROM renter r LEFT JOIN gone g ON g.customer_id = r.customer_id
"""
