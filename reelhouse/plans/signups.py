"""Taking in new customers together with their addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.changes import dense_ids, next_key
from reelhouse.schema import RENTER_DEFAULTS
from reelhouse.session import join, new_run_dir
from reelhouse.sources.store import read_parquet, write_parquet
from reelhouse.sources.tables import Tables

# What a sign-up must tell; email and postal code may be missing.
REQUIRED = ("src_id", "store_id", "first_name", "last_name", "address", "district", "city_id", "phone")


def import_customers(spark: SparkSession, source, signups: DataFrame, target: str | None = None,
                     load_time: str = "2026-01-05 00:00:00") -> DataFrame:
    """Give every complete sign-up an address row and a renter row with fresh keys, in order of src_id.

    Writes the grown renter and address tables under ``target``, and the
    incomplete sign-ups to its quarantine, with the names of what they lack.
    Returns the new renter rows with their src_id.
    """
    t = Tables.of(spark, source)
    target = target or new_run_dir(spark, "import_customers")
    time = F.lit(load_time).cast("timestamp_ntz")
    missing = F.array_compact(F.array(*(F.when(F.col(c).isNull(), c) for c in REQUIRED)))
    checked = signups.withColumn("missing", missing)
    write_parquet(checked.where(F.size("missing") > 0), join(target, "quarantine"))

    ranked = dense_ids(checked.where(F.size("missing") == 0).drop("missing"), "src_id", "rank", 1)
    ranked = ranked.withColumns({
        "customer_id": F.col("rank") + (next_key(t["renter"], "customer_id") - 1),
        "address_id": F.col("rank") + (next_key(t["address"], "address_id") - 1),
        "create_date": time.cast("date"), "last_update": time,
        **{c: F.lit(v) for c, v in RENTER_DEFAULTS.items()}})

    def rows_for(table: DataFrame) -> DataFrame:
        return ranked.select(*(
            (F.col(f.name) if f.name in ranked.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema))

    write_parquet(t["address"].unionByName(rows_for(t["address"])), join(target, "address"))
    write_parquet(ranked.select("src_id", "customer_id").join(rows_for(t["renter"]), "customer_id").select(
        "src_id", *t["renter"].columns), join(target, "new_renter"))
    new = read_parquet(spark, join(target, "new_renter"))
    write_parquet(t["renter"].unionByName(new.drop("src_id")), join(target, "renter"))
    return new
