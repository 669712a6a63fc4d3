"""Continuous jobs over the arriving rental and payment extracts.

The extracts are read as append-only file streams.  Progress lives in the
query's checkpoint folder, so a restarted query continues where it stopped:
no file is read twice and none is skipped.  Late rows are never dropped, so no
watermark is set; deduplication state therefore holds every key seen (use the
RocksDB state store for large state, see :func:`reelhouse.session.build_session`).

Results are written with ``foreachBatch``.  Small aggregate results are
written as one complete version per micro-batch, numbered by batch id; the
current rental table is upserted in rental_id ranges, rewriting only the
ranges a batch touches.  A batch that is replayed after a failure finds its
version already finished and does nothing, which makes the sinks idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions.expressions import MONEY
from reelhouse.schema import TABLE_SCHEMAS
from reelhouse.session import join, new_run_dir
from reelhouse.sources import bucketed
from reelhouse.sources.store import read_parquet, write_parquet
from reelhouse.sources.versioned import latest_version_path, next_version_path


def table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table folder, or over one Parquet file given by path."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path.rstrip("/"))).parquet(
            str(hpath.getParent().toString()))
    return reader.parquet(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, batch_fn, checkpoint: str, output_mode: str, once: bool, name: str) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    writer = writer.queryName(name)
    return writer.trigger(availableNow=True).start() if once else writer.start()


def _versioned_sink(table: str):
    """foreachBatch function writing the totals as the next version of ``table``; a replay writes the same again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, next_version_path(batch.sparkSession, table))

    return write


def rental_upsert_stream(spark: SparkSession, source_path: str, table: str, checkpoint: str,
                         once: bool = True, max_files_per_trigger: int | None = None,
                         width: int = bucketed.DEFAULT_WIDTH,
                         compact_every: int | None = None) -> StreamingQuery:
    """Start a stream that upserts each micro-batch of rental rows into the current table.

    Per rental_id the row with the greatest last_update wins, so a version
    arriving after a newer one changes nothing, and neither does a repeat.
    With ``compact_every`` = n, every n-th batch also compacts the table into
    one full version (:func:`reelhouse.sources.bucketed.compact`), so the
    versions a batch must look through stay fewer than n however long the
    stream runs.  Compaction copies the whole table, so n is best set to
    hundreds of batches on a large table.
    """
    rows = table_stream(spark, source_path, TABLE_SCHEMAS["rental"], max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        bucketed.upsert(batch.sparkSession, table, batch, "rental_id", "last_update", width)
        if compact_every and (batch_id + 1) % compact_every == 0:
            bucketed.compact(batch.sparkSession, table, TABLE_SCHEMAS["rental"])

    return _start(rows, merge, checkpoint, "append", once, "rental_upsert")


def daily_store_rentals_stream(spark: SparkSession, source_path: str, inventory: DataFrame, table: str,
                               checkpoint: str, once: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream counting distinct rentals per owning store and rental day.

    Each rental_id counts once (streaming deduplication state); the store is
    looked up in the static inventory table per micro-batch.
    """
    rows = table_stream(spark, source_path, TABLE_SCHEMAS["rental"], max_files_per_trigger)
    first_seen = rows.select("rental_id", "inventory_id", "rental_date").dropDuplicates(["rental_id"])
    counts = (
        first_seen.join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id", F.to_date("rental_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("rentals"))
    )
    return _start(counts, _versioned_sink(table), checkpoint, "complete", once, "daily_store_rentals")


def staff_revenue_stream(spark: SparkSession, source_path: str, table: str, checkpoint: str,
                         once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream totalling payments per staff member, each payment_id once."""
    rows = table_stream(spark, source_path, TABLE_SCHEMAS["payment"], max_files_per_trigger)
    totals = (
        rows.select("payment_id", "staff_id", "amount").dropDuplicates(["payment_id"])
        .groupBy("staff_id").agg(F.sum("amount").cast(MONEY).alias("total_revenue"))
    )
    return _start(totals, _versioned_sink(table), checkpoint, "complete", once, "staff_revenue")


def payment_matches(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Per rental_id of either stream: its payments so far, their sum, and whether the rental is known.

    ``seen`` grows with every new fact about a rental, so the row with the greatest one is the newest.
    """
    known = rentals.select("rental_id", F.lit(None).cast("bigint").alias("payment_id"), F.lit(None).cast(MONEY).alias("amount"))
    facts = known.unionByName(payments.select("rental_id", "payment_id", F.col("amount").cast(MONEY).alias("amount")))
    return facts.dropDuplicates(["rental_id", "payment_id"]).groupBy("rental_id").agg(
        F.count("payment_id").alias("payments"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("paid"),
        F.max(F.col("payment_id").isNull()).alias("known"), F.count(F.lit(1)).alias("seen"))


def payment_match_stream(spark: SparkSession, rental_path: str, payment_path: str, table: str, checkpoint: str,
                         once: bool = True, max_files_per_trigger: int | None = None,
                         width: int = bucketed.DEFAULT_WIDTH) -> StreamingQuery:
    """Start a stream matching payments with rentals, whichever arrives first.

    Only rentals that a micro-batch tells something new about are upserted into the table.
    """
    rentals, payments = (
        table_stream(spark, path, TABLE_SCHEMAS[name], max_files_per_trigger)
        for name, path in (("rental", rental_path), ("payment", payment_path)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        bucketed.upsert(batch.sparkSession, table, batch, "rental_id", "seen", width)

    return _start(payment_matches(rentals, payments), merge, checkpoint, "update", once, "payment_matches")


def payment_deadlines(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Per rental_id of either stream: its current version, and its first and last payment so far.

    Repeated and late rows change none of these; ``seen`` grows with every row, so the row with the greatest one is the newest.
    """
    version = F.struct("last_update", "customer_id", "rental_date")
    facts = rentals.select("rental_id", version.alias("version"), F.lit(None).cast("timestamp_ntz").alias("paid")).unionByName(
        payments.select("rental_id", F.col("payment_date").alias("paid")), allowMissingColumns=True)
    return facts.groupBy("rental_id").agg(
        F.max("version").alias("version"), F.min("paid").alias("first_paid"), F.max("paid").alias("last_paid"),
        F.count(F.lit(1)).alias("seen")).select("rental_id", "version.customer_id", "version.rental_date", "first_paid", "last_paid", "seen")


def unpaid_alert_stream(spark: SparkSession, rental_path: str, payment_path: str, table: str, checkpoint: str,
                        once: bool = True, max_files_per_trigger: int | None = None,
                        width: int = bucketed.DEFAULT_WIDTH) -> StreamingQuery:
    """Start a stream that keeps the table :func:`unpaid_alerts` reads, whichever of rentals and payments runs ahead."""
    rentals, payments = (
        table_stream(spark, path, TABLE_SCHEMAS[name], max_files_per_trigger)
        for name, path in (("rental", rental_path), ("payment", payment_path)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        bucketed.upsert(batch.sparkSession, table, batch, "rental_id", "seen", width)

    return _start(payment_deadlines(rentals, payments), merge, checkpoint, "update", once, "unpaid_alerts")


def unpaid_alerts(spark: SparkSession, table: str, hours: int = 48) -> DataFrame:
    """The alerts as of now: rentals not paid within ``hours`` of their start, and when they were paid after all.

    Time is told by the latest payment of any rental, so a rental due later is not decided yet.
    """
    known = bucketed.read_current(
        spark, table, "rental_id bigint, customer_id bigint, rental_date timestamp_ntz, first_paid timestamp_ntz, last_paid timestamp_ntz")
    now = F.lit(known.agg(F.max("last_paid")).first()[0]).cast("timestamp_ntz")
    due = F.col("rental_date") + F.expr(f"INTERVAL {int(hours)} HOURS")
    return known.withColumn("due", due).where((F.col("due") < now) & (F.col("first_paid").isNull() | (F.col("first_paid") > F.col("due")))).select(
        "rental_id", "customer_id", "due", F.col("first_paid").alias("settled"))


def _current(spark: SparkSession, table: str, schema) -> DataFrame:
    prev = latest_version_path(spark, table)
    if prev is None:
        return spark.createDataFrame([], schema)
    return read_parquet(spark, prev)


def _table_path(source: str, name: str) -> str:
    return join(source, f"{name}.parquet")


def stream_rental_upsert(spark: SparkSession, source: str, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None, width: int = bucketed.DEFAULT_WIDTH,
                         compact_every: int | None = None) -> DataFrame:
    """Run the rental upsert stream over everything available and return the current table.

    Calling it again with the same ``run_dir`` resumes from the checkpoint.
    """
    run_dir = run_dir or new_run_dir(spark, "stream_rental_upsert")
    table = join(run_dir, "rental")
    _run(rental_upsert_stream(spark, _table_path(source, "rental"), table, join(run_dir, "_checkpoint"),
                              max_files_per_trigger=max_files_per_trigger, width=width,
                              compact_every=compact_every))
    return bucketed.read_current(spark, table, TABLE_SCHEMAS["rental"])


def stream_daily_store_rentals(spark: SparkSession, source: str, run_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily store rental count over everything available and return the counts."""
    run_dir = run_dir or new_run_dir(spark, "stream_daily_store_rentals")
    table = join(run_dir, "daily_store_rentals")
    inventory = spark.read.schema(TABLE_SCHEMAS["inventory"]).parquet(_table_path(source, "inventory"))
    _run(daily_store_rentals_stream(spark, _table_path(source, "rental"), inventory, table,
                                    join(run_dir, "_checkpoint"), max_files_per_trigger=max_files_per_trigger))
    return _current(spark, table, "store_id bigint, day date, rentals bigint")


def stream_revenue_by_staff(spark: SparkSession, source: str, run_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the staff revenue stream over everything available and return the totals."""
    run_dir = run_dir or new_run_dir(spark, "stream_revenue_by_staff")
    table = join(run_dir, "revenue_by_staff")
    _run(staff_revenue_stream(spark, _table_path(source, "payment"), table, join(run_dir, "_checkpoint"),
                              max_files_per_trigger=max_files_per_trigger))
    return _current(spark, table, "staff_id bigint, total_revenue decimal(15,2)")


def stream_reconcile_payments(spark: SparkSession, source: str, run_dir: str | None = None,
                              max_files_per_trigger: int | None = None, width: int = bucketed.DEFAULT_WIDTH) -> DataFrame:
    """Match all payments and rentals available; tell what each rental was paid and which payments name an unknown one."""
    run_dir = run_dir or new_run_dir(spark, "stream_reconcile_payments")
    table = join(run_dir, "payment_matches")
    _run(payment_match_stream(spark, _table_path(source, "rental"), _table_path(source, "payment"), table,
                              join(run_dir, "_checkpoint"), max_files_per_trigger=max_files_per_trigger, width=width))
    matches = bucketed.read_current(spark, table, "rental_id bigint, payments bigint, paid decimal(15,2), known boolean")
    return matches.select("rental_id", "payments", "paid", F.when(~F.col("known"), "unknown rental").when(
        F.col("payments") == 0, "unpaid").otherwise("paid").alias("status"))


def stream_unpaid_alerts(spark: SparkSession, source: str, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None, width: int = bucketed.DEFAULT_WIDTH) -> DataFrame:
    """Take in all rentals and payments available and return the alerts; with the same ``run_dir``, go on where the last run stopped."""
    run_dir = run_dir or new_run_dir(spark, "stream_unpaid_alerts")
    table = join(run_dir, "payment_deadlines")
    _run(unpaid_alert_stream(spark, _table_path(source, "rental"), _table_path(source, "payment"), table,
                             join(run_dir, "_checkpoint"), max_files_per_trigger=max_files_per_trigger, width=width))
    return unpaid_alerts(spark, table)


# The final state of each stream equals one batch query over the whole extract.
STREAM_RENTAL_UPSERT_SQL = """
SELECT * FROM rental
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
"""

STREAM_DAILY_STORE_RENTALS_SQL = """
WITH first_seen AS (SELECT DISTINCT ON (rental_id) rental_id, inventory_id, rental_date FROM rental)
SELECT i.store_id, CAST(f.rental_date AS DATE) AS day, count(*) AS rentals
FROM first_seen f JOIN inventory i ON i.inventory_id = f.inventory_id
GROUP BY i.store_id, CAST(f.rental_date AS DATE)
"""

STREAM_REVENUE_BY_STAFF_SQL = """
SELECT staff_id, CAST(sum(amount) AS DECIMAL(15,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM payment) GROUP BY staff_id
"""

STREAM_RECONCILE_PAYMENTS_SQL = """
WITH pay AS (SELECT rental_id, count(*) AS payments, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY rental_id),
known AS (SELECT DISTINCT rental_id FROM rental)
SELECT coalesce(k.rental_id, p.rental_id) AS rental_id, coalesce(p.payments, 0) AS payments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(15,2)) AS paid,
       CASE WHEN k.rental_id IS NULL THEN 'unknown rental' WHEN p.payments IS NULL THEN 'unpaid' ELSE 'paid' END AS status
FROM known k FULL JOIN pay p ON p.rental_id = k.rental_id
"""

STREAM_UNPAID_ALERTS_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
paid AS (SELECT rental_id, min(payment_date) AS first_paid FROM payment GROUP BY rental_id)
SELECT c.rental_id, c.customer_id, c.rental_date + INTERVAL 48 HOURS AS due, p.first_paid AS settled
FROM cur c LEFT JOIN paid p ON p.rental_id = c.rental_id
WHERE c.rental_date + INTERVAL 48 HOURS < (SELECT max(payment_date) FROM payment)
  AND (p.first_paid IS NULL OR p.first_paid > c.rental_date + INTERVAL 48 HOURS)
"""
