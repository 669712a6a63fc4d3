"""Maintenance jobs: integrity checks, bulk changes, purges and extract clean-up.

Jobs that change data return new DataFrames and, where they persist results,
write them under a fresh folder of the shared work area; inputs are never
overwritten.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from reelhouse import schema as S
from reelhouse.functions.expressions import secret_text, sha256_hex
from reelhouse.functions.text import STOP_WORDS, WORD_PATTERN, search_text, term_positions
from reelhouse.operators import changes, integrity
from reelhouse.operators.cascade import plan_deletions
from reelhouse.operators.versions import unique_payments
from reelhouse.plans.deletion import DELETE_RULES
from reelhouse.plans.reports import short_films
from reelhouse.session import join, new_run_dir
from reelhouse.sources import bucketed
from reelhouse.sources.store import materialize, read_parquet, write_parquet
from reelhouse.sources.tables import Tables


# --- integrity -------------------------------------------------------------

def check_unique(spark: SparkSession, source) -> DataFrame:
    """Duplicate key values and surplus rows for every primary and unique key."""
    return integrity.check_unique(Tables.of(spark, source), S.UNIQUE_KEYS)


def check_references(spark: SparkSession, source) -> DataFrame:
    """Orphan rows and values for every foreign key of the rental model."""
    return integrity.check_references(Tables.of(spark, source), S.FOREIGN_KEYS)


def check_domains(spark: SparkSession, source) -> DataFrame:
    """Rows breaking each length, enumeration, range and not-null rule."""
    return integrity.check_domains(Tables.of(spark, source), S.MAX_LENGTHS, S.DOMAIN_RULES)


def delete_policies(spark: SparkSession, source, max_length: int = 60) -> DataFrame:
    """Child rows that would block deleting the short films under restrict rules."""
    t = Tables.of(spark, source)
    doomed = short_films(t["film"], max_length).select("film_id")
    children = {name: t[name] for name in ("inventory", "film_actor", "film_category")}
    return integrity.restrict_blockers(children, "film_id", doomed)


def _unique_sql(table: str, cols: tuple[str, ...]) -> str:
    keys = ", ".join(cols)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT '{table}' AS \"table\", '{','.join(cols)}' AS key_columns, "
            f"count(*) FILTER (WHERE n > 1) AS duplicate_keys, coalesce(sum(n - 1), 0) AS extra_rows "
            f"FROM (SELECT {keys}, count(*) AS n FROM {table} WHERE {nn} GROUP BY {keys})")


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(_unique_sql(t, k) for t, k in S.UNIQUE_KEYS)


def _reference_sql(child: str, col: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{child}.{col}' AS child, '{parent}' AS parent, count(*) AS orphan_rows, "
            f"count(DISTINCT c.{col}) AS orphan_values FROM {child} c "
            f"WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)")


CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(_reference_sql(*fk) for fk in S.FOREIGN_KEYS)


def _domain_sql() -> str:
    parts = [
        f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", 'max_length {n}' AS rule, "
        f"count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {t}"
        for t, c, n in S.MAX_LENGTHS
    ]
    ratings = ", ".join(f"'{r}'" for r in S.RATINGS)
    parts.append(f"SELECT 'film', 'rating', 'enum', count(*) FILTER (WHERE rating IS NOT NULL "
                 f"AND rating NOT IN ({ratings})) FROM film")
    parts.append(f"SELECT 'film', 'release_year', 'range', count(*) FILTER (WHERE release_year IS NOT NULL "
                 f"AND release_year NOT BETWEEN {S.YEAR_RANGE[0]} AND {S.YEAR_RANGE[1]}) FROM film")
    parts.append("SELECT 'film', 'title', 'not_null', count(*) FILTER (WHERE title IS NULL) FROM film")
    parts.append("SELECT 'rental', 'rental_date', 'not_null', count(*) FILTER (WHERE rental_date IS NULL) FROM rental")
    return "\nUNION ALL\n".join(parts)


CHECK_DOMAINS_SQL = _domain_sql()

DELETE_POLICIES_SQL = """
WITH doomed AS (SELECT film_id FROM film WHERE length < 60)
SELECT 'inventory' AS child, film_id, count(*) AS blocking_rows FROM inventory
WHERE film_id IN (SELECT film_id FROM doomed) GROUP BY film_id
UNION ALL
SELECT 'film_actor', film_id, count(*) FROM film_actor WHERE film_id IN (SELECT film_id FROM doomed) GROUP BY film_id
UNION ALL
SELECT 'film_category', film_id, count(*) FROM film_category WHERE film_id IN (SELECT film_id FROM doomed) GROUP BY film_id
"""


def search_terms(spark: SparkSession, source) -> DataFrame:
    """(film_id, term, positions) from each film's title and description."""
    film = Tables.of(spark, source)["film"]
    return term_positions(film, "film_id", search_text(F.col("title"), F.col("description")))


def _search_terms_sql() -> str:
    stops = ", ".join(f"'{w}'" for w in STOP_WORDS)
    return f"""
WITH words AS (
  SELECT film_id, regexp_extract_all(lower(title || coalesce(' ' || description, '')), '{WORD_PATTERN}') AS w
  FROM film
), numbered AS (
  SELECT film_id, unnest(w) AS term, unnest(range(1, len(w) + 1)) AS pos FROM words
)
SELECT film_id, term, list(CAST(pos AS INTEGER) ORDER BY pos) AS positions
FROM numbered WHERE term NOT IN ({stops})
GROUP BY film_id, term
"""


SEARCH_TERMS_SQL = _search_terms_sql()


# --- bulk changes ------------------------------------------------------------

def update_where(spark: SparkSession, source, condition: Column | None = None, new_store_id: int = 11) -> DataFrame:
    """Inventory with store_id set to ``new_store_id`` where ``condition`` holds.

    The default condition is store_id = 2; pass ``F.lit(True)`` (or None
    through :func:`reelhouse.operators.changes.update_where`) to move all rows.
    """
    inv = Tables.of(spark, source)["inventory"]
    cond = (F.col("store_id") == 2) if condition is None else condition
    return changes.update_where(inv, {"store_id": new_store_id}, cond)


UPDATE_WHERE_SQL = """
SELECT inventory_id, film_id, CASE WHEN store_id = 2 THEN 11 ELSE store_id END AS store_id, last_update
FROM inventory
"""


def delete_where(spark: SparkSession, source, condition: Column | None = None) -> DataFrame:
    """Rental rows without those returned before they were rented (unknown stays)."""
    rental = Tables.of(spark, source)["rental"]
    cond = (F.col("return_date") < F.col("rental_date")) if condition is None else condition
    return changes.delete_where(rental, cond)


DELETE_WHERE_SQL = """
SELECT * FROM rental WHERE NOT coalesce(return_date < rental_date, false)
"""


DEFAULT_SEED = "rotation-1"


def rotate_staff_passwords(staff: DataFrame, seed: str = DEFAULT_SEED, length: int = 12) -> DataFrame:
    """Every staff row with password = SHA-256 hex of a new reproducible secret."""
    secret = secret_text(seed, "staff_id", length)
    return staff.withColumn("password", sha256_hex(secret))


def rotate_passwords(spark: SparkSession, source, seed: str = DEFAULT_SEED) -> DataFrame:
    """Staff after a password rotation with ``seed``."""
    return rotate_staff_passwords(Tables.of(spark, source)["staff"], seed)


ROTATE_PASSWORDS_SQL = """
SELECT staff_id, first_name, last_name, address_id, email, store_id, active, username,
       sha256(array_to_string(list_transform(range(1, 13), lambda i:
         chr(CAST(33 + (CAST(('0x' || substr(sha256('rotation-1' || ':' || CAST(staff_id AS VARCHAR) || ':'
             || CAST(i AS VARCHAR)), 1, 8)) AS BIGINT) % 94) AS INTEGER))), '')) AS password,
       picture, last_update
FROM staff
"""


def audit_passwords(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per staff_id: had/has a password, whether it changed, and both hashes."""
    b = before.select("staff_id", F.col("password").alias("old_hash"))
    a = after.select("staff_id", F.col("password").alias("new_hash"))
    j = b.join(a, "staff_id", "full")
    return j.select(
        "staff_id",
        F.col("old_hash").isNotNull().alias("had_password"),
        F.col("new_hash").isNotNull().alias("has_password"),
        (~F.col("old_hash").eqNullSafe(F.col("new_hash"))).alias("changed"),
        "old_hash", "new_hash",
    )


def open_store(store: DataFrame, fields: dict) -> tuple[int, DataFrame]:
    """Append a new store row with the next store_id and the given fields."""
    spark = store.sparkSession
    new_id = changes.next_key(store, "store_id")
    row = {"store_id": new_id, **fields}
    new = spark.createDataFrame([row]).select(
        F.col("store_id").cast("bigint"), *[F.col(k).cast("string") for k in fields])
    return new_id, changes.insert_evolving(store, new)


def transfer_inventory(inventory: DataFrame, store_id: int) -> DataFrame:
    """Every copy moved to ``store_id`` (an update with an empty condition)."""
    return changes.update_where(inventory, {"store_id": store_id})


SAMPLE_STORE = {"address": "1 Sample Way", "city": "Sampleton", "country": "Samplia", "phone": "000-0000"}


def open_store_and_transfer(spark: SparkSession, source, target: str | None = None,
                            fields: dict | None = None) -> DataFrame:
    """Open a new store (1 + the largest id) and move every copy to it.

    Writes ``store`` with the new row appended and the moved ``inventory``
    under ``target``; renter and staff are not touched.  Returns the written
    inventory.
    """
    t = Tables.of(spark, source)
    target = target or new_run_dir(spark, "open_store_and_transfer")
    new_id, stores = open_store(t["store"], SAMPLE_STORE if fields is None else fields)
    write_parquet(stores, join(target, "store"))
    write_parquet(transfer_inventory(t["inventory"], new_id), join(target, "inventory"))
    return read_parquet(spark, join(target, "inventory"), t["inventory"].schema)


OPEN_STORE_AND_TRANSFER_SQL = """
SELECT inventory_id, film_id, (SELECT max(store_id) + 1 FROM store) AS store_id, last_update FROM inventory
"""


def audit_transfer(store: DataFrame, inventory: DataFrame, address: str = "1 Sample Way") -> DataFrame:
    """One row: the store found by address, its copies, and 'transferred', 'empty' or 'not found'."""
    found = store.where(F.col("address") == address).agg(F.min("store_id").alias("store_id"))
    counts = inventory.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    j = found.join(counts, "store_id", "left")
    copies = F.coalesce(F.col("copies"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("store_id").isNull(), F.lit("not found"))
              .when(copies > 0, F.lit("transferred")).otherwise(F.lit("empty")))
    return j.select("store_id", copies.alias("copies"), status.alias("status"))


def assign_keys_and_defaults(film: DataFrame, new_rows: DataFrame, order_col: str = "src_id") -> DataFrame:
    """New film rows with ids after the current maximum (dense, in ``order_col`` order) and defaults."""
    start = changes.next_key(film, "film_id")
    with_ids = changes.dense_ids(new_rows.drop("film_id"), order_col, "film_id", start)
    types = {c: film.schema[c].dataType for c in S.FILM_DEFAULTS}
    return changes.fill_defaults(with_ids, S.FILM_DEFAULTS, types)


def cascade_store_keys(t: Tables, mapping: DataFrame) -> dict[str, DataFrame]:
    """store and its child tables with store ids replaced through ``mapping`` (old, new)."""
    out = {"store": changes.remap_keys(t["store"], "store_id", mapping)}
    for child, col in S.STORE_CHILDREN:
        out[child] = changes.remap_keys(t[child], col, mapping)
    return out


# --- purges and extract clean-up ------------------------------------------------

class RowCounter:
    """Count a DataFrame's rows as a side effect of the job that consumes it."""

    def __init__(self, df: DataFrame):
        self._obs = Observation()
        self.df = df.observe(self._obs, F.count(F.lit(1)).alias("rows"))

    def rows(self) -> int:
        return int(self._obs.get["rows"])


def purge_plan(t: Tables, max_length: int = 60) -> dict[str, DataFrame]:
    """film without short films and rental without rentals of their copies."""
    short = short_films(t["film"], max_length).select("film_id")
    doomed_copies = t["inventory"].select("inventory_id", "film_id").join(short, "film_id", "left_semi")
    return {
        "film": changes.delete_where(t["film"], F.col("length") < max_length),
        "rental": changes.delete_keys(t["rental"], doomed_copies.select("inventory_id"), "inventory_id"),
    }


def purge_short_films(spark: SparkSession, source, target: str | None = None, max_length: int = 60,
                      full: bool = False) -> DataFrame:
    """Write film and rental without short films and their rentals; report rows before and after.

    Input rows are counted in the same pass that writes the output.  With
    ``full`` whatever refers to the films is deleted or cleared too (see
    :data:`reelhouse.plans.deletion.DELETE_RULES`), so no reference is left
    dangling.  The tables are written as concurrent Spark jobs.
    """
    t = Tables.of(spark, source)
    target = target or new_run_dir(spark, "purge_short_films")
    names = ["film", "rental"]
    if full:
        rules = [fk for fk in DELETE_RULES if fk.parent != "actor"]
        names = sorted({n for fk in rules for n in (fk.child, fk.parent)})
        keys = {name: next(k for table, k in S.UNIQUE_KEYS if table == name) for name in names}
        deletions = plan_deletions({n: t[n] for n in names}, keys, rules, {"film": short_films(t["film"], max_length)})

    def purge_one(name: str) -> tuple[str, int, int]:
        before = RowCounter(t[name])
        kept = deletions.apply(name, before.df) if full else purge_plan(t.with_tables(**{name: before.df}), max_length)[name]
        after = write_parquet(kept, join(target, name), count=True)
        return name, before.rows(), after

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        counted = list(pool.map(purge_one, names))
    rows = [(n, b, a, b - a) for n, b, a in counted]
    return spark.createDataFrame(rows, "table string, before bigint, after bigint, removed bigint")


PURGE_SHORT_FILMS_SQL = """
WITH doomed_copies AS (
  SELECT inventory_id FROM inventory WHERE film_id IN (SELECT film_id FROM film WHERE length < 60)
), counts AS (
  SELECT 'film' AS "table", (SELECT count(*) FROM film) AS before,
         (SELECT count(*) FROM film WHERE NOT coalesce(length < 60, false)) AS after
  UNION ALL
  SELECT 'rental', (SELECT count(*) FROM rental),
         (SELECT count(*) FROM rental WHERE inventory_id NOT IN (SELECT inventory_id FROM doomed_copies))
)
SELECT "table", before, after, before - after AS removed FROM counts
"""


def dedupe_payment_extract(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write the payment extract with each payment_id once; return the written table."""
    pay = Tables.of(spark, source)["payment"]
    target = target or join(new_run_dir(spark, "dedupe_payment_extract"), "payment")
    write_parquet(unique_payments(pay), target)
    return read_parquet(spark, target, pay.schema)


DEDUPE_PAYMENT_EXTRACT_SQL = "SELECT DISTINCT * FROM payment"


def upsert_rental_table(spark: SparkSession, extract: DataFrame, table: str,
                        width: int = bucketed.DEFAULT_WIDTH) -> DataFrame:
    """Upsert ``extract`` into the current rental table stored at ``table`` and return it.

    The table is kept in rental_id ranges of ``width`` ids; only the ranges
    the extract touches are rewritten, in a new version beside the old one.
    Running the same extract again yields the same rows.
    """
    bucketed.upsert(spark, table, extract, "rental_id", "last_update", width)
    return bucketed.read_current(spark, table, extract.schema)


def upsert_rental_extracts(spark: SparkSession, source, table: str | None = None,
                           width: int = bucketed.DEFAULT_WIDTH) -> DataFrame:
    """Merge the raw rental extract into one current row per rental_id and store it."""
    rental = Tables.of(spark, source)["rental"]
    table = table or join(new_run_dir(spark, "upsert_rental_extracts"), "rental")
    return upsert_rental_table(spark, rental, table, width)


UPSERT_RENTAL_EXTRACTS_SQL = """
SELECT * FROM rental
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
"""


# Unknown key values that are sent to every task; more are joined by a shuffle.
_BROADCAST_KEYS = 1_000_000


def rental_rule_failures(t: Tables) -> DataFrame:
    """Every rental row of the extract with the sorted names of the basic rules it breaks.

    One pass over the extract finds the values used as references; those
    without a parent are written.  They are usually few, so no join shuffles
    rental rows by a hot key.
    """
    rental = t["rental"]
    parents = {"customer_id": ("renter", "_cust"), "inventory_id": ("inventory", "_inv"), "staff_id": ("staff", "_staff")}
    used = materialize(rental.select(F.explode(F.array(*(
        F.struct(F.lit(c).alias("column"), F.col(c).alias("key")) for c in parents))).alias("r")).select("r.*").where(
        "key IS NOT NULL").distinct(), "used-keys")
    checked = rental
    for column, (parent, flag) in parents.items():
        unknown = materialize(used.where(F.col("column") == column).select(F.col("key").alias(column)).join(
            t[parent].select(column), column, "left_anti").withColumn(flag, F.lit(True)), "unknown-keys")
        if unknown.count() <= _BROADCAST_KEYS:
            unknown = F.broadcast(unknown)
        checked = checked.join(unknown, column, "left")
    rules = [
        (F.col("return_date").isNotNull() & (F.col("return_date") < F.col("rental_date")), "return_before_rental"),
        (F.col("_cust").isNotNull(), "unknown_customer"),
        (F.col("_inv").isNotNull(), "unknown_inventory"),
        (F.col("_staff").isNotNull(), "unknown_staff"),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for c, n in rules]), lambda x: x.isNotNull())
    return checked.withColumn("reasons", reasons).select(*t["rental"].columns, "reasons")


def validate_rentals(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Split the rental extract into clean rows and quarantined rows with reasons.

    The checked rows are written once, partitioned by outcome, so a single
    pass over the extract produces both tables: ``clean_rentals(spark,
    target)`` (rows that break no rule) and ``quarantined_rentals(spark,
    target)``.  Returns the quarantine as (rental_id, last_update, reasons).
    """
    t = Tables.of(spark, source)
    target = target or new_run_dir(spark, "validate_rentals")
    checked = rental_rule_failures(t).withColumn(
        "outcome", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine")))
    checked.write.partitionBy("outcome").parquet(join(target, "checked"))
    return quarantined_rentals(spark, target, checked.schema)


def clean_rentals(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """The rental rows that a :func:`validate_rentals` run into ``target`` passed."""
    return _checked_outcome(spark, target, "clean", schema).drop("reasons")


def quarantined_rentals(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """(rental_id, last_update, reasons) for the rows a run into ``target`` quarantined, repeats once."""
    return _checked_outcome(spark, target, "quarantine", schema).select(
        "rental_id", "last_update", "reasons").distinct()


def _checked_outcome(spark: SparkSession, target: str, outcome: str, schema=None) -> DataFrame:
    # Reading the folder gives the partition column back; the filter prunes to one partition.
    # An empty extract leaves no partition folders, so its schema must be given to read it.
    checked = read_parquet(spark, join(target, "checked"), schema)
    return checked.where(F.col("outcome") == outcome).drop("outcome")


VALIDATE_RENTALS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, last_update, rental_date, return_date, inventory_id, customer_id, staff_id
           FROM rental),
f AS (
  SELECT rental_id, last_update, list_filter([
      CASE WHEN return_date IS NOT NULL AND return_date < rental_date THEN 'return_before_rental' END,
      CASE WHEN customer_id NOT IN (SELECT customer_id FROM renter) THEN 'unknown_customer' END,
      CASE WHEN inventory_id NOT IN (SELECT inventory_id FROM inventory) THEN 'unknown_inventory' END,
      CASE WHEN staff_id NOT IN (SELECT staff_id FROM staff) THEN 'unknown_staff' END], lambda x: x IS NOT NULL) AS reasons
  FROM r
)
SELECT rental_id, last_update, reasons FROM f WHERE len(reasons) > 0
"""
