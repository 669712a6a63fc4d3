"""Jobs that were stopped half-way finish on restart, and upserts keep every rental."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reading import data
from reelhouse.operators.sketches import relative_quantiles
from reelhouse.operators.versions import current_rentals
from reelhouse.plans import ledger, maintenance, migration, runs
from reelhouse.schema import TABLE_SCHEMAS
from reelhouse.sources import bucketed
from reelhouse.sources.tables import Tables
from reelhouse.streaming import rentals as streams
from tables import build, film, frame, payment, rental, renter


def test_a_stream_over_a_loaded_table_keeps_every_rental(spark, tmp_path):
    rows = Tables.of(spark, data("sf0.001"))["rental"]
    half = F.pmod("rental_id", F.lit(2)) == 0
    table, source = str(tmp_path / "table"), str(tmp_path / "source")
    maintenance.upsert_rental_table(spark, rows.where(half), table)
    rows.where(~half).write.parquet(source)
    for checkpoint in ("first", "second"):
        streams.rental_upsert_stream(spark, source, table, str(tmp_path / checkpoint)).awaitTermination()
        got = bucketed.read_current(spark, table, TABLE_SCHEMAS["rental"])
        assert got.exceptAll(current_rentals(rows)).isEmpty() and got.count() == current_rentals(rows).count()


def test_each_bucket_is_one_file(spark, tmp_path):
    rows = spark.range(0, 1000, 1, 8).select("id", F.lit(1).alias("u"))
    bucketed.upsert(spark, str(tmp_path), rows, "id", "u", width=100)
    assert len(list(tmp_path.glob("v*/bucket=*/*.parquet"))) == 10


@pytest.fixture
def shop(spark):
    """A made-up shop with one customer, one clerk, one copy and one paid rental."""
    address = {"address_id": 1, "address": "1 Elm St", "address2": None, "district": "North", "city_id": 7,
               "postal_code": "12345", "phone": "555"}
    clerk = {"staff_id": 1, "first_name": "Bo", "last_name": "Ray", "address_id": 1, "store_id": 1, "active": True}
    return build(
        spark, film=[film(1)], renter=[renter(1), renter(2, address=9)], address=[address], staff=[clerk],
        inventory=[{"inventory_id": 1, "film_id": 1, "store_id": 1}], rental=[rental(1, 1, 1, 1, 2)],
        payment=[payment(1, 1, 1, "2.50", 2), payment(1, 1, 1, "2.50", 2)],
        store=[{"store_id": 1, "manager_staff_id": 1, "address_id": 1}],
        category=[{"category_id": 3, "name": "Drama"}], film_category=[{"film_id": 1, "category_id": 3}],
    ).with_tables(nation=spark.createDataFrame([(7, "Oslo", 2)], "n_nationkey int, n_name string, n_regionkey int"),
                  region=spark.createDataFrame([(2, "Norway")], "r_regionkey int, r_name string"))


def _stop_after(monkeypatch, writes: int) -> list[str]:
    """Let that many relations be written, then fail; the list collects those that were."""
    written, write = [], migration.write_collection

    def limited(df, target, relation):
        if len(written) >= writes:
            raise InterruptedError
        written.append(relation)
        return write(df, target, relation)

    monkeypatch.setattr(migration, "write_collection", limited)
    return written


@pytest.mark.parametrize("writes", [0, 3])
def test_a_stopped_migration_resumes(spark, shop, tmp_path, monkeypatch, writes):
    target, every = str(tmp_path / "documents"), {name for name, _ in migration.list_relations()}
    for overwrite in (False, True):
        with monkeypatch.context() as patch:
            first = _stop_after(patch, writes)
            with pytest.raises(InterruptedError):
                migration.migrate_database(spark, shop, target, overwrite=overwrite, parallel=1)
        with monkeypatch.context() as patch:
            second = _stop_after(patch, 100)
            report = migration.migrate_database(spark, shop, target)
            assert sorted(first + second) == sorted(every)
        counts = {name: df.count() for name, df in migration.relation_frames(spark, shop).items()}
        assert {r.relation: r.rows for r in report.collect()} == counts
    with pytest.raises(FileExistsError):
        migration.migrate_database(spark, shop, target)


def test_a_run_stopped_between_migration_and_its_marker_resumes(spark, tmp_path, monkeypatch):
    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(runs, "_finish", stop)
        with pytest.raises(InterruptedError):
            runs.end_to_end_run(spark, data("sf0.001"), str(tmp_path / "run"))
    assert runs.end_to_end_run(spark, data("sf0.001"), str(tmp_path / "run")).count() == 4


def test_quantiles_of_values_below_one(spark):
    rows = spark.createDataFrame([("a", 0.5), ("b", 0.1), ("c", -0.02), ("d", 0.0), ("e", 300.0)], "k string, v double")
    for r in relative_quantiles(rows, "k", F.col("v"), [("median", 0.5)]).join(rows, "k").collect():
        assert r["median"] == pytest.approx(r.v, rel=0.0101)


def test_only_the_month_of_the_report_is_read(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = ledger.rewards_report(spark, data("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(payment_date,2025-09-01" in plan and "LessThan(payment_date,2025-10-01" in plan


def test_conditional_updates_are_stamped(spark):
    from reelhouse.operators.changes import update_where

    rows = frame(spark, "rental", [rental(1, 1, 1, 1), rental(2, 1, 2, 1)])
    now = dt.datetime(2025, 1, 1)
    out = update_where(rows, {"staff_id": 5}, F.col("customer_id") == 2, "last_update", F.lit(now))
    assert {r.rental_id: (r.staff_id, r.last_update == now) for r in out.collect()} == {1: (1, False), 2: (5, True)}
