"""Unpaid alerts are the same whichever stream runs ahead and however often the job stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reading import data, duck_for, rows_of, sql_rows
from reelhouse.sources.tables import Tables
from reelhouse.streaming import rentals as streams
from tables import build, payment, rental, ts


@pytest.mark.parametrize("ahead", ["rental", "payment"])
def test_alerts_after_restarts(spark, tmp_path, ahead):
    t, source = Tables.of(spark, data("odd")), str(tmp_path / "source")
    behind = {"rental": "payment", "payment": "rental"}[ahead]
    third = F.pmod(F.xxhash64("rental_id", "last_update" if behind == "rental" else "payment_id"), F.lit(3))
    t[ahead].repartition(2).write.parquet(f"{source}/{ahead}.parquet")
    for part in range(3):
        t[behind].where(third == part).write.mode("append").parquet(f"{source}/{behind}.parquet")
        got = streams.stream_unpaid_alerts(spark, source, str(tmp_path / "run"), max_files_per_trigger=1, width=500)
    assert rows_of(got) == sql_rows(duck_for(data("odd")), streams.STREAM_UNPAID_ALERTS_SQL)


def _write(tables, source: str) -> None:
    for name in ("rental", "payment"):
        tables[name].write.mode("append").parquet(f"{source}/{name}.parquet")


def test_a_late_payment_settles_and_a_late_row_withdraws(spark, tmp_path):
    source, run = str(tmp_path / "source"), str(tmp_path / "run")
    _write(build(spark, rental=[rental(1, 1, 5, 0), rental(2, 1, 6, 0), rental(3, 1, 7, 9)], payment=[payment(1, 99, 5, "1.00", 10)]), source)
    alerts = {(r.rental_id, r.customer_id, r.due, r.settled) for r in streams.stream_unpaid_alerts(spark, source, run).collect()}
    assert alerts == {(1, 5, ts(2), None), (2, 6, ts(2), None)}
    # Rental 1 is paid late; the payment of rental 2, made at the last moment in time, arrives late.
    _write(build(spark, payment=[payment(2, 1, 5, "1.00", 4), payment(3, 2, 6, "0.00", 2)]), source)
    assert [tuple(r) for r in streams.stream_unpaid_alerts(spark, source, run).collect()] == [(1, 5, ts(2), ts(4))]


def test_no_payments_decide_nothing(spark, tmp_path):
    _write(build(spark, rental=[rental(1, 1, 5, 0)]), str(tmp_path / "source"))
    assert streams.stream_unpaid_alerts(spark, str(tmp_path / "source"), str(tmp_path / "run")).isEmpty()
