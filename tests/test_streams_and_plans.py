"""Streams survive restarts; plans stay JVM-side, pruned and free of Cartesian products."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from reading import data, duck_for, rows_of, sql_rows
from reelhouse.plans import estimates, ledger, maintenance, network, reports, risk
from reelhouse.streaming import rentals as streams


def _write_parts(src_folder: str, folder: str, name: str, parts: int, which: range) -> None:
    """Write slices ``which`` of a table, split in ``parts`` in stored order, as separate files."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    out = os.path.join(folder, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for i in which:
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("name,table,sql", [
    ("rental", "stream_rental_upsert", streams.STREAM_RENTAL_UPSERT_SQL),
    ("rental", "stream_daily_store_rentals", streams.STREAM_DAILY_STORE_RENTALS_SQL),
    ("payment", "stream_revenue_by_staff", streams.STREAM_REVENUE_BY_STAFF_SQL),
])
def test_stream_restart_neither_loses_nor_repeats(spark, name, table, sql):
    src = data("odd")
    folder = tempfile.mkdtemp(prefix="reelhouse-stream-")
    pq.write_table(pq.read_table(os.path.join(src, "inventory.parquet")), os.path.join(folder, "inventory.parquet"))
    _write_parts(src, folder, name, 4, range(0, 2))
    run = tempfile.mkdtemp(prefix="reelhouse-run-")
    fn = getattr(streams, table)
    fn(spark, folder, run_dir=run, max_files_per_trigger=1)
    # The rest of the extract arrives after the first run stopped.
    _write_parts(src, folder, name, 4, range(2, 4))
    final = fn(spark, folder, run_dir=run, max_files_per_trigger=1)
    assert rows_of(final) == sql_rows(duck_for(src), sql)


def test_compacting_upsert_stream_keeps_the_answer_and_few_versions(spark):
    from reelhouse.sources import bucketed

    src = data("odd")
    folder = tempfile.mkdtemp(prefix="reelhouse-stream-")
    _write_parts(src, folder, "rental", 5, range(0, 3))
    run = tempfile.mkdtemp(prefix="reelhouse-run-")
    # Narrow buckets so that the batches touch several of them.
    kwargs = dict(run_dir=run, max_files_per_trigger=1, width=50, compact_every=2)
    streams.stream_rental_upsert(spark, folder, **kwargs)
    _write_parts(src, folder, "rental", 5, range(3, 5))
    final = streams.stream_rental_upsert(spark, folder, **kwargs)
    assert rows_of(final) == sql_rows(duck_for(src), streams.STREAM_RENTAL_UPSERT_SQL)
    # Five batches, full versions after the second and the fourth: the fourth's and the fifth's are read.
    versions = bucketed._finished_versions(spark, os.path.join(run, "rental"))
    assert [n for n, _ in versions] == [3, 4]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    reports.top_categories, reports.most_rented_films,
    ledger.customer_balance, ledger.store_scorecard, maintenance.check_references,
    maintenance.search_terms, estimates.approx_renters_per_film, estimates.approx_rental_duration_quantiles,
])
def test_plans_have_no_python_udf_or_cartesian_product(spark, fn):
    plan = _plan(fn(spark, data("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filters_and_columns_reach_the_scan(spark):
    df = reports.short_film_count(spark, data("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(length), LessThan(length,60)]" in text
    assert "ReadSchema: struct<length:int>" in text


def test_top_k_is_planned_without_a_full_sort(spark):
    plan = _plan(reports.top_actors(spark, data("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_network_queries_on_tables(spark):
    src = data("odd")
    comps = network.actor_collaboration_components(spark, src)
    fa = {r.actor_id for r in spark.read.parquet(os.path.join(src, "film_actor.parquet")).select("actor_id").collect()}
    got = {r.actor_id: r.component for r in comps.collect()}
    assert set(got) == fa and all(c <= a for a, c in got.items())
    sep = {r.actor_id: r.distance for r in network.actor_separation(spark, src).collect()}
    assert sorted(sep.values())[0] == 0 and list(sep.values()).count(0) == 1
    assert all(got[a] == got[min(sep, key=sep.get)] for a in sep)


def test_late_model_beats_chance_on_held_out_rentals(spark):
    result = risk.evaluate_late_model(spark, data("sf0.01"))
    assert result["auc"] > 0.6
    scored = risk.late_return_risk(spark, data("sf0.001"))
    rows = scored.collect()
    assert rows and all(0.0 <= r.late_probability <= 1.0 for r in rows)
    assert any(r.overdue for r in rows) and all(r.late_probability == 1.0 for r in rows if r.overdue)
