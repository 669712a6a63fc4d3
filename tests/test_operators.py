"""Generic operators against brute-force answers on small inputs built here."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import changes, graph, sketches
from reelhouse.operators.versions import latest_version


def _components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, f in pairs:
        parent.setdefault(("a", a), ("a", a))
        parent.setdefault(("f", f), ("f", f))
        ra, rf = find(("a", a)), find(("f", f))
        if ra != rf:
            parent[ra] = rf
    groups = {}
    for a, _ in pairs:
        groups.setdefault(find(("a", a)), set()).add(a)
    return {a: min(g) for g in groups.values() for a in g}


def test_components_long_chain_and_singletons(spark):
    # A chain 1-2-...-40 through films, a big film with many actors, and lone actors.
    pairs = [(i, 1000 + i) for i in range(1, 41)] + [(i + 1, 1000 + i) for i in range(1, 40)]
    pairs += [(a, 5000) for a in range(100, 130)] + [(500, 6000), (501, 6001), (501, 6001)]
    df = spark.createDataFrame(pairs, "actor_id bigint, film_id bigint")
    got = {r.actor_id: r.component for r in graph.connected_components(df, "actor_id", "film_id").collect()}
    assert got == _components(pairs)


def test_components_random_graph(spark):
    rnd = random.Random(3)
    pairs = list({(rnd.randint(1, 300), rnd.randint(1, 200)) for _ in range(350)})
    df = spark.createDataFrame(pairs, "actor_id bigint, film_id bigint")
    got = {r.actor_id: r.component for r in graph.connected_components(df, "actor_id", "film_id").collect()}
    assert got == _components(pairs)


def test_hop_distances_match_bfs(spark):
    rnd = random.Random(5)
    pairs = list({(rnd.randint(1, 200), rnd.randint(1, 150)) for _ in range(260)})
    df = spark.createDataFrame(pairs, "actor_id bigint, film_id bigint")
    src = pairs[0][0]
    by_actor, by_film = {}, {}
    for a, f in pairs:
        by_actor.setdefault(a, set()).add(f)
        by_film.setdefault(f, set()).add(a)
    dist, frontier = {src: 0}, [src]
    while frontier:
        nxt = []
        for a in frontier:
            for f in by_actor[a]:
                for b in by_film[f]:
                    if b not in dist:
                        dist[b] = dist[a] + 1
                        nxt.append(b)
        frontier = nxt
    start = spark.createDataFrame([(src,)], "actor_id bigint")
    got = {r.actor_id: r.distance for r in graph.hop_distances(df, "actor_id", "film_id", start).collect()}
    assert got == dist


def test_relative_quantiles_with_negatives_and_zero(spark):
    rnd = random.Random(11)
    vals = [rnd.lognormvariate(3, 1.5) for _ in range(3000)] + [0.0] * 40 + [-rnd.uniform(1, 50) for _ in range(60)]
    rows = [(i % 3, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "k int, v double")
    qs = [("p01", 0.01), ("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]
    got = {r.k: r for r in sketches.relative_quantiles(df, "k", F.col("v"), qs, 0.01).collect()}
    for k in range(3):
        xs = sorted(v for kk, v in rows if kk == k)
        for name, q in qs:
            exact = next(x for i, x in enumerate(xs, 1) if i * 1_000_000 >= q * 1_000_000 * len(xs))
            est = got[k][name]
            assert abs(est - exact) <= 0.0101 * abs(exact) + 1e-12


def test_approx_distinct_within_bound(spark):
    rows = [(k, c) for k in range(20) for c in range(k * 37 + 1) for _ in range(2)]
    df = spark.createDataFrame(rows, "k int, c int")
    got = {r.k: r.n for r in sketches.approx_distinct(df, "k", "c", "n").collect()}
    assert all(abs(got[k] - (k * 37 + 1)) <= 0.05 * (k * 37 + 1) for k in range(20))


def test_latest_version_and_upsert_are_order_free(spark):
    rows = [(1, 5, "a"), (1, 7, "b"), (1, 7, "b"), (2, 1, "c"), (3, 2, "d")]
    df = spark.createDataFrame(rows, "k bigint, u int, v string")
    assert sorted(tuple(r) for r in latest_version(df, "k", "u").collect()) == [(1, 7, "b"), (2, 1, "c"), (3, 2, "d")]
    cur = spark.createDataFrame([(1, 9, "z"), (4, 1, "e")], "k bigint, u int, v string")
    once = changes.upsert_latest(cur, df, "k", "u")
    twice = changes.upsert_latest(once, df, "k", "u")
    assert sorted(tuple(r) for r in twice.collect()) == [(1, 9, "z"), (2, 1, "c"), (3, 2, "d"), (4, 1, "e")]


def test_update_by_key_rejects_duplicate_changes(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    dup = spark.createDataFrame([(1, "x"), (1, "y")], "k bigint, v string")
    with pytest.raises(Exception, match="duplicate key"):
        changes.update_by_key(df, dup, "k").collect()
    ch = spark.createDataFrame([(2, None), (3, "n")], "k bigint, v string")
    assert sorted(tuple(r) for r in changes.update_by_key(df, ch, "k").collect()) == [(1, "a"), (2, None)]


def test_update_where_and_delete_where_keep_unknown(spark):
    df = spark.createDataFrame([(1, 2), (2, None), (3, 5)], "k bigint, s bigint")
    up = changes.update_where(df, {"s": 11}, F.col("s") == 2)
    assert sorted(tuple(r) for r in up.collect()) == [(1, 11), (2, None), (3, 5)]
    every = changes.update_where(df, {"s": 11})
    assert {r.s for r in every.collect()} == {11}
    kept = changes.delete_where(df, F.col("s") > 3)
    assert sorted(r.k for r in kept.collect()) == [1, 2]


def test_dense_ids_follow_order_across_partitions(spark):
    rows = [(i * 7 % 1009, f"t{i}") for i in range(1009)]
    df = spark.createDataFrame(rows, "src bigint, title string").repartition(13)
    got = sorted((r.src, r.id) for r in changes.dense_ids(df, "src", "id", 501).collect())
    assert got == [(s, 501 + i) for i, s in enumerate(sorted(s for s, _ in rows))]


def test_fill_defaults_and_remap(spark):
    df = spark.createDataFrame([(1, None, None), (2, 5, Decimal("1.00"))], "k bigint, d int, r decimal(4,2)")
    out = changes.fill_defaults(df, {"d": 3, "r": "4.99"})
    assert sorted(tuple(r) for r in out.collect()) == [(1, 3, Decimal("4.99")), (2, 5, Decimal("1.00"))]
    m = spark.createDataFrame([(1, 101)], "old bigint, new bigint")
    assert sorted(r.k for r in changes.remap_keys(df, "k", m).collect()) == [2, 101]
    nulled = changes.null_keys(df, "k", m.select(F.col("old").alias("x")), "x")
    assert sorted((r.k is None) for r in nulled.collect()) == [False, True]


def test_bucketed_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    from reelhouse.sources import bucketed

    schema = "k bigint, u int, v string"
    table = str(tmp_path / "t")
    first = spark.createDataFrame([(k, 1, f"a{k}") for k in range(0, 50)], schema)
    assert bucketed.upsert(spark, table, first, "k", "u", width=10)
    # Newer versions for keys 12 and 47, an older one for key 3, a new key 73.
    second = spark.createDataFrame([(12, 2, "b"), (47, 3, "c"), (3, 0, "old"), (73, 1, "n")], schema)
    assert bucketed.upsert(spark, table, second, "k", "u", width=10)
    buckets = bucketed.current_buckets(spark, table)
    assert sorted(buckets) == [0, 1, 2, 3, 4, 7]
    assert "v00000000" in buckets[2] and "v00000001" in buckets[1] and "v00000001" in buckets[7]
    got = {r.k: (r.u, r.v) for r in bucketed.read_current(spark, table, first.schema).collect()}
    expected = {k: (1, f"a{k}") for k in range(50)}
    expected.update({12: (2, "b"), 47: (3, "c"), 73: (1, "n")})
    assert got == expected


def test_bucketed_compaction_keeps_rows_and_shortens_history(spark, tmp_path):
    from reelhouse.sources import bucketed

    schema = "k bigint, u int, v string"
    table = str(tmp_path / "t")
    assert not bucketed.compact(spark, table, spark.createDataFrame([], schema).schema)
    # Negative keys land in a negative bucket; key 5 changes in every batch.
    batches = [[(-3, 0, "neg"), (5, 0, "a"), (25, 0, "x")], [(5, 1, "b"), (14, 0, "y")], [(5, 2, "c")]]
    for rows in batches:
        bucketed.upsert(spark, table, spark.createDataFrame(rows, schema), "k", "u", width=10)
    df_schema = spark.createDataFrame([], schema).schema
    before = sorted(bucketed.read_current(spark, table, df_schema).collect())
    assert bucketed.compact(spark, table, df_schema)
    assert len(bucketed._finished_versions(spark, table)) == 1
    assert bucketed.latest_version_number(spark, table) == 2
    assert sorted(bucketed.read_current(spark, table, df_schema).collect()) == before
    assert sorted(bucketed.current_buckets(spark, table)) == [-1, 0, 1, 2]
    # The next upsert lands over the full version, and once more changes nothing.
    for _ in range(2):
        assert bucketed.upsert(spark, table, spark.createDataFrame([(25, 1, "w")], schema), "k", "u", width=10)
    got = {r.k: (r.u, r.v) for r in bucketed.read_current(spark, table, df_schema).collect()}
    assert got == {-3: (0, "neg"), 5: (2, "c"), 14: (0, "y"), 25: (1, "w")}
    assert len(bucketed._finished_versions(spark, table)) == 3


def test_scalar_helpers_and_flat_joins(spark):
    import datetime as dt

    from reelhouse.functions.expressions import format_currency, month_end
    from reelhouse.operators.relational import anti_join, semi_join, unwind
    from reelhouse.plans.migration import strip_time_zone

    df = spark.createDataFrame([(Decimal("1234.5"), dt.datetime(2024, 2, 10, 5))], "x decimal(6,1), ts timestamp_ntz")
    row = df.select(format_currency("x").alias("c"), month_end("ts").alias("m")).first()
    assert row.c == "$1234.50" and row.m == dt.date(2024, 2, 29)
    arr = spark.createDataFrame([(1, [1, 2]), (2, []), (3, None)], "k int, a array<int>")
    assert sorted(tuple(r) for r in unwind(arr, "a").collect()) == [(1, 1), (1, 2)]
    keys = spark.createDataFrame([(1,), (3,)], "k int")
    assert sorted(r.k for r in semi_join(arr, keys, "k").collect()) == [1, 3]
    assert [r.k for r in anti_join(arr, keys, "k").collect()] == [2]
    zoned = spark.createDataFrame([(dt.datetime(2024, 1, 1, 12),)], "t timestamp")
    assert dict(strip_time_zone(zoned).dtypes)["t"] == "timestamp_ntz"
