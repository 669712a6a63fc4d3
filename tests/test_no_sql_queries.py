"""Queries without a SQL statement of their result, checked on the odd tables by brute force."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from reading import data, duck_for
from reelhouse.plans import estimates, ledger, network


@pytest.fixture(scope="module")
def odd():
    return data("odd")


@pytest.fixture(scope="module")
def links(odd):
    return duck_for(odd).execute("SELECT DISTINCT actor_id, film_id FROM film_actor").fetchall()


def test_components_equal_union_find(spark, odd, links):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, f in links:
        for node in (("a", a), ("f", f)):
            parent.setdefault(node, node)
        ra, rf = find(("a", a)), find(("f", f))
        if ra != rf:
            parent[ra] = rf
    groups = defaultdict(set)
    for a, _ in links:
        groups[find(("a", a))].add(a)
    expected = {a: min(g) for g in groups.values() for a in g}
    got = {r.actor_id: r.component for r in network.actor_collaboration_components(spark, odd).collect()}
    assert got == expected


def test_separation_equals_breadth_first_search(spark, odd, links):
    counts = defaultdict(int)
    by_actor, by_film = defaultdict(set), defaultdict(set)
    for a, f in links:
        by_actor[a].add(f)
        by_film[f].add(a)
    rows = duck_for(odd).execute("SELECT actor_id, count(*) FROM film_actor GROUP BY actor_id").fetchall()
    for a, n in rows:
        counts[a] = n
    source = min(counts, key=lambda a: (-counts[a], a))
    dist, queue = {source: 0}, deque([source])
    while queue:
        a = queue.popleft()
        for f in by_actor[a]:
            for b in by_film[f]:
                if b not in dist:
                    dist[b] = dist[a] + 1
                    queue.append(b)
    got = {r.actor_id: r.distance for r in network.actor_separation(spark, odd).collect()}
    assert got == dist


def test_renters_estimate_within_five_percent(spark, odd):
    exact = dict(duck_for(odd).execute(estimates.EXACT_RENTERS_PER_FILM_SQL).fetchall())
    got = {r.film_id: r.renters_estimate for r in estimates.approx_renters_per_film(spark, odd).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_duration_quantiles_within_five_percent(spark, odd):
    exact = {r[0]: r[1:] for r in duck_for(odd).execute(estimates.EXACT_RENTAL_DURATION_QUANTILES_SQL).fetchall()}
    got = {r.store_id: (r.p50, r.p90, r.p99) for r in estimates.approx_rental_duration_quantiles(spark, odd).collect()}
    assert set(got) == set(exact)
    for k, values in exact.items():
        assert all(abs(g - e) <= 0.05 * abs(e) for g, e in zip(got[k], values))


def test_nested_rentals_equal_flat_rows(spark, odd):
    flat = duck_for(odd).execute("""
        WITH cur AS (SELECT * FROM rental
                     QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
        SELECT c.customer_id, r.rental_id, r.rental_date, r.inventory_id, r.return_date, r.staff_id
        FROM renter c LEFT JOIN cur r ON r.customer_id = c.customer_id
    """).fetchall()
    expected = defaultdict(list)
    for cid, *rest in flat:
        expected[cid]
        if rest[0] is not None:
            expected[cid].append(tuple(rest))
    expected = {k: sorted(v) for k, v in expected.items()}
    got = {r.customer_id: [tuple(x) for x in r.rentals] for r in ledger.customer_rentals_nested(spark, odd).collect()}
    assert got == expected
