"""Graph, approximate and sampled jobs against brute-force answers."""

import math
import os
import re
from collections import defaultdict

import numpy as np
import pytest

from cinerank.plans import approximate as AP
from compare import duck_connection

CURRENT = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id
             ORDER BY last_update DESC) AS rn FROM rental) WHERE rn = 1 AND customer_id IS NOT NULL)
"""


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def duck(folder):
    return duck_connection(folder)


def cast_graph(duck):
    edges = duck.sql("SELECT DISTINCT fa.actor_id, fa.film_id FROM film_actor fa "
                     "JOIN film f ON f.film_id = fa.film_id").fetchall()
    films = defaultdict(set)
    for a, f in edges:
        films[f].add(a)
    nbrs = defaultdict(set)
    for cast in films.values():
        for a in cast:
            nbrs[a] |= cast - {a}
            nbrs[a] |= set()
    for a, _ in edges:
        nbrs.setdefault(a, set())
    return nbrs


def test_distinct_estimates(spark, folder, duck):
    exact = dict(duck.sql(CURRENT + "SELECT i.film_id, count(DISTINCT customer_id) FROM cur r JOIN inventory i "
                          "USING (inventory_id) JOIN film f ON f.film_id = i.film_id GROUP BY 1").fetchall())
    got = AP.approx_renters_per_film(spark, folder).collect()
    assert {r.film_id for r in got} == set(exact)
    for r in got:
        e = exact[r.film_id]
        assert abs(r.renters_est - e) <= (0.05 * e if e >= 100 else 5)


def test_quantiles(spark, folder, duck):
    counts = defaultdict(list)
    for g, n in duck.sql(CURRENT + """SELECT c.name, count(*) FROM cur r
            LEFT JOIN inventory i USING (inventory_id) LEFT JOIN film f ON f.film_id = i.film_id
            LEFT JOIN film_category fc ON fc.film_id = f.film_id
            JOIN category c ON c.category_id = fc.category_id GROUP BY r.customer_id, c.name""").fetchall():
        counts[g].append(n)
    got = {r.movie_genre: r for r in AP.approx_genre_count_quantiles(spark, folder).collect()}
    assert set(got) == set(counts)
    for g, values in counts.items():
        values.sort()
        n = len(values)
        assert got[g].n_renters == n
        for q, v in ((0.5, got[g].q50), (0.9, got[g].q90), (0.99, got[g].q99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters(spark, folder, duck):
    total = duck.sql(CURRENT + "SELECT count(*) FROM cur").fetchall()[0][0]
    exact = dict(duck.sql(CURRENT + "SELECT i.film_id, count(*) FROM cur r JOIN inventory i USING (inventory_id) "
                          "WHERE i.film_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.film_id: r.count_est for r in AP.heavy_hitter_films(spark, folder).collect()}
    assert {f for f, n in exact.items() if n >= 0.001 * total} <= set(got)
    assert all(exact[f] >= 0.0009 * total and abs(n - exact[f]) <= 0.0001 * total for f, n in got.items())


def test_sample_is_reproducible_and_whole(spark, folder, duck):
    a = AP.sampled_rental_facts(spark, folder)
    b = AP.sampled_rental_facts(spark, folder)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    facts = duck.sql(CURRENT + "SELECT count(*) FROM cur").fetchall()[0][0]
    kept = a.select("rental_id").distinct().count()
    assert abs(kept - 0.01 * facts) <= 5 * math.sqrt(facts * 0.01 * 0.99)
    sample_ids = [r.rental_id for r in a.select("rental_id").distinct().collect()]
    whole = dict(duck.sql(CURRENT + """SELECT r.rental_id, count(*) FROM cur r
        LEFT JOIN inventory i USING (inventory_id) LEFT JOIN film f ON f.film_id = i.film_id
        LEFT JOIN film_category fc ON fc.film_id = f.film_id GROUP BY 1""").fetchall())
    per = a.groupBy("rental_id").count().collect()
    assert all(whole[r.rental_id] == r["count"] for r in per) and len(per) == len(sample_ids)
