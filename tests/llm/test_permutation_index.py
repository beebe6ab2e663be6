"""The permutation index against comparing every vector."""

from __future__ import annotations

import math

import numpy as np

from cabflow.llm.permutation_index import likely_rows, inverted_file, nearest, pivot_order

SCHEMA = "vec_id long, vector array<double>, query_id string"


def _expected(rows: list[tuple], is_query, k: int = 10) -> list[tuple]:
    usable = [(i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    out = []
    for at, (query_id, query) in enumerate(usable):
        if is_query(query_id):
            others = [(math.dist(query, v), i is None, i or 0, i) for n, (i, v) in enumerate(usable) if n != at and len(v) == len(query)]
            out += [(query_id, rank, i, round(d, 9)) for rank, (d, _, _, i) in enumerate(sorted(others)[:k], 1)]
    return sorted(out, key=str)


def _found(spark, rows: list[tuple], condition: str) -> list[tuple]:
    vectors = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA).repartition(3)
    return sorted(((r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in nearest(vectors, vectors.where(condition)).collect()), key=str)


def test_small_tables_are_searched_whole(spark):
    pick = np.random.default_rng(1)
    rows = [(i, pick.integers(-2, 3, 3).astype(float).tolist()) for i in range(60)]  # many ties and copies
    rows += [(100, None), (101, []), (102, [0.0, 0.0, 0.0]), (103, [1.0, None, 1.0]), (104, [1.0, math.nan, 1.0]), (105, [math.inf, 1.0, 1.0])]
    rows += [(110, [1.0, 2.0]), (120, [1.0, 2.0]), (130, [3.0, 2.0]), (None, [1.0, 1.0, 1.0]), (20, rows[20][1]), (20, [5.0, 5.0, 5.0])]
    assert _found(spark, rows, "vec_id % 10 = 0") == _expected(rows, lambda i: i is not None and i % 10 == 0)
    assert _found(spark, [], "vec_id = 1") == []


def test_recall_on_directions_without_structure(spark):
    pick = np.random.default_rng(2)
    vectors = pick.normal(size=(9000, 32))  # more than a block, so not all are compared
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = {(q, i) for q, _, i, _ in _found(spark, rows, "vec_id % 100 = 0")}
    hits = 0
    for q in range(0, 9000, 100):
        distance = ((vectors - vectors[q]) ** 2).sum(axis=1)
        hits += sum((q, i) in found for i in np.argsort(distance)[1:11].tolist())
    assert hits >= 0.9 * 900


def test_likely_rows_have_the_least_footrule_distance():
    pick = np.random.default_rng(3)
    vectors, pivots = pick.normal(size=(500, 8)), pick.normal(size=(100, 8))
    orders = pivot_order(vectors, pivots)
    query, size = orders[7], orders.shape[1]
    places = [{p: k for k, p in enumerate(o.tolist())} for o in orders]
    asked = {p: k for k, p in enumerate(query.tolist())}
    footrule = [sum(abs(asked.get(p, size) - place.get(p, size)) for p in asked.keys() | place.keys()) for place in places]
    expected = sorted(range(500), key=lambda r: (footrule[r], r))[:40]
    assert sorted(likely_rows(query, inverted_file(orders, 100), 500, 40).tolist()) == sorted(expected)
