"""Searches against brute force, with odd vectors among the rows."""

import numpy as np
import pytest

from chatterlens.llm import multiindex, topk


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 340)]  # copies tie
    return rows, [(400, None), (410, []), (420, [1.0] * 7 + [None]), (430, [float("nan")] * 8), (440, [1.0, 2.0]), (7, rows[7][1])]


def brute(rows, every, k, score):
    return {(i, rank + 1, j) for i, q in rows if i % every == 0
            for rank, (_, j) in enumerate(sorted((score(q, v), j) for j, v in rows if j != i)[:k])}


def test_top_inner_products(spark, vectors):
    rows, odd = vectors
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = [(i, np.floor(64 * np.array(v))) for i, v in rows]
    got = topk.top_inner_products(table, 20, 15).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in got} == brute(whole, 20, 15, lambda a, b: -(a @ b))
    assert topk.top_inner_products(table.where("vec_id < 3"), 2, 15).count() == 4
    assert topk.top_inner_products(table.limit(0), 20, 15).count() == 0


def test_nearest_neighbours(spark, vectors):
    rows, odd = vectors
    table = spark.createDataFrame([*rows, *odd, (500, [0.0] * 8)], "vec_id long, embedding array<double>")
    got = multiindex.nearest_neighbours(table, 20, 10).collect()
    # With so few vectors, the search is complete.
    near = brute([(i, np.array(v)) for i, v in rows], 20, 10, lambda a, b: np.sqrt(((a - b) ** 2).sum()))
    assert {(r.query_id, r["rank"], r.vec_id) for r in got} == near
    assert multiindex.nearest_neighbours(table.limit(0), 20, 10).count() == 0


def test_a_query_visits_near_cells_first():
    sizes = np.array([[5, 0], [3, 9]])
    distances = np.array([1.0, 2.0]), np.array([0.5, 4.0])
    assert multiindex.cells_to_visit(distances, sizes, 6) == [0, 2]
    assert multiindex.cells_to_visit(distances, sizes, 99) == [0, 2, 3]
