"""Hard negatives against a search through all rows for every anchor."""

import numpy as np
import pytest

from chatterlens.llm import negatives, vectors


def plain_negatives(rows, every, n_positives=5, n_negatives=3):
    whole = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    found = set()
    for anchor in (i for i in whole if i % every == 0):
        best = sorted((-int(whole[anchor] @ v), i) for i, v in whole.items() if i != anchor)
        for positive, p in [x for x in best if labels[x[1]] == labels[anchor]][:n_positives]:
            within = [x for x in best if labels[x[1]] != labels[anchor] and 50 * -positive <= 100 * -x[0] <= 95 * -positive]
            found |= {(anchor, p, rank, i, -positive, -score) for rank, (score, i) in enumerate(within[:n_negatives], 1)}
    return found


@pytest.mark.parametrize("block", [vectors.QUERY_BLOCK, 7])
def test_hard_negatives(spark, monkeypatch, block):
    for name in ("QUERY_BLOCK", "ROW_BLOCK"):
        monkeypatch.setattr(vectors, name, block * 5)
        monkeypatch.setattr(negatives, name, block * 5)
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=6) + 1).tolist(), int(rng.integers(3))) for i in range(200)]
    rows += [(i, rows[20][1], i % 3) for i in range(200, 240)]  # copies tie, within and across labels
    rows += [(240, rows[3][1], 8), (260, [0.0] * 6, 1)]  # a label of its own, and scores of 0
    odd = [(300, rows[0][1], None), (320, None, 1), (340, [1.0] * 5 + [None], 1), (360, [float("inf")] * 6, 1), (380, [], 1),
           (None, rows[0][1], 1), rows[20]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, score string")
    got = negatives.hard_negatives(table, 20).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain_negatives(rows, 20)


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert negatives.hard_negatives(table, 20).count() == 0
