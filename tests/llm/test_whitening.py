"""Whitening against numpy on the same whole numbers; the vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest

from creditlake.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, component string, row string"


def made_up(seed=4, n=60, width=5):
    rng = random.Random(seed)
    base = [[rng.gauss(0, 1 + k) for k in range(width)] for _ in range(n)]
    return base + base[:7] + [base[0]] * 30


def whole(vector):
    return tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vector)


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_equals_a_dense_decomposition(spark, by_count):
    vectors = made_up()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] * 5, [1.0, 2.0]]
    rows = [(i, v, "clash", "clash") for i, v in enumerate(vectors + odd)] + [(None, vectors[3], None, None), (1, vectors[1], None, None)]
    found = whitening.whiten(spark.createDataFrame(rows, COLUMNS).drop("component"), "embedding", by_count).collect()

    used = [(r[0], whole(r[1])) for r in rows if r[1] and len(r[1]) == 5 and all(c is not None and math.isfinite(c) for c in r[1])]
    fitted = [x for _, x in used] if by_count else sorted({x for _, x in used})
    total, sums = len(fitted), [sum(c) for c in zip(*fitted)]
    centred = np.array([[(total * c - s) / total for c, s in zip(x, sums)] for x in fitted])
    variances, components = np.linalg.eigh(centred.T @ centred / total)
    assert len(found) == 5 * len(used) and {r.row for r in found} == {"clash", None}
    by_row = {}
    for r in found:
        by_row.setdefault((r.vec_id, r.deviation), {})[r.component] = r
    for vec_id, x in used:
        deviation = sum((total * c - s) ** 2 for c, s in zip(x, sums))
        z = np.array([(total * c - s) / total for c, s in zip(x, sums)]) @ components / np.sqrt(variances)
        own = by_row[vec_id, deviation]
        assert [abs(own[k].whitened) for k in range(1, 6)] == pytest.approx(np.abs(z[::-1]))
        assert [own[k].explained for k in range(1, 6)] == pytest.approx(variances[::-1] / variances.sum())
        assert own[1].n == total and own[1].identity_error < 1e-9


def test_vectors_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for vectors in (same, same.limit(0)):
        found = whitening.whiten(vectors, "embedding")
        assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"] and found.count() == 0
    flat = spark.createDataFrame([(i, [float(i), 7.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten(flat, "embedding").collect()} == {1}


def test_a_deviation_beyond_a_bigint_fails(spark):
    far = spark.createDataFrame([(1, [1e9]), (2, [-1e9])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="exceeds a bigint"):
        whitening.whiten(far, "embedding").collect()
