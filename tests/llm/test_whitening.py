"""Whitened embeddings against a plain decomposition of the covariance."""

from __future__ import annotations

import numpy as np

from hourmart.llm import whitening


def test_whitened_vectors_equal_a_plain_decomposition(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]) @ np.linalg.qr(random.normal(size=(6, 6)))[0]
    vectors[100:200] = vectors[0]  # a third of all rows are copies
    odd = [None, [], [float("nan")] * 6, [None] + [1.0] * 5, [float("-inf")] + [1.0] * 5, [1.0, 2.0]]
    rows = [(k, v, k) for k, v in enumerate(vectors.tolist())] + [(None, v, -1) for v in odd]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, component int")
    found = whitening.whitened(table, components=4).select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error").collect()

    x = np.floor(1024 * vectors).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    plain = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.full((300, 4), np.nan)
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 300 and r["identity_error"] < 1e-9
        assert r["deviation"] == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], x.sum(0), strict=True))
        assert abs(r["explained"] - values[::-1][r["component"] - 1] / values.sum()) < 1e-9
    assert len(found) == 1200 and np.allclose(got * np.sign((got * plain).sum(0)), plain)


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(k, [1.0, 2.0]) for k in range(5)]):
        assert whitening.whitened(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).count() == 0


def test_a_sum_of_squares_beyond_64_bits_is_null(spark):
    rows = [(k, [16_000.0 * (-1) ** k]) for k in range(600)]
    found = whitening.whitened(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert len(found) == 600 and {r["deviation"] for r in found} == {None}
