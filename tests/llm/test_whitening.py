"""Whitened vectors against a plain computation in numpy."""

from __future__ import annotations

import os

import numpy as np
import pytest

from edrlens.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<double>"


def plain(matrix, components=8):
    """Exact deviations, variances and whitened values; each component may have either sign."""
    whole = np.floor(1024 * matrix).astype(np.int64) + 100_000
    n = len(whole)
    deviation = [sum(int(v) ** 2 for v in row) for row in n * whole - whole.sum(axis=0)]
    centred = whole - whole.sum(axis=0) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variances)[:components]
    return deviation, variances[order], centred @ directions[:, order] / np.sqrt(variances[order]), variances.sum()


@pytest.mark.parametrize("block_bytes", [1000, 8 << 20])
def test_whitened_vectors_match_numpy(spark, block_bytes):
    numbers = np.random.default_rng(2)
    matrix = numbers.normal(size=(300, 10)) @ np.diag(np.arange(1, 11)) + 3
    odd = [(900, None), (901, [1.0, None] * 5), (902, [float("nan")] * 10), (903, [float("inf")] * 10)]
    table = spark.createDataFrame([(i % 290, row.tolist()) for i, row in enumerate(matrix)] + odd, SCHEMA).repartition(5)
    found = whitening.whiten(whitening.fixed_point(table), 4, block_bytes)
    deviation, variances, values, total = plain(matrix, 4)
    assert found.n == 300
    assert np.allclose(found.variances, variances, rtol=1e-9) and np.isclose(found.total, total, rtol=1e-9)
    assert found.identity_error < 1e-9
    # Rows with equal ids are told apart by their exact deviation.
    rows = sorted(found.vectors.collect(), key=lambda r: (r.vec_id, r.deviation))
    order = sorted(range(300), key=lambda i: (i % 290, deviation[i]))
    assert [(r.vec_id, r.deviation) for r in rows] == [(i % 290, deviation[i]) for i in order]
    got, want = np.array([r.whitened for r in rows]), values[order]
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-8)


def test_job_matches_numpy(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet").orderBy("vec_id").toPandas()
    deviation, variances, values, total = plain(np.array(table.embedding.tolist(), float))
    rows = jobs.whitened_vectors(spark, sf0001).orderBy("vec_id", "component").collect()
    assert len(rows) == 8 * len(table)
    got = np.array([r.whitened for r in rows]).reshape(-1, 8)
    assert np.allclose(np.abs(got), np.abs(values), atol=1e-6)
    assert [r.deviation for r in rows[::8]] == deviation
    assert np.allclose([r.explained for r in rows[:8]], variances / total)
    assert {r.n for r in rows} == {len(table)} and all(r.identity_error < 1e-6 for r in rows)


def test_vectors_without_variance_and_empty_tables(spark, data_root):
    same = whitening.whiten(whitening.fixed_point(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], SCHEMA)))
    assert [tuple(r) for r in same.vectors.collect()] == [(1, 0, [None, None])] * 2
    uneven = whitening.whiten(whitening.fixed_point(spark.createDataFrame([(1, [1.0]), (None, [1.0, 2.0])], SCHEMA)))
    assert uneven.n == 2 and {round(abs(r.whitened[0]), 9) for r in uneven.vectors.collect()} == {1.0}
    for rows in ([], [(1, None)], [(1, [])]):
        found = whitening.whiten(whitening.fixed_point(spark.createDataFrame(rows, SCHEMA)))
        assert (found.vectors.count(), found.variances) == (len([r for r in rows if r[1] == []]), [])
    assert jobs.whitened_vectors(spark, os.path.join(data_root, "odd")).where("identity_error > 0.0001").count() == 0
