"""Whitening and exact search against NumPy, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from corvid.llm import vector_search, whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def folder_of(spark, scratch_dir, rows) -> str:
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch_dir}/embeddings.parquet")
    return scratch_dir


@pytest.fixture
def odd_vectors():
    """Vectors with repeats, nulls, entries that are not finite, and one of another length."""
    rng = np.random.default_rng(4)
    good = np.round(rng.normal(0, 0.3, (300, 20)) @ np.diag(np.linspace(1, 3, 20)), 3).tolist()
    rows = [(i, v, "x") for i, v in enumerate(good + good[:1] * 60 + good[5:9])]
    bad = [None, [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [0.5] * 3, []]
    return rows, [*rows, *[(1000 + 50 * i, v, None) for i, v in enumerate(bad)]]


def test_whitened_components(spark, scratch_dir, odd_vectors):
    good, rows = odd_vectors
    found = whitening.whitened_embeddings(spark, folder_of(spark, scratch_dir, rows)).collect()
    x = np.floor(64 * np.array([v for _, v, _ in good], np.float32).astype(float)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov((distinct - 1_000_000).T, bias=True))
    assert len(found) == 16 * len(good) and {r["n"] for r in found} == {n}
    far = ((n * x - sums) ** 2).sum(1)
    white = np.abs((x - sums / n) @ axes / np.sqrt(values))[:, ::-1]
    for r in found:
        assert r["deviation"] == far[r["vec_id"]]
        assert abs(r["whitened"]) == pytest.approx(white[r["vec_id"], r["component"] - 1], abs=1e-6)
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_whitening_without_variance(spark, scratch_dir):
    rows = [(1, [1.0, 2.0, 0.0], ""), (2, [3.0, 2.0, 0.0], ""), (3, [3.0, 2.0, 0.0], "")]
    found = {(r["vec_id"], r["component"]): r for r in whitening.whitened_embeddings(spark, folder_of(spark, scratch_dir, rows)).collect()}
    assert len(found) == 9 and abs(found[1, 1]["whitened"]) == pytest.approx(1) and found[2, 1]["explained"] == pytest.approx(1)
    assert found[1, 2]["whitened"] is None and found[1, 3]["whitened"] is None


def test_square_sums_stay_exact():
    values = np.array([[3, 4], [2**30 + 1, 2**30 - 1], [2**45 + 1, 7]])
    assert whitening.square_sums(values) == [25, 2 * 2**60 + 2, (2**45 + 1) ** 2 + 49]


def expected_matches(rows, every, k):
    x = np.floor(256 * np.array([v for _, v, _ in rows], np.float32).astype(float)).astype(int)
    ids = [i for i, _, _ in rows]
    out = set()
    for at, query in enumerate(ids):
        if query % every == 0:
            best = sorted((-int(x[at] @ x[other]), i) for other, i in enumerate(ids) if i != query)[:k]
            out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return out


def test_search_finds_the_best_matches(spark, scratch_dir, odd_vectors):
    good, rows = odd_vectors
    found = vector_search.embedding_neighbours(spark, folder_of(spark, scratch_dir, rows), every=7)
    assert {tuple(r) for r in found.collect()} == expected_matches(good, 7, 5)


def test_search_skips_blocks_of_far_vectors():
    # Made-up clusters, one for each dimension.
    rng = np.random.default_rng(1)
    x = np.repeat(np.eye(16, dtype=int) * 100, 64, axis=0) + rng.integers(-9, 10, (1024, 16))
    blocks = np.split(x, 16)
    scored = []

    class Counting(vector_search.Search):
        def _score(self, rows, *others):
            scored.append(len(rows))
            super()._score(rows, *others)

    search = Counting(np.full(64, -1), x[:64], 5)
    search.look(np.split(np.arange(1024), 16), blocks, np.array([b.max(0) for b in blocks]), np.array([b.min(0) for b in blocks]))
    assert sum(scored) == 64
    assert (search.scores == np.sort(x[:64] @ x.T, axis=1)[:, :-6:-1]).all()


def test_small_and_empty_tables(spark, scratch_dir, tmp_path):
    few = folder_of(spark, scratch_dir, [(0, [1.0, -1.0], ""), (50, [0.5, 2.0], "")])
    assert {tuple(r) for r in vector_search.embedding_neighbours(spark, few).collect()} == {(0, 1, 50, -98304), (50, 1, 0, -98304)}
    none = folder_of(spark, str(tmp_path), [])
    assert vector_search.embedding_neighbours(spark, none).count() == whitening.whitened_embeddings(spark, none).count() == 0
