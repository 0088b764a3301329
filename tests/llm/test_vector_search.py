import numpy as np
import pytest

from tandemhouse.llm import small_world, sorted_lists

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def exact(ids, vectors, queries, k):
    """Brute force: ids and scores of the best rows of each query."""
    found = {}
    for q in queries:
        scores = vectors @ vectors[list(ids).index(q)]
        order = sorted((-s, i) for s, i in zip(scores, ids, strict=True) if i != q)
        found[q] = [(i, -s) for s, i in order[:k]]
    return found


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 24))
    x = (centres[rng.integers(0, 20, 1500)] + 0.4 * rng.normal(size=(1500, 24))).astype(np.float32)
    x[7] = x[40]
    x[60:90] = x[200] + 1e-3 * rng.normal(size=(30, 24)).astype(np.float32)
    return x, spark.createDataFrame([(i, v.tolist(), 0, "s") for i, v in enumerate(x)], SCHEMA)


def odd_rows():
    nan, inf = float("nan"), float("inf")
    return [
        (0, [1.0, 2.0], 1, None), (20, [1.0, 2.0], 1, None), (3, [1.0, 2.0], 1, None),
        (3, [1.0, 2.0], 1, None), (None, [1.0, 2.0], 1, None), (4, None, 1, None), (5, [], 1, None),
        (6, [nan, 1.0], 1, None), (7, [inf, 1.0], 1, None), (8, [None, 1.0], 1, None),
        (9, [0.0, 0.0], 1, None), (10, [1.0, 2.0, 3.0], 1, None), (11, [-1.0, 0.5], 1, None),
    ]


def test_graph_search_recall(spark, table, monkeypatch):
    monkeypatch.setattr(small_world, "SHARD_ROWS", 600)
    x, df = table
    rows = small_world.nearest_neighbours(spark, df, "vec_id % 20 = 0").collect()
    want = exact(range(len(x)), x.astype(float), range(0, len(x), 20), 20)
    assert len(rows) == 20 * len(want)
    hits = sum(r.vec_id in dict(want[r.query_id]) for r in rows)
    assert hits / len(rows) >= 0.95
    for r in rows:
        assert r.score == pytest.approx(float(x[r.vec_id].astype(float) @ x[r.query_id]), abs=1e-9)


def test_graph_search_passes_many_copies(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 16))
    x = x[0] / np.linalg.norm(x[0]) + 0.5 * x
    x[::3] = x[0]
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist(), 0, "s") for i, v in enumerate(x)], SCHEMA)
    rows = small_world.nearest_neighbours(spark, df, "vec_id % 9 = 1").collect()
    want = exact(range(len(x)), x.astype(float), range(1, len(x), 9), 20)
    assert len(rows) == 20 * len(want)
    assert np.mean([abs(r.score - want[r.query_id][r.rank - 1][1]) < 1e-9 for r in rows]) >= 0.98


def test_list_search_is_exact(spark, table, monkeypatch):
    monkeypatch.setattr(sorted_lists, "SHARD_ROWS", 600)
    x, df = table
    rows = sorted_lists.top_inner_products(spark, df, "vec_id % 30 = 0").collect()
    whole = np.floor(x.astype(float) * 1024).astype(int)
    want = exact(range(len(x)), whole, range(0, len(x), 30), 10)
    got = {q: [None] * 10 for q in want}
    for r in rows:
        got[r.query_id][r.rank - 1] = (r.vec_id, r.score)
    assert got == want


def test_odd_vectors(spark):
    df = spark.createDataFrame(odd_rows(), SCHEMA)
    near = small_world.nearest_neighbours(spark, df, "vec_id % 20 = 0").collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in near) == [
        (0, 1, 3, 5.0), (0, 2, 20, 5.0), (0, 3, 11, 0.0), (20, 1, 0, 5.0), (20, 2, 3, 5.0), (20, 3, 11, 0.0),
    ]
    top = sorted_lists.top_inner_products(spark, df, "vec_id = 0").collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in top) == [
        (1, 3, 5 << 20), (2, 20, 5 << 20), (3, 9, 0), (4, 11, 0),
    ]


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert small_world.nearest_neighbours(spark, df, "true").count() == 0
    assert sorted_lists.top_inner_products(spark, df, "true").count() == 0
