import math

import numpy as np
import pytest

from tandemhouse.llm import hard_negatives as module
from tandemhouse.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, shard string, low int"


def brute(rows, is_anchor):
    """All scores in Python integers."""
    whole = {
        i: (tuple(math.floor(256 * float(x)) for x in v), label)
        for i, v, label, *_ in rows
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    }
    out = set()
    for a, (q, label) in whole.items():
        if not is_anchor(a):
            continue
        scored = sorted(
            (-sum(x * y for x, y in zip(q, v, strict=True)), i, other)
            for i, (v, other) in whole.items() if i != a and len(v) == len(q)
        )
        for ps, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -ps <= 100 * -s[0] <= 90 * -ps]
            out |= {(a, p, r, n, -ps, -ns) for r, (ns, n, _) in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("shard_rows", [64, 8192])
def test_equals_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(module, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(8, 12))
    vectors = [(centers[rng.integers(8)] + rng.normal(size=12) * rng.choice([0.05, 0.4, 1])).tolist() for _ in range(420)]
    vectors[50:170] = [vectors[50]] * 120  # copies under all labels
    vectors += [[0.0] * 12] * 4 + [[1.0, 2.0]] * 3 + [[-0.001, 1.0]] * 3
    rows = [(i, v, int(rng.integers(3)) if i % 9 else 0, "x", i) for i, v in enumerate(vectors)]
    rows += [
        (900, None, 1, "x", 1), (910, [1.0] * 12, None, "x", 1), (None, [1.0] * 12, 1, "x", 1), (920, [], 1, "x", 1),
        (930, [float("nan")] * 12, 1, "x", 1), (940, [1.0] * 11 + [None], 1, "x", 1),
        (950, [float("inf")] * 12, 1, "x", 1), (960, [1.0] * 12, 77, "x", 1),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives(spark, table, "vec_id % 10 = 0").collect()
    rounded = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], *rest) for i, v, *rest in rows]
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute(rounded, lambda i: i % 10 == 0)


def test_repeated_rows_and_empty_table(spark):
    rows = [(i, [1.0, i / 10], i % 2, "x", 1) for i in range(20)]
    once = hard_negatives(spark, spark.createDataFrame(rows, SCHEMA), "vec_id % 5 = 0").collect()
    twice = hard_negatives(spark, spark.createDataFrame(rows * 2, SCHEMA), "vec_id % 5 = 0").collect()
    assert set(once) == set(twice) and len(once) == len(twice) > 0
    assert hard_negatives(spark, spark.createDataFrame([], SCHEMA), "true").collect() == []
