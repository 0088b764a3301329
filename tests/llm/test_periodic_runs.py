import hashlib

import numpy as np
import pytest

from tandemhouse.llm.periodic_runs import find_runs, periodic_runs, run_summary


def brute_runs(words, min_length=24, min_periods=3):
    """Every maximal stretch of each period, the least period of a stretch."""
    n, found = len(words), {}
    for p in range(1, n // 2 + 1):
        start = 0
        for i in range(n - p + 1):
            if i == n - p or words[i] != words[i + p]:
                length = i + p - start
                if length >= max(min_length, min_periods * p):
                    found.setdefault((start, length), p)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapse(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_brute_force_on_small_alphabets(seed):
    rng = np.random.default_rng(seed)
    symbols = rng.integers(0, 1 + seed % 4, rng.integers(1, 120)).tolist()
    got = find_runs(np.array([*symbols, -1]), 4, 2)
    assert [tuple(r) for r in got.tolist()] == sorted(
        brute_runs(symbols, 4, 2), key=lambda r: (r[0], r[2])
    )


def test_texts_of_every_kind(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n\t ", "one", "a " * 23, "a " * 24, "A b " * 30, "\x1c \x1c" * 30]
    for _ in range(60):
        words = [f"w{i}" for i in rng.integers(0, 500, rng.integers(1, 200))]
        at, p, times = rng.integers(0, len(words)), rng.integers(1, 30), rng.integers(2, 6)
        words[at:at] = (words[at : at + p] or ["x"]) * times
        texts.append("  ".join(words))
    loop = " ".join(f"w{i % 7001}" for i in range(60_000))
    texts += [loop, texts[-1], texts[-1], "one two three " * 5_000]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = periodic_runs(docs).collect()
    assert len(rows) == len(texts)
    by_text = {r.text: r for r in rows}
    for text in texts:
        words = [w.decode() for w in (text or "").encode().split()]
        if len(words) > 50_000:
            expected = [(0, 60_000, 7001)]
        elif len(words) > 10_000:
            expected = [(0, 15_000, 3)]
        else:
            expected = brute_runs(words)
        got = [(r.start, r.length, r.period) for r in by_text[text].runs]
        assert got == sorted(expected, key=lambda r: (r[0], r[2]))
        assert by_text[text].collapsed == collapse(words, expected)


def test_summary_prefers_most_periods_then_first_start(spark):
    text = " ".join(["a b"] * 15 + ["x"] + ["c d"] * 15 + ["y"] + ["e"] * 24)
    rows = run_summary(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    full, empty = sorted(rows, key=lambda r: r.doc_id)
    assert (full.n_runs, full.start, full.length, full.period, full.exponent_milli) == (3, 62, 24, 1, 24000)
    listed = "0,30,2\n31,30,2\n62,24,1\n"
    assert full.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert full.collapsed_sha256 == hashlib.sha256(b"a b x c d y e").hexdigest()
    assert (empty.n_runs, empty.start, empty.length, empty.period, empty.exponent_milli) == (0, None, None, None, None)
    assert empty.runs_sha256 == empty.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert run_summary(docs).collect() == []
