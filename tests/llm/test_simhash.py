import random

import xxhash

from tandemhouse.llm import components, simhash


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(marks):
    """Brute-force components over (id, bits)."""
    root = {i: i for i, _ in marks}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in marks:
        for j, y in marks:
            if (x ^ y).bit_count() <= 2:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i, _ in marks}


def test_groups_match_brute_force(spark):
    # Made-up texts: near copies, exact copies, blanks, odd spaces.
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(150)] for _ in range(12)]
    texts = [None, "", " \n", "One", "one", "A\x0bb C", "É a b c d"]
    for b in base:
        for _ in range(14):
            copy = list(b)
            if rng.random() < 0.8:
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = simhash.near_duplicate_groups(spark, df).collect()
    assert len(got) == len(rows)
    marks = [(i, slow_fingerprint(t)) for i, t in enumerate(texts)]
    want = slow_groups(marks)
    assert len(set(want.values())) < len(texts) - 30
    for r in got:
        assert r.bits & (1 << 64) - 1 == marks[r.doc_id][1]
        assert r.component_id == want[r.doc_id]


def test_links_of_random_fingerprints(spark):
    rng = random.Random(4)
    marks = {0, (1 << 63) - 1, -1, -(1 << 63)}
    for _ in range(150):
        x = rng.getrandbits(64) - (1 << 63)
        marks.add(x)
        for _ in range(3):
            x ^= 1 << rng.randrange(63)
            x ^= 1 << rng.randrange(63) if rng.random() < 0.7 else 0
            marks.add(x)
    marks = sorted(marks)
    links = simhash.similar_links(spark.createDataFrame([(m,) for m in marks], "bits long"))
    roots = {r.node: r.root for r in components.component_roots(spark, links).collect()}
    want = slow_groups([(m, m & (1 << 64) - 1) for m in marks])
    assert {m: roots.get(m, m) for m in marks} == want


def test_long_text_and_empty_table(spark):
    text = "Ab c dé " * 30_000
    assert simhash.fingerprint(text) == slow_fingerprint(text)
    df = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(spark, df).count() == 0
