import re
from collections import defaultdict

import pytest

from tandemhouse.llm import mixing


def water_fill(sizes, weights):
    """Share 150% of all words by weight, raising the open sources step by step."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-6 and free:
        part = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        for s, more in part.items():
            target[s] += more
        left = sum(max(0, target[s] - 2 * sizes[s]) for s in names)
        for s in names:
            if target[s] >= 2 * sizes[s]:
                target[s] = 2.0 * sizes[s]
                free.discard(s)
    return target


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up documents: one source with most rows, tiny sources, a null source.
    rows = []
    for i in range(6000):
        source = "big" if i % 2 else [None, "a", "Z", "é", "tiny"][i % 5]
        if source == "tiny" and i % 300:
            source = "a"
        rows.append((i, "w " * (i % 90) + "\tx\x0by", source, "c", i))
    rows += [(6000, None, "a", "c", 1), (6001, " \n ", "blank", "c", 1), (6001, " \n ", "blank", "c", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, block string, shard int")


def test_targets_and_taken_words(spark, docs):
    rows = mixing.Mix(spark, docs).taken_words().collect()
    texts = {r.doc_id: r for r in docs.collect()}
    assert len(rows) == docs.count()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        doc = texts[r.doc_id]
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", doc.text or ""))
        assert r.taken in (0, r.size, 2 * r.size)
        sizes[doc.source] += r.size
        taken[doc.source] += r.taken
        targets[doc.source] = r.target
    want = water_fill(sizes, mixing.WEIGHTS)
    assert targets == pytest.approx(want)
    for source, words in taken.items():
        assert abs(words - want[source]) <= max(100, 0.01 * want[source])
    again = mixing.Mix(spark, docs.repartition(7)).taken_words().collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_documents_hold_the_mix(spark, docs):
    mix = mixing.Mix(spark, docs)
    made = mix.documents()
    assert made.columns == docs.columns
    times = defaultdict(int)
    for r in made.collect():
        times[r.doc_id] += 1
    for r in mix.taken_words().where("size > 0").collect():
        assert times[r.doc_id] * r.size == r.taken


def test_shards_are_even_and_disjoint(spark, docs):
    blocks = mixing.Mix(spark, docs).blocks.collect()
    shards = defaultdict(int)
    for b in blocks:
        shards[b.shard] += 1
    assert len(shards) == 16 and max(shards.values()) - min(shards.values()) <= 1
    assert len({(b.source, b.block, b.draw) for b in blocks}) == len(blocks)


def test_empty_table(spark, docs):
    mix = mixing.Mix(spark, docs.limit(0))
    assert mix.taken_words().count() == 0 and mix.documents().count() == 0
