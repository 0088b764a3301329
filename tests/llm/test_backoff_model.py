import random
import re
import zlib
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from tandemhouse.llm import backoff_model
from tandemhouse.sources.workspace import new_run_dir


def test_chances_after_each_word_add_up_to_one(spark):
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [" ".join(rng.choices(letters, [1 / (i + 1) for i in range(26)], k=rng.randrange(30))) for _ in range(120)]
    texts += ["only then"] * 20 + [None, ""]
    words = sorted({w for t in texts for w in (t or "").split()}) + ["never-seen"]
    asked = ["", *(f"{a} {b}" for a in words for b in words)]
    docs = spark.createDataFrame(list(enumerate(texts + asked)), "doc_id long, text string")
    learnt = F.col("doc_id") < len(texts)
    rows = backoff_model.score_tokens(spark, docs, learnt).where(~F.col("training")).collect()
    after: dict[str, dict] = {}
    for r in rows:
        tokens = [*asked[r.doc_id - len(texts)].split(), "</s>"]
        for before, word, chance in zip(["<s>", *tokens[:-1]], tokens, r.chances, strict=True):
            after.setdefault(before, {})[word] = chance
    assert len(after) == len(words) + 1
    for chances in after.values():
        assert len(chances) == len(words) + 1
        assert sum(chances.values()) == pytest.approx(1) and min(chances.values()) > 0


def test_many_blocks_score_as_one(spark, data_dir, monkeypatch):
    def scores():
        docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").repartition(3, "doc_id")
        rows = backoff_model.score_texts(spark, docs, F.col("doc_id") % 3 != 0).collect()
        return {r.doc_id: (r.n_known, r.base_score, r.score) for r in rows}

    whole = scores()
    monkeypatch.setattr(backoff_model, "BLOCK", 3000)
    split = scores()
    assert split.keys() == whole.keys()
    assert all(split[i] == pytest.approx(whole[i]) for i in whole)


def test_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    low = str.maketrans(backoff_model.CAPITALS, backoff_model.SMALL)
    texts = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(low)), None] for r in docs}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, t in texts.items() if not held[i] for w in t)
    total = sum(counts.values())
    rows = backoff_model.document_likelihood(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    unseen = [r for r in rows if r.held_out]
    assert sum(r.base_score for r in unseen) < sum(r.score for r in unseen) < 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "a a", "y"), (2, "a a", "y")], "doc_id long, text string, word string")
    rows = backoff_model.score_texts(spark, docs, F.lit(False)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.score) for r in rows) == [(1, 1, 0, 0.0), (2, 6, 0, 0.0)]
    assert backoff_model.score_texts(spark, docs.limit(0), F.lit(True)).count() == 0
