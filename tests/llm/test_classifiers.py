import numpy as np
import pytest
from pyspark.sql import functions as F

from tandemhouse.llm import quality, toxicity

DOCS = "doc_id long, text string, score string, label int"


def held_out_hits(spark, root, job, label, parts):
    """Share of held-out labels of each class that are predicted."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = job(spark, root).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert len(rows) > 500 / parts
    return [np.mean([r.predicted == r[label] for r in rows if r[label] == c]) for c in (0, 1)]


def test_quality_accuracy(spark, data_dir):
    bad, good = held_out_hits(spark, f"{data_dir}/sf0.1", quality.document_quality, "quality", 4)
    assert bad > 0.9 and good > 0.95


def test_toxicity_accuracy(spark, data_dir):
    clean, toxic = held_out_hits(spark, f"{data_dir}/sf0.1", toxicity.document_toxicity, "toxic", 3)
    assert clean > 0.99 and toxic > 0.75


def test_block_bounds_keep_the_exact_nearest():
    rng = np.random.default_rng(1)
    index = toxicity.Examples({f"t{i}": 1.0 for i in range(40)})

    def vector():
        terms = sorted(rng.choice(40, rng.integers(1, 6), replace=False).tolist())
        x = rng.random(len(terms)) + 0.1
        return dict(zip(terms, x / np.linalg.norm(x), strict=True))

    vectors = [vector() for _ in range(900)]
    index.build(list(range(900)), [i % 2 for i in range(900)], vectors)
    for q in [vector() for _ in range(50)]:
        cosines = sorted((sum(w * v.get(t, 0) for t, w in q.items()) for v in vectors), reverse=True)
        assert index.nearest(q, 15)[1] == pytest.approx([c for c in cosines[:15] if c > 0])


def test_light_terms_are_added_for_few_examples(monkeypatch):
    # Every text has half of 200 light terms and a few of 6,000 telling ones.
    rng = np.random.default_rng(3)
    index = toxicity.Examples({f"t{i}": 0.1 if i < 3000 else 5.0 for i in range(9000)})

    def vector():
        terms = [*rng.choice(200, 100, replace=False), *(3000 + rng.choice(6000, 30, replace=False))]
        x = np.where(np.array(terms) < 3000, 0.1, 5.0) * (1 + rng.random(130))
        return dict(zip(map(int, terms), (x / np.linalg.norm(x)).tolist(), strict=True))

    vectors = [vector() for _ in range(1000)]
    index.build(list(range(1000)), [0] * 1000, vectors)
    added, sums, light_sums = [], index.sums, index.light_sums
    monkeypatch.setattr(index, "sums", lambda t, v: added.append(index.docs[t].sum()) or sums(t, v))
    monkeypatch.setattr(index, "light_sums", lambda r, w: added.append(100 * len(r)) or light_sums(r, w))
    asked = [vector() for _ in range(10)]
    for q in asked:
        cosines = sorted((sum(w * v.get(t, 0) for t, w in q.items()) for v in vectors), reverse=True)
        assert index.nearest(q, 15)[1] == pytest.approx(cosines[:15])
    assert sum(added) < 0.3 * sum(index.docs[t] for q in asked for t in q)


def test_copies_of_an_example_rank_by_position():
    index = toxicity.Examples({"a": 1.0, "b": 1.0})
    index.build(list(range(400)), [0] * 400, [{0: 1.0}] * 300 + [{1: 1.0}] * 100)
    assert index.nearest({0: 0.8, 1: 0.6}, 15)[0].tolist() == list(range(15))


def test_weighted_terms_of_texts():
    index = toxicity.Examples({"zwei": 1.0, "zwei-": 2.0, "an": 3.0}, unseen=1.0)
    spaces = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
    made = index.vectors([None, f" An{spaces}zwei ZWEIT", "?!", "neu"])
    assert [places.tolist() for places, _ in made] == [[], [2, 0, 1], [], []]
    values = np.array([3, 1, 2 * (1 + np.log(2))])
    assert made[1][1] == pytest.approx(values / np.sqrt(values @ values + 1))


def test_odd_texts_and_missing_labels(spark):
    rows = [(1, None, "s", 1), (2, "", "s", 1), (3, "word " * 300_000, "s", 0), (3, "x", None, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int, text string")
    for job in (quality.score_quality, toxicity.score_toxicity):
        assert [r.score for r in job(docs, labels).collect()] == [0.5] * 4
        assert job(docs.limit(0), labels).count() == 0
    labels = spark.createDataFrame([(3, 1, 0, "a"), (3, None, 1, "a"), (1, 0, 7, "a"), (None, 1, 1, "a")], labels.schema)
    for job in (quality.score_quality, toxicity.score_toxicity):
        made = job(docs, labels)
        assert made.count() == 4 and made.where(F.col("score").between(0, 1)).count() == 4


def test_rare_insults_count_and_single_words_do_not_decide(spark):
    # Made-up texts and insults.
    rng = np.random.default_rng(2)

    def prose(n):
        return " ".join(f"w{i}" for i in rng.integers(0, 80, n))

    rows = [(i, prose(60), "s", 0) for i in range(60)]
    rows += [(60 + i, f"zorgle {prose(3)} zorgle", "s", 1) for i in range(3)]
    rows += [(70 + i, f"grumpf {prose(5)} grumpf grumpf", "s", 1) for i in range(6)]
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, toxic int")
    asked = [(100, "zorgle", "s", 0), (101, f"{prose(150)} grumpf {prose(150)}", "s", 0)]
    made = toxicity.score_toxicity(spark.createDataFrame(rows + asked, DOCS), labels).where("doc_id >= 100")
    score = {r.doc_id: r.score for r in made.collect()}
    assert score[100] >= toxicity.TOXIC > score[101]
