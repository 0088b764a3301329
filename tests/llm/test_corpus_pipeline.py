import random

import corpus_pipeline


def test_only_near_duplicates_displace_each_other(spark):
    # Made-up texts of random words; ids are missing or given twice.
    rng = random.Random(5)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(500)}" for _ in range(60)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (None, c), (7, c), (9, c), (8, d), (8, e), (8, e), (None, None), (None, "")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text or "") for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(None, a), (None, b), (7, c), (8, d), (8, e), (None, "")], key=str)


def test_all_documents_stay_without_labels(spark, run_dir):
    docs = spark.createDataFrame([(1, "a b", "s"), (None, None, "s")], "doc_id long, text string, source string")
    for n, rows in enumerate([[], [(5, 1)], [(1, None)]]):
        spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{run_dir}/{n}/labels.parquet")
        assert corpus_pipeline.keep_good_texts(spark, docs, f"{run_dir}/{n}").count() == 2
