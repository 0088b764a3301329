"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes the session, the documents the stage before left, and the
folder with the tables, and returns documents of the same columns; the last
returns token ids. Between stages the documents are written to the session's
shared checkpoint folder, so a stage can be repeated if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemhouse.llm.bpe import encode_texts, read_tokenizer
from tandemhouse.llm.labelled import labelled_sample
from tandemhouse.llm.line_dedup import without_repeated_lines
from tandemhouse.llm.mixing import Mix
from tandemhouse.llm.quality import ACCEPT, SAMPLE_ROWS, score_quality
from tandemhouse.llm.simhash import without_near_duplicates
from tandemhouse.sources.workspace import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects.

    All stay if no document has a label, as there is nothing to learn from."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    if labelled_sample(docs, labels, "quality", F.lit(True), SAMPLE_ROWS).isEmpty():
        return docs
    scored = score_quality(docs, labels, score_col="quality_score")
    return scored.where(F.col("quality_score") >= ACCEPT).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line, and lines one word apart, only where first seen."""
    return without_repeated_lines(spark, docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group;
    documents without an id are told apart by their texts."""
    return without_near_duplicates(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources reach their target weights."""
    return Mix(spark, docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with its id and source."""
    coded = encode_texts(docs, "text", read_tokenizer())
    return coded.select("doc_id", "source", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    where = new_run_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{where}/{n}")
        docs = spark.read.parquet(f"{where}/{n}")
    return docs
