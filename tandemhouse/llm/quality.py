"""Text quality by nearest-neighbour voting in a latent-semantic space.

A text's terms are runs of three character classes (letters, capitals,
digits, blanks, marks) and words that repeat the one before: what sets prose
apart from tables, shouting and stuttering in any language. Weighted term
vectors of a bounded labelled sample give the latent space. The sample's
latent vectors go to every task, which compares each document with all of
them in blocks and lets the nearest vote, weighted by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemhouse.llm.labelled import hash_part, labelled_sample

SAMPLE_ROWS = 8192
DIMENSIONS = 48
NEIGHBOURS = 15
ACCEPT = 0.7
CHUNK = 1 << 20

LETTER, CAPITAL, DIGIT, BLANK, LINE, STOP, COMMA, MARK = range(8)
TERMS = 8**3 + 1


def _classes() -> np.ndarray:
    kind = np.full(256, MARK, np.int16)
    kind[128:] = kind[ord("a") : ord("z") + 1] = LETTER
    kind[ord("A") : ord("Z") + 1] = CAPITAL
    kind[ord("0") : ord("9") + 1] = DIGIT
    kind[[9, 11, 12, 32]] = BLANK
    kind[[10, 13]] = LINE
    kind[[ord(c) for c in ".;:?"]] = STOP
    kind[[ord(c) for c in ",'-"]] = COMMA
    return kind


CLASS = _classes()


def term_shares(text: str | None) -> np.ndarray:
    """The share of each term in a text; all zero where there is none."""
    data = (text or "").encode()
    counts = np.zeros(TERMS)
    for a in range(0, len(data), CHUNK):
        kind = CLASS[np.frombuffer(data[a : a + CHUNK + 2], np.uint8)]
        runs = kind[:-2] * 64 + kind[1:-1] * 8 + kind[2:]
        counts[:-1] += np.bincount(runs, minlength=TERMS - 1)
    words = data.lower().split()
    counts /= max(1.0, counts.sum())
    counts[-1] = sum(map(eq, words, words[1:])) / max(1, len(words))
    return np.sqrt(counts)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


class LatentVotes:
    """Labelled vectors in a latent space, and their votes on new texts."""

    def __init__(self, terms: np.ndarray, labels: np.ndarray):
        """``terms``: term shares of the sample, one row each."""
        self.weight = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))) + 1
        weighted = _unit(terms * self.weight)
        _, vectors = np.linalg.eigh(weighted.T @ weighted)
        self.space = vectors[:, ::-1][:, :DIMENSIONS]
        self.vectors = _unit(weighted @ self.space).astype(np.float32)
        self.labels = labels.astype(np.float32)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """The share of label 1 in the votes of the nearest labelled vectors.

        Without any labels the score is 0.5; a text without terms gets the
        share of label 1 in the sample."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        k = min(NEIGHBOURS, len(self.labels))
        out = []
        for a in range(0, len(terms), 256):
            own = _unit((terms[a : a + 256] * self.weight) @ self.space).astype(np.float32)
            cosine = own @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(cosine, near, axis=1), 0).astype(float)
            total = votes.sum(axis=1)
            share = (votes * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12)
            out.append(np.where(total > 0, share, self.labels.mean()))
        return np.clip(np.concatenate(out), 0, 1) if out else np.zeros(0)


def fit(sample: DataFrame) -> LatentVotes:
    """Fit on a bounded sample with columns ``doc_id``, ``text`` and ``label``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            terms = [term_shares(t).astype(np.float32).tobytes() for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "label": b["label"], "terms": terms})

    rows = sample.mapInPandas(run, "doc_id long, label int, terms binary").toPandas()
    rows = rows.sort_values(["doc_id", "terms"])
    terms = np.frombuffer(b"".join(rows["terms"]), np.float32).reshape(-1, TERMS).astype(float)
    return LatentVotes(terms, rows["label"].to_numpy())


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    score_col: str = "score",
    training: Column | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """``docs`` with the chance, 0 to 1, that each text is of good quality.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); ``training``
    tells by ``doc_id`` which to learn from (default: all), of which at most
    ``sample_rows`` are used. Only the text enters a score. Null texts count
    as empty. A column named ``score_col`` is replaced.
    """
    rows = docs.select("doc_id", docs[text_col].alias("text"))
    use = F.lit(True) if training is None else training
    model = fit(labelled_sample(rows, labels, "quality", use, sample_rows))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            terms = np.array([term_shares(t) for t in texts]).reshape(-1, TERMS)
            yield pd.Series(shared.value.scores(terms))

    return docs.withColumn(score_col, F.pandas_udf(run, "double")(docs[text_col]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = hash_part("doc_id", 4) == 2
    return score_quality(docs, labels, training=~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )
