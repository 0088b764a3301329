"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_part(id_col: str, parts: int) -> Column:
    """The part (0 to ``parts - 1``) of a row by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, training: Column, rows: int
) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled documents.

    ``training`` tells by ``doc_id`` which labels may be learnt from. Labels
    other than 0 and 1 are ignored; of repeated labels the greatest counts.
    The choice is random but the same in every run.
    """
    chosen = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & training)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
