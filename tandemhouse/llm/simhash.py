"""Near-duplicate documents by SimHash.

Each text gets a 64-bit fingerprint. Fingerprints are embedded as the bit
counts of their sixteen 4-bit segments: the Manhattan distance of two
embeddings never exceeds the number of differing bits. Two embeddings within
distance 2 have a grid point within one step of both, so a join on the grid
points around each fingerprint finds every pair that can qualify; those
fingerprints are then checked exactly on their bits.

Neither join lists pairs: each grid point or bit pattern links its
fingerprints to the least of them, which keeps large groups linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tandemhouse.llm.components import component_roots
from tandemhouse.sources.workspace import new_run_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
CHUNK = 1 << 15

# A one in each 4-bit segment.
SEGMENT_ONES = 0x1111111111111111


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned 64-bit number.

    A bit is set where more than half of the shingles' hashes have it. A
    text with fewer words than a shingle is one shingle; one without words
    (or null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if n > 1 else iter([words])
    hashes = map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, runs))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        part = np.fromiter(islice(hashes, CHUNK), "<u8", min(CHUNK, n - start))
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint's 64 bits as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": found.view(np.int64)})

    ids = docs[id_col].cast("long").alias("doc_id")
    return docs.select(ids, docs[text_col].alias("text")).mapInPandas(run, "doc_id long, bits long")


def segment_counts(bits: Column) -> Column:
    """The bit count of each 4-bit segment plus one, packed in one long."""
    ones = [F.shiftrightunsigned(bits, i).bitwiseAND(F.lit(SEGMENT_ONES)) for i in range(4)]
    return ones[0] + ones[1] + ones[2] + ones[3] + F.lit(SEGMENT_ONES)


def _around(df: DataFrame, point: Column, steps: list[Column], radius: int) -> DataFrame:
    """One row for each point within ``radius`` steps of ``point``."""
    df = df.withColumn("point", point)
    for _ in range(radius):
        df = df.withColumn("point", F.explode(F.array("point", *steps)))
    return df.distinct() if radius > 1 else df


def similar_links(bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``bits, hub`` that connect the distinct fingerprints ``bits``
    exactly as all pairs with at most ``max_bits`` (even) differing bits do."""
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even and not negative")
    # Most grid points that are met by chance are met by two fingerprints, which
    # are compared at once; larger groups are compared by their bit patterns.
    radius = max_bits // 2
    point = F.col("point")
    moves = [point + F.lit(sign * (1 << 4 * i)) for i in range(16) for sign in (1, -1)]
    flips = [point.bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64)]
    same_point = Window.partitionBy("point")
    near = (
        _around(bits, segment_counts(F.col("bits")), moves, radius)
        .withColumn("met", F.count("*").over(same_point))
        .withColumn("apart", F.min("bits").over(same_point).bitwiseXOR(F.max("bits").over(same_point)))
        .where((F.col("met") > 2) | (F.col("met") == 2) & (F.bit_count("apart") <= max_bits))
        .select("bits")
        .distinct()
    )
    return (
        _around(near, F.col("bits"), flips, radius)
        .withColumn("hub", F.min("bits").over(same_point))
        .where((F.col("hub") != F.col("bits")) & (F.expr("bit_count(bits ^ hub)") <= max_bits))
        .select("bits", "hub")
        .distinct()
    )


def near_duplicate_groups(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``doc_id, bits, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id among the documents that are linked,
    directly or through others, by fingerprints with at most ``max_bits``
    differing bits. Null and blank texts share fingerprint 0 and are linked
    like any other. Null ids are kept, but never name a group that has
    another id. An empty table gives an empty result.
    """
    where = f"{new_run_dir(spark, 'simhash')}/fingerprints"
    fingerprints(docs, id_col, text_col, shingle_words).write.parquet(where)
    marked = spark.read.parquet(where)
    rooted = _rooted(spark, marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), max_bits)
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(least, "root").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id"
    )


def _rooted(spark: SparkSession, first: DataFrame, max_bits: int) -> DataFrame:
    """``first``, one row per fingerprint, with the ``root`` that names its group."""
    roots = component_roots(spark, similar_links(first.select("bits"), max_bits))
    return first.join(roots, first["bits"] == roots["node"], "left").select(
        *first.columns, F.coalesce("root", "bits").alias("root")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One document of each near-duplicate group of ``docs``.

    The one with the smallest ``doc_id`` stays, null ids last. A row is known
    by its id and text together, so rows with a null or repeated id displace
    each other only within a group.
    """

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.md5("text").alias("hash"))
    keyed = docs.withColumn("_key", key)
    where = f"{new_run_dir(spark, 'simhash')}/fingerprints"
    keyed.select("_key", F.pandas_udf(run, "long")("text").alias("bits")).write.parquet(where)
    first = spark.read.parquet(where).groupBy("bits").agg(F.min("_key").alias("first"))
    kept = _rooted(spark, first, max_bits).groupBy("root").agg(F.min("first").alias("first"))
    return (
        keyed.join(kept, keyed["_key"].eqNullSafe(kept["first"]), "left_semi")
        .dropDuplicates(["_key"])
        .select(*docs.columns)
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicate_groups(spark, docs).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
