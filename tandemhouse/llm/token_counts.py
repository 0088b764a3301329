"""Token counts of texts of any length.

Encoding a huge text in one call needs memory for all of it and keeps one
core busy while others wait. Such a text is cut into overlapping chunks that
are encoded apart, with the place of each token near the chunk's edges. Two
neighbours are spliced after a token that both have at the same place in
their overlap; where they have none, the text is cut again with wider overlaps.

The splice is exact. Byte-pair encoding joins two neighbours only by their
own letters, so a sequence of tokens is a text's encoding if each two
neighbours in it are the encoding of the letters they cover, and in an encoding they
always are. In the spliced sequence each two neighbours stand together in one
of the chunks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tandemhouse.sources.workspace import new_run_dir

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_CHARS, OVERLAP_CHARS = 65_536, 256
# Chunks and overlaps grow by this factor where neighbours share no token.
WIDEN = 4


@lru_cache(maxsize=1)
def _model(model: bytes) -> tuple[SentencePieceProcessor, list[int]]:
    """The encoder and the letters each token covers, kept by a worker.

    A letter outside the vocabulary is spelled in bytes; its first byte
    counts as the letter."""
    own = SentencePieceProcessor(model_proto=model)
    letters = []
    for i in range(own.get_piece_size()):
        if own.is_byte(i):
            letters.append(int(int(own.id_to_piece(i)[1:-1], 16) & 0xC0 != 0x80))
        else:
            letters.append(len(own.id_to_piece(i)))
    return own, letters


def _edges(model: bytes, text: str, start: int, overlap: int) -> dict:
    """Number of tokens of a chunk, and for each token in its first and last
    ``overlap`` letters its place in the text and the tokens up to it."""
    own, letters = _model(model)
    ids = own.encode(text)
    # The encoder puts a blank before the text.
    ends = [start - 1 + n for n in accumulate(letters[i] for i in ids)]
    last = start + len(text) - overlap
    head, tail = {}, {}
    for n in range(1, len(ids)):
        if ends[n] > start + overlap:
            break
        if ends[n] > ends[n - 1]:
            head[f"{ends[n - 1]}-{ends[n]}"] = n + 1
    for n in range(len(ids) - 1, 0, -1):
        if ends[n - 1] < last:
            break
        if ends[n] > ends[n - 1]:
            tail[f"{ends[n - 1]}-{ends[n]}"] = n + 1
    return {"n": len(ids), "head": head, "tail": tail}


def _write_edges(texts: DataFrame, model: bytes, chunk: int, overlap: int, path: str) -> None:
    """Cut texts into overlapping chunks and store what splicing needs.

    Chunks are shuffled by text and place, so equal texts are encoded once and
    the chunks of one text are spread over all tasks."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["text_key"], batch["text"], strict=True):
                for start in range(0, len(text), chunk):
                    part = text[start : start + chunk + overlap]
                    yield pd.DataFrame({"text_key": [key], "start": [start], "part": [part]})

    def encode(starts: pd.Series, parts: pd.Series) -> pd.DataFrame:
        made = [_edges(model, t, s, overlap) for s, t in zip(starts, parts, strict=True)]
        return pd.DataFrame(made, columns=["n", "head", "tail"])

    edges = F.pandas_udf(encode, "n long, head map<string, long>, tail map<string, long>")
    (
        texts.mapInPandas(cut, "text_key string, start long, part string")
        .dropDuplicates(["text_key", "start"])
        .select("text_key", "start", edges("start", "part").alias("e"))
        .select("text_key", "start", "e.*")
        .write.parquet(path)
    )


def _long_counts(spark: SparkSession, texts: DataFrame, model: bytes, chunk: int, overlap: int) -> DataFrame:
    """``text_key, n_tokens`` of each distinct text, chunk by chunk."""
    where, done = new_run_dir(spark, "token-counts"), []
    while True:
        path = f"{where}/{len(done)}"
        _write_edges(texts, model, chunk, overlap, path)
        # A chunk counts from the splice before it to the splice after it.
        ordered = Window.partitionBy("text_key").orderBy("start")
        shared = F.array_intersect(F.map_keys("tail"), F.map_keys("next_head"))
        spliced = (
            spark.read.parquet(path)
            .withColumn("next_head", F.lead("head").over(ordered))
            .withColumn("splice", F.get(shared, F.lit(0)))
            .select(
                "text_key",
                F.when(F.col("next_head").isNull(), F.col("n"))
                .otherwise(F.col("tail")[F.col("splice")] - F.col("next_head")[F.col("splice")])
                .alias("n"),
            )
            .groupBy("text_key")
            .agg(F.sum("n").alias("n_tokens"), F.bool_or(F.col("n").isNull()).alias("apart"))
        )
        done.append(spliced.where("not apart").select("text_key", "n_tokens"))
        open_keys = spliced.where("apart").select("text_key")
        if open_keys.isEmpty():
            break
        texts = texts.join(open_keys, "text_key", "left_semi")
        chunk, overlap = chunk * WIDEN, overlap * WIDEN
    counts = done[0]
    for more in done[1:]:
        counts = counts.unionByName(more)
    return counts


def count_tokens(
    spark: SparkSession,
    docs: DataFrame,
    model: bytes,
    text_col: str = "text",
    count_col: str = "n_tokens",
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """``docs`` with the number of tokens of each whole text in ``count_col``.

    ``model`` is a byte-pair model with byte fallback that keeps texts as they are
    (no normalisation). Texts of up to ``chunk`` letters are encoded whole,
    longer ones in chunks. A null or empty text has no tokens. Repeated rows
    and ids each keep their row. A column named ``count_col`` is replaced.
    """

    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own, _ = _model(model)
        for texts in batches:
            yield pd.Series([len(own.encode(t)) if t else 0 for t in texts], dtype="int64")

    kept = [c for c in docs.columns if c != count_col]
    names = [f"c{i}" for i in range(len(kept))]
    text = names[kept.index(text_col)]
    rows = docs.select(*[docs[f"`{c}`"].alias(n) for c, n in zip(kept, names, strict=True)])
    is_long = F.coalesce(F.length(text) > chunk, F.lit(False))
    short = rows.where(~is_long).withColumn("n_tokens", F.pandas_udf(whole, "long")(text))
    long = rows.where(is_long).withColumn("text_key", F.sha2(F.col(text).cast("binary"), 256))
    counts = _long_counts(
        spark, long.select("text_key", F.col(text).alias("text")), model, chunk, overlap
    )
    both = short.unionByName(long.join(counts, "text_key").drop("text_key"))
    return both.select(
        *[F.col(n).alias(c) for c, n in zip(kept, names, strict=True)], F.col("n_tokens").alias(count_col)
    )


def read_model(folder: str | None = None, file: str = MODEL_FILE) -> bytes:
    """A model file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as f:
        return f.read()


def document_token_counts(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit``
    tokens, a training sequence."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(spark, docs, read_model())
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
