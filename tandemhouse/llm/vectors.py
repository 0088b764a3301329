"""Vector search in bounded shards: the parts that the searches share.

A vector table is dealt into shards of a bounded number of rows. Each shard
becomes one index row, and blocks of queries meet every shard, so a task
holds one shard and one block of queries however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND_SCHEMA = "query_id long, vec_id long, score {score}"


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared.

    Rows with a null id, and vectors that are null, empty or hold null or
    non-finite components, are left out. Rows that repeat an id count as one
    vector, the least in array order. Other columns are ignored.
    """
    finite = F.forall(
        "vector",
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))),
    )
    return (
        df.select(
            df[id_col].cast("long").alias("vec_id"),
            df[vector_col].cast("array<double>").alias("vector"),
        )
        .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dim", F.size("vector"))
    )


def shard_count(df: DataFrame, shard_rows: int) -> int:
    return max(1, ceil(df.count() / shard_rows))


def build_shards(
    vectors: DataFrame, shards: int, build: Callable[[pd.DataFrame], dict], columns: str
) -> DataFrame:
    """One index row for each shard and vector length; ``build`` gets the
    shard's rows in id order and returns the values of ``columns``."""

    def one(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        made = build(rows.sort_values("vec_id", ignore_index=True))
        return pd.DataFrame([{"dim": key[0], "shard": key[1], **made}])

    return (
        vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
        .groupBy("dim", "shard")
        .applyInPandas(one, f"dim int, shard int, {columns}")
    )


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    shards: int,
    k: int,
    search: Callable[[pd.Series, np.ndarray, np.ndarray], pd.DataFrame],
    score_type: str,
    block_rows: int,
) -> DataFrame:
    """The ``k`` best rows for each query over all shards, ties to the smaller
    ``vec_id``. ``search`` gets an index row, query ids and query vectors."""
    blocks = max(1, ceil(queries.select("vec_id").count() / block_rows))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def one(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(shard.iloc[0], block["vec_id"].to_numpy(), np.stack(block["vector"]))

    dealt = queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    ).withColumn("shard", each(shards))
    keys = ("dim", "shard", "block")
    found = (
        index.withColumn("block", each(blocks))
        .groupBy(*keys)
        .cogroup(dealt.groupBy(*keys))
        .applyInPandas(one, FOUND_SCHEMA.format(score=score_type))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_rows(
    query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pd.DataFrame:
    """The ``k`` best of each query from pairs (query position, row position)."""
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    first = np.searchsorted(rows, rows)
    keep = np.arange(len(rows)) - first < k
    return pd.DataFrame(
        {"query_id": query_ids[rows[keep]], "vec_id": ids[keep], "score": scores[keep]}
    )
