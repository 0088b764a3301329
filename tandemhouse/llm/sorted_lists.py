"""Exact top-k search by reading sorted lists without random access.

Every shard keeps one sorted list for each vector component. A block of
queries reads all lists in step, from the top for positive query weights and
from the bottom for negative ones. What has been read gives each row a lower
and an upper bound of its score; once few rows have an upper bound that
reaches the k-th best lower bound, no outsider can qualify, and the scores of
those few are resolved exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemhouse.llm.vectors import (
    best_rows,
    build_shards,
    search_shards,
    shard_count,
    usable_vectors,
)
from tandemhouse.sources.workspace import new_run_dir

SHARD_ROWS = 4096
INDEX_COLUMNS = "ids binary, list_rows binary, list_values binary"


def build_lists(rows: pd.DataFrame) -> dict:
    """The ascending list of (row, value) of each component of a shard."""
    values = np.stack(rows["vector"]).T
    order = np.argsort(values, axis=1, kind="stable")
    return {
        "ids": rows["vec_id"].to_numpy(np.int64).tobytes(),
        "list_rows": order.astype(np.int32).tobytes(),
        "list_values": np.take_along_axis(values, order, axis=1).tobytes(),
    }


def search_lists(shard: pd.Series, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The exact ``k`` best rows of one shard for each query."""
    ids = np.frombuffer(shard["ids"], np.int64)
    n = len(ids)
    rows = np.frombuffer(shard["list_rows"], np.int32).reshape(-1, n)
    values = np.frombuffer(shard["list_values"]).reshape(-1, n)
    exact = np.empty_like(values)
    np.put_along_axis(exact, rows, values, axis=1)
    out = []
    for a in range(0, len(query_ids), 128):
        own, weights = query_ids[a : a + 128], queries[a : a + 128]
        # What is known of each value: the upper and lower limit of the terms
        # of positive weights (lists read from the top) and of negative ones.
        top_high, top_low = np.repeat(values[:, -1:], n, 1), np.repeat(values[:, :1], n, 1)
        low_low, low_high = top_low.copy(), top_high.copy()
        live, read = np.arange(len(own)), 0
        for part in (1 / 16, 1 / 8, 1 / 4, 3 / 8, 1 / 2, 3 / 4, 1):
            if not len(live):
                break
            depth = max(read, int(np.ceil(n * part)))
            for high, low, step, rest in (
                (top_high, top_low, slice(n - depth, n - read), slice(0, n - depth)),
                (low_low, low_high, slice(read, depth), slice(depth, n)),
            ):
                np.put_along_axis(high, rows[:, step], values[:, step], axis=1)
                np.put_along_axis(low, rows[:, step], values[:, step], axis=1)
                if depth < n:
                    edge = n - depth - 1 if high is top_high else depth
                    np.put_along_axis(high, rows[:, rest], values[:, edge : edge + 1], axis=1)
            read = depth
            plus, minus = np.maximum(weights[live], 0), np.minimum(weights[live], 0)
            upper = plus @ top_high + minus @ low_low
            lower = plus @ top_low + minus @ low_high
            same = ids[None, :] == own[live, None]
            upper[same] = lower[same] = -np.inf
            least = np.partition(lower, n - k, axis=1)[:, n - k] if k < n else np.full(len(live), -np.inf)
            open_rows = (upper >= least[:, None]) & ~same
            done = (open_rows.sum(axis=1) <= max(4 * k, n // 16)) | (depth == n)
            which, found = np.nonzero(open_rows[done])
            query = live[done][which]
            scores = np.einsum("dn,nd->n", exact[:, found], weights[query])
            out.append(best_rows(own, query, ids[found], scores.astype(np.int64), k))
            live = live[~done]
    return pd.concat(out)


def top_inner_products(
    spark: SparkSession,
    table: DataFrame,
    is_query: str,
    k: int = 10,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` largest integer inner products of each query, exactly.

    Components become ``floor(scale * x)``. ``is_query`` is a SQL condition on
    ``vec_id`` that picks the query rows; every other row is a candidate.
    Returns ``query_id, rank, vec_id, score``, ties to the smaller id, all
    candidates where there are fewer than ``k``.

    Null, empty and non-finite vectors take no part, all-zero ones do; rows
    that repeat an id count once; vectors meet only vectors of their own
    length. Scores are exact below 2^53. An empty table gives an empty result.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    vectors = usable_vectors(table, id_col, vector_col).withColumn("vector", whole)
    shards = shard_count(table, SHARD_ROWS)
    where = f"{new_run_dir(spark, 'sorted-lists')}/index"
    build_shards(vectors, shards, build_lists, INDEX_COLUMNS).write.parquet(where)
    return search_shards(
        spark.read.parquet(where),
        vectors.where(is_query),
        shards,
        k,
        lambda shard, ids, q: search_lists(shard, ids, q, k),
        "long",
        block_rows=2048,
    )


def top_embedding_scores(spark: SparkSession, root: str) -> DataFrame:
    """The ten best integer inner products of every hundredth embedding."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    return top_inner_products(spark, table, "vec_id % 100 = 0")
