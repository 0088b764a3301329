"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

Every shard of the vector table gets its own layered graph, kept as flat
neighbour arrays in one table row. A search descends the layers of each
shard's graph with a beam and the shards' results are merged.

The graph is the one that inserting rows one by one with an exhaustive
candidate search would give: a row links to a diverse choice of its nearest
earlier rows, and those link back. Equal vectors are one row of the graph with a
list of ids, so copies cannot crowd out the links to other vectors. As a shard is bounded, the candidates come
from blocked matrix products instead of one search per insertion.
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

SHARD_ROWS = 8192
LINKS = 16
BEAM = 128
CANDIDATES = 64
INDEX_COLUMNS = "ids binary, copies binary, vectors binary, layer_sizes binary, members binary, links binary"


def _diverse(x: np.ndarray, own: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
    """Choose up to ``keep`` of the candidates ``near`` (nearest first, -1 for
    none) of the rows ``own``: first those nearer to the row than to any row
    already chosen, then the nearest of the rest."""
    rows = np.arange(len(own))
    chosen = np.full((len(own), keep), -1, np.int32)
    count = np.zeros(len(own), np.int64)
    taken = near < 0
    for c in range(near.shape[1]):
        candidate = near[:, c]
        vector = x[candidate]
        to_own = np.einsum("nd,nd->n", vector, x[own])
        to_chosen = np.einsum("nkd,nd->nk", x[chosen], vector)
        to_chosen[chosen < 0] = -np.inf
        good = ~taken[:, c] & (count < keep) & (to_own > to_chosen.max(axis=1))
        chosen[rows[good], count[good]] = candidate[good]
        count[good] += 1
        taken[good, c] = True
    for c in range(near.shape[1]):
        good = ~taken[:, c] & (count < keep)
        chosen[rows[good], count[good]] = near[good, c]
        count[good] += 1
    return chosen


def _layer(x: np.ndarray, keep: int) -> np.ndarray:
    """Neighbour lists (-1 for none) over rows given in insertion order."""
    n = len(x)
    width = min(CANDIDATES, n)
    near = np.full((n, width), -1, np.int32)
    forward = np.full((n, LINKS), -1, np.int32)
    for a in range(0, n, 512):
        b = min(n, a + 512)
        sims = x[a:b] @ x[:b].T
        sims[np.arange(b)[None, :] >= np.arange(a, b)[:, None]] = -np.inf
        w = min(width, b)
        top = np.argpartition(-sims, w - 1, axis=1)[:, :w]
        values = np.take_along_axis(sims, top, axis=1)
        order = np.argsort(-values, axis=1, kind="stable")
        top = np.where(np.isinf(values), -1, top)
        near[a:b, :w] = np.take_along_axis(top, order, axis=1)
        forward[a:b] = _diverse(x, np.arange(a, b), near[a:b], LINKS)
    source, slot = np.nonzero(forward >= 0)
    target = forward[source, slot]
    both = np.concatenate([source, target]), np.concatenate([target, source])
    sims = np.einsum("nd,nd->n", x[both[0]], x[both[1]])
    order = np.lexsort((both[1], -sims, both[0]))
    source, target = both[0][order], both[1][order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    held = place < 2 * CANDIDATES
    near = np.full((n, 2 * CANDIDATES), -1, np.int32)
    near[source[held], place[held]] = target[held]
    links = np.empty((n, keep), np.int32)
    for a in range(0, n, 512):
        own = np.arange(a, min(n, a + 512))
        links[own] = _diverse(x, own, near[own], keep)
    return links


def build_graph(rows: pd.DataFrame) -> dict:
    """The index row of one shard.

    Vectors get one more component that makes their lengths equal, so the
    largest inner product with a query is also the nearest vector.
    """
    raw = np.stack(rows["vector"])
    _, first, group = np.unique(raw, axis=0, return_index=True, return_inverse=True)
    group = np.argsort(np.argsort(first))[group.ravel()]
    raw = raw[np.sort(first)]
    norms = np.einsum("nd,nd->n", raw, raw)
    x = np.column_stack([raw, np.sqrt(np.maximum(norms.max() - norms, 0))])
    x = (x / np.sqrt(norms.max())).astype(np.float32)
    n = len(x)
    rng = np.random.default_rng(n)
    order = rng.permutation(n)
    level = (-np.log(1 - rng.random(n)) / np.log(LINKS)).astype(int)
    members, links = [], []
    for layer in range(level.max() + 1):
        own = order[level[order] >= layer]
        made = _layer(x[own], 2 * LINKS)
        members.append(own.astype(np.int32))
        links.append(np.where(made >= 0, own[made], -1).astype(np.int32))
    return {
        "ids": rows["vec_id"].to_numpy(np.int64)[np.argsort(group, kind="stable")].tobytes(),
        "copies": np.bincount(group).tobytes(),
        "vectors": raw.tobytes(),
        "layer_sizes": np.array([len(m) for m in members], np.int32).tobytes(),
        "members": np.concatenate(members).tobytes(),
        "links": np.concatenate(links).tobytes(),
    }


def _beam_search(
    x: np.ndarray, links: np.ndarray, place: np.ndarray, q: np.ndarray, start: np.ndarray, beam: int
) -> np.ndarray:
    """The beam of row positions (-1 for none) that each query ends with.

    All queries step together; each step opens the four best unopened rows
    of every beam, until no beam has one left."""
    n, step = len(q), min(4, beam)
    ids = np.full((n, beam), -1, np.int64)
    sims = np.full((n, beam), -np.inf, np.float32)
    opened = np.ones((n, beam), bool)
    seen = np.zeros((n, len(x) + 1), bool)
    ids[:, 0], opened[:, 0] = start, False
    sims[:, 0] = np.einsum("nd,nd->n", x[start], q)
    seen[np.arange(n), start] = True
    live = np.arange(n)
    while len(live):
        waiting = np.where(opened[live], -np.inf, sims[live])
        pick = np.argpartition(-waiting, step - 1, axis=1)[:, :step]
        real = ~np.isinf(np.take_along_axis(waiting, pick, axis=1))
        opened[live[:, None], pick] = True
        nodes = ids[live[:, None], pick]
        near = np.where(real[:, :, None], links[place[nodes]], -1).reshape(len(live), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[live[:, None], near]] = -1
        seen[live[:, None], near] = True
        seen[:, -1] = False
        new = np.einsum("nkd,nd->nk", x[near], q[live])
        new[near < 0] = -np.inf
        all_ids = np.concatenate([ids[live], near], axis=1)
        all_sims = np.concatenate([sims[live], new], axis=1)
        all_opened = np.concatenate([opened[live], near < 0], axis=1)
        best = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
        ids[live] = np.take_along_axis(all_ids, best, axis=1)
        sims[live] = np.take_along_axis(all_sims, best, axis=1)
        opened[live] = np.take_along_axis(all_opened, best, axis=1)
        live = live[~opened[live].all(axis=1)]
    return np.where(np.isinf(sims), -1, ids)


def search_graph(shard: pd.Series, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best rows of one shard for each query, scored exactly."""
    ids = np.frombuffer(shard["ids"], np.int64)
    copies = np.frombuffer(shard["copies"], np.int64)
    firsts = np.cumsum(copies) - copies
    raw = np.frombuffer(shard["vectors"]).reshape(len(copies), -1)
    x = raw.astype(np.float32)
    sizes = np.frombuffer(shard["layer_sizes"], np.int32)
    ends = np.cumsum(sizes)
    members = np.frombuffer(shard["members"], np.int32)
    links = np.frombuffer(shard["links"], np.int32).reshape(len(members), -1)
    out = []
    for a in range(0, len(query_ids), 256):
        q64 = queries[a : a + 256]
        q = q64.astype(np.float32)
        start = np.full(len(q), members[ends[-1] - 1])
        for layer in range(len(sizes) - 1, -1, -1):
            own = slice(ends[layer] - sizes[layer], ends[layer])
            place = np.zeros(len(raw), np.int64)
            place[members[own]] = np.arange(sizes[layer])
            beam = _beam_search(x, links[own], place, q, start, 8 if layer else max(BEAM, 2 * k))
            if layer:
                sims = np.einsum("nkd,nd->nk", x[beam], q)
                sims[beam < 0] = -np.inf
                start = beam[np.arange(len(q)), sims.argmax(axis=1)]
        rows, slots = np.nonzero(beam >= 0)
        found = beam[rows, slots]
        scores = (raw[found] * q64[rows]).sum(axis=1)
        # Ties go to the smaller id, so no more than k copies and the query itself matter.
        times = np.minimum(copies[found], k + 1)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        found = ids[np.repeat(firsts[found], times) + nth]
        rows, scores = np.repeat(rows, times), np.repeat(scores, times)
        other = found != query_ids[a : a + 256][rows]
        out.append(best_rows(query_ids[a : a + 256], rows[other], found[other], scores[other], k))
    return pd.concat(out)


def nearest_neighbours(
    spark: SparkSession,
    table: DataFrame,
    is_query: str,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query.

    ``is_query`` is a SQL condition on ``vec_id`` that picks the query rows;
    every other row than the query itself is a candidate. Returns
    ``query_id, rank, vec_id, score``, nearest first, ties to the smaller id,
    and all candidates found where there are fewer than ``k``.

    Null, empty, all-zero and non-finite vectors take no part; rows that
    repeat an id count once; vectors meet only vectors of their own length.
    An empty table gives an empty result.
    """
    vectors = usable_vectors(table, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    shards = shard_count(table, SHARD_ROWS)
    where = f"{new_run_dir(spark, 'small-world')}/index"
    build_shards(vectors, shards, build_graph, INDEX_COLUMNS).write.parquet(where)
    return search_shards(
        spark.read.parquet(where),
        vectors.where(is_query),
        shards,
        k,
        lambda shard, ids, q: search_graph(shard, ids, q, k),
        "double",
        block_rows=2048,
    )


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(spark, table, "vec_id % 20 = 0")
