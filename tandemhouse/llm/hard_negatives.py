"""Hard negatives for contrastive training, found with cover trees.

For an anchor and each of its positives (the most similar rows of its own
label), hard negatives are the rows of other labels that score highest within
a window below the positive: near enough to teach something, not so near that
they are likely to be unlabelled positives.

Each shard of the table gets a cover tree. Its vectors get one more component
that makes their norms equal, so nearness in the tree is a large inner product. Rows
are taken farthest first, and each hangs below the nearest row taken before;
the rows taken at one scale cover all others within that scale. The distance from a
row to the farthest row below it, kept for each scale, bounds the inner
products found there. A search opens the branches with the highest bounds
first, passes over branches whose bounds lie outside every window or below
the best rows found, and scores the rows of the others exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tandemhouse.llm.vectors import build_shards, shard_count
from tandemhouse.sources.workspace import new_run_dir

SHARD_ROWS, BLOCK_ROWS = 8192, 2048
# Ratio of one scale of a tree to the next.
SCALE_STEP = 1.3
# Branches opened at first; each further step opens twice as many, so that few
# steps serve a query whose windows are wide.
OPENED = 32
TREE_COLUMNS = "ids binary, labels binary, vectors binary, branches binary, radii binary"
BRANCH = np.dtype([("center", np.int32), ("start", np.int32), ("end", np.int32), ("child", np.int32)])


def _farthest_first(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows in the order taken, and for each the row it hangs below (-1 for
    the first) and its distance to it. Equal rows end the order."""
    n = len(x)
    squares = np.einsum("nd,nd->n", x, x)
    order, parent = np.zeros(n, np.int64), np.zeros(n, np.int64)
    distance = np.maximum(squares + squares[0] - 2 * (x @ x[0]), 0)
    distance[0], parent[0] = -1, -1
    # Rounding must not tell equal vectors apart.
    equal = 1e-12 * (squares.max() or 1)
    reach = np.zeros(n)
    for taken in range(1, n):
        row = int(distance.argmax())
        if distance[row] <= equal:
            rest = np.flatnonzero(distance >= 0)
            order[taken:] = rest
            break
        order[taken], reach[row], distance[row] = row, np.sqrt(distance[row]), -1
        to_row = np.maximum(squares + squares[row] - 2 * (x @ x[row]), 0)
        nearer = to_row < distance
        distance[nearer], parent[nearer] = to_row[nearer], row
    return order, parent, reach


def build_tree(rows: pd.DataFrame) -> dict:
    """The index row of one shard: rows ordered by branch, and the branches.

    A branch is the rows that hang below one row at one scale. Its radius is
    the distance from that row to the farthest one in this branch and in those
    of finer scales, which come right after it."""
    raw = np.stack(rows["vector"])
    norms = np.einsum("nd,nd->n", raw, raw)
    x = np.column_stack([raw, np.sqrt(np.maximum(norms.max() - norms, 0))])
    n = len(x)
    order, parent, reach = _farthest_first(x)
    top = reach.max() or 1.0
    scale = np.full(n, np.iinfo(np.int64).max)
    far = reach > 0
    scale[far] = np.floor(np.log(top / reach[far]) / np.log(SCALE_STEP))
    scale[order[0]] = -1

    # Rows by the row they hang below (in the order taken), then by scale.
    taken = np.empty(n, np.int64)
    taken[order] = np.arange(n)
    above = np.where(parent >= 0, taken[parent], -1)
    ordered = np.lexsort((taken, scale, above))
    place = np.empty(n, np.int64)
    place[ordered] = np.arange(n)
    above, scale = above[ordered], scale[ordered]
    center = np.where(parent[ordered] >= 0, place[parent[ordered]], -1)
    new = np.ones(n, bool)
    new[1:] = (above[1:] != above[:-1]) | (scale[1:] != scale[:-1])
    branch_of = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    radii, x = np.zeros(len(starts)), x[ordered]
    row = below = np.flatnonzero(center >= 0)
    while len(row):
        high = center[below]
        apart = x[row] - x[high]
        np.maximum.at(radii, branch_of[below], np.sqrt(np.einsum("nd,nd->n", apart, apart)))
        inner = center[high] >= 0
        row, below = row[inner], high[inner]
    branches = np.zeros(len(starts), BRANCH)
    branches["center"], branches["start"] = center[starts], starts
    branches["end"] = np.append(starts[1:], n)
    for b in range(len(starts) - 2, -1, -1):
        if center[starts[b]] == center[starts[b + 1]]:
            radii[b] = max(radii[b], radii[b + 1])
            branches["child"][b] = 1  # a finer branch of the same row follows
    own = rows.iloc[ordered]
    return {
        "ids": own["vec_id"].to_numpy(np.int64).tobytes(),
        "labels": own["label"].to_numpy(np.int64).tobytes(),
        "vectors": raw[ordered].tobytes(),
        "branches": branches.tobytes(),
        "radii": radii.tobytes(),
    }


@dataclass
class CoverTree:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    branches: np.ndarray
    radii: np.ndarray

    @classmethod
    def read(cls, shard: pd.Series) -> CoverTree:
        ids = np.frombuffer(shard["ids"], np.int64)
        tree = cls(
            ids,
            np.frombuffer(shard["labels"], np.int64),
            np.frombuffer(shard["vectors"]).reshape(len(ids), -1),
            np.frombuffer(shard["branches"], BRANCH),
            np.frombuffer(shard["radii"]),
        )
        # The first branch below each row, -1 for none.
        tree.below = np.full(len(ids), -1, np.int64)
        inner = np.flatnonzero(tree.branches["center"] >= 0)[::-1]
        tree.below[tree.branches["center"][inner]] = inner
        return tree

    def search(
        self, own: int, label: int, q: np.ndarray, same: bool, windows: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (least and greatest score) the places and scores of
        the ``k`` best rows with the anchor's label, or with any other.

        A branch is opened while its bounds meet a window above the least
        score that still enters it."""
        found = [(np.empty(0, np.int64), np.empty(0)) for _ in windows]
        enter, most = windows[:, 0].copy(), windows[:, 1]
        norm = np.sqrt(q @ q) * (1 + 1e-9)
        waiting = np.zeros(1, np.int64)
        lower, upper = np.full(1, -np.inf), np.full(1, np.inf)
        step = OPENED
        while True:
            live = ((upper[:, None] >= enter) & (lower[:, None] <= most) & (enter <= most)).any(axis=1)
            waiting, lower, upper = waiting[live], lower[live], upper[live]
            if not len(waiting):
                return found
            first = np.argpartition(-upper, step)[:step] if len(upper) > step else np.arange(len(upper))
            step *= 2
            opened = waiting[first]
            start, end = self.branches["start"][opened], self.branches["end"][opened]
            size = end - start
            rows = np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())
            scores = self.vectors[rows] @ q
            fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != own)
            for w in range(len(windows)):
                good = fits & (scores >= enter[w]) & (scores <= most[w])
                if good.any():
                    at = np.concatenate([found[w][0], rows[good]])
                    by = np.concatenate([found[w][1], scores[good]])
                    best = np.lexsort((self.ids[at], -by))[:k]
                    found[w] = at[best], by[best]
                    if len(best) == k:
                        enter[w] = max(enter[w], by[best[-1]])
            # Finer branches of the same rows, and the branches below new rows.
            finer = opened[self.branches["child"][opened] > 0] + 1
            deeper = self.below[rows]
            new = np.concatenate([finer, deeper[deeper >= 0]])
            middle = np.concatenate([
                self.vectors[self.branches["center"][finer]] @ q, scores[deeper >= 0],
            ])
            reach = self.radii[new] * norm + 1e-9 * np.abs(middle)
            kept = np.ones(len(waiting), bool)
            kept[first] = False
            waiting = np.concatenate([waiting[kept], new])
            lower = np.concatenate([lower[kept], middle - reach])
            upper = np.concatenate([upper[kept], middle + reach])


def _search_trees(
    index: DataFrame, queries: DataFrame, shards: int, same: bool, k: int
) -> DataFrame:
    """``anchor_id, low, high, rank, vec_id, score``: the ``k`` best rows of all
    shards for each anchor and each of its ``windows``."""
    blocks = max(1, ceil(queries.count() / BLOCK_ROWS))

    def one(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(block):
            tree = CoverTree.read(shard.iloc[0])
            for own, label, q, windows in zip(
                block["vec_id"], block["label"], block["vector"], block["windows"], strict=True
            ):
                limits = np.stack(windows)
                found = tree.search(own, label, q, same, limits, k)
                for (low, high), (at, scores) in zip(limits, found, strict=True):
                    out += [(own, low, high, tree.ids[a], s) for a, s in zip(at, scores, strict=True)]
        return pd.DataFrame(out, columns=["anchor_id", "low", "high", "vec_id", "score"])

    keys = ("dim", "shard", "block")
    dealt = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    found = (
        index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .groupBy(*keys)
        .cogroup(dealt.groupBy(*keys))
        .applyInPandas(one, "anchor_id long, low double, high double, vec_id long, score double")
    )
    best = Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def labelled_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``vec_id, vector, label, dim`` of the rows that take part, components as
    ``floor(scale * x)``; of rows that repeat an id the least counts."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (
        table.select(
            table[id_col].cast("long").alias("vec_id"),
            table[vector_col].cast("array<double>").alias("vector"),
            table[label_col].cast("long").alias("label"),
        )
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
        .groupBy("vec_id")
        .agg(F.min(F.struct("vector", "label")).alias("row"))
        .select(
            "vec_id",
            F.transform("row.vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"),
            "row.label",
            F.size("row.vector").alias("dim"),
        )
    )


def hard_negatives(
    spark: SparkSession,
    table: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``: for each anchor and each of its best ``positives`` other
    rows of its label, the best ``negatives`` rows of other labels whose score is
    within ``window`` (hundredths of the positive's score, ends included).

    ``is_anchor`` is a SQL condition on ``vec_id``. Scores are inner products
    of components ``floor(scale * x)``, exact below 2^53; ties go to the
    smaller id. Anchors with fewer positives or negatives return what there is.
    A positive with a negative score has no window. Rows with a null id or label, or with a
    null, empty or non-finite vector, take no part; vectors meet only those of
    their own length. An empty table gives an empty result.
    """
    where = new_run_dir(spark, "hard-negatives")
    labelled_vectors(table, id_col, vector_col, label_col, scale).write.parquet(f"{where}/vectors")
    vectors = spark.read.parquet(f"{where}/vectors")
    shards = shard_count(vectors, SHARD_ROWS)
    build_shards(vectors, shards, build_tree, TREE_COLUMNS).write.parquet(f"{where}/trees")
    index = spark.read.parquet(f"{where}/trees")
    anchors = vectors.where(is_anchor)

    everything = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    _search_trees(index, anchors.withColumn("windows", everything), shards, True, positives).select(
        "anchor_id",
        F.col("vec_id").alias("positive_id"),
        F.col("score").cast("long").alias("positive_score"),
        F.ceil(F.col("score").cast("decimal(20,0)") * window[0] / 100).cast("double").alias("low"),
        F.floor(F.col("score").cast("decimal(20,0)") * window[1] / 100).cast("double").alias("high"),
    ).write.parquet(f"{where}/positives")
    chosen = spark.read.parquet(f"{where}/positives")
    windows = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set(F.array("low", "high")).alias("windows")
    )
    found = _search_trees(index, anchors.join(windows, "vec_id"), shards, False, negatives)
    return chosen.join(found, ["anchor_id", "low", "high"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").cast("long").alias("negative_score"),
    )
