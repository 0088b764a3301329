"""Stretches of text that repeat with a fixed period, and text without them.

Generated and scraped text often loops: the same words over and over. A run
is a stretch of words with period ``p`` (words ``p`` apart are equal) that
cannot be extended on either side.

Runs are found with an enhanced suffix array. Where two suffixes agree in
exactly ``d`` words and start ``d`` words apart, the text has a square of
period ``d`` that the next word ends. Suffixes that agree in exactly ``d``
words meet at one split of the interval of suffixes that share ``d`` words.
So for each split only the suffixes ``i`` of its smaller side are visited, and
the inverse suffix array tells whether ``i + d`` or ``i - d`` is on the other
side. Every run ends with one such square, which is then rotated to the left
as far as the period lasts.

Many texts are handled at once: the suffix array of a pack of texts is built
with array operations over words numbered apart for each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words handled at once; a longer text makes a pack of its own.
PACK_WORDS = 500_000
# Suffixes visited at once when splits are tested.
STEP = 2_000_000
RUN_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _number(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct keys."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]), dtype=np.int32)
    return ranks


class SuffixRanks:
    """``levels[k]`` ranks the ``2**k`` symbols from each place on; the last
    level ranks whole suffixes. The last symbol must occur once."""

    def __init__(self, symbols: np.ndarray):
        self.n = n = len(symbols)
        self.levels = [_number(symbols)]
        while self.levels[-1].max() < n - 1:
            ranks, width = self.levels[-1], 1 << (len(self.levels) - 1)
            keys = ranks.astype(np.int64) * (n + 1)
            keys[: n - width] += ranks[width:] + np.int64(1)
            self.levels.append(_number(keys))

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from places ``a`` and ``b`` on."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            i, j = a + length, b + length
            inside = np.maximum(i, j) < self.n
            same = inside.copy()
            same[inside] = self.levels[k][i[inside]] == self.levels[k][j[inside]]
            length[same] += 1 << k
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree just before places ``a`` and ``b``."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            i, j = a - length - (1 << k), b - length - (1 << k)
            inside = np.minimum(i, j) >= 0
            same = inside.copy()
            same[inside] = self.levels[k][i[inside]] == self.levels[k][j[inside]]
            length[same] += 1 << k
        return length


def _reach(lcp: np.ndarray, through_equal: bool) -> np.ndarray:
    """For each place, how many places right after it hold greater values
    (or equal ones too)."""
    n, minima = len(lcp), [lcp]
    while 2 << (len(minima) - 1) <= n:
        half = 1 << (len(minima) - 1)
        minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
    at, reach = np.arange(n), np.zeros(n, np.int64)
    for k in range(len(minima) - 1, -1, -1):
        start = at + 1 + reach
        inside = start + (1 << k) <= n
        least = minima[k][start[inside]]
        more = inside.copy()
        more[inside] = least >= lcp[inside] if through_equal else least > lcp[inside]
        reach[more] += 1 << k
    return reach


def closing_squares(ranks: SuffixRanks) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the next symbol ends."""
    n, rank = ranks.n, ranks.levels[-1].astype(np.int64)
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    lcp = np.zeros(n, np.int64)
    lcp[1:] = ranks.common_after(suffixes[:-1], suffixes[1:])
    # Each place with a positive lcp splits its interval in two: suffixes
    # from `low` up to it, and from it up to `high`.
    split = np.flatnonzero(lcp)
    high = split + 1 + _reach(lcp, False)[split]
    low = split - 1 - _reach(lcp[::-1], True)[::-1][split]
    depth = lcp[split]
    left = split - low <= high - split
    first, size = np.where(left, low, split), np.minimum(split - low, high - split)
    other_low, other_high = np.where(left, split, low), np.where(left, high, split)
    starts, periods = [], []
    ends = np.cumsum(size)
    a = 0
    while a < len(split):
        b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + STEP, "right")))
        own = np.repeat(np.arange(a, b), size[a:b])
        nth = np.arange(len(own)) - (ends[own] - size[own] - (ends[a - 1] if a else 0))
        i, d = suffixes[first[own] + nth], depth[own]
        for partner, begin in ((i + d, i), (i - d, i - d)):
            inside = (partner >= 0) & (partner < n)
            where = rank[np.where(inside, partner, 0)]
            found = inside & (where >= other_low[own]) & (where < other_high[own])
            starts.append(begin[found])
            periods.append(d[found])
        a = b
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(symbols: np.ndarray, min_length: int, min_periods: int) -> np.ndarray:
    """Rows ``start, length, period`` of all runs of at least ``min_length``
    symbols and ``min_periods`` (2 or more) periods, by start and period."""
    ranks = SuffixRanks(symbols)
    start, period = closing_squares(ranks)
    end = start + 2 * period
    start = start - ranks.common_before(start, start + period)
    length = end - start
    long = length >= np.maximum(min_length, min_periods * period)
    runs = np.column_stack([start, length, period])[long]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also has every multiple of its period; the least one counts.
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeating(symbols: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Texts in which some ``width`` symbols in a row occur twice.

    Goes by hashes: equal symbols have equal hashes, so none is missed."""
    width = max(1, width)
    if len(symbols) < width:
        return np.empty(0, text.dtype)
    hashes = (symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    total, done, block, size = None, 0, hashes, 1
    factor = np.array([0x9E3779B97F4A7C15], np.uint64)
    rest = width
    while rest:
        if rest & 1:
            piece = block[done:]
            total = piece if total is None else total[: len(piece)] * factor + piece
            done += size
        rest >>= 1
        if rest:
            block = block[:-size] * factor + block[size:]
            size, factor = 2 * size, factor * factor
    n = len(symbols) - width + 1
    order = np.argsort(total[:n])
    same = np.flatnonzero(total[order][1:] == total[order][:-1])
    return np.unique(text[order[same]])


def _runs_of_pack(words: list[list[bytes]], min_length: int, min_periods: int) -> dict[int, np.ndarray]:
    """The runs of each text of a pack that has any."""
    sizes = np.array([len(w) for w in words])
    codes, distinct = pd.factorize(np.array([w for text in words for w in text], object))
    text = np.repeat(np.arange(len(words)), sizes)
    symbols = text * np.int64(len(distinct) + 1) + codes
    # The words a run shares with itself one period later.
    period = np.arange(1, min_length + 1)
    overlap = int((np.maximum(min_length, min_periods * period) - period).min())
    found = {}
    chosen = _repeating(symbols, text, overlap)
    if not len(chosen):
        return found
    # A symbol of its own ends each text.
    ends = np.cumsum(sizes)
    parts, begins, at = [], [], 0
    for t in chosen:
        parts += [symbols[ends[t] - sizes[t] : ends[t]], [-1 - t]]
        begins.append(at)
        at += sizes[t] + 1
    runs = find_runs(np.concatenate(parts), min_length, min_periods)
    own = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, 0] -= np.array(begins)[own]
    for place in np.unique(own):
        found[int(chosen[place])] = runs[own == place]
    return found


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words without those that follow a run's first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(change[:-1]) > 0
    return b" ".join([w for w, gone in zip(words, dropped, strict=True) if not gone]).decode()


def periodic_runs(
    docs: DataFrame,
    text_col: str = "text",
    min_length: int = 24,
    min_periods: int = 3,
    runs_col: str = "runs",
    collapsed_col: str = "collapsed",
) -> DataFrame:
    """``docs`` with the runs of each text, and its words with each run cut to
    its first period.

    Words are what stands between ASCII white space. ``runs_col`` lists start
    (word number from 0), length and least period in words, by start and
    period; ``collapsed_col`` joins the kept words by single spaces. A null or
    blank text has no runs and an empty collapsed text. Repeated rows and ids
    are handled row by row. Columns of the result's names are replaced.
    """
    if min_periods < 2:
        raise ValueError("a run has at least two periods")

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            runs, collapsed, pack, size = [], [], [], 0

            def close() -> None:
                found = _runs_of_pack(pack, min_length, min_periods) if size else {}
                for i, words in enumerate(pack):
                    own = found.get(i)
                    runs.append([] if own is None else
                                [dict(zip(("start", "length", "period"), r, strict=True)) for r in own.tolist()])
                    collapsed.append(b" ".join(words).decode() if own is None else _collapsed(words, own))

            for text in texts:
                words = (text or "").encode().split()
                if size and size + len(words) > PACK_WORDS:
                    close()
                    pack, size = [], 0
                pack.append(words)
                size += len(words)
            close()
            yield pd.DataFrame({"runs": runs, "collapsed": collapsed}, dtype=object)

    found = F.pandas_udf(run, f"runs {RUN_TYPE}, collapsed string")(docs[text_col])
    kept = [c for c in docs.columns if c not in (runs_col, collapsed_col)]
    return docs.select(*[docs[f"`{c}`"] for c in kept], found.alias("_found")).select(
        *[F.col(f"`{c}`") for c in kept],
        F.col("_found.runs").alias(runs_col),
        F.col("_found.collapsed").alias(collapsed_col),
    )


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the run with the most periods (ties: the
    first start, then the least period) and digests of runs and kept words."""
    found = periodic_runs(docs.select("doc_id", "text"))
    most = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(
                (r["length"] / r["period"]).alias("periods"),
                (-r["start"]).alias("first"),
                (-r["period"]).alias("least"),
                r.alias("run"),
            ),
        )
    )["run"]
    listed = F.transform(
        "runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    )
    return found.select("doc_id", "runs", "collapsed", most.alias("most")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.floor(F.expr("1000 * most.length div most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
