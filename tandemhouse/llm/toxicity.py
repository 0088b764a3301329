"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Terms are words and word beginnings of four letters, so inflected and compound
insults share terms. All terms of a text count, in its vector and in its length. The inverse
document frequency of a term is scaled by how differently toxic and other
examples use it, so a few insults are not outweighed by a long text's topic.

An inverted index holds every labelled example of a bounded sample. Light
terms, which have many postings and little weight, are left out at first: the
lengths of an example's light parts bound what they can add to its cosine, so
they are added only for examples that may be among the nearest. The nearest
examples vote, weighted by their distance, and are returned as evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemhouse.llm.labelled import hash_part, labelled_sample

SAMPLE_ROWS = 16384
# Light terms, the parts they are dealt to, and the share of the examples from
# which on it is quicker to add them for all.
LIGHT = 3072
PARTS = 256
MANY = 1 / 32
# Texts taken at once, and their characters unless a single one has more.
BATCH = 256
BATCH_CHARS = 1 << 20
NEIGHBOURS = 15
TOXIC = 0.7
STEMS = (4,)
# Weight of terms that both classes use alike, and pseudo-examples per term.
NEUTRAL = 0.1
PRIOR = 4
MOST_EVIDENCE = 10

# Lower-case letters as they are, capitals in lower case, marks as blanks.
PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def cleaned(text: str | None) -> str:
    return (text or "").encode().translate(PLAIN).decode().lower()


def words(text: str | None) -> list[str]:
    return cleaned(text).split()


def terms_of(word: str) -> set[str]:
    """A word and its beginnings; those end with a hyphen."""
    return {word, *(word[:n] + "-" for n in STEMS if len(word) >= n)}


def in_batches(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, a bounded number and length at a time."""
    batch, chars = [], 0
    for text in texts:
        size = len(text or "")
        if batch and (len(batch) == BATCH or chars + size > BATCH_CHARS):
            yield batch
            batch, chars = [], 0
        batch.append(text)
        chars += size
    if batch:
        yield batch


def stretches(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions in stretches of the given ends and sizes, one after another."""
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def weigh(docs: np.ndarray, toxic: np.ndarray, rows: int, share: float) -> np.ndarray:
    """Weights of terms that ``docs`` of ``rows`` examples hold, ``toxic`` of
    them toxic, where ``share`` of all examples are toxic."""
    idf = np.log((1 + rows) / (1 + docs)) + 1
    odds = (toxic + PRIOR * share) / (docs - toxic + PRIOR * (1 - share))
    return idf * (NEUTRAL + np.abs(np.log(odds * (1 - share) / share)))


def term_weights(sample: DataFrame) -> tuple[dict[str, float], float]:
    """The weight of every term of the sample, and that of any other term."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            toxic: Counter[str] = Counter()
            all_docs: Counter[str] = Counter()
            for text, label in zip(b["text"], b["label"], strict=True):
                found = {t for w in set(words(text)) for t in terms_of(w)}
                all_docs.update(found)
                if label:
                    toxic.update(found)
            part = [(t, n, toxic[t]) for t, n in all_docs.items()]
            yield pd.DataFrame(part, columns=["term", "docs", "toxic"])

    rows, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = (toxic + 0.5) / (rows + 1)
    found = (
        sample.select("text", "label")
        .mapInPandas(run, "term string, docs long, toxic long")
        .groupBy("term")
        .agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
        .toArrow()
    )
    weights = weigh(found["docs"].to_numpy(), found["toxic"].to_numpy(), rows, share)
    return dict(zip(found["term"].to_pylist(), weights.tolist(), strict=True)), float(weigh(0, 0, rows, share))


class Examples:
    """Labelled examples in an inverted index."""

    def __init__(self, weights: dict[str, float], unseen: float = 0.0):
        """``unseen`` is the weight of terms without one of their own."""
        self.place = {t: i for i, t in enumerate(weights)}
        # The last weight is found by place -1.
        self.weights = np.array([*weights.values(), unseen], float)
        self.ids, self.labels, self.plain_share, self.share = np.zeros(0, np.int64), np.zeros(0), 0.5, 0.5

    def vectors(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and values of each text's weighted terms, words first, as they
        first occur. All terms of a text together have length one, those that no
        example has too."""
        found = pc.utf8_split_whitespace(pa.array(map(cleaned, texts), pa.large_string()))
        text = np.repeat(np.arange(len(texts), dtype=np.uint16), found.value_lengths().to_numpy())
        word = found.flatten().dictionary_encode()
        distinct, word = word.dictionary, word.indices.to_numpy()
        # Blanks at either end of a text leave an empty word.
        size = pc.utf8_length(distinct).to_numpy()
        names, terms = distinct.to_numpy(False).tolist(), [np.where(size > 0, np.arange(len(size)), -1)[word]]
        for n in STEMS:
            stem = pc.utf8_slice_codeunits(distinct, 0, n).dictionary_encode()
            terms.append(np.where(size >= n, stem.indices.to_numpy() + len(names), -1)[word])
            names += [w + "-" for w in stem.dictionary.to_numpy(False)]
        term, text = np.concatenate(terms), np.tile(text, len(terms))
        order = np.argsort(text, kind="stable")
        order = order[term[order] >= 0]
        term, text = term[order], text[order]

        # Sorted by term and position, a term's uses in one text are neighbours.
        bits = len(term).bit_length()
        uses = np.sort(term << bits | np.arange(len(term)))
        at = uses & (1 << bits) - 1
        new = np.ones(len(term), bool)
        new[1:] = (np.diff(uses >> bits) != 0) | (np.diff(text[at]) != 0)
        starts = np.flatnonzero(new)
        times = np.zeros(len(term))
        times[at[starts]] = np.diff(starts, append=len(term))
        first = np.flatnonzero(times)

        text = text[first]
        place = np.fromiter(map(self.place.get, names, repeat(-1)), np.int64, len(names))[term[first]]
        values = (1 + np.log(times[first])) * self.weights[place]
        length = np.sqrt(np.bincount(text, values**2, len(texts)))
        values /= np.where(length > 0, length, 1)[text]
        known = place >= 0
        ends = np.cumsum(np.bincount(text[known], minlength=len(texts)))[:-1]
        return list(zip(np.split(place[known], ends), np.split(values[known], ends), strict=True))

    def build(self, ids: list[int], labels: list[int], vectors: Iterable[dict[int, float]]) -> None:
        """Index the examples; those without terms only tell how often a text
        without terms is toxic."""
        found = [
            (np.fromiter(v, np.int32, len(v)), np.fromiter(v.values(), np.float32, len(v))) for v in vectors
        ]
        plain = [y for y, v in zip(labels, found, strict=True) if not len(v[0])]
        self.plain_share = (sum(plain) + 0.5) / (len(plain) + 1)
        self.share = (sum(labels) + 0.5) / (len(labels) + 1)
        # Examples that share their weightiest terms are neighbours in the index.
        rows = sorted(
            (v[0][np.argsort(-v[1], kind="stable")[:8]].tolist(), i, n)
            for n, (i, v) in enumerate(zip(ids, found, strict=True))
            if len(v[0])
        )
        self.ids = np.array([r[1] for r in rows], np.int64)
        self.labels = np.array([labels[r[2]] for r in rows], float)
        if not rows:
            return
        terms = np.concatenate([found[r[2]][0] for r in rows])
        order = np.argsort(terms, kind="stable")
        self.ends = np.cumsum(np.bincount(terms, minlength=len(self.place)))
        self.posts = np.repeat(np.arange(len(rows), dtype=np.min_scalar_type(len(rows))), [len(found[r[2]][0]) for r in rows])[order]
        self.values = np.concatenate([found[r[2]][1] for r in rows])[order]

    @cached_property
    def docs(self) -> np.ndarray:
        """How many examples have each term."""
        return np.diff(self.ends, prepend=0)

    @cached_property
    def light(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of each light term (-1 for others) and its part; by
        example, the lengths of its parts, and the end of its light terms among
        the numbers and values of all."""
        weight, docs = self.weights[:-1] ** 2, np.maximum(self.docs, 1)
        terms = np.argsort(weight / docs, kind="stable")[:LIGHT]
        # The weightiest have parts of their own, where the bound is exact.
        added = weight[terms] * docs[terms]
        order = np.argsort(-added, kind="stable")
        terms, added = terms[order], added[order]
        number = np.full(len(self.docs), -1, np.int16)
        number[terms] = np.arange(len(terms))
        part = np.arange(len(terms))
        rest = PARTS // 2
        if len(terms) > rest:
            upto = np.cumsum(added[rest:])
            part[rest:] = rest + np.minimum(upto / upto[-1] * (PARTS - rest), PARTS - rest - 1)

        posts = stretches(self.ends[terms], self.docs[terms])
        examples = self.posts[posts]
        order = np.argsort(examples, kind="stable")
        numbers = np.repeat(number[terms], self.docs[terms])[order]
        values = self.values[posts[order]]
        ends = np.cumsum(np.bincount(examples, minlength=len(self.ids)))
        lengths = np.zeros((len(self.ids), PARTS), np.float32)
        for row, a, b in zip(lengths, [0, *ends], ends, strict=False):
            row[:] = np.sqrt(np.bincount(part[numbers[a:b]], values[a:b] ** 2, PARTS))
        return number, part, lengths, ends, numbers, values

    def sums(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        """What the terms add to the cosine of every example."""
        docs = self.docs[terms]
        own = stretches(self.ends[terms], docs)
        added = self.values.take(own) * np.repeat(values.astype(np.float32), docs)
        return np.bincount(self.posts.take(own), added, len(self.ids))

    def light_sums(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the light terms, weighted by number, add to the cosines of some examples."""
        ends, numbers, values = self.light[3:]
        sizes = np.diff(ends, prepend=0)[rows]
        own = stretches(ends[rows], sizes)
        return np.bincount(np.repeat(np.arange(len(rows)), sizes), weights[numbers[own]] * values[own], len(rows))

    def nearest(self, vector: dict[int, float], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the exact ``k`` nearest examples."""
        places, values = np.fromiter(vector, np.int64), np.fromiter(vector.values(), float)
        return next(self.nearest_of_each([(places, values)], k))

    def nearest_of_each(
        self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        number, part, lengths = self.light[:3]
        k = min(k, len(self.ids))
        asked = np.zeros((len(vectors), PARTS), np.float32)
        for row, (terms, values) in zip(asked, vectors, strict=True):
            light = number[terms]
            row[:] = np.sqrt(np.bincount(part[light[light >= 0]], values[light >= 0] ** 2, PARTS))
        for most, (terms, values) in zip(asked @ lengths.T, vectors, strict=True):
            light = number[terms]
            is_light = light >= 0
            sums = self.sums(terms[~is_light], values[~is_light])
            most = most * 1.0001 + sums
            weights = np.zeros(len(part))
            weights[light[is_light]] = values[is_light]

            # The k-th best of a few likely examples is at most that of all.
            few = np.argpartition(-most, min(2 * k, len(most)) - 1)[: 2 * k]
            least = np.partition(sums[few] + self.light_sums(few, weights), -k)[-k]
            rows = np.flatnonzero((most >= least) & (most > 0))
            if len(rows) > MANY * len(self.ids):
                found = (sums + self.sums(terms[is_light], values[is_light]))[rows]
            else:
                found = sums[rows] + self.light_sums(rows, weights)
            order = np.lexsort((rows, -found))[:k]
            order = order[found[order] > 0]
            yield rows[order], found[order]

    def judge(self, texts: list[str | None]) -> Iterator[tuple[float, list[int], list[str]]]:
        """Score, the nearest examples' ids, and the weightiest terms of each text."""
        for batch in in_batches(texts):
            vectors = self.vectors(batch)
            found = self.nearest_of_each(vectors) if len(self.ids) else repeat((np.zeros(0, int), np.zeros(0)))
            for text, (terms, values), (rows, cosines) in zip(batch, vectors, found, strict=False):
                if not len(rows):
                    yield self.share if words(text) else self.plain_share, [], []
                    continue
                votes = 1 / (1.05 - np.minimum(cosines, 1))
                score = float((votes * self.labels[rows]).sum() / votes.sum())
                top = terms[np.argsort(-values, kind="stable")[:MOST_EVIDENCE]]
                yield min(1.0, score), self.ids[rows].tolist(), [self.names[t] for t in top]

    @cached_property
    def names(self) -> list[str]:
        return list(self.place)

    def __getstate__(self) -> dict:
        """Without what each process works out itself."""
        return {k: v for k, v in self.__dict__.items() if k not in ("light", "docs", "names")}


def fit(sample: DataFrame) -> Examples:
    """Index a bounded sample with columns ``doc_id``, ``text`` and ``label``."""
    examples = Examples(*term_weights(sample))
    shared = sample.sparkSession.sparkContext.broadcast(examples)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [v for batch in in_batches(b["text"]) for v in shared.value.vectors(batch)]
            terms = [places.astype(np.int32).tobytes() for places, _ in found]
            weights = [values.astype(np.float32).tobytes() for _, values in found]
            yield pd.DataFrame({"doc_id": b["doc_id"], "label": b["label"], "terms": terms, "weights": weights})

    rows = sample.mapInPandas(run, "doc_id long, label int, terms binary, weights binary").toArrow()
    shared.destroy()
    vectors = (
        dict(zip(np.frombuffer(t.as_py(), np.int32).tolist(), np.frombuffer(w.as_py(), np.float32).tolist(), strict=True))
        for t, w in zip(rows["terms"], rows["weights"], strict=True)
    )
    examples.build(rows["doc_id"].to_pylist(), rows["label"].to_pylist(), vectors)
    return examples


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    training: Column | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """``doc_id, score, neighbours, evidence`` of every row of ``docs``.

    ``score`` is the chance, 0 to 1, that the text is toxic; ``neighbours``
    are the ids of the examples that voted and ``evidence`` the terms of the
    text that weigh most. ``labels`` has ``doc_id`` and ``toxic``; ``training`` tells
    by ``doc_id`` which to learn from (default: all), of which at most
    ``sample_rows`` are used. Only the text enters a score. Texts without
    words, null ones too, get the share of toxic examples among such texts,
    texts that share no term with any example the share among all, and all
    texts 0.5 where nothing is labelled.
    """
    rows = docs.select("doc_id", docs[text_col].alias("text"))
    use = F.lit(True) if training is None else training
    sample = labelled_sample(rows, labels, "toxic", use, sample_rows)
    shared = docs.sparkSession.sparkContext.broadcast(fit(sample))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = list(shared.value.judge(b["text"].tolist()))
            made = pd.DataFrame(found, columns=["score", "neighbours", "evidence"])
            made.insert(0, "doc_id", b["doc_id"].to_numpy())
            yield made

    return rows.mapInPandas(
        run, "doc_id long, score double, neighbours array<long>, evidence array<string>"
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = hash_part("doc_id", 3) == 1
    return score_toxicity(docs, labels, training=~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
        "neighbours",
        "evidence",
    )
