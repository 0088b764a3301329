"""A Katz back-off language model over word pairs.

Pair and word counts are discounted by Good-Turing: rare events give up the
mass that unseen ones need. A pair that was never seen backs off to the word's
own probability, times a weight per preceding word that makes the
probabilities of all words after it add up to exactly one.

Nearly every second pair of a corpus is new, so a table with a row per pair
would be larger than the texts. Documents are therefore kept in blocks of some
million tokens, coded by the words of the block. A block asks once for each
distinct word, pair and context in it. Its questions are dealt by key range;
each range adds up what all blocks know and answers them in the order asked,
so keys travel one way only and a pair found in every text is one row per
block. Questions and answers are packed arrays.

Words are 64-bit hashes. A text starts with a start mark and ends with an end
token; all unseen words are one word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemhouse.llm.labelled import hash_part
from tandemhouse.sources.workspace import new_run_dir

START, END = 0, 1
# Tokens in a block, and about as many keys in a range.
BLOCK = 2_000_000
# Counts above this are reliable and not discounted.
RELIABLE = 5
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# An odd number that spreads the hashes of preceding words over 64 bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Spark then removes the shuffle files of a table once it is written.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ANSWERS = "block long, about string, range int, first binary, second binary"


def pack(values: np.ndarray) -> bytes:
    """``values`` compressed, with bytes of the same weight side by side."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(width, -1).T).reshape(-1).view(kind)


def word_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``training``) in blocks: the ids, flags
    and lengths of some documents, their distinct words, and their tokens as
    numbers of those words."""
    small = F.translate(F.coalesce("text", F.lit("")), CAPITALS, SMALL)
    words = F.filter(F.split(small, r"[ \t-\r]+"), lambda w: w != "")
    hashes = F.concat(F.transform(words, lambda w: F.xxhash64(w)), F.array(F.lit(END).cast("long")))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "training", hashes.alias("words"), F.spark_partition_id().alias("part"))

    def coded(batches: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        lists = table["words"].combine_chunks()
        kinds, codes = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
        row = {
            "block": [(table["part"][0].as_py() << 32) + number],
            "doc_ids": pa.ListArray.from_arrays([0, len(table)], table["doc_id"].combine_chunks()),
            "training": [pack(table["training"].to_numpy().astype(np.uint8))],
            "lengths": [pack(lists.value_lengths().to_numpy().astype(np.int32))],
            "kinds": [pack(kinds)],
            "codes": [pack(codes.astype(np.int32))],
            "tokens": [len(codes)],
        }
        return pa.RecordBatch.from_pydict(row)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens, number = [], 0, 0
        for batch in batches:
            ends = np.cumsum(batch["words"].value_lengths().to_numpy()) + tokens
            start = 0
            # A text that reaches the size of a block is the last in it.
            for cut in np.flatnonzero(np.diff(ends // BLOCK, prepend=0)) + 1:
                yield coded([*held, batch.slice(start, cut - start)], number)
                held, start, number = [], cut, number + 1
            if start < batch.num_rows:
                held.append(batch.slice(start))
            tokens = ends[-1] % BLOCK if len(ends) else tokens
        if held:
            yield coded(held, number)

    return rows.mapInArrow(
        blocks,
        f"block long, doc_ids array<{id_type}>, training binary, lengths binary, kinds binary, codes binary, tokens long",
    )


class Block:
    """The tokens of a block with the word before each."""

    def __init__(self, row: dict) -> None:
        self.number = row["block"]
        self.lengths = unpack(row["lengths"], np.int32)
        self.training = unpack(row["training"], np.uint8)
        self.kinds = unpack(row["kinds"], np.uint64)
        self.codes = unpack(row["codes"], np.int32)
        self.starts = np.cumsum(self.lengths) - self.lengths
        # The start mark is the context after the last word.
        self.before = np.roll(self.codes, 1)
        self.before[self.starts] = len(self.kinds)
        self.contexts = np.append(self.kinds, np.uint64(START))
        keys = self.contexts[self.before] * SPREAD + self.kinds[self.codes]
        self.pairs, at, self.pair_of = np.unique(keys, return_index=True, return_inverse=True)
        self.pair_before, self.pair_word = self.before[at], self.codes[at]

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often training texts have each word and each pair."""
        learnt = np.repeat(self.training, self.lengths).astype(bool)
        return (
            np.bincount(self.codes[learnt], minlength=len(self.kinds)),
            np.bincount(self.pair_of[learnt], minlength=len(self.pairs)),
        )


def _questions(block: int, about: str, keys: np.ndarray, values: np.ndarray, ranges: int) -> Iterator[dict]:
    """Rows that ask about sorted ``keys``, one for each key range."""
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    ends = [0, *np.searchsorted(keys, bounds), len(keys)]
    for i, (a, b) in enumerate(zip(ends, ends[1:])):
        if a < b:
            yield {"block": block, "about": about, "range": i, "first": pack(keys[a:b]), "second": pack(np.ascontiguousarray(values[a:b]))}


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 64:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


ROWS = pa.schema([("block", pa.int64()), ("about", pa.string()), ("range", pa.int32()), ("first", pa.binary()), ("second", pa.binary())])


def event_counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """Answers about every word and pair of each block: how often training
    texts have it (``first``), and whether this block is the one that stands
    for it in sums over distinct events (``second``). ``rare`` has the number
    of those events by count, the last number being of all greater counts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                for row in batch.to_pylist():
                    block = Block(row)
                    words, pairs = block.counts()
                    yield from _questions(block.number, "word", block.kinds, words, ranges)
                    yield from _questions(block.number, "pair", block.pairs, pairs, ranges)

        return _batches(rows(), ROWS)

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [unpack(r["first"], np.uint64) for r in rows]
        counts = np.concatenate([unpack(r["second"], np.int64) for r in rows])
        ends = np.cumsum([len(k) for k in keys])[:-1]
        _, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = np.bincount(at, counts).astype(np.int64)
        stands = np.zeros(len(at), np.uint8)
        stands[first] = 1
        out = []
        for row, t, s in zip(rows, np.split(total[at], ends), np.split(stands, ends)):
            own = t[s == 1]
            rare = np.bincount(np.minimum(own, RELIABLE + 2), minlength=RELIABLE + 3)
            out.append(row | {"first": pack(t), "second": pack(s), "rare": rare.tolist(), "uses": int(own.sum())})
        return pa.Table.from_pylist(out, ROWS.append(pa.field("rare", pa.list_(pa.int64()))).append(pa.field("uses", pa.int64())))

    asked = blocks.select("block", "training", "lengths", "kinds", "codes").mapInArrow(ask, ANSWERS)
    return asked.groupBy("about", "range").applyInArrow(answer, f"{ANSWERS}, rare array<long>, uses long")


def discounts(n: dict[int, int]) -> list[float]:
    """What part of the counts 1 to ``RELIABLE`` is kept, by Good-Turing, if
    ``n`` has the number of events by count.

    Where the numbers of rare events do not fall as the estimate needs, as in
    tiny corpora, each count gives up the same absolute part instead.
    """
    if all(n.get(r) for r in range(1, RELIABLE + 2)):
        last = (RELIABLE + 1) * n[RELIABLE + 1] / n[1]
        kept = [((r + 1) * n[r + 1] / (r * n[r]) - last) / (1 - last) if last < 1 else 0 for r in range(1, RELIABLE + 1)]
        if all(0 < k < 1 for k in kept):
            return kept
    part = n.get(1, 0) / max(1, n.get(1, 0) + 2 * n.get(2, 0)) or 0.5
    return [(r - min(part, 0.9)) / r for r in range(1, RELIABLE + 1)]


class Model:
    """Discounts and totals, and with them the chances of words and pairs."""

    def __init__(self, counts: DataFrame) -> None:
        sums = [F.sum(F.get("rare", F.lit(r))).alias(f"n{r}") for r in range(RELIABLE + 3)]
        seen = {r["about"]: r for r in counts.groupBy("about").agg(F.sum("uses").alias("uses"), *sums).collect()}
        n = {a: {r: row[f"n{r}"] for r in range(1, RELIABLE + 3)} for a, row in seen.items()}
        words = n.get("word", {})
        self.total = seen["word"]["uses"] if seen else 0
        self.kinds = sum(words.values())
        self.word_parts = self._parts(words)
        self.pair_parts = self._parts(n.get("pair", {}))
        given = sum(r * words.get(r, 0) * (1 - self.word_parts[r]) for r in range(1, RELIABLE + 1))
        # Without rare words nothing is left for the unseen one; it then counts half.
        left = given / self.total if self.total else 1.0
        self.unseen = left if left > 1e-9 else 0.5 / (self.total + 0.5)
        self.scale = (1 - self.unseen) / (1 - left) if left < 1 else 1.0

    @staticmethod
    def _parts(n: dict[int, int]) -> np.ndarray:
        return np.array([0.0, *discounts(n), 1.0])

    def word_chances(self, counts: np.ndarray) -> np.ndarray:
        kept = counts * self.word_parts[np.minimum(counts, RELIABLE + 1)]
        return np.where(counts > 0, kept / max(1, self.total) * self.scale, self.unseen)

    def discounted_pairs(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.pair_parts[np.minimum(counts, RELIABLE + 1)]


def _answers(rows: list[dict], about: str, first: type, second: type) -> tuple[np.ndarray, np.ndarray]:
    """What all key ranges answered about one thing, in the order asked."""
    own = sorted((r for r in rows if r["about"] == about), key=lambda r: r["range"])
    return (
        np.concatenate([unpack(r["first"], first) for r in own]),
        np.concatenate([unpack(r["second"], second) for r in own]),
    )


def _with_blocks(blocks: DataFrame, answers: DataFrame):
    """Each block in one group with its answers."""
    columns = [c for c in blocks.columns if c != "tokens"]
    answers = answers.select(*ANSWERS.replace(",", "").split()[::2])
    return blocks.select(columns).unionByName(answers, allowMissingColumns=True).groupBy("block")


def _read(table: pa.Table) -> tuple[Block, pa.Array, list[dict]]:
    """A block, the ids of its documents and the answers to it."""
    is_block = pa.compute.is_valid(table["codes"])
    own = table.filter(is_block)
    row = own.drop_columns(["doc_ids"]).to_pylist()[0]
    return Block(row), own["doc_ids"].combine_chunks().flatten(), table.filter(pa.compute.invert(is_block)).select(ROWS.names).to_pylist()


def context_weights(blocks: DataFrame, counts: DataFrame, model: Model, ranges: int) -> DataFrame:
    """Answers about every word of each block as a context: what seen pairs
    are scaled by (``first``) and the weight of backing off (``second``)."""

    def ask(table: pa.Table) -> pa.Table:
        block, _, rows = _read(table)
        words, _ = _answers(rows, "word", np.int64, np.uint8)
        pairs, stands = _answers(rows, "pair", np.int64, np.uint8)
        own = (stands == 1) & (pairs > 0)
        at, n = block.pair_before[own], len(block.contexts)
        sums = np.stack([
            np.bincount(at, pairs[own], n),
            np.bincount(at, model.discounted_pairs(pairs[own]), n),
            np.bincount(at, model.word_chances(words)[block.pair_word[own]], n),
        ], 1)
        order = np.argsort(block.contexts)
        return pa.Table.from_pylist(list(_questions(block.number, "context", block.contexts[order], sums[order], ranges)), ROWS)

    def answer(table: pa.Table) -> pa.Table:
        rows = table.sort_by("block").to_pylist()
        keys = [unpack(r["first"], np.uint64) for r in rows]
        sums = np.concatenate([unpack(r["second"], np.float64).reshape(-1, 3) for r in rows])
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        uses, kept, lower = (np.bincount(at, s) for s in sums.T)
        seen = kept / np.maximum(uses, 1)
        # Words followed by reliable pairs only would leave nothing for others;
        # there all pairs give up as much as one more use would take.
        scale = np.where(1 - seen > 1e-9, 1.0, uses / (uses + 1) / np.maximum(seen, 1e-9))
        backoff = (1 - seen * scale) / (1 - lower)
        scale = scale / np.maximum(uses, 1)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        parts = zip(rows, np.split(scale[at], ends), np.split(backoff[at], ends))
        return pa.Table.from_pylist([row | {"first": pack(s), "second": pack(b)} for row, s, b in parts], ROWS)

    asked = _with_blocks(blocks, counts).applyInArrow(ask, ANSWERS)
    return asked.groupBy("range").applyInArrow(answer, ANSWERS)


def score_tokens(spark: SparkSession, docs: DataFrame, training: Column, with_chances: bool = True) -> DataFrame:
    """One row per row of ``docs`` as :func:`score_texts` has it, and in
    ``chances`` (null unless ``with_chances``) the probability of each token
    after the one before it, the end token last."""
    where = new_run_dir(spark, "backoff-model")

    def kept(df: DataFrame, name: str) -> DataFrame:
        before = spark.conf.get(DROP_SHUFFLES, None)
        spark.conf.set(DROP_SHUFFLES, "true")
        try:
            df.write.option("compression", "zstd").parquet(f"{where}/{name}")
        finally:
            spark.conf.unset(DROP_SHUFFLES) if before is None else spark.conf.set(DROP_SHUFFLES, before)
        return spark.read.parquet(f"{where}/{name}")

    marked = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    blocks = kept(word_blocks(marked), "blocks")
    ranges = 1 + (blocks.agg(F.sum("tokens")).first()[0] or 0) // BLOCK
    counts = kept(event_counts(blocks, ranges), "counts")
    model = Model(counts)
    contexts = kept(context_weights(blocks, counts, model, ranges), "contexts")

    def score(table: pa.Table) -> pa.Table:
        block, ids, rows = _read(table)
        words, _ = _answers(rows, "word", np.int64, np.uint8)
        pairs, _ = _answers(rows, "pair", np.int64, np.uint8)
        weights = np.empty((2, len(block.contexts)))
        weights[:, np.argsort(block.contexts)] = _answers(rows, "context", np.float64, np.float64)
        scale, backoff = weights[:, block.pair_before]
        chance = np.where(
            pairs > 0, model.discounted_pairs(pairs) * scale, backoff * model.word_chances(words)[block.pair_word]
        )
        add_one = np.log10((words + 1) / (model.total + model.kinds + 1))

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, block.starts)

        chances = pa.nulls(len(ids), pa.list_(pa.float64()))
        if with_chances:
            ends = np.append(block.starts, len(block.codes)).astype(np.int32)
            chances = pa.ListArray.from_arrays(ends, chance[block.pair_of])
        return pa.table({
            "doc_id": ids,
            "training": block.training.astype(bool),
            "n_tokens": block.lengths.astype(np.int64),
            "n_known": by_text((words > 0)[block.codes].astype(np.int64)),
            "base_score": by_text(add_one[block.codes]),
            "score": by_text(np.log10(chance)[block.pair_of]),
            "chances": chances,
        })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = _with_blocks(blocks, counts.select(contexts.columns).union(contexts)).applyInArrow(
        score,
        f"doc_id {id_type}, training boolean, n_tokens long, n_known long, base_score double, score double, chances array<double>",
    )
    return scored.withColumn("train_tokens", F.lit(model.total).cast("long"))


def score_texts(spark: SparkSession, docs: DataFrame, training: Column) -> DataFrame:
    """Log-probability of every text under a model of the training texts.

    ``docs`` has ``doc_id`` and ``text``; ``training`` tells by ``doc_id``
    which to learn from. Returns ``doc_id, training, n_tokens, n_known,
    train_tokens, base_score, score``; ``base_score`` is the add-one score of
    single words. Null texts count as empty, which leaves the end token. Rows
    that repeat an id are scored as one. Without training texts every token is
    the unseen word, with chance one.
    """
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known")]
    scores = [F.sum(c).alias(c) for c in ("base_score", "score")]
    return (
        score_tokens(spark, docs, training, with_chances=False)
        .groupBy("doc_id", "training")
        .agg(*sums, F.max("train_tokens").alias("train_tokens"), *scores)
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = hash_part("doc_id", 7) == 2
    scored = score_texts(spark, docs, ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), *scored.columns[2:])
