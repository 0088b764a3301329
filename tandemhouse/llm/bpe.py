"""Byte-pair encoding by a tokenization automaton, and decoding.

The merges of a tokenizer file are compiled into a deterministic automaton
over tokens that accepts exactly the token sequences byte-pair encoding
produces. It starts with one state that allows any symbol after any other.
Each merge, in order, adds an arc for the joined token wherever its two parts
follow each other, and takes the second part away from the state that the
first part leads to. The state after a token depends on that token alone.

What a merge takes away holds for every state whose last symbol at that time
was the first part, and for every token whose first symbol was the second.
Numbered in the order in which parts grew into tokens, both are ranges. So a
state is a short sorted list of ranges of tokens that may not follow, and the
automaton is a few flat arrays. A word's encoding is its one path that spells it.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
# Bytes of encoded words a worker keeps before older ones make room, with what
# a dictionary needs for each; and texts encoded at once.
KEPT_BYTES, ENTRY_BYTES = 16_000_000, 200
SLICE = 256


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in token names."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    names = dict(zip(shown, map(chr, shown), strict=True))
    names |= {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [names[b] for b in range(256)]


class TokenAutomaton:
    """States are tokens. ``row`` tells where the ranges ``low`` to ``high`` of
    a state begin; a token whose ``head`` number lies in one may not follow.
    ``steps`` leads from letter to letter through the tokens' names."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end_mark: str):
        size = max(vocab.values(), default=-1) + 1
        joins = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        made: dict[int, int] = {}
        for time, (_, _, joined) in enumerate(joins):
            made.setdefault(joined, time)

        # From the last merge back: how many tokens have grown so far from each
        # one as their last part (tails) or first part (heads), itself included.
        tails, heads = [1] * size, [1] * size
        tail, head = [0] * size, [0] * size
        taken = np.zeros((len(joins), 4), np.int64)
        for time in range(len(joins) - 1, -1, -1):
            first, second, joined = joins[time]
            grows = made[joined] == time
            # Of equal symbols in a row the first two join, so a symbol that
            # joins its like may not stand before the joined pair either.
            pair = heads[joined] if grows and first == second else 0
            taken[time] = first, tails[first], second, heads[second] + pair
            if grows:
                tail[joined], head[joined] = tails[second], heads[first]
                tails[second] += tails[joined]
                heads[first] += heads[joined]
        # Tokens that are no merge begin ranges of their own.
        begin = [0, 0]
        for token in range(size):
            if token not in made:
                tail[token], head[token] = begin
                begin = [begin[0] + tails[token], begin[1] + heads[token]]
        for joined, time in made.items():
            first, second, _ = joins[time]
            tail[joined] += tail[second]
            head[joined] += head[first]

        tail_of, head_of = np.array(tail, np.int64), np.array(head, np.int64)
        first, width, second, span = taken.T
        state = np.repeat(tail_of[first] - np.cumsum(width) + width, width) + np.arange(width.sum())
        low = np.repeat(head_of[second], width)
        high = low + np.repeat(span, width)
        order = np.lexsort((low, state))
        state, low, high = state[order], low[order], high[order]
        # Ranges lie apart or within each other; the outer ones are enough.
        reach = np.maximum.accumulate(state * (size + 1) + high)
        outer = np.ones(len(state), bool)
        outer[1:] = state[1:] * (size + 1) + high[1:] > reach[:-1]
        counts = np.bincount(state[outer], minlength=size)
        begins = np.cumsum(counts) - counts
        self.low, self.high = array("i", low[outer].tolist()), array("i", high[outer].tolist())
        self.row = array("i", begins[tail_of].tolist())
        self.row_end = array("i", (begins + counts)[tail_of].tolist())
        self.head = array("i", head)

        # A letter is a byte, or a byte and 256 where the word ends.
        letters = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.steps: dict[int, int] = {}
        names = array("i", [-1])
        for name, token in vocab.items():
            ends = bool(end_mark) and name.endswith(end_mark)
            spelled = [letters.get(c) for c in (name[: -len(end_mark)] if ends else name)]
            if not spelled or None in spelled:
                continue
            spelled[-1] += 256 * ends
            node = 0
            for letter in spelled:
                key = node << 9 | letter
                node = self.steps.get(key)
                if node is None:
                    node = self.steps[key] = len(names)
                    names.append(-1)
            names[node] = token
        self.names, self.marks_end = names, bool(end_mark)

    def encode(self, word: bytes) -> list[int]:
        """The path that spells ``word``.

        From each state the longest token that may follow is tried first.
        Only one path spells each beginning of the word, so a place from which
        no token leads on is never tried again."""
        step, names, head, low, high = self.steps.get, self.names, self.head, self.low, self.high
        letters = list(word)
        if self.marks_end:
            letters[-1] += 256
        n, at = len(letters), 0
        path: list[int] = []
        tried: list[tuple[int, list[int], list[int]]] = []
        closed: set[int] = set()
        while at < n:
            node, tokens, ends = 0, [], []
            for i in range(at, n):
                node = step(node << 9 | letters[i])
                if node is None:
                    break
                token = names[node]
                if token >= 0:
                    tokens.append(token)
                    ends.append(i + 1)
            while True:
                if not tokens:
                    if not tried:
                        raise ValueError(f"no tokens spell {word!r}")
                    closed.add(at)
                    at, tokens, ends = tried.pop()
                    path.pop()
                    continue
                token, end = tokens.pop(), ends.pop()
                if end in closed:
                    continue
                if path:
                    begin, number = self.row[path[-1]], head[token]
                    found = bisect_right(low, number, begin, self.row_end[path[-1]])
                    if found > begin and high[found - 1] > number:
                        continue
                tried.append((at, tokens, ends))
                path.append(token)
                at = end
                break
        return path


class WordTokenizer:
    """Encodes and decodes texts as a tokenizer file describes.

    Supports files that normalise to lower-case NFC, split words by a
    pattern, spell them in bytes and mark word ends.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.word = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.labels = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.kept = 0

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text, each as four little-endian bytes."""
        if self.kept > KEPT_BYTES:
            self.words, self.older, self.kept = {}, self.words, 0
        out = []
        for part in self.marks.split(text or "") if self.special else [text or ""]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            # Lower-casing letter by letter knows no word-final sigma.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.word.findall(plain):
                ids = self.words.get(word)
                if ids is None:
                    ids = self.older.get(word)
                    if ids is None:
                        path = self.automaton.encode(word.encode())
                        ids = struct.pack(f"<{len(path)}I", *path)
                    self.words[word] = ids
                    self.kept += len(word) + len(ids) + ENTRY_BYTES
                out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The labels of the path's arcs, with blanks between."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _tokenizer(spec: str) -> WordTokenizer:
    """Kept by a worker from task to task, with the words it has seen."""
    return WordTokenizer(json.loads(spec))


def encode_texts(
    df: DataFrame, text_col: str, spec: str, ids_col: str = "ids", decoded_col: str | None = None
) -> DataFrame:
    """``df`` with the token ids of each text in ``ids_col``: little-endian
    unsigned 32-bit numbers, as training jobs map them into memory.

    ``spec`` is the tokenizer file's JSON, a few megabytes at most. Null and
    blank texts have no ids. ``decoded_col`` also gets what the ids decode to.
    Columns of the same names are replaced.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = _tokenizer(spec)
        for batch in batches:
            # A few texts at a time, so a batch's ids are never all in memory.
            for a in range(0, len(batch), SLICE):
                ids = [own.encode(t.as_py()) for t in batch[a : a + SLICE]]
                made = {"ids": pa.array(ids, pa.binary())}
                if decoded_col:
                    made["decoded"] = pa.array([own.decode(i) for i in ids], pa.string())
                yield pa.StructArray.from_arrays(list(made.values()), list(made))

    coded = F.arrow_udf(run, "ids binary" + ", decoded string" * bool(decoded_col))(df[text_col])
    names = {"ids": ids_col} | ({"decoded": decoded_col} if decoded_col else {})
    kept = [df[f"`{c}`"] for c in df.columns if c not in names.values()]
    return df.select(*kept, coded.alias("_coded")).select(
        *[F.col(f"`{c}`") for c in df.columns if c not in names.values()],
        *[F.col(f"_coded.{part}").alias(name) for part, name in names.items()],
    )


def decode_ids(df: DataFrame, ids_col: str, spec: str, text_col: str = "decoded") -> DataFrame:
    """``df`` with the text of the token ids in ``text_col``; none for no ids."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = _tokenizer(spec)
        for ids in batches:
            yield pd.Series([own.decode(i) for i in ids], dtype=object)

    return df.withColumn(text_col, F.pandas_udf(run, "string")(df[ids_col]))


def read_tokenizer(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """A tokenizer file's JSON; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def token_digests(docs: DataFrame, spec: str) -> DataFrame:
    """Number of tokens of every document, and digests of ids and decoded text."""
    coded = encode_texts(docs.select("doc_id", "text"), "text", spec, decoded_col="decoded")
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token digests of every document."""
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), read_tokenizer())
