"""Personal data in texts: fixed patterns, and contexts learnt from them.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern and checked. They are the seeds of a bootstrap: the one to three words
before a seed are a lexical pattern, and what looks like an identifier after
the same words is an instance of it. Patterns and instances form a graph. In
each round, patterns that mostly introduce trusted instances become trusted,
and so do all their instances, which may teach further patterns. The rounds end
when no pattern is new. What trusted patterns introduce is reported too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tandemhouse.sources.workspace import new_run_dir

KINDS = ("email", "ip", "card", "phone", "id")
# Possessive repeats and the look-behinds find the same matches as the plain
# patterns, in linear time and without deep recursion on very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "id": r"(?<![^\s])(?:[^\s0-9]*+[0-9]){3,}+",
}
# Cheap conditions that every text with a match meets.
HINTS = {
    "email": r"@[A-Za-z0-9-]",
    "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){15}",
    "phone": r"\+[0-9][\x20().0-9-]",
    "id": r"[0-9]",
}
CONTEXT_WORDS = 3
# A pattern needs so many different trusted instances, and so high a mean trust
# over all its uses. An unknown instance counts as DOUBT, other words as 0.
LEAST_KNOWN = 3
TRUST = 0.75
DOUBT = 0.5
# Groups of 64 bits that tell most words apart from those of possible patterns.
FILTER_GROUPS = 1 << 14


def _finds(kind: str) -> Column:
    """All matches of a kind, each with the text since the match before."""
    text, pattern = F.col("text"), F.lit(PATTERNS[kind])
    parts = F.arrays_zip(
        F.split(text, PATTERNS[kind], -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"),
    )
    return F.when(text.rlike(HINTS[kind]), parts)


def _is_valid() -> Column:
    value, digits = F.col("value"), F.regexp_replace("value", "[^0-9]", "")
    small = F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    return (
        F.when(F.col("kind") == "ip", small)
        .when(F.col("kind") == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
        .when(F.col("kind") == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")


def _context(words: Column, last: Column, n: int) -> Column:
    """The hash of the ``n`` words that end at place ``last``; where there are
    fewer, the hash of NULL."""
    parts = [F.get(words, last - i) for i in reversed(range(n))]
    return F.xxhash64(F.concat(*[c for p in parts for c in (p, F.lit(" "))]))


def _contexts_before() -> Column:
    words = _words(F.col("before"))
    found = F.array(*[F.when(F.size(words) >= n, _context(words, F.size(words) - 1, n)) for n in range(1, CONTEXT_WORDS + 1)])
    return F.array_compact(found)


def matches(docs: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """``doc, kind, start, end, value, before`` of the valid matches.

    ``docs`` has a key ``doc`` and ``text``. Offsets count code points, the
    end is exclusive; ``before`` holds the contexts that precede the match, of one
    to ``CONTEXT_WORDS`` words, if white space parts them from it.
    """
    found = F.array(*[F.struct(F.lit(k).alias("kind"), _finds(k).alias("parts")) for k in kinds])
    so_far = Window.partitionBy("doc", "kind").orderBy("pos")
    last_words = F.regexp_extract("gap", rf"(?<!\S)(?:\S++\s++){{1,{CONTEXT_WORDS}}}$", 0)
    return (
        docs.select("doc", F.explode(found).alias("found"))
        .where("size(found.parts) > 1")
        .select("doc", "found.kind", F.posexplode("found.parts").alias("pos", "part"))
        .select("doc", "kind", "pos", "part.*")
        .select(
            "doc", "kind", "pos", "value", last_words.alias("before"), F.length("gap").alias("gap")
        )
        .dropDuplicates(["doc", "kind", "pos"])
        .withColumn("end", F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(so_far))
        .where(F.col("value").isNotNull() & _is_valid())
        .select(
            "doc", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value",
            _contexts_before().alias("before"),
        )
    )


def _uses(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``context, uses``: how often each ``wanted`` context occurs at all, also in
    texts without any identifier.

    A bit map of fixed size keeps most other words out of the shuffle."""
    group, bit = F.shiftrightunsigned("context", 6) % FILTER_GROUPS, F.col("context").bitwiseAND(63).cast("int")
    one = F.expr("shiftleft(1L, bit)")
    rows = wanted.select(group.alias("group"), bit.alias("bit")).groupBy("group").agg(F.bit_or(one).alias("bits")).collect()
    bits = dict(map(tuple, rows))
    listed = F.split(F.lit(",".join(str(bits.get(g, 0)) for g in range(FILTER_GROUPS))), ",").cast("array<bigint>")

    def may_be_wanted(c: Column) -> Column:
        at = (F.shiftrightunsigned(c, 6) % FILTER_GROUPS).cast("int")
        return F.getbit(F.get(listed, at), c.bitwiseAND(63).cast("int")) == 1

    def contexts(n: int) -> Column:
        words = F.col("words")
        return F.filter(F.transform(words, lambda _, i: _context(words, i, n)), may_be_wanted)

    return (
        docs.select(_words(F.col("text")).alias("words"))
        .select(F.explode(F.concat(*map(contexts, range(1, CONTEXT_WORDS + 1)))).alias("context"))
        .groupBy("context")
        .agg(F.count("*").alias("uses"))
        .join(wanted, "context", "left_semi")
    )


def trusted_contexts(spark: SparkSession, docs: DataFrame, seeds: DataFrame, others: DataFrame, where: str) -> DataFrame:
    """``context`` of the patterns that can be trusted to introduce identifiers.

    ``seeds`` (certain) and ``others`` (possible identifiers) have ``before`` and
    ``value``. Each round is written to the folder ``where``.
    """
    value = F.xxhash64("value").alias("value")
    pairs = seeds.select(F.explode("before").alias("context"), value).unionByName(
        others.select(F.explode("before").alias("context"), value)
    )
    pairs.groupBy("context", "value").agg(F.count("*").alias("times")).write.parquet(f"{where}/pairs")
    pairs = spark.read.parquet(f"{where}/pairs")
    wanted = pairs.groupBy("context").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_KNOWN).select("context")
    wanted.write.parquet(f"{where}/wanted")
    wanted = spark.read.parquet(f"{where}/wanted")
    pairs.join(_uses(docs, wanted), "context").write.parquet(f"{where}/edges")
    edges = spark.read.parquet(f"{where}/edges")

    seeds.select(value, F.lit(1.0).alias("trust")).distinct().write.parquet(f"{where}/known-0")
    known = spark.read.parquet(f"{where}/known-0")
    trusted = wanted.limit(0)
    turn = 0
    while True:
        turn += 1
        score = F.sum(F.col("times") * F.coalesce("trust", F.lit(DOUBT))) / F.max("uses")
        (
            edges.join(trusted, "context", "left_anti")
            .join(known, "value", "left")
            .groupBy("context")
            .agg(F.least(F.lit(1.0), score).alias("score"), F.count("trust").alias("known"))
            .where((F.col("score") >= TRUST) & (F.col("known") >= LEAST_KNOWN))
            .select("context", "score")
            .write.parquet(f"{where}/trusted-{turn}")
        )
        new = spark.read.parquet(f"{where}/trusted-{turn}")
        if new.isEmpty():
            return trusted
        trusted = trusted.unionByName(new.select("context"))
        (
            edges.join(new, "context")
            .groupBy("value")
            .agg(F.max("score").alias("trust"))
            .join(known, "value", "left_anti")
            .write.parquet(f"{where}/known-{turn}")
        )
        known = known.unionByName(spark.read.parquet(f"{where}/known-{turn}"))


def find_private_data(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``.

    ``spans`` is an array of (``kind`` as its place in ``KINDS``, ``start``,
    ``end``), in that order. Kind ``id`` holds what learnt contexts add; it
    never overlaps the others. Null texts have no spans. Repeated rows each
    get their spans.
    """
    key = F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("hash"))
    keyed = docs.select(key.alias("doc"), docs[text_col].alias("text"))
    where = new_run_dir(spark, "private-data")
    matches(keyed, KINDS[:-1]).write.parquet(f"{where}/base")
    base = spark.read.parquet(f"{where}/base")
    matches(keyed, KINDS[-1:]).write.parquet(f"{where}/like")
    overlap = (F.col("l.doc") == F.col("b.doc")) & (F.col("l.start") < F.col("b.end")) & (F.col("b.start") < F.col("l.end"))
    like = spark.read.parquet(f"{where}/like").alias("l").join(base.alias("b"), overlap, "left_anti")
    trusted = trusted_contexts(spark, keyed, base, like, where)
    learnt = (
        like.select("doc", "kind", "start", "end", F.explode("before").alias("context"))
        .join(trusted, "context", "left_semi")
        .drop("context")
    )
    place = reduce(lambda c, k: c.when(F.col("kind") == k, KINDS.index(k)), KINDS[1:], F.when(F.col("kind") == KINDS[0], 0))
    spans = (
        base.drop("value", "before").unionByName(learnt)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(F.struct(place.alias("kind"), "start", "end"))).alias("spans"))
    )
    none = F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")
    return keyed.select("doc").join(spans, "doc", "left").select(
        F.col("doc.id").alias("doc_id"), F.coalesce("spans", none).alias("spans")
    )


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
    )


def private_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_private_data(spark, spark.read.parquet(f"{root}/documents.parquet"))
    spans = F.col("spans")

    def count(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    base = F.filter(spans, lambda s: s["kind"] < len(KINDS) - 1)
    return found.select(
        "doc_id",
        *map(count, range(len(KINDS) - 1)),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
