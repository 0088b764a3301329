"""Duplicate lines across a corpus, exact or one word apart.

Two lines are one word apart if they are equal up to one word replaced, added
or left out. Every line has a deletion neighbourhood: at each place, what
stands before it and what stands after it, with the word there taken out or
not. Two lines share such a variant exactly if they are at most one word
apart, so grouping by hashed variants finds all of them.

A line goes only for an earlier line that stays. Lines are therefore decided in
order, in parallel rounds: a line that is the first undecided one in all its
groups stays, and with it the others of those groups go.

Variants are as many as words. They are made only for lines that can have a
partner: an edit leaves the first or the last half of a line as it was, so a
line whose halves no other line has is alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tandemhouse.sources.workspace import new_run_dir

LEAST_WORDS = 8


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` others have too. Keys are counted before they are
    shuffled, and the join can split a common one over tasks."""
    return rows.join(rows.groupBy(key).count().where("count > 1").select(key), key, "left_semi")


def numbered_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, version, line, text``: the non-blank lines, white space made
    even; ``version`` tells texts under one id apart."""
    even = F.trim(F.regexp_replace("text", r"[ \t\x0b-\r]+", " "))
    return (
        docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
        .withColumn("text", even)
        .where("text != ''")
    )


def _halves(text: Column, words: Column) -> Column:
    """Hashes of the first and the last half, for both lengths that a partner
    with one word more or less may have."""
    lengths = [F.floor((words - 1) / 2).cast("int"), F.floor(words / 2).cast("int")]
    parts = [(sign * n) for n in lengths for sign in (1, -1)]
    return F.array_distinct(
        F.array(*[F.xxhash64(n, F.call_function("substring_index", text, F.lit(" "), n)) for n in parts])
    )


def _variants(lines: DataFrame) -> DataFrame:
    """``id, first, place, cut, variant``: the deletion neighbourhoods.

    A variant hashes the words before ``place`` by their distance from the
    start and those after it by their distance from the end; running sums give
    all of a line's variants in one pass over its words."""
    words = F.split("text", " ")
    line = Window.partitionBy("id")
    so_far = line.orderBy("place")

    # Two hashes of 40 bits each, so that sums stay within a long. The place
    # after the last word is one where a word may be missing.
    def hashed(seed: int, place: Column) -> Column:
        number = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "word", place), 24)
        return F.when(F.col("from_end") > 0, number).otherwise(0)

    spread = (
        lines.select("id", "first", F.size(words).alias("words"), F.array_append(words, F.lit("")).alias("word"))
        .select("id", "first", "words", F.posexplode("word").alias("place", "word"))
        .withColumn("from_end", F.col("words") - F.col("place"))
        .select(
            "id", "first", "place", "from_end",
            *[hashed(s, F.col("place")).alias(f"l{s}") for s in (1, 2)],
            *[hashed(s, F.col("from_end")).alias(f"r{s}") for s in (1, 2)],
        )
        .select(
            "id", "first", "place", "from_end", "r1", "r2",
            *[(F.sum(f"l{s}").over(so_far) - F.col(f"l{s}")).alias(f"before{s}") for s in (1, 2)],
            *[(F.sum(f"r{s}").over(line) - F.sum(f"r{s}").over(so_far)).alias(f"after{s}") for s in (1, 2)],
        )
    )

    def variant(cut: int, *after: Column) -> Column:
        return F.struct(F.lit(cut).alias("cut"), F.xxhash64("place", "before1", "before2", *after).alias("variant"))

    cut = variant(1, F.col("after1"), F.col("after2"))
    whole = variant(0, F.col("after1") + F.col("r1"), F.col("after2") + F.col("r2"))
    return spread.select("id", "first", "place", "from_end", F.inline(F.array(cut, whole))).where("from_end > 0 or cut = 0")


def near_groups(lines: DataFrame) -> DataFrame:
    """``id, first, key``: groups of lines that are one word apart from each other.

    ``lines`` has distinct ``text`` with ``id`` and ``first``, its first place
    in the corpus. Hashed variants find the groups; ``key`` is a digest of the
    words themselves, which holds the exact comparison."""
    met = _shared(_variants(lines), "variant").select("id", "first", "place", "cut")

    def part(n: Column) -> Column:
        return F.call_function("substring_index", F.col("text"), F.lit(" "), n)

    rest = F.size(F.split("text", " ")) - F.col("place") - F.col("cut")
    around = F.concat_ws("\n", F.col("place"), part(F.col("place")), part(-rest))
    keyed = met.join(lines.select("id", "text"), "id").select("id", "first", F.unhex(F.md5(around)).alias("key"))
    return _shared(keyed.distinct(), "key")


def near_lines(spark: SparkSession, lines: DataFrame, where: str) -> DataFrame:
    """``id, kept``: lines that go for an earlier line one word apart that stays;
    ``kept`` is the place of the earliest such line."""
    near_groups(lines).write.parquet(f"{where}/groups")
    groups = spark.read.parquet(f"{where}/groups")
    undecided, gone, turn = groups, None, 0
    while not undecided.isEmpty():
        turn += 1
        leads = undecided.groupBy("key").agg(F.min("first").alias("lead"))
        stays = (
            undecided.join(leads, "key").groupBy("id")
            .agg(F.bool_and(F.col("first") == F.col("lead")).alias("leads"), F.collect_set("key").alias("keys"))
            .where("leads")
        )
        stays.write.parquet(f"{where}/stays-{turn}")
        stays = spark.read.parquet(f"{where}/stays-{turn}")
        taken = stays.select(F.explode("keys").alias("key"))
        undecided.join(taken, "key", "left_semi").join(stays, "id", "left_anti").select("id").distinct().write.parquet(
            f"{where}/gone-{turn}"
        )
        new = spark.read.parquet(f"{where}/gone-{turn}")
        gone = new if gone is None else gone.union(new)
        left = undecided.join(taken, "key", "left_anti").join(new, "id", "left_anti")
        _shared(left, "key").write.parquet(f"{where}/undecided-{turn}")
        undecided = spark.read.parquet(f"{where}/undecided-{turn}")
    if gone is None:
        return groups.select("id", F.col("first").alias("kept"))
    kept = groups.join(gone, "id", "left_anti").groupBy("key").agg(F.min("first").alias("kept"))
    return groups.join(gone, "id", "left_semi").join(kept, "key").groupBy("id").agg(F.min("kept").alias("kept"))


def repeated_lines(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """``doc_id, version, line, kept_doc_id, kept_version, kept_line`` of every line to remove.

    A line goes if an earlier one that stays, by document id and then line
    number (from 0), is equal but for white space or, where both have
    ``least_words`` words or more, is one word apart. Blank lines are never
    repeats. Rows with a null id or text have no lines; rows that repeat an id and
    text count once. Different texts under one id are different documents, told
    apart by ``version``, the XXH64 of the text.
    """
    where = new_run_dir(spark, "line-dedup")
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).where("doc_id is not null")
    words = F.size(F.split("text", " "))
    numbered_lines(rows).select(
        "doc_id",
        "version",
        "line",
        F.unhex(F.md5("text")).alias("id"),
        F.when(words >= least_words - 1, _halves(F.col("text"), words)).alias("halves"),
        (words >= least_words).alias("long"),
    ).write.parquet(f"{where}/lines")
    lines = spark.read.parquet(f"{where}/lines")
    place = F.struct("doc_id", "version", "line")

    partners = (
        _shared(
            lines.where("long")
            .groupBy("id")
            .agg(F.min(F.struct("doc_id", "version", "line", "halves")).alias("at"))
            .select("at.doc_id", "at.version", "at.line", F.explode("at.halves").alias("half")),
            "half",
        )
        .groupBy("doc_id", "version")
        .agg(F.collect_set("line").alias("wanted"))
    )
    (
        rows.withColumn("version", F.xxhash64("text"))
        .join(partners, ["doc_id", "version"])
        .select("doc_id", "version", "wanted", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        .where(F.array_contains("wanted", F.col("line")))
        .withColumn("text", F.trim(F.regexp_replace("text", r"[ \t\x0b-\r]+", " ")))
        .select(F.unhex(F.md5("text")).alias("id"), place.alias("first"), "text")
        .dropDuplicates(["id"])
        .write.parquet(f"{where}/candidates")
    )
    near = near_lines(spark, spark.read.parquet(f"{where}/candidates"), where)
    # Lines that have copies or go: few, so the lines need not be shuffled again.
    firsts = lines.groupBy("id").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    (
        firsts.join(near, "id", "left")
        .where("copies > 1 or kept is not null")
        .select("id", F.coalesce("kept", "first").alias("kept"))
        .write.parquet(f"{where}/kept")
    )
    return (
        lines.select("doc_id", "version", "line", "id")
        .join(spark.read.parquet(f"{where}/kept"), "id")
        .where(F.col("kept") != place)
        .select("doc_id", "version", "line", *[F.col(f"kept.{c}").alias(f"kept_{c}") for c in ("doc_id", "version", "line")])
        .distinct()
    )


def without_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) without their repeated lines.

    A document leaves only if all its lines that are not blank go; documents
    without repeats, null and blank ones too, stay as they are.
    """
    where = f"{new_run_dir(spark, 'line-dedup')}/repeats"
    repeated_lines(spark, docs).groupBy("doc_id", "version").agg(F.collect_set("line").alias("gone")).write.parquet(where)
    gone = spark.read.parquet(where)
    old, lines = F.col("d.text"), F.col("g.gone")
    kept = F.filter(F.split(old, "\n"), lambda _, i: ~F.array_contains(lines, i))
    text = F.when(lines.isNull(), old).otherwise(F.array_join(kept, "\n"))
    return (
        docs.alias("d")
        .join(gone.alias("g"), (F.col("d.doc_id") == F.col("g.doc_id")) & (F.xxhash64(old) == F.col("g.version")), "left")
        .where(lines.isNull() | text.rlike(r"[^\s]"))
        .select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
    )


def document_line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated line of the corpus and the line that is kept for it."""
    return repeated_lines(spark, spark.read.parquet(f"{root}/documents.parquet"))
