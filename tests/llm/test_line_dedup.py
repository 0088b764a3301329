import random
import re

import xxhash

from tandemhouse.llm import line_dedup


def one_word_apart(a, b):
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    rest_a, rest_b = a[start:], b[start:]
    return rest_a[1:] == rest_b[1:] or rest_a[1:] == rest_b or rest_a == rest_b[1:]


def version(text):
    number = xxhash.xxh64_intdigest(text.encode(), seed=42)
    return number - (number >> 63 << 64)


def brute_force(docs):
    """Each line that goes, and the earliest staying line it repeats."""
    lines = sorted(
        {(i, version(text), n, tuple(re.split(r"[ \t\x0b-\r]+", line.strip(" \t\x0b\x0c\r")))) for i, text in docs if i is not None and text for n, line in enumerate(text.split("\n")) if line.strip(" \t\x0b\x0c\r")}
    )
    gone, stay = {}, []
    for *place, words in lines:
        for other_place, other in stay:
            if words == other or min(len(words), len(other)) >= 8 and one_word_apart(words, other):
                gone[tuple(place)] = tuple(other_place)
                break
        else:
            stay.append((place, words))
    return gone


def made_up_docs():
    rng = random.Random(8)
    words = ["the", "a", "cat", "sat", "on", "mat", "é"]
    base = [[rng.choice(words) for _ in range(rng.randrange(1, 16))] for _ in range(60)]
    docs = [(None, "the cat"), (1000, None), (1001, ""), (1002, " \n\t\n"), (1003, "\n a \n\nb\r\n a")]
    for i in range(150):
        lines = []
        for _ in range(rng.randrange(4)):
            line = list(rng.choice(base))
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(line) + 1)
                line[at : at + rng.randrange(2)] = rng.choices(words, k=rng.randrange(2))
            lines.append((" " if rng.random() < 0.8 else " \t ").join(line))
        docs.append((i, "\n".join(lines)))
    # Two texts under one id, and a row given twice.
    return [*docs, docs[10], (20, docs[21][1] + "\nonly here"), (20, "another\n" + docs[30][1])]


SCHEMA = "doc_id long, text string, line int, id string, gone int"


def test_matches_brute_force(spark):
    docs = made_up_docs()
    df = spark.createDataFrame([(*d, 0, "x", 1) for d in docs], SCHEMA)
    want = brute_force(docs)
    rows = line_dedup.repeated_lines(spark, df).collect()
    got = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert len(rows) == len(got)
    assert got == want

    made = line_dedup.without_repeated_lines(spark, df)
    assert made.columns == df.columns
    texts = {(r.doc_id, r.text) for r in made.collect()}
    for i, text in docs:
        kept = [x for n, x in enumerate((text or "").split("\n")) if (i, version(text or ""), n) not in want]
        changed = text is not None and len(kept) < len(text.split("\n"))
        if not changed:
            assert (i, text) in texts
        elif "".join(kept).strip():
            assert (i, "\n".join(kept)) in texts
        else:
            assert (i, text) not in texts


def test_long_line_and_empty_table(spark):
    long = "word " * 40_000
    df = spark.createDataFrame([(1, long + "x", 0, "", 0), (2, long + "y", 0, "", 0)], SCHEMA)
    assert [tuple(r) for r in line_dedup.repeated_lines(spark, df).collect()] == [(2, version(long + "y"), 0, 1, version(long + "x"), 0)]
    assert line_dedup.without_repeated_lines(spark, df.limit(0)).count() == 0


def test_a_chain_keeps_lines_that_have_no_staying_repeat(spark):
    # Each line is one word from the next; every other one stays.
    lines = [" ".join("new" if w < n else f"w{w}" for w in range(10)) for n in range(9)]
    df = spark.createDataFrame([(n, line, 0, "", 0) for n, line in enumerate(lines)], SCHEMA)
    rows = line_dedup.repeated_lines(spark, df).collect()
    assert sorted((r.doc_id, r.kept_doc_id) for r in rows) == [(1, 0), (3, 2), (5, 4), (7, 6)]


def test_one_line_in_a_third_of_the_texts(spark):
    # Made-up texts with a common line and a template filled in with numbers.
    texts = [(n, f"common line\nthis page was printed by machine number {n % 50} of the office\nline {n}", 0, "", 0) for n in range(600)]
    rows = line_dedup.repeated_lines(spark, spark.createDataFrame(texts, SCHEMA)).collect()
    assert len(rows) == 2 * 599 and {r.kept_doc_id for r in rows} == {0}
