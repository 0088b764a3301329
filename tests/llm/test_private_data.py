import hashlib
import random
import re

from tandemhouse.llm import private_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        odd = sum(digits[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])
        return 16 <= len(digits) <= 19 and odd % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def base_spans(text):
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, pattern in PLAIN.items()
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]


# All identifiers here are made up for the test.
TEXTS = [
    None, "", "a@b.c_d@e.f. x@y..z q@r.s@t.u", "1.2.3.4.5.6.7.8 0255.1.1.1 256.1.1.1 99999999999999999999.1.1.1",
    "4111 1111-1111 1111 x 4111111111111111 4111  1111 11111111", "+1 (555) 010-9999. +1 2 ++44 20 7946 0958-",
    "é\U0001f600 mail é.x@b.co 10.0.0.1", "1 " * 30_000, "a" * 60_000 + " b@c.d", "9" * 60_000, "a@b." * 3000,
]


def test_base_spans_match_plain_patterns(spark):
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices("ab@.+ -()_0123456789", k=rng.randrange(200))) for _ in range(1500)]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(2, TEXTS[2], "x", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, value string, start int")
    got = private_data.find_private_data(spark, df).collect()
    assert len(got) == len(rows)
    for r in got:
        spans = [f"{private_data.KINDS[s.kind]}:{s.start}:{s.end}" for s in r.spans if s.kind < 4]
        assert spans == base_spans(texts[r.doc_id])


def test_learnt_contexts_find_unseen_identifiers(spark):
    # Made-up phone numbers; "phone:" introduces them, "the" introduces anything.
    texts = [f"well phone: +1 (555) 010-{1000 + i} and the user{i}@example.org or the rest of the day" for i in range(9)]
    texts += ["call phone: 555-0199-77 now", "the 1234-5678 things", "phone number 1234"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans if s.kind == 4] for r in private_data.find_private_data(spark, df).collect()}
    assert {i: s for i, s in got.items() if s} == {9: [(4, 12, 23)]}


def learnt(spark, texts):
    """The texts of the learnt spans, by the place of their text in the list."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = private_data.find_private_data(spark, df).collect()
    return {(r.doc_id, texts[r.doc_id][s.start : s.end]) for r in rows for s in r.spans if s.kind == 4}


def test_finds_teach_further_contexts(spark):
    # Made-up numbers. No e-mail address or full phone number follows "fax:" or
    # "pager:"; numbers known from "phone:" teach the first, its own the second.
    texts = [f"phone: +1 (555) 010-{1000 + i}" for i in range(9)]
    texts += [f"{word} 555-0199-7{i} ok" for word in ("phone:", "fax:") for i in range(3)]
    texts += ["fax: 555-0200-11 ok"] + [f"pager: {n} ok" for n in ("555-0200-11", "555-0199-71", "555-0199-72", "777-12")]
    # Order numbers have a telling word as well, but nothing ties them to the others.
    texts += [f"order {5000 + i} sent" for i in range(20)]
    assert learnt(spark, texts) == {(i, texts[i].split()[1]) for i in range(9, 20)}


def test_contexts_of_several_words(spark):
    # Made-up numbers. "at" alone introduces anything, "reach me at" does not; the
    # last context word may be long.
    long = "x" * 300 + ":"
    texts = [f"reach me at +1 (555) 010-{1000 + i}" for i in range(9)] + [f"{long} u{i}@example.org" for i in range(9)]
    texts += [f"at home {i} at noon" for i in range(30)]
    texts += ["Reach  me\nat 555-0199-77", "arrive at 555-0199-78", f"{long} 555-0199-79", f"{long[1:]} 555-0199-80"]
    assert learnt(spark, texts) == {(48, "555-0199-77"), (50, "555-0199-79")}


def test_contexts_count_in_texts_without_identifiers(spark):
    # Made-up numbers. "home" precedes ten of them, but mostly stands without any.
    texts = [f"home +1 (555) 010-{1000 + i}" for i in range(9)] + ["home 555-0199-77"]
    assert learnt(spark, texts) == {(9, "555-0199-77")}
    assert learnt(spark, texts + ["we went home again"] * 30) == set()


def test_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    want = {r.doc_id: base_spans(r.text) for r in docs}
    rows = private_data.private_data_spans(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len(want)
    for r in rows:
        spans = want[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s.startswith(k) for s in spans) for k in PLAIN)
        assert set(spans) <= set(r.spans.split(","))
    assert private_data.find_private_data(spark, spark.createDataFrame(docs).limit(0)).count() == 0
