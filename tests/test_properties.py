"""Properties checked against brute-force models."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import profiles
from tandemhouse.operators.keys import dense_keys
from tandemhouse.plans import loads
from tandemhouse.sources.warehouse import Warehouse

OPEN = dt.date(9999, 12, 31)


def test_dense_keys_equal_global_rank(spark):
    rng = random.Random(7)
    rows = sorted({(rng.randrange(40), rng.randrange(10**9)) for _ in range(3000)})
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "a int, b long").repartition(7)
    keyed = dense_keys(df, ["a", "b"], 100, num_ranges=5)
    want = df.withColumn("id", F.row_number().over(Window.orderBy("a", "b")) + 100)
    assert keyed.exceptAll(want).count() == 0 and want.exceptAll(keyed).count() == 0


def brute_force_history(rows, days):
    """A direct, row-at-a-time model of the daily merge and fact load."""
    versions, facts = [], set()

    def tracked(r):
        return (r[3] or "", r[4] or "", r[5] or "", r[6] or "")

    for day in days:
        prev = day - dt.timedelta(days=1)
        todays = [r for r in rows if r[0] == day + dt.timedelta(days=1) and r[1] is not None and r[2] == day]
        best = {}
        for r in todays:
            key = tuple("" if v is None else "\x01" + v for v in r[3:10])
            if r[1] not in best or key > best[r[1]][0]:
                best[r[1]] = (key, r)
        changed = []
        for uid, (_, r) in sorted(best.items()):
            same = any(
                v["user_id"] == uid and v["effective"] <= prev <= v["expiration"]
                and (v["name"], v["country"], v["native"], v["practicing"]) == tracked(r)
                for v in versions
            )
            if not same:
                changed.append(r)
        ids = {r[1] for r in changed}
        for v in versions:
            if v["user_id"] in ids and v["current"]:
                v["current"], v["expiration"] = False, prev
        top = max((v["id"] for v in versions), default=0)
        for i, r in enumerate(changed, start=1):
            name, country, native, practicing = tracked(r)
            versions.append({"id": top + i, "user_id": r[1], "name": name, "country": country,
                             "native": native, "practicing": practicing, "effective": day,
                             "expiration": OPEN, "current": True})
        for uid in {r[1] for r in todays}:
            for v in versions:
                if v["user_id"] == uid and v["current"]:
                    facts.add((v["id"], day))
    dim = {(v["id"], v["user_id"], v["name"], v["country"], v["native"], v["practicing"],
            v["effective"], v["expiration"], v["current"]) for v in versions}
    return dim, facts


def random_history(seed, members=12, n_days=5):
    rng = random.Random(seed)
    start = dt.date(2023, 5, 1)
    langs = ["English", "French", "German", "Spanish,Italian", "Italian,Spanish", "", None]
    names = ["Ana", "ana", "Bo", None]
    rows = []
    for k in range(n_days):
        day = start + dt.timedelta(days=k)
        for uid in range(1, members + 1):
            if rng.random() < 0.4:
                continue
            for _ in range(rng.choice([1, 1, 2])):
                login = day if rng.random() < 0.85 else day - dt.timedelta(days=1)
                rows.append((day + dt.timedelta(days=1), uid if rng.random() > 0.03 else None, login,
                             rng.choice(names), rng.choice(["France", "Japan"]), rng.choice(langs),
                             rng.choice(langs), rng.choice(["x", "y"]), None, "not provided"))
    return rows, [start + dt.timedelta(days=k) for k in range(n_days)]


def test_backfill_matches_brute_force(spark, run_dir):
    for seed in (1, 2):
        rows, days = random_history(seed)
        wh = Warehouse(spark, f"{run_dir}/{seed}")
        feed = profiles(spark, rows)
        for day in days:
            loads.load_day(wh, feed, day, gate=False, refuse_past=False)
        got_dim = {
            (r.id, r.user_id, r.name, r.country, r.native_language, r.practicing_language,
             r.effective_date, r.expiration_date, r.is_current)
            for r in wh.dimension().collect()
        }
        got_facts = {(r.id, r.login_date) for r in wh.facts().collect()}
        want_dim, want_facts = brute_force_history(rows, days)
        assert got_dim == want_dim
        assert got_facts == want_facts


def test_dense_keys_many_ranges_large_input(spark):
    # Enough rows that range bounds come from a partial sample.
    df = spark.range(400_000).selectExpr("id % 9973 AS a", "id AS b").repartition(16)
    keyed = dense_keys(df, ["a", "b"], 7, num_ranges=12)
    stats = keyed.selectExpr("min(id) AS lo", "max(id) AS hi", "count(DISTINCT id) AS n").first()
    assert (stats.lo, stats.hi, stats.n) == (8, 400_007, 400_000)
    want = df.withColumn("id", F.row_number().over(Window.orderBy("a", "b")) + 7)
    assert keyed.exceptAll(want).count() == 0
