"""One-to-one pairs and alerts, against all pairs of members in Python."""

import datetime as dt

import numpy as np
import pytest

from tandemhouse.operators import partners
from tandemhouse.operators.analytics import member_last_login, member_profiles
from tandemhouse.plans import loads, reports
from tandemhouse.sources import tables


def items(text):
    return {x for x in (text or "").split(",") if x}


def candidates(u, v):
    return bool(u[0] & v[1] and v[0] & u[1])


def check_pairing(rows, pool):
    partner = dict(rows)
    assert len(rows) == len(partner) and set(partner) == set(pool)
    for u, v in partner.items():
        if v is not None:
            assert u != v and partner[v] == u and candidates(pool[u], pool[v])
    single = [u for u, v in partner.items() if v is None]
    assert not any(candidates(pool[u], pool[v]) for i, u in enumerate(single) for v in single[:i])


@pytest.mark.parametrize(("seed", "bucket"), [(1, 100_000), (2, 100_000), (3, 7)])
def test_pairs_are_maximal(spark, monkeypatch, seed, bucket):
    monkeypatch.setattr(partners, "BUCKET_MEMBERS", bucket)
    rng = np.random.default_rng(seed)
    langs = ["en", "es", "fr", "de", "it", "pt"]
    pool = {i: tuple({*rng.choice(langs[:6 if i % 3 else 2], n).tolist()} for n in rng.integers(0, 4, 2)) for i in range(300)}
    df = spark.createDataFrame([(u, [*a], [*b]) for u, (a, b) in pool.items()],
                               "user_id long, native array<string>, practicing array<string>")
    check_pairing([tuple(r) for r in partners.pair_members(spark, df).collect()], pool)


def test_no_pool_and_no_candidates(spark):
    schema = "user_id long, native array<string>, practicing array<string>"
    assert partners.pair_members(spark, spark.createDataFrame([], schema)).collect() == []
    alone = spark.createDataFrame([(1, ["en"], ["en"]), (2, ["en"], ["fr"]), (3, [], [])], schema)
    assert {tuple(r) for r in partners.pair_members(spark, alone).collect()} == {(1, None), (2, None), (3, None)}


def test_active_members_pair_off(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    dim = tables.dimension(spark, root)
    inactive = {r.user_id for r in reports.inactive_members(spark, root).collect()}
    pool = {
        r.user_id: (items(r.native_language), items(r.practicing_language))
        for r in member_profiles(dim).collect() if r.user_id not in inactive
    }
    assert pool
    check_pairing([tuple(r) for r in reports.pair_members(spark, root).collect()], pool)


def expected_alerts(before, after, last, k):
    old, new = ({r.user_id: (items(r.native_language), items(r.practicing_language)) for r in p} for p in (before, after))
    out = set()
    for u in new:
        fresh = [
            v for v in new if v != u and candidates(new[u], new[v])
            and not (u in old and v in old and candidates(old[u], old[v]))
        ]
        fresh.sort(key=lambda v: (-(last.get(v) or dt.date.min).toordinal(), v))
        out |= {(u, v, last.get(v), r) for r, v in enumerate(fresh[:k], 1)}
    return out


def test_alerts_after_a_load(spark, data_dir, run_dir):
    root = f"{data_dir}/sf0.01"
    got = {tuple(r) for r in loads.new_partner_alerts(spark, root, location=run_dir).collect()}
    wh = loads.open_run(spark, root, run_dir, "daily-load")
    last = {r.user_id: r.last_login for r in member_last_login(wh.facts(), wh.dimension()).collect()}
    before = member_profiles(tables.dimension(spark, root)).collect()
    after = member_profiles(wh.dimension()).collect()
    expected = expected_alerts(before, after, last, 3)
    assert got == expected and got
    assert loads.new_partner_alerts(spark, root, location=run_dir).collect() == []


def test_alerts_of_changed_languages(spark):
    rng = np.random.default_rng(4)
    langs = ["en", "es", "fr", "de", "it"]

    def draw():
        return ",".join(rng.choice(langs, rng.integers(0, 4)))

    before = [(i, draw(), draw()) for i in range(120)]
    after = [(i, a, b) if i % 4 else (i, draw(), draw()) for i, a, b in before] + [(i, draw(), draw()) for i in range(120, 130)]
    # Reordered lists and repeats change nothing.
    after = [(i, ",".join(reversed(a.split(","))), b + "," + b) for i, a, b in after]
    last = {i: dt.date(2024, 1, 1 + i % 20) if i % 5 else None for i in range(130)}
    schema = "user_id long, native_language string, practicing_language string"
    one, two = spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)
    logins = spark.createDataFrame([*last.items()], "user_id long, last_login date")
    got = {tuple(r) for r in partners.new_candidates(one, two, logins, 3).collect()}
    assert got == expected_alerts(one.collect(), two.collect(), last, 3)
    assert partners.new_candidates(two, two, logins, 3).collect() == []
