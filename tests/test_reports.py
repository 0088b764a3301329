"""Analytical jobs without reference SQL, checked against brute force."""

import datetime as dt
from collections import defaultdict

from tandemhouse.operators import analytics
from tandemhouse.plans.runs import run_history_report
from tandemhouse.sources import tables as t


def brute_force_streaks(facts, owners):
    days = defaultdict(set)
    for fid, day in facts:
        if owners.get(fid) is not None:
            days[owners[fid]].add(day)
    out = set()
    for user, ds in days.items():
        ordered = sorted(ds)
        start = prev = ordered[0]
        for day in ordered[1:] + [None]:
            if day is not None and day == prev + dt.timedelta(days=1):
                prev = day
                continue
            out.add((user, start, prev, (prev - start).days + 1))
            if day is not None:
                start = prev = day
    return out


def test_login_streaks_match_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fct, dim = t.facts(spark, root), t.dimension(spark, root)
    got = {tuple(r) for r in analytics.login_streaks(fct, dim).collect()}
    owners = {r.id: r.user_id for r in dim.collect()}
    want = brute_force_streaks([(r.id, r.login_date) for r in fct.collect()], owners)
    assert got == want


def items(text):
    return {x for x in (text or "").split(",") if x}


def test_candidate_counts_match_all_pairs(spark, data_dir):
    dim = t.dimension(spark, f"{data_dir}/sf0.01")
    profiles = {
        r.user_id: (items(r.native_language), items(r.practicing_language))
        for r in analytics.member_profiles(dim).collect()
    }
    got = {r.user_id: r.candidates for r in analytics.candidate_counts(dim).collect()}
    assert got == {
        u: sum(bool(n & q and p & m) for v, (m, q) in profiles.items() if v != u)
        for u, (n, p) in profiles.items()
    }


def test_language_demand_matches_daily_sets(spark, data_dir):
    dim = t.dimension(spark, f"{data_dir}/sf0.001")
    last = dt.date(2024, 2, 29)
    learners, natives = defaultdict(set), defaultdict(set)
    for r in dim.filter("user_id is not null").collect():
        day = r.effective_date
        while day <= min(r.expiration_date, last):
            for language in items(r.practicing_language):
                learners[day, language].add(r.user_id)
            for language in items(r.native_language):
                natives[day, language].add(r.user_id)
            day += dt.timedelta(days=1)
    one = dt.timedelta(days=1)
    want = {}
    for day, language in {*learners, *natives, *((d + one, x) for d, x in learners if d < last)}:
        now, before = learners.get((day, language), set()), learners.get((day - one, language), set())
        want[day, language] = (len(now), len(natives.get((day, language), ())), len(now - before), len(before - now))
    rows = analytics.language_demand_history(dim, last).collect()
    assert {(r.day, r.language): tuple(r)[2:] for r in rows} == {k: v for k, v in want.items() if any(v)}
    assert len(rows) == len({(r.day, r.language) for r in rows}) > 0


def test_runs_that_never_started_count_last(spark, run_dir):
    def at(hour):
        return dt.datetime(2024, 3, 5, hour)

    rows = [(1, at(1), at(3), "success"), (2, at(1), at(5), "failed"), (9, at(1), None, "running")]
    runs = spark.createDataFrame(
        rows, "run_id long, data_interval_start timestamp, start_date timestamp, state string"
    )
    runs.write.parquet(f"{run_dir}/batch_runs.parquet")
    got = run_history_report(spark, run_dir).first()
    assert (got.runs, got.failed_runs, got.last_run_id, got.last_state, got.succeeded) == (3, 1, 2, "failed", True)
