"""The daily job's side effects: quarantine, fact slices, gate blocks."""

from pathlib import Path

from pyspark.sql import functions as F

from helpers import d, empty_facts
from tandemhouse.operators import scd2, staging
from tandemhouse.plans import loads
from tandemhouse.sources import tables as t


def test_daily_job_quarantines_and_reports(spark, data_dir, run_dir):
    root = f"{data_dir}/sf0.01"
    wh = loads.open_run(spark, root, run_dir, "test")
    report = loads.run_daily(spark, wh, root, "2024-03-01")
    feed = t.feed(spark, root)
    bad = staging.reject_bad_rows(feed).filter(F.col("feed_date") == "2024-03-02").count()
    assert report.status == "loaded"
    assert report.rejected_rows == bad
    assert wh.log()[-1]["rejected_rows"] == bad
    assert wh.log()[-1]["fact_days"] == {d("2024-03-01"): report.fact_rows}


def test_rerun_gives_identical_tables(spark, data_dir, run_dir):
    root = f"{data_dir}/sf0.01"
    wh = loads.open_run(spark, root, run_dir, "test")
    loads.run_daily(spark, wh, root, "2024-03-01")
    dim1, fct1 = wh.dimension().collect(), wh.facts().collect()
    loads.run_daily(spark, wh, root, "2024-03-01")
    assert sorted(wh.dimension().collect()) == sorted(dim1)
    assert sorted(wh.facts().collect()) == sorted(fct1)


def test_empty_batch_clears_the_day(spark, data_dir, run_dir):
    root = f"{data_dir}/sf0.01"
    wh = loads.open_run(spark, root, run_dir, "test")
    day = d("2024-02-20")
    assert wh.facts().filter(F.col("login_date") == F.lit(day)).count() > 0
    loads.replace_fact_slice(wh, empty_facts(spark), day)
    assert wh.facts().filter(F.col("login_date") == F.lit(day)).count() == 0
    before = t.facts(spark, root).filter(F.col("login_date") != F.lit(day))
    assert wh.facts().exceptAll(before).count() == 0


def test_blocked_gate_changes_nothing(spark, data_dir, run_dir):
    root = f"{data_dir}/sf0.01"
    wh = loads.open_run(spark, root, run_dir, "test")
    # No export is dated 2024-03-07, so day 2024-03-06 stages nobody and the
    # gate blocks it against the previous loaded day.
    report = loads.run_daily(spark, wh, root, "2024-03-06")
    assert report.status == "blocked" and report.observed == 0
    assert len(wh.log()) == 1
    # The attempt and its numbers are on record all the same.
    stored = loads.scheduled_load_report(spark, root, run_dir).first()
    assert (stored.status, stored.observed, stored.rejected_rows) == ("blocked", 0, 0)
    assert stored.lower == report.lower and stored.upper == report.upper


def test_closed_versions_are_written_once(spark, data_dir, run_dir):
    root = f"{data_dir}/sf0.001"
    wh = loads.open_run(spark, root, run_dir, "test")
    profiles = staging.parse_profiles(t.feed(spark, root))
    for day in ("2024-03-01", "2024-03-02", "2024-03-03"):
        loads.load_day(wh, profiles, day, gate=False)
    stored = spark.read.parquet(f"{run_dir}/dimension").filter("state = 'closed'")
    closed = wh.dimension().filter("not is_current")
    assert stored.count() == stored.select("id").distinct().count() == closed.count() > 0
    last = stored.filter(F.col("run") == wh.log()[-1]["run"])
    assert {r.expiration_date for r in last.collect()} <= {d("2024-03-02")}
    assert wh.dimension().count() == wh.dimension().select("id").distinct().count()


def test_the_merge_shuffles_the_dimension_once(spark, data_dir, run_dir):
    root = f"{data_dir}/sf0.001"
    profiles = staging.parse_profiles(t.feed(spark, root))
    staging.day_changeset_input(profiles, "2024-03-01").write.parquet(f"{run_dir}/day")
    merged = scd2.merge_day(t.dimension(spark, root), spark.read.parquet(f"{run_dir}/day"), "2024-03-01")
    merged.collect()
    plan = merged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # The versions meet the profiles in windows per member, not in joins.
    assert "Join" not in plan and plan.count("Window [") == 2
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_load_that_crashed_leaves_no_trace(spark, data_dir, run_dir):
    root = f"{data_dir}/sf0.001"
    wh = loads.open_run(spark, root, run_dir, "test")
    profiles = staging.parse_profiles(t.feed(spark, root))
    loads.load_day(wh, profiles, "2024-03-01", gate=False)
    before = sorted(wh.dimension().collect())
    wh.merge(wh.begin(), staging.day_changeset_input(profiles, "2024-03-02"), d("2024-03-02"))
    assert sorted(loads.open_run(spark, root, run_dir, "test").dimension().collect()) == before


def test_scheduled_runs_commit_only_loaded_days(spark, data_dir, run_dir):
    root = f"{data_dir}/sf0.01"
    wh, reports = loads.run_schedule(spark, root, run_dir)
    statuses = {r.status for r in reports}
    assert statuses <= {"loaded", "blocked", "refused"}
    loaded = [r for r in reports if r.status == "loaded"]
    assert len(wh.log()) == 1 + len(loaded)
    for r in reports:
        if r.status == "blocked":
            assert not (r.lower <= r.observed <= r.upper)
        if r.status == "loaded":
            assert r.gate_status in ("pass", "no_baseline")


def test_first_load_on_a_new_site(spark, data_dir, tmp_path):
    """Neither dimension nor fact exists: the load creates both."""
    from tandemhouse.plans import loads

    feed = spark.read.parquet(f"{data_dir}/sf0.001/profile_feed.parquet")
    feed.write.parquet(f"{tmp_path}/profile_feed.parquet")
    made = loads.daily_load(spark, str(tmp_path), load_date="2024-03-01")
    rows = made.select("id", "user_id", "is_current").collect()
    assert rows and sorted(r.id for r in rows) == list(range(1, len(rows) + 1))
    assert all(r.is_current for r in rows)


def test_first_load_gives_gapless_histories(spark, data_dir, run_dir):
    """Against a walk over each member's days, whatever tables exist."""
    root = f"{data_dir}/sf0.001"
    tracked = ["name", "country", "native_language", "practicing_language"]
    profiles = staging.parse_profiles(t.feed(spark, root)).filter("last_login = date_sub(feed_date, 1)")
    days = staging.dedupe_rows(profiles.filter("user_id is not null"))
    want, opened = [], {}
    for r in sorted(days.collect(), key=lambda r: (r.last_login, r.user_id)):
        values = tuple(r[c] or "" for c in tracked)
        if opened.get(r.user_id) != values:
            opened[r.user_id] = values
            want.append((len(want) + 1, r.user_id, *values, r.last_login))
    made = loads.first_warehouse_load(spark, root, run_dir)
    got = made.select("id", "user_id", *tracked, "effective_date").orderBy("id").collect()
    assert [tuple(r) for r in got] == want
    ends = {}
    for r in made.orderBy("user_id", "effective_date").collect():
        if r.user_id in ends:
            assert (r.effective_date - ends[r.user_id]).days == 1
        ends[r.user_id] = r.expiration_date
    assert set(ends.values()) == {d("9999-12-31")}
    assert loads.open_run(spark, None, run_dir, "test").facts().count() > 0


def test_replay_stages_the_feed_once(spark, data_dir, tmp_path, run_dir):
    source = f"{data_dir}/sf0.001"
    for table in (t.DIMENSION, t.FACT, t.FEED):
        rows = spark.read.parquet(t.table_path(source, table))
        (rows.filter("feed_date <= '2024-03-05'") if table == t.FEED else rows).write.parquet(t.table_path(str(tmp_path), table))
    replayed = loads.replay_from_day(spark, str(tmp_path), "2024-03-03", run_dir)
    assert sorted(replayed.collect()) == sorted(loads.backfill_history(spark, str(tmp_path)).collect())
    assert len(list(Path(run_dir).glob("work-*/staging"))) == 1
