"""The member dimension and login fact on small hand-built histories."""

import datetime as dt

from helpers import d, profile_row, profiles
from tandemhouse.operators import scd2, staging
from tandemhouse.plans import loads
from tandemhouse.sources.warehouse import Warehouse

OPEN = dt.date(9999, 12, 31)

# Made-up members; the three days exercise a tracked change, a carried-only
# change, a NULL tracked value, a repeated row and a login of another day.
THREE_DAYS = [
    profile_row("2022-03-01", 1, "English"),
    profile_row("2022-03-01", 2, "Spanish"),
    profile_row("2022-03-01", 3, None),
    profile_row("2022-03-02", 1, "Japanese"),
    profile_row("2022-03-02", 2, "Spanish", description="b"),
    profile_row("2022-03-02", 3, None),
    profile_row("2022-03-02", 4, "English"),
    profile_row("2022-03-02", 4, "English"),
    profile_row("2022-03-03", 1, "English"),
    profile_row("2022-03-03", 2, "Spanish", description="b"),
    profile_row("2022-03-03", 5, "French", last_login="2022-03-04"),
]

EXPECTED_DIM = {
    (1, 1, "English", "a", d("2022-03-01"), d("2022-03-01"), False),
    (2, 2, "Spanish", "a", d("2022-03-01"), OPEN, True),
    (3, 3, "", "a", d("2022-03-01"), OPEN, True),
    (4, 1, "Japanese", "a", d("2022-03-02"), d("2022-03-02"), False),
    (5, 4, "English", "a", d("2022-03-02"), OPEN, True),
    (6, 1, "English", "a", d("2022-03-03"), OPEN, True),
}

EXPECTED_FACTS = {
    (1, d("2022-03-01")), (2, d("2022-03-01")), (3, d("2022-03-01")),
    (2, d("2022-03-02")), (3, d("2022-03-02")), (4, d("2022-03-02")), (5, d("2022-03-02")),
    (2, d("2022-03-03")), (6, d("2022-03-03")),
}


def dim_rows(df):
    return {
        (r.id, r.user_id, r.practicing_language, r.description, r.effective_date,
         r.expiration_date, r.is_current)
        for r in df.collect()
    }


def fact_rows(df):
    rows = [(r.id, r.login_date) for r in df.collect()]
    assert len(rows) == len(set(rows)), "a fact (id, login_date) repeats"
    return set(rows)


def test_three_day_history(spark, run_dir):
    feed = profiles(spark, THREE_DAYS)
    wh = Warehouse(spark, run_dir)
    for day in ["2022-03-01", "2022-03-02", "2022-03-03"]:
        loads.load_day(wh, feed, day, gate=False, refuse_past=False)
    assert dim_rows(wh.dimension()) == EXPECTED_DIM
    assert fact_rows(wh.facts()) == EXPECTED_FACTS


def test_rerunning_a_day_changes_nothing(spark, run_dir):
    feed = profiles(spark, THREE_DAYS)
    wh = Warehouse(spark, run_dir)
    for day in ["2022-03-01", "2022-03-02", "2022-03-03", "2022-03-03"]:
        loads.load_day(wh, feed, day, gate=False, refuse_past=False)
    assert dim_rows(wh.dimension()) == EXPECTED_DIM
    assert fact_rows(wh.facts()) == EXPECTED_FACTS


def test_worked_example_language_change(spark, run_dir):
    # A made-up member who switches the language they practise.
    feed = profiles(spark, [
        profile_row("2022-01-01", 123, "English"),
        profile_row("2022-04-01", 123, "Japanese"),
    ])
    wh = Warehouse(spark, run_dir)
    for day in ["2022-01-01", "2022-04-01"]:
        loads.load_day(wh, feed, day, gate=False, refuse_past=False)
    got = {(r.id, r.user_id, r.practicing_language, r.effective_date, r.expiration_date, r.is_current)
           for r in wh.dimension().collect()}
    assert got == {
        (1, 123, "English", d("2022-01-01"), d("2022-03-31"), False),
        (2, 123, "Japanese", d("2022-04-01"), OPEN, True),
    }


def test_scd2_apply_is_idempotent_on_real_tables(spark, data_dir):
    from tandemhouse.sources import tables as t

    root = f"{data_dir}/sf0.01"
    dim = t.dimension(spark, root)
    prof = staging.parse_profiles(t.feed(spark, root))
    day = "2024-03-01"
    once = scd2.scd2_apply(dim, staging.day_changeset_input(prof, day), day).cache()
    twice = scd2.scd2_apply(once, staging.day_changeset_input(prof, day), day)
    assert once.exceptAll(twice).count() == 0
    assert twice.exceptAll(once).count() == 0


def test_rewind_then_reload_restores_the_history(spark, run_dir):
    feed = profiles(spark, THREE_DAYS)
    wh = Warehouse(spark, run_dir)
    for day in ["2022-03-01", "2022-03-02", "2022-03-03"]:
        loads.load_day(wh, feed, day, gate=False, refuse_past=False)
    wh.rewind(d("2022-03-02"))
    after_rewind = dim_rows(wh.dimension())
    assert after_rewind == {
        (1, 1, "English", "a", d("2022-03-01"), OPEN, True),
        (2, 2, "Spanish", "a", d("2022-03-01"), OPEN, True),
        (3, 3, "", "a", d("2022-03-01"), OPEN, True),
    }
    assert {day for _, day in fact_rows(wh.facts())} == {d("2022-03-01")}
    for day in ["2022-03-02", "2022-03-03"]:
        loads.load_day(wh, feed, day, gate=False, refuse_past=False)
    assert dim_rows(wh.dimension()) == EXPECTED_DIM
    assert fact_rows(wh.facts()) == EXPECTED_FACTS


def test_past_day_is_refused_unless_rewinding(spark, run_dir):
    feed = profiles(spark, THREE_DAYS)
    wh = Warehouse(spark, run_dir)
    for day in ["2022-03-01", "2022-03-02", "2022-03-03"]:
        loads.load_day(wh, feed, day, gate=False)
    report = loads.load_day(wh, feed, "2022-03-02", gate=False)
    assert report.status == "refused"
    assert dim_rows(wh.dimension()) == EXPECTED_DIM
    report = loads.load_day(wh, feed, "2022-03-02", gate=False, rewind=True)
    assert report.status == "loaded"
    assert {day for _, day in fact_rows(wh.facts())} == {d("2022-03-01"), d("2022-03-02")}


def test_repair_leaves_no_versioning_violation(spark, data_dir):
    from tandemhouse.operators.analytics import dim_integrity_report
    from tandemhouse.sources import tables as t

    dim = t.dimension(spark, f"{data_dir}/sf0.01")
    assert dim_integrity_report(dim).filter("kind <> 'null_user'").count() > 0
    repaired = scd2.repair_history(dim)
    assert dim_integrity_report(repaired).filter("kind <> 'null_user'").count() == 0
    kept_ids = {r.id for r in repaired.collect()}
    assert kept_ids <= {r.id for r in dim.collect()}


def test_raw_null_comparison_reopens_every_day(spark):
    from helpers import empty_dim

    feed = profiles(spark, THREE_DAYS)
    first = staging.day_changeset_input(feed, "2022-03-01")
    state = scd2.scd2_apply(empty_dim(spark), first, "2022-03-01").cache()
    second = staging.day_changeset_input(feed, "2022-03-02")
    raw = {r.user_id for r in scd2.detect_changes(second, state, "2022-03-02", null_safe=False).collect()}
    clean = {r.user_id for r in scd2.detect_changes(second, state, "2022-03-02").collect()}
    # Member 3 has no practised language: a raw comparison never matches it.
    assert raw == clean | {3}
    assert 3 not in clean


def test_reattached_facts_lose_none(spark, data_dir):
    """Every fact stays, also those of versions without a member id."""
    from tandemhouse.plans import dimension_queries

    root = f"{data_dir}/sf0.001"
    facts = spark.read.parquet(f"{root}/login_facts.parquet")
    dim = spark.read.parquet(f"{root}/member_versions.parquet")
    owners = dim.select("id", "user_id")
    no_member = facts.join(owners.where("user_id is null"), "id", "left_semi").select("id", "login_date")
    made = dimension_queries.repaired_facts(spark, root)
    assert no_member.subtract(made.select("id", "login_date")).count() == 0
    days = facts.groupBy("login_date").count().count()
    assert made.groupBy("login_date").count().count() == days
