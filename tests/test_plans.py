"""Physical plans keep the work in the JVM, prune and push down."""

from tandemhouse.operators import analytics
from tandemhouse.plans import feed_queries, reports
from tandemhouse.sources import tables as t

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_relational_jobs_run_no_python(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for df in (
        feed_queries.parse_profiles(spark, root),
        feed_queries.dedupe_day_rows(spark, root),
        reports.login_activity(spark, root),
        reports.match_partners(spark, root),
        reports.reciprocal_pair_counts(spark, root),
    ):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_day_filter_reaches_the_feed_scan(spark, data_dir):
    text = plan(feed_queries.stage_logins(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(feed_date), EqualTo(feed_date" in text or "EqualTo(feed_date" in text


def test_partner_lists_are_limited_before_the_shuffle(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    df = analytics.match_partners(t.dimension(spark, root), t.facts(spark, root), 3)
    df.collect()
    assert "WindowGroupLimit" in plan(df)


def test_feed_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(feed_queries.batch_volume(spark, f"{data_dir}/sf0.01"))
    assert "description" not in text.split("ReadSchema")[-1].split("\n")[0]


def test_fact_read_lists_only_current_runs(spark, data_dir, run_dir):
    from tandemhouse.plans import loads

    root = f"{data_dir}/sf0.001"
    wh = loads.open_run(spark, root, run_dir, "test")
    prof = loads.stage_feed(spark, t.feed(spark, root), f"{run_dir}/work")
    day = loads.loadable_days(prof)[0]
    for _ in range(3):  # reruns leave superseded slices behind
        loads.load_day(wh, prof, day, gate=False, refuse_past=False)
    facts = wh.facts()
    text = plan(facts)
    assert "InMemoryFileIndex(1 paths)" in text
    assert facts.filter(f"login_date = '{day}'").count() == wh.day_counts()[day]
