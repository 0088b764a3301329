"""Streaming jobs give the batch results and survive a restart."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from helpers import FEED_SCHEMA, empty_dim
from tandemhouse.operators import pages as pg
from tandemhouse.operators import quality, staging
from tandemhouse.plans import loads
from tandemhouse.sources import tables as t
from tandemhouse.streaming import feeds


def test_live_counts_equal_batch_volume_and_restart_adds_nothing(spark, data_dir, run_dir):
    root = f"{data_dir}/sf0.01"
    first = {tuple(r) for r in feeds.live_login_counts(spark, root, run_dir).collect()}
    again = {tuple(r) for r in feeds.live_login_counts(spark, root, run_dir).collect()}
    assert first == again
    prof = staging.parse_profiles(t.feed(spark, root))
    for load_date, staged_rows, distinct_users in first:
        v = quality.batch_volume(staging.stage_logins(prof, load_date), load_date).first()
        assert (staged_rows, distinct_users) == (v.staged_rows, v.distinct_users)


def test_page_stream_equals_batch_extraction_after_restart(spark, data_dir, run_dir):
    root = f"{data_dir}/sf0.01"
    feeds.extract_arriving_pages(spark, root, run_dir)
    streamed = feeds.extract_arriving_pages(spark, root, run_dir)
    batch = pg.extract_profiles(t.pages(spark, root))
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


def test_pages_that_arrived_together_are_parsed_side_by_side(spark, data_dir, run_dir):
    root = f"{run_dir}/tables"
    source = t.pages(spark, f"{data_dir}/sf0.001")
    source.repartition(3).write.parquet(t.table_path(root, t.PAGES))
    streamed = feeds.extract_arriving_pages(spark, root, run_dir)
    assert sorted(streamed.collect()) == sorted(pg.extract_profiles(source).collect())
    batches = [p.name for p in Path(f"{run_dir}/checkpoints/pages/commits").iterdir() if p.name.isdigit()]
    assert batches == ["0"]
    assert len(streamed.inputFiles()) > 1


def test_members_are_not_sent_to_every_task(spark):
    rows = [(1, dt.date(2024, 3, 2), dt.datetime(2024, 3, 2), True), (2, dt.date(2024, 3, 2), dt.datetime(2024, 3, 2), True)]
    batch = spark.createDataFrame(rows, feeds.SIGHTING_SCHEMA)
    new = feeds.new_sightings(batch, batch.select("user_id").limit(1), batch.limit(0))
    assert len(new.collect()) == 1
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()


def test_first_seen_members_once_each(spark, data_dir, run_dir):
    root = f"{data_dir}/sf0.01"
    feeds.first_seen(spark, root, run_dir)
    out = feeds.first_seen(spark, root, run_dir)
    rows = out.collect()
    assert len(rows) == len({r.user_id for r in rows})
    known = {r.user_id for r in t.dimension(spark, root).select("user_id").collect()}
    assert not known & {r.user_id for r in rows}


def test_first_sightings_do_not_depend_on_arrival(spark, run_dir):
    """An export of an older feed date that comes later corrects the date."""
    root = f"{run_dir}/tables"
    empty_dim(spark).write.parquet(t.table_path(root, t.DIMENSION))
    text = dict.fromkeys(t.FEED_TEXT_COLUMNS, "x") | {"last_login": "March 1, 2024"}
    exports = [("1", 5, 6), ("2", 5, 6), ("1", 3, 7), ("1", 3, 8), ("2", 6, 9), ("3", 6, 9), ("bad", 2, 9)]
    for n, (user, day, written) in enumerate(exports):
        row = text | {"user_id": user, "feed_date": dt.date(2024, 3, day), "exported_at": dt.datetime(2024, 3, written)}
        spark.createDataFrame([row], FEED_SCHEMA).write.mode("append").parquet(t.table_path(root, t.FEED))
        if n % 2:
            feeds.first_seen(spark, root, run_dir)
    out = feeds.first_seen(spark, root, run_dir).collect()
    assert {(r.user_id, r.first_feed_date.day, r.first_exported_at.day) for r in out} == {(1, 3, 7), (2, 5, 6), (3, 6, 9)}
    announced = spark.read.parquet(f"{run_dir}/sightings").filter("is_new")
    assert sorted(r.user_id for r in announced.collect()) == [1, 2, 3]


def test_ingest_resumes_without_reapplying_exports(spark, data_dir, run_dir):
    root = f"{data_dir}/sf0.001"
    wh = feeds.ingest_exports(spark, root, run_dir)
    commits = len(wh.log())
    first = sorted(wh.dimension().collect())
    again = feeds.ingest_exports(spark, root, run_dir)
    assert len(again.log()) == commits
    assert sorted(again.dimension().collect()) == first
    tags = [c["source"] for c in again.log() if c["source"]]
    assert len(tags) == len(set(tags))


def _arrivals(spark, data_dir, root):
    """A table root whose feed arrives file by file: returns a function that
    delivers rows of the feed as so many more files."""
    source = f"{data_dir}/sf0.001"
    for table in (t.DIMENSION, t.FACT):
        spark.read.parquet(t.table_path(source, table)).write.parquet(t.table_path(root, table))
    feed = spark.read.parquet(t.table_path(source, t.FEED)).filter("feed_date <= '2024-03-05'")

    def deliver(condition, files):
        feed.filter(condition).repartition(files).write.mode("append").parquet(t.table_path(root, t.FEED))

    return deliver


def test_split_late_and_unordered_exports_equal_the_backfill(spark, data_dir, run_dir):
    root = f"{run_dir}/tables"
    deliver = _arrivals(spark, data_dir, root)
    early = "feed_date = '2024-03-03' and coalesce(crc32(user_id) % 2, 0) = 0"
    steps = [
        ("feed_date = '2024-03-02'", 3),
        ("feed_date = '2024-03-04'", 2),
        (early, 1),
        (f"feed_date = '2024-03-03' and not ({early})", 2),
        ("feed_date = '2024-03-05'", 2),
    ]
    for condition, files in steps:
        deliver(condition, files)
        wh = feeds.ingest_exports(spark, root, f"{run_dir}/ingest")
        live = feeds.live_login_counts(spark, root, f"{run_dir}/counts")
    # A second export of a day that was loaded long ago, without some members.
    again = spark.read.parquet(t.table_path(root, t.FEED)).filter("feed_date = '2024-03-02' and crc32(user_id) % 3 > 0")
    again = again.withColumn("exported_at", again["exported_at"] + F.expr("interval 9 days"))
    again.write.parquet(f"{run_dir}/again")
    spark.read.parquet(f"{run_dir}/again").write.mode("append").parquet(t.table_path(root, t.FEED))
    for _ in range(2):
        wh = feeds.ingest_exports(spark, root, f"{run_dir}/ingest")
        live = feeds.live_login_counts(spark, root, f"{run_dir}/counts")
        whole = loads.backfill(spark, root)
        assert sorted(wh.dimension().collect()) == sorted(whole.dimension().collect())
        assert sorted(wh.facts().collect()) == sorted(whole.facts().collect())
        prof = staging.parse_profiles(t.feed(spark, root))
        assert sorted(live.collect()) == sorted(staging.all_days_volume(prof).collect())
