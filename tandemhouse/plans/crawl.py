"""Jobs over the archive of crawler pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tandemhouse.operators import pages as pg
from tandemhouse.operators import staging
from tandemhouse.plans import loads
from tandemhouse.sources import csv_feed
from tandemhouse.sources import tables as t
from tandemhouse.sources.workspace import new_run_dir


def select_options(spark: SparkSession, root: str) -> DataFrame:
    return pg.select_options(t.pages(spark, root))


def _lookup(spark: SparkSession, root: str) -> DataFrame:
    fetched = t.pages(spark, root)
    return pg.country_lookup(pg.select_options(fetched), fetched)


def country_lookup(spark: SparkSession, root: str) -> DataFrame:
    return _lookup(spark, root)


def search_urls(spark: SparkSession, root: str, rows_per_page: int = 250) -> DataFrame:
    fetched = t.pages(spark, root)
    return pg.search_urls(pg.select_options(fetched), fetched, rows_per_page)


def annotate_pages(spark: SparkSession, root: str) -> DataFrame:
    return pg.annotate_pages(t.pages(spark, root), _lookup(spark, root))


def extract_profiles(spark: SparkSession, root: str) -> DataFrame:
    return pg.extract_profiles(t.pages(spark, root))


def next_link(spark: SparkSession, root: str) -> DataFrame:
    return pg.next_links(t.pages(spark, root))


def next_frontier(spark: SparkSession, root: str) -> DataFrame:
    return pg.next_frontier(t.pages(spark, root))


def pages_until_cutoff(spark: SparkSession, root: str) -> DataFrame:
    fetched = t.pages(spark, root)
    return pg.pages_until_cutoff(fetched, pg.page_ends(fetched))


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    return pg.crawl_coverage(t.pages(spark, root), _lookup(spark, root))


def extraction_errors(spark: SparkSession, root: str) -> DataFrame:
    return pg.extraction_errors(pg.extract_profiles(t.pages(spark, root)))


def page_country_mismatch(spark: SparkSession, root: str) -> DataFrame:
    fetched = t.pages(spark, root)
    return pg.page_country_mismatch(
        pg.extract_profiles(fetched), pg.annotate_pages(fetched, _lookup(spark, root))
    )


def page_fetch_report(spark: SparkSession, root: str) -> DataFrame:
    fetched = t.pages(spark, root)
    return pg.page_fetch_report(fetched, pg.extract_profiles(fetched))


def crawl_feed_rows(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Extract the archive once into a staging table, then keep the pages
    of each crawl up to its cutoff and their complete rows as feed text."""
    fetched = t.pages(spark, root)
    extracted_path = f"{location}/extracted"
    pg.extract_profiles(fetched).write.mode("errorifexists").parquet(extracted_path)
    profiles = spark.read.parquet(extracted_path)
    kept = pg.pages_until_cutoff(fetched, pg.last_rows(profiles))
    return pg.crawl_rows(kept, profiles), kept, profiles


def crawl_to_feed(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Turn each crawl's kept result pages into that day's feed: write one
    headed CSV per feed date and return the exported rows. Rows left out
    for extraction errors are reported per page by ``crawl_errors``."""
    location = location or new_run_dir(spark, "crawl-feed")
    rows, _kept, _profiles = crawl_feed_rows(spark, root, location)
    csv_feed.write_dated_csv(rows, f"{location}/csv")
    return rows


def crawl_errors(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Rows of the kept pages left out of the crawl feed, per page and error."""
    location = location or new_run_dir(spark, "crawl-feed")
    _rows, kept, profiles = crawl_feed_rows(spark, root, location)
    return pg.extraction_errors(profiles.join(kept.select("page_id"), "page_id", "left_semi"))


def history_with_page_days(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Backfill from the feed, taking each feed date that has no export from
    the archived pages instead."""
    wh = loads.open_run(spark, root, location, "history-pages")
    crawl, _kept, _profiles = crawl_feed_rows(spark, root, f"{wh.location}/crawl")
    feed = t.feed(spark, root)
    exported = feed.select("feed_date").distinct()
    lost_days = crawl.join(exported, "feed_date", "left_anti")
    page_rows = staging.type_profiles(lost_days).select(*t.PROFILE_COLUMNS)
    profiles = staging.parse_profiles(feed).unionByName(page_rows)
    work = f"{wh.location}/work-{wh.begin()}"
    path = f"{work}/staging/profiles"
    profiles.write.mode("errorifexists").partitionBy("feed_date").parquet(path)
    loads.apply_days(wh, loads.StagedDays(spark, spark.read.parquet(path), work))
    return wh.dimension()
