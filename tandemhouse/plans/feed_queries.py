"""Jobs over the raw profile feed: typing, staging one day, and feed audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tandemhouse.functions.parsing import parse_user_id
from tandemhouse.operators import quality, staging
from tandemhouse.plans.defaults import FIRST_FEED_DATE, FIRST_LOAD_DAY
from tandemhouse.sources import tables as t


def latest_exports(spark: SparkSession, root: str) -> DataFrame:
    return staging.latest_exports(t.feed(spark, root))


def parse_profiles(spark: SparkSession, root: str) -> DataFrame:
    return staging.parse_profiles(t.feed(spark, root))


def reject_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    return staging.reject_bad_rows(t.feed(spark, root))


def stage_logins(spark: SparkSession, root: str, load_date=FIRST_LOAD_DAY) -> DataFrame:
    return staging.stage_logins(staging.parse_profiles(t.feed(spark, root)), load_date)


def dedupe_day_rows(spark: SparkSession, root: str, load_date=FIRST_LOAD_DAY) -> DataFrame:
    return staging.dedupe_day_rows(staging.parse_profiles(t.feed(spark, root)), load_date)


def normalize_profiles(spark: SparkSession, root: str, load_date=FIRST_LOAD_DAY) -> DataFrame:
    profiles = staging.parse_profiles(t.feed(spark, root))
    return staging.day_changeset_input(profiles, load_date)


def preview(spark: SparkSession, root: str, feed_date=FIRST_FEED_DATE, n: int = 5) -> DataFrame:
    return staging.preview(t.feed(spark, root), feed_date, n)


def batch_volume(spark: SparkSession, root: str, load_date=FIRST_LOAD_DAY) -> DataFrame:
    logins = staging.stage_logins(staging.parse_profiles(t.feed(spark, root)), load_date)
    return quality.batch_volume(logins, load_date)


def feed_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """How far each export's login dates lie from its feed date."""
    rows = staging.parse_profiles(t.feed(spark, root))
    return (
        rows.select(
            "feed_date",
            F.date_diff("feed_date", "last_login").cast("int").alias("lag_days"),
            "user_id",
        )
        .groupBy("feed_date", "lag_days")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("user_id").alias("distinct_users"),
        )
    )


def feed_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows and repeated members per authoritative export."""
    rows = staging.latest_exports(t.feed(spark, root)).select(
        "feed_date", *t.FEED_TEXT_COLUMNS, parse_user_id("user_id").alias("uid")
    )
    totals = rows.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("uid").alias("distinct_users"),
    )
    # Grouping keys treat NULL as equal to NULL and '' as a value of its own.
    distinct_rows = (
        rows.groupBy("feed_date", *t.FEED_TEXT_COLUMNS).agg(F.lit(1).alias("_one"))
        .groupBy("feed_date").agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    several = (
        rows.filter(F.col("uid").isNotNull())
        .groupBy("feed_date", "uid").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
        .groupBy("feed_date").agg(F.count(F.lit(1)).alias("users_with_several_rows"))
    )
    out = totals.join(distinct_rows, "feed_date").join(several, "feed_date", "left")
    return out.select(
        "feed_date",
        F.col("rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.col("distinct_users").cast("bigint"),
        F.coalesce(F.col("users_with_several_rows"), F.lit(0)).cast("bigint").alias("users_with_several_rows"),
    )


def export_reruns(spark: SparkSession, root: str) -> DataFrame:
    """Every export of every feed date, marking the authoritative one."""
    feed = t.feed(spark, root)
    per_export = feed.groupBy("feed_date", "exported_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(parse_user_id("user_id")).alias("distinct_users"),
    )
    # One row per export: the per-date window holds a handful of rows.
    w = Window.partitionBy("feed_date")
    return per_export.select(
        "feed_date",
        "exported_at",
        F.col("rows").cast("bigint"),
        F.col("distinct_users").cast("bigint"),
        F.count(F.lit(1)).over(w).cast("int").alias("exports_for_date"),
        (F.col("exported_at") == F.max("exported_at").over(w)).alias("is_latest"),
    )


def approx_daily_members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct members per feed date from a HyperLogLog++ sketch."""
    rows = staging.parse_profiles(t.feed(spark, root))
    return rows.groupBy("feed_date").agg(
        F.approx_count_distinct("user_id", 0.01).cast("double").alias("approx_users")
    )


def approx_country_members(spark: SparkSession, root: str) -> DataFrame:
    rows = staging.parse_profiles(t.feed(spark, root))
    return rows.groupBy("feed_date", "country").agg(
        F.approx_count_distinct("user_id", 0.01).cast("double").alias("approx_users")
    )
