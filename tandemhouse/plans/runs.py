"""Jobs over the scheduler's run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemhouse.functions.dates import date_lit, local_date
from tandemhouse.operators import staging
from tandemhouse.plans.defaults import COVERAGE_END, COVERAGE_START
from tandemhouse.sources import tables as t


def with_batch_dates(runs: DataFrame) -> DataFrame:
    """Add each run's logical day (start of its data interval, in the
    scheduler's zone), the load day D before it, the as-of day D - 1, and the
    crawl cutoff (the actual start's local day minus 2). A run is on time
    when its cutoff is its load day."""
    logical = local_date("data_interval_start")
    cutoff = F.date_sub(local_date("start_date"), 2)
    return runs.select(
        "*",
        logical.alias("logical_date"),
        F.date_sub(logical, 1).alias("load_date"),
        F.date_sub(logical, 2).alias("previous_date"),
        cutoff.alias("cutoff_date"),
    ).withColumn("on_time", F.col("cutoff_date") == F.col("load_date"))


def batch_dates(spark: SparkSession, root: str) -> DataFrame:
    return with_batch_dates(t.runs(spark, root)).select(
        "run_id", "logical_date", "load_date", "previous_date", "cutoff_date", "on_time"
    )


def run_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Per logical date: attempts, failures and the run that counts (the
    latest started; runs not started count last)."""
    runs = with_batch_dates(t.runs(spark, root))
    order_key = F.struct(
        F.col("start_date").isNotNull().alias("_started"),
        F.col("start_date"),
        F.col("run_id"),
        F.col("state"),
    )
    per_day = runs.groupBy("logical_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("state") == "failed", F.lit(1))).alias("failed_runs"),
        F.max(order_key).alias("_last"),
        F.max((F.col("state") == "success").cast("int")).alias("_ok"),
    )
    return per_day.select(
        "logical_date",
        F.col("runs").cast("bigint"),
        F.col("failed_runs").cast("bigint"),
        F.col("_last.run_id").alias("last_run_id"),
        F.col("_last.state").alias("last_state"),
        (F.col("_ok") == 1).alias("succeeded"),
    )


def load_coverage(
    spark: SparkSession, root: str, start=COVERAGE_START, end=COVERAGE_END
) -> DataFrame:
    """Per calendar day: export present, staged members, successful runs and
    fact rows, to find gaps in the history."""
    days = spark.range(1).select(
        F.explode(F.sequence(date_lit(start), date_lit(end))).alias("day")
    )
    feed = t.feed(spark, root)
    exports = feed.select(F.date_sub("feed_date", 1).alias("day")).distinct().withColumn(
        "has_export", F.lit(True)
    )
    profiles = staging.parse_profiles(feed)
    staged = (
        profiles.filter(
            F.col("user_id").isNotNull()
            & (F.col("last_login") == F.date_sub("feed_date", 1))
        )
        .groupBy(F.col("last_login").alias("day"))
        .agg(F.count_distinct("user_id").alias("staged_users"))
    )
    runs = (
        with_batch_dates(t.runs(spark, root))
        .filter(F.col("state") == "success")
        .groupBy(F.col("load_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("successful_runs"))
    )
    fact_rows = (
        t.facts(spark, root)
        .filter(F.col("login_date").between(date_lit(start), date_lit(end)))
        .groupBy(F.col("login_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    out = (
        days.join(exports, "day", "left")
        .join(staged, "day", "left")
        .join(runs, "day", "left")
        .join(fact_rows, "day", "left")
    )
    return out.select(
        "day",
        F.coalesce(F.col("has_export"), F.lit(False)).alias("has_export"),
        F.coalesce(F.col("staged_users"), F.lit(0)).cast("bigint").alias("staged_users"),
        F.coalesce(F.col("successful_runs"), F.lit(0)).cast("bigint").alias("successful_runs"),
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
    )
