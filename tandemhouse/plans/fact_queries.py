"""Jobs over the login fact: key lookup, idempotent inserts and the gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tandemhouse.operators import analytics, facts, quality, staging
from tandemhouse.plans import loads
from tandemhouse.plans.defaults import FIRST_LOAD_DAY
from tandemhouse.sources import tables as t


def _day_logins(spark: SparkSession, root: str, load_date) -> DataFrame:
    return staging.stage_logins(staging.parse_profiles(t.feed(spark, root)), load_date)


def lookup_surrogate_keys(spark: SparkSession, root: str, load_date=FIRST_LOAD_DAY) -> DataFrame:
    return facts.lookup_surrogate_keys(_day_logins(spark, root, load_date), t.dimension(spark, root))


def login_pairs(profiles: DataFrame) -> DataFrame:
    """Distinct (user_id, last_login) pairs with both present."""
    return (
        profiles.filter(F.col("user_id").isNotNull() & F.col("last_login").isNotNull())
        .select("user_id", "last_login")
        .distinct()
    )


def lookup_surrogate_keys_as_of(spark: SparkSession, root: str) -> DataFrame:
    pairs = login_pairs(staging.parse_profiles(t.feed(spark, root)))
    return facts.lookup_surrogate_keys_as_of(pairs, t.dimension(spark, root))


def insert_missing(spark: SparkSession, root: str, load_date=FIRST_LOAD_DAY) -> DataFrame:
    batch = facts.fact_rows(_day_logins(spark, root, load_date), t.dimension(spark, root))
    return facts.insert_missing(t.facts(spark, root), batch)


def replace_fact_day(spark: SparkSession, root: str, load_date=FIRST_LOAD_DAY,
                     location: str | None = None) -> DataFrame:
    """Replace the stored login day D with that day's rows keyed to the
    current versions, and return the whole fact."""
    wh = loads.open_run(spark, root, location, "fact-day")
    batch = facts.fact_rows(_day_logins(spark, root, load_date), wh.dimension())
    loads.replace_fact_slice(wh, batch, load_date)
    return wh.facts()


def volume_bounds(spark: SparkSession, root: str, load_date=FIRST_LOAD_DAY) -> DataFrame:
    return quality.volume_bounds(t.facts(spark, root), load_date)


def check_volume(spark: SparkSession, root: str, load_date=FIRST_LOAD_DAY) -> DataFrame:
    volume = quality.batch_volume(_day_logins(spark, root, load_date), load_date)
    return quality.check_volume(volume, quality.volume_bounds(t.facts(spark, root), load_date))


def gate_history(spark: SparkSession, root: str) -> DataFrame:
    """The gate over every loadable day, each day's baseline being the
    previous loadable day's observed volume (the first uses the fact)."""
    profiles = staging.parse_profiles(t.feed(spark, root))
    days = profiles.select(F.date_sub("feed_date", 1).alias("load_date")).distinct()
    staged = (
        profiles.filter(
            F.col("user_id").isNotNull()
            & (F.col("last_login") == F.date_sub("feed_date", 1))
        )
        .groupBy(F.col("last_login").alias("load_date"))
        .agg(F.count_distinct("user_id").alias("observed"))
    )
    # One row per loadable day: a calendar-sized table.
    per_day = days.join(staged, "load_date", "left").select(
        "load_date", F.coalesce(F.col("observed"), F.lit(0)).cast("bigint").alias("observed")
    )
    w = Window.orderBy("load_date")
    chained = per_day.select(
        "load_date", "observed",
        F.lag("load_date").over(w).alias("prev_date"),
        F.lag("observed").over(w).alias("prev_observed"),
        F.row_number().over(w).alias("_n"),
    )
    first_day = chained.filter(F.col("_n") == 1).select("load_date").first()
    if first_day is None:
        first = None
    else:
        first = quality.volume_bounds(t.facts(spark, root), first_day["load_date"]).first()
    base_date = F.when(F.col("_n") == 1, F.lit(first["baseline_date"] if first else None).cast("date")).otherwise(F.col("prev_date"))
    baseline = F.when(F.col("_n") == 1, F.lit(int(first["baseline"]) if first else 0).cast("bigint")).otherwise(F.col("prev_observed"))
    out = chained.select("load_date", "observed", base_date.alias("baseline_date"), baseline.alias("baseline"))
    lower, upper = quality.scaled_bounds(F.col("baseline"))
    return out.select(
        "load_date",
        "observed",
        "baseline_date",
        "baseline",
        F.when(F.col("baseline") != 0, F.col("observed") / F.col("baseline")).cast("double").alias("ratio"),
        quality.gate_status(F.col("observed"), F.col("baseline_date"), lower, upper).alias("status"),
    )


def orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.orphan_facts(t.facts(spark, root), t.dimension(spark, root))
