"""Analytical jobs over the dimension and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemhouse.operators import analytics, forecast, partners, staging
from tandemhouse.operators.analytics import latest_version_per_member
from tandemhouse.operators.scd2 import dim_current
from tandemhouse.plans.defaults import FORECAST_DAY, LAST_HISTORY_DAY, MID_HISTORY_DAY
from tandemhouse.sources import tables as t


def login_activity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.login_activity(t.facts(spark, root), t.dimension(spark, root))


def login_activity_by_language(spark: SparkSession, root: str) -> DataFrame:
    return analytics.login_activity_by_language(t.facts(spark, root), t.dimension(spark, root))


def daily_active_members(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_active_members(t.facts(spark, root), t.dimension(spark, root))


def new_members_per_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.new_members_per_day(t.dimension(spark, root))


def profile_change_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.profile_change_counts(t.dimension(spark, root))


def language_pair_supply(spark: SparkSession, root: str) -> DataFrame:
    return analytics.language_pair_supply(t.dimension(spark, root))


def match_partners(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return analytics.match_partners(t.dimension(spark, root), t.facts(spark, root), k)


def match_partners_as_of(
    spark: SparkSession, root: str, day=MID_HISTORY_DAY, k: int = 3
) -> DataFrame:
    return analytics.match_partners(
        t.dimension(spark, root), t.facts(spark, root), k, as_of=day
    )


def pair_members(spark: SparkSession, root: str, day=LAST_HISTORY_DAY, days: int = 7) -> DataFrame:
    """Practice pairs among the members who logged in within ``days`` of
    ``day``; each has one partner at most."""
    dim, fct = t.dimension(spark, root), t.facts(spark, root)
    inactive = analytics.inactive_members(dim, fct, day, days)
    profiles = analytics.language_profiles(analytics.member_profiles(dim))
    return partners.pair_members(spark, profiles.join(inactive, "user_id", "left_anti"))


def reciprocal_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.reciprocal_pair_counts(t.dimension(spark, root))


def approx_candidate_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_candidate_counts(t.dimension(spark, root))


def inactive_members(
    spark: SparkSession, root: str, day=LAST_HISTORY_DAY, days: int = 7
) -> DataFrame:
    return analytics.inactive_members(t.dimension(spark, root), t.facts(spark, root), day, days)


def approx_inactivity_quantiles(spark: SparkSession, root: str, day=LAST_HISTORY_DAY) -> DataFrame:
    return analytics.approx_inactivity_quantiles(
        t.dimension(spark, root), t.facts(spark, root), day
    )


def member_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.member_summary(t.dimension(spark, root), t.facts(spark, root))


def dim_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dim_integrity_report(t.dimension(spark, root))


def orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.orphan_facts(t.facts(spark, root), t.dimension(spark, root))


_NEWEST_ROW = [
    "last_login", "feed_date", "name", "country", "native_language",
    "practicing_language", "description", "image_url", "city",
]


def reconcile_current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Members whose newest feed row disagrees with their current profile in
    a tracked column (NULL read as ''), or who have no current profile."""
    rows = staging.parse_profiles(t.feed(spark, root)).filter(
        F.col("user_id").isNotNull() & F.col("last_login").isNotNull()
    )
    newest = rows.groupBy("user_id").agg(
        F.max(F.struct(*[F.col(c) for c in _NEWEST_ROW])).alias("_r")
    ).select("user_id", *[F.col(f"_r.{c}").alias(c) for c in _NEWEST_ROW])
    tracked = ["country", "name", "native_language", "practicing_language"]
    profiles = latest_version_per_member(dim_current(t.dimension(spark, root)), tracked)
    prof = profiles.select(
        "user_id", F.lit(True).alias("_has"), *[F.col(c).alias(f"_p_{c}") for c in tracked]
    )
    joined = newest.join(prof, "user_id", "left")
    diffs = F.filter(
        F.array(
            *[
                F.when(
                    F.coalesce(F.col(c), F.lit("")) != F.coalesce(F.col(f"_p_{c}"), F.lit("")),
                    F.lit(c),
                )
                for c in tracked
            ]
        ),
        lambda x: x.isNotNull(),
    )
    out = joined.select(
        "user_id",
        F.when(F.col("_has").isNotNull(), F.array_sort(diffs)).alias("differing_columns"),
        F.col("last_login").alias("feed_last_login"),
    )
    return out.filter(
        F.col("differing_columns").isNull() | (F.size("differing_columns") > 0)
    )


def login_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive login days per member, to follow retention."""
    return analytics.login_streaks(t.facts(spark, root), t.dimension(spark, root))


def language_demand_history(spark: SparkSession, root: str, last_day=LAST_HISTORY_DAY) -> DataFrame:
    return analytics.language_demand_history(t.dimension(spark, root), last_day)


def login_forecast(spark: SparkSession, root: str, day=FORECAST_DAY) -> DataFrame:
    """How likely each member of the feed logs in within a week after ``day``, to
    recommend partners who will answer."""
    return forecast.login_forecast(staging.parse_profiles(t.feed(spark, root)), day)
