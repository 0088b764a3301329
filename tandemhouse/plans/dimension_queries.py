"""Jobs over the member dimension: point-in-time views and one-day merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemhouse.operators import analytics, scd2, staging
from tandemhouse.operators.keys import dense_keys
from tandemhouse.plans.defaults import FIRST_LOAD_DAY, MID_HISTORY_DAY
from tandemhouse.sources import tables as t


def dim_as_of(spark: SparkSession, root: str, day=MID_HISTORY_DAY) -> DataFrame:
    return scd2.dim_as_of(t.dimension(spark, root), day)


def dim_current(spark: SparkSession, root: str) -> DataFrame:
    return scd2.dim_current(t.dimension(spark, root))


def drop_batch_versions(spark: SparkSession, root: str, load_date=MID_HISTORY_DAY) -> DataFrame:
    return scd2.drop_batch_versions(t.dimension(spark, root), load_date)


def reopen_versions(spark: SparkSession, root: str, load_date=MID_HISTORY_DAY) -> DataFrame:
    return scd2.reopen_versions(t.dimension(spark, root), load_date)


def _changes_in(spark: SparkSession, root: str, load_date) -> DataFrame:
    profiles = staging.parse_profiles(t.feed(spark, root))
    return staging.day_changeset_input(profiles, load_date)


def detect_changes(spark: SparkSession, root: str, load_date=FIRST_LOAD_DAY) -> DataFrame:
    return scd2.detect_changes(
        _changes_in(spark, root, load_date), t.dimension(spark, root), load_date
    )


def expire_versions(spark: SparkSession, root: str, load_date=FIRST_LOAD_DAY) -> DataFrame:
    dim = t.dimension(spark, root)
    changed = scd2.detect_changes(_changes_in(spark, root, load_date), dim, load_date)
    return scd2.expire_versions(dim, changed, load_date)


def append_versions(spark: SparkSession, root: str, load_date=FIRST_LOAD_DAY) -> DataFrame:
    dim = t.dimension(spark, root)
    changed = scd2.detect_changes(_changes_in(spark, root, load_date), dim, load_date).persist()
    return scd2.append_versions(
        changed, load_date, scd2.max_id(dim), changed.count()
    )


def scd2_apply(spark: SparkSession, root: str, load_date=FIRST_LOAD_DAY) -> DataFrame:
    return scd2.scd2_apply(
        t.dimension(spark, root), _changes_in(spark, root, load_date), load_date
    )


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """A dense key for every distinct (user_id, last_login) of the feed,
    above the dimension's greatest id, in order of (last_login, user_id)."""
    pairs = (
        staging.parse_profiles(t.feed(spark, root))
        .filter(F.col("user_id").isNotNull() & F.col("last_login").isNotNull())
        .select("user_id", "last_login")
        .distinct()
    )
    start = scd2.max_id(t.dimension(spark, root))
    return dense_keys(pairs, ["last_login", "user_id"], start).select(
        "user_id", "last_login", "id"
    )


def dim_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dim_integrity_report(t.dimension(spark, root))


def repair_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The dimension with duplicate current versions, overlapping intervals
    and inverted intervals repaired (see ``scd2.repair_history``)."""
    return scd2.repair_history(t.dimension(spark, root))


def repaired_facts(spark: SparkSession, root: str) -> DataFrame:
    dim = t.dimension(spark, root)
    return scd2.repoint_facts(t.facts(spark, root), scd2.repair_history(dim), dim)
