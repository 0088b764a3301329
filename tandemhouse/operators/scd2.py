"""Type-2 slowly changing dimension of members.

Each member (``user_id``) has one row per version. A version is valid from
``effective_date`` to ``expiration_date``, both inclusive; the current one
ends on 9999-12-31. A change in a tracked column (name, country, native or
practised languages) closes the current version on the day before the load
day and opens a new one. Plain Parquet has no UPDATE, so every operation is
a function from the old table to the new one.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandemhouse.functions.dates import OPEN_DATE, as_date, date_lit, days_before
from tandemhouse.operators.keys import dense_keys, ranges_for
from tandemhouse.sources.tables import DIM_COLUMNS, TRACKED


def dim_as_of(dim: DataFrame, day: str | dt.date) -> DataFrame:
    """Versions valid on ``day``, both ends inclusive."""
    d = date_lit(day)
    return dim.filter((F.col("effective_date") <= d) & (F.col("expiration_date") >= d))


def dim_current(dim: DataFrame) -> DataFrame:
    """Rows flagged current (expiration is not consulted)."""
    return dim.filter(F.col("is_current"))


def detect_changes(
    changes_in: DataFrame,
    dim: DataFrame,
    load_date: str | dt.date,
    tracked: list[str] | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Profiles of day D that are new or differ, in a tracked column, from
    every version of the member valid on D - 1 (a NOT EXISTS as an anti
    join). Comparing as of D - 1 hides an earlier run of the same day.

    Missing tracked values arrive as '' and match a stored ''. With
    ``null_safe=False`` a missing value never matches, as when the raw NULL
    is compared: such a member opens a new version on every load day."""
    tracked = tracked or TRACKED
    valid = dim_as_of(dim, days_before(load_date, 1)).select("user_id", *tracked)
    if not null_safe:
        valid = valid.filter(F.greatest(*[F.col(c) == F.lit("") for c in tracked]) == F.lit(False))
        changes_in = changes_in.withColumn(
            "_blank", F.greatest(*[F.col(c) == F.lit("") for c in tracked])
        )
        blank = changes_in.filter(F.col("_blank")).drop("_blank")
        rest = changes_in.filter(~F.col("_blank")).drop("_blank")
        return rest.join(valid, ["user_id", *tracked], "left_anti").unionByName(blank)
    return changes_in.join(valid, ["user_id", *tracked], "left_anti")


def drop_batch_versions(dim: DataFrame, load_date: str | dt.date) -> DataFrame:
    """Rollback, part one: remove versions that took effect on or after D."""
    return dim.filter(F.col("effective_date") < date_lit(load_date))


def reopen_versions(dim: DataFrame, load_date: str | dt.date) -> DataFrame:
    """Rollback, part two: the dimension as it stood before D was loaded.

    A version closes only when its successor opens on the next day, so the
    versions closed by loads of D or later are exactly those whose expiry
    is on or after D - 1. They become current again; no join is needed.
    """
    prev = date_lit(days_before(load_date, 1))
    kept = drop_batch_versions(dim, load_date)
    reopen = F.col("expiration_date") >= prev
    return kept.select(
        *[
            F.when(reopen, F.lit(True)).otherwise(F.col("is_current")).alias(c)
            if c == "is_current"
            else F.when(reopen, date_lit(OPEN_DATE)).otherwise(F.col(c)).alias(c)
            if c == "expiration_date"
            else F.col(c)
            for c in DIM_COLUMNS
        ]
    )


def expire_versions(
    dim: DataFrame, changed: DataFrame, load_date: str | dt.date
) -> DataFrame:
    """Close the current versions of every changed member on D - 1."""
    prev = date_lit(days_before(load_date, 1))
    keys = changed.select("user_id").distinct().withColumn("_changed", F.lit(True))
    joined = dim.join(keys, "user_id", "left")
    close = F.col("_changed").isNotNull() & F.col("is_current")
    return joined.select(
        *[
            F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias(c)
            if c == "is_current"
            else F.when(close, prev).otherwise(F.col(c)).alias(c)
            if c == "expiration_date"
            else F.col(c)
            for c in DIM_COLUMNS
        ]
    )


def max_id(dim: DataFrame) -> int:
    """Greatest surrogate key (0 for an empty table); one scalar to the driver."""
    row = dim.agg(F.max("id").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def append_versions(
    changed: DataFrame,
    load_date: str | dt.date,
    start_after: int,
    rows_expected: int | None = None,
) -> DataFrame:
    """New current versions for the change rows of D, with ids
    ``start_after`` + rank of ``user_id``. ``rows_expected`` sizes the key
    ranges that are ranked in parallel."""
    d = as_date(load_date)
    rows = changed.select(
        "user_id",
        *TRACKED,
        "description",
        "image_url",
        F.lit(True).alias("is_current"),
        date_lit(d).alias("effective_date"),
        date_lit(OPEN_DATE).alias("expiration_date"),
    )
    ranges = None if rows_expected is None else ranges_for(rows_expected)
    return dense_keys(rows, ["user_id"], start_after, num_ranges=ranges).select(*DIM_COLUMNS)


def merge_day(start: DataFrame, changes_in: DataFrame, load_date: str | dt.date) -> DataFrame:
    """Detect and expire in one pass over the versions that stood before D.

    Returns the dimension's columns and a ``state``: versions that stay
    ``current``, those ``closed`` (now or before), and the ``changed`` profiles
    that need a new version (without id and dates yet).

    Before D was loaded, all versions valid on D - 1 are current. So only those
    meet the day's profiles (one per member), in one window per member; the
    dimension is shuffled once. Closed versions are passed on as they are.
    """
    prev = date_lit(days_before(load_date, 1))
    carried = [*TRACKED, "description", "image_url"]
    is_open = F.col("is_current") & F.col("user_id").isNotNull()
    profile = F.struct(*carried)
    versions = start.filter(is_open).select(*DIM_COLUMNS, F.lit(None).cast(start.select(profile).schema[0].dataType).alias("_day"))
    profiles = changes_in.select("user_id", profile.alias("_day"))
    member = Window.partitionBy("user_id")
    same = F.col("id").isNotNull() & (F.col("effective_date") <= prev) & (F.col("expiration_date") >= prev)
    for c in TRACKED:
        same = same & (F.col(c) == F.col(f"_day.{c}"))
    met = (
        versions.unionByName(profiles, allowMissingColumns=True)
        .withColumn("_new", F.col("id").isNull() & F.col("_day").isNotNull())
        .withColumn("_day", F.max("_day").over(member))
        .withColumn("_known", F.coalesce(F.max(same).over(member), F.lit(False)))
    )
    expires = F.col("_day").isNotNull() & ~F.col("_known") & ~F.col("_new")
    changed = {c: F.when(F.col("_new"), F.col(f"_day.{c}")).otherwise(F.col(c)) for c in carried}
    changed |= {
        "is_current": F.when(expires, F.lit(False)).otherwise(F.col("is_current")),
        "expiration_date": F.when(expires, prev).otherwise(F.col("expiration_date")),
    }
    state = F.when(F.col("_new"), "changed").when(expires, "closed").otherwise("current")
    merged = met.filter(~(F.col("_new") & F.col("_known"))).select(
        *[changed.get(c, F.col(c)).alias(c) for c in DIM_COLUMNS], state.alias("state")
    )
    rest = start.filter(~F.coalesce(is_open, F.lit(False))).select(
        *DIM_COLUMNS, F.when(F.col("is_current"), "current").otherwise("closed").alias("state")
    )
    return merged.unionByName(rest)


def scd2_apply(
    dim: DataFrame,
    changes_in: DataFrame,
    load_date: str | dt.date,
    start_after: int | None = None,
) -> DataFrame:
    """The idempotent merge of one load day: roll back D, detect, expire,
    append. ``changes_in`` is the day's normalised profiles, one per member.

    Applying the same day to the result returns the same rows, ids included,
    because rollback removes exactly what the load added and ids are the
    rank of the changed members above the rolled-back maximum. A caller that
    knows that maximum (no version took effect on or after D) passes it as
    ``start_after`` to save a scan.
    """
    start = reopen_versions(dim, load_date)
    merged = merge_day(start, changes_in, load_date).persist(StorageLevel.MEMORY_AND_DISK)
    changed = merged.filter("state = 'changed'")
    first = max_id(merged) if start_after is None else start_after
    new = append_versions(changed, load_date, first, changed.count())
    return merged.filter("state != 'changed'").select(*DIM_COLUMNS).unionByName(new)


def repair_history(dim: DataFrame) -> DataFrame:
    """Rebuild clean validity intervals from a dirty dimension.

    Per member, versions are ordered by (effective_date, id). Of several
    versions opened on the same day only the one with the greatest id is
    kept (the last write of that day). Each kept version then runs until
    the day before its successor opens, and only the last one is current
    and open. This removes duplicate current versions, overlapping
    intervals and intervals that end before they begin, while every
    version keeps its id and values. Rows without a member id are kept
    unchanged. The window is partitioned by member and holds one member's
    versions.
    """
    keyed = dim.filter(F.col("user_id").isNotNull())
    last_of_day = keyed.groupBy("user_id", "effective_date").agg(F.max("id").alias("id"))
    kept = keyed.join(last_of_day, ["user_id", "effective_date", "id"], "left_semi")
    w = Window.partitionBy("user_id").orderBy("effective_date", "id")
    nxt = F.lead("effective_date").over(w)
    rebuilt = kept.select(
        *[c for c in DIM_COLUMNS if c not in ("is_current", "expiration_date")],
        nxt.alias("_next"),
    ).select(
        *[c for c in DIM_COLUMNS if c not in ("is_current", "expiration_date")],
        F.col("_next").isNull().alias("is_current"),
        F.coalesce(F.date_sub("_next", 1), date_lit(OPEN_DATE)).alias("expiration_date"),
    ).select(*DIM_COLUMNS)
    return rebuilt.unionByName(dim.filter(F.col("user_id").isNull()))


def repoint_facts(fct: DataFrame, repaired: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach each fact to the repaired version of its member valid on the
    login day; facts that match no such version are kept as they are."""
    owners = dim.select("id", "user_id")
    versions = repaired.filter(F.col("user_id").isNotNull()).select(
        F.col("id").alias("new_id"), "user_id", "effective_date", "expiration_date"
    )
    moved = (
        fct.join(owners, "id")
        .join(versions, "user_id")
        .filter(F.col("login_date").between(F.col("effective_date"), F.col("expiration_date")))
        .select("id", "login_date", "new_id")
    )
    return (
        fct.join(moved, ["id", "login_date"], "left")
        .select(F.coalesce("new_id", "id").alias("id"), "login_date")
        .distinct()
    )
