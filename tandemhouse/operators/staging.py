"""From the raw text feed to the typed rows of one load day.

The feed holds one row per profile line of each daily CSV export, every
field as text, plus the export's ``feed_date`` and ``exported_at``. A feed
date may have been exported more than once; the latest export replaced the
earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandemhouse.functions.dates import as_date, date_lit
from tandemhouse.functions.parsing import parse_last_login, parse_user_id
from tandemhouse.functions.text import null_if_empty, strip_outer
from tandemhouse.sources.tables import (
    CHANGE_COLUMNS,
    FEED_TEXT_COLUMNS,
    PROFILE_COLUMNS,
    TRACKED,
)

_TEXT_PROFILE_COLUMNS = [
    "name",
    "country",
    "native_language",
    "practicing_language",
    "description",
    "image_url",
    "city",
]


def latest_exports(feed: DataFrame) -> DataFrame:
    """Keep the rows of the authoritative (latest) export of each feed date.

    The per-date maximum is one row per calendar day, a table whose size is
    bounded by the number of days covered, so it is broadcast and the feed
    is filtered without a shuffle.
    """
    latest = feed.groupBy("feed_date").agg(F.max("exported_at").alias("exported_at"))
    kept = feed.join(F.broadcast(latest), ["feed_date", "exported_at"], "left_semi")
    return kept.select(*feed.columns)


def type_profiles(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type text feed rows by the bulk-load rules; no row is dropped.
    Columns named in ``keep`` are passed through unchanged."""
    cols = [F.col(c) for c in keep]
    cols += [F.col("feed_date"), parse_user_id("user_id").alias("user_id"),
             parse_last_login("last_login").alias("last_login")]
    cols += [null_if_empty(c).alias(c) for c in _TEXT_PROFILE_COLUMNS]
    return feed.select(*cols)


def parse_profiles(feed: DataFrame) -> DataFrame:
    """Typed staging rows of every authoritative export, repeats kept."""
    return type_profiles(latest_exports(feed)).select(*PROFILE_COLUMNS)


def reject_reason() -> Column:
    """Why a text row cannot be loaded, NULL if it can."""
    login_text = strip_outer("last_login")
    return (
        F.when(parse_user_id("user_id").isNull(), F.lit("bad_user_id"))
        .when(F.col("last_login").isNull() | (login_text == ""), F.lit("no_last_login"))
        .when(parse_last_login("last_login").isNull(), F.lit("bad_last_login"))
    )


def reject_bad_rows(feed: DataFrame) -> DataFrame:
    """Rows of the authoritative exports that cannot be loaded, with a reason."""
    return (
        latest_exports(feed)
        .select("feed_date", "user_id", "last_login", reject_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def feed_date_of(load_date: str | dt.date) -> dt.date:
    """The export that carries the logins of load day ``D`` is dated ``D + 1``."""
    return as_date(load_date) + dt.timedelta(days=1)


def stage_logins(profiles: DataFrame, load_date: str | dt.date) -> DataFrame:
    """The login set of load day D: typed rows of the feed dated D + 1 whose
    member id is valid and whose last login is D. Repeats stay."""
    d = as_date(load_date)
    return (
        profiles.filter(
            (F.col("feed_date") == date_lit(feed_date_of(d)))
            & F.col("user_id").isNotNull()
            & (F.col("last_login") == date_lit(d))
        )
        .select("user_id", "last_login")
    )


def day_rows(profiles: DataFrame, load_date: str | dt.date) -> DataFrame:
    """Typed rows of load day D with a member id (before deduplication)."""
    d = as_date(load_date)
    return profiles.filter(
        (F.col("feed_date") == date_lit(feed_date_of(d)))
        & F.col("user_id").isNotNull()
        & (F.col("last_login") == date_lit(d))
    )


def dedupe_rows(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per member: the row whose (name, country, native_language,
    practicing_language, description, image_url, city) tuple is greatest,
    NULL below any string.

    Expressed as a grouped ``max`` over a struct, which aggregates partially
    before the shuffle, so a member repeated on every page (a hot key) is
    reduced map-side instead of landing whole in one task.
    """
    keys = keys or ["user_id", "last_login"]
    best = F.max(F.struct(*[F.col(c) for c in _TEXT_PROFILE_COLUMNS])).alias("_best")
    out = rows.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in _TEXT_PROFILE_COLUMNS])


def dedupe_day_rows(profiles: DataFrame, load_date: str | dt.date) -> DataFrame:
    """One deterministic profile row per member for load day D."""
    out = dedupe_rows(day_rows(profiles, load_date))
    return out.select(
        "user_id", "last_login", "name", "country", "native_language",
        "practicing_language", "description", "image_url", "city",
    )


def normalize_profiles(deduped: DataFrame, load_date: str | dt.date) -> DataFrame:
    """Shape one row per member into the change-set schema: tracked NULLs
    become '' and the change date is D; city is dropped."""
    d = as_date(load_date)
    cols = [F.col("user_id")]
    cols += [F.coalesce(F.col(c), F.lit("")).alias(c) for c in TRACKED]
    cols += [F.col("description"), F.col("image_url")]
    cols += [F.lit(True).alias("is_changed"), date_lit(d).alias("changed_date")]
    return deduped.select(*cols).select(*CHANGE_COLUMNS)


def all_days_changeset_input(profiles: DataFrame) -> DataFrame:
    """Deduplicated, normalised profiles of every load day at once: for each
    export, its rows whose login is the day before the export's date. The
    change date is that load day."""
    rows = profiles.filter(
        F.col("user_id").isNotNull() & (F.col("last_login") == F.date_sub("feed_date", 1))
    )
    deduped = dedupe_rows(rows, keys=["last_login", "user_id"])
    cols = [F.col("user_id")]
    cols += [F.coalesce(F.col(c), F.lit("")).alias(c) for c in TRACKED]
    cols += [F.col("description"), F.col("image_url")]
    cols += [F.lit(True).alias("is_changed"), F.col("last_login").alias("changed_date")]
    return deduped.select(*cols)


def all_days_volume(profiles: DataFrame) -> DataFrame:
    """Staged rows and distinct members of every load day at once."""
    rows = profiles.filter(
        F.col("user_id").isNotNull() & (F.col("last_login") == F.date_sub("feed_date", 1))
    )
    return rows.groupBy(F.col("last_login").alias("load_date")).agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_distinct("user_id").alias("distinct_users"),
    )


def day_changeset_input(profiles: DataFrame, load_date: str | dt.date) -> DataFrame:
    """Deduplicated and normalised profiles of load day D."""
    return normalize_profiles(dedupe_day_rows(profiles, load_date), load_date)


def preview(feed: DataFrame, feed_date: str | dt.date, n: int = 5) -> DataFrame:
    """The first ``n`` rows of one authoritative export, in a fixed order."""
    order = [
        "user_id", "last_login", "name", "country", "city", "native_language",
        "practicing_language", "description", "image_url",
    ]
    rows = latest_exports(feed).filter(F.col("feed_date") == date_lit(feed_date))
    return (
        rows.select(*FEED_TEXT_COLUMNS)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .limit(n)
    )
