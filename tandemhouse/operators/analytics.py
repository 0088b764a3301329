"""Questions the warehouse answers: activity, membership and partner matching.

A member's *profile* is, per non-NULL ``user_id``, the current version with
the greatest id. Per-member reductions are grouped aggregations (``max`` of a
struct) rather than windows, so they aggregate partially before the shuffle
and a member with very many rows is reduced map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tandemhouse.functions.dates import OPEN_DATE, date_lit
from tandemhouse.functions.text import language_items
from tandemhouse.operators.scd2 import dim_as_of, dim_current
from tandemhouse.sources.tables import TRACKED


def latest_version_per_member(versions: DataFrame, cols: list[str]) -> DataFrame:
    """Per non-NULL user_id, the given columns of its row with the greatest id."""
    best = F.max(F.struct(F.col("id"), *[F.col(c) for c in cols])).alias("_v")
    return (
        versions.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(best)
        .select("user_id", F.col("_v.id").alias("id"), *[F.col(f"_v.{c}").alias(c) for c in cols])
    )


def member_profiles(dim: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Profiles: current rows, or rows valid on ``as_of`` when given."""
    rows = dim_current(dim) if as_of is None else dim_as_of(dim, as_of)
    return latest_version_per_member(rows, ["country", *TRACKED[2:], "name"])


def logins_per_version(fct: DataFrame, until: str | dt.date | None = None) -> DataFrame:
    """Fact rows and latest login day per version id. The fact is the largest
    table; rolling it up per id first (partially, before the shuffle) means
    only one row per version reaches the join with the dimension."""
    facts = fct if until is None else fct.filter(F.col("login_date") <= date_lit(until))
    return facts.groupBy("id").agg(
        F.count(F.lit(1)).alias("logins"), F.max("login_date").alias("last_login")
    )


def member_last_login(
    fct: DataFrame, dim: DataFrame, until: str | dt.date | None = None
) -> DataFrame:
    """Greatest login day per member over the facts of any of its versions."""
    owners = dim.filter(F.col("user_id").isNotNull()).select("id", "user_id")
    return (
        logins_per_version(fct, until)
        .join(owners, "id")
        .groupBy("user_id")
        .agg(F.max("last_login").alias("last_login"))
    )


# ---------------------------------------------------------------- activity


def login_activity(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Logins per day by the country and practised language of the version
    each login is attached to (a star join on the surrogate key)."""
    versions = dim.select("id", "country", "practicing_language")
    return (
        fct.join(versions, "id")
        .groupBy("login_date", "country", "practicing_language")
        .agg(F.count(F.lit(1)).alias("logins"))
    )


def login_activity_by_language(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Logins per day and practised language, a member counted once under
    each distinct language its version lists."""
    versions = dim.select("id", F.explode(language_items("practicing_language", strip=True)).alias("language"))
    return (
        fct.join(versions, "id")
        .groupBy("login_date", "language")
        .agg(F.count(F.lit(1)).alias("logins"))
    )


def daily_active_members(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Per fact day: fact rows, distinct members, and rows with no version."""
    versions = dim.select("id", "user_id", F.lit(True).alias("_has_version"))
    joined = fct.join(versions, "id", "left")
    return joined.groupBy("login_date").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("user_id").alias("members"),
        F.count(F.when(F.col("_has_version").isNull(), F.lit(1))).alias("orphan_rows"),
    )


def new_members_per_day(dim: DataFrame) -> DataFrame:
    first = (
        dim.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("effective_date").alias("first_date"))
    )
    return first.groupBy("first_date").agg(F.count(F.lit(1)).alias("members"))


def profile_change_counts(dim: DataFrame) -> DataFrame:
    """Per day on which versions opened, how often each tracked column
    differed from the member's previous version (ordered by date, then id).

    The window is partitioned by member; its partitions hold one member's
    versions, at most one per load day.
    """
    w = Window.partitionBy("user_id").orderBy("effective_date", "id")
    rows = dim.filter(F.col("user_id").isNotNull()).select(
        "user_id", "id", "effective_date",
        F.lag("id").over(w).alias("_prev_id"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in TRACKED],
        *TRACKED,
    )
    changed = F.array(
        *[
            F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c))
            for c in TRACKED
        ]
    )
    return (
        rows.filter(F.col("_prev_id").isNotNull())
        .select("effective_date", F.explode(changed).alias("column_name"))
        .filter(F.col("column_name").isNotNull())
        .groupBy("effective_date", "column_name")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def member_summary(dim: DataFrame, fct: DataFrame) -> DataFrame:
    versions = dim.filter(F.col("user_id").isNotNull())
    per_member = versions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("is_current"), F.lit(1))).alias("current_versions"),
        F.min("effective_date").alias("first_effective"),
        F.max(F.when(F.col("is_current"), F.col("id"))).alias("current_id"),
    )
    logins = (
        logins_per_version(fct)
        .join(versions.select("id", "user_id"), "id")
        .groupBy("user_id")
        .agg(F.sum("logins").alias("logins"), F.max("last_login").alias("last_login"))
    )
    return per_member.join(logins, "user_id", "left").select(
        "user_id",
        F.col("versions").cast("bigint"),
        F.col("current_versions").cast("bigint"),
        "first_effective",
        "current_id",
        F.coalesce(F.col("logins"), F.lit(0)).cast("bigint").alias("logins"),
        "last_login",
    )


def inactive_members(
    dim: DataFrame, fct: DataFrame, day: str | dt.date, days: int = 7
) -> DataFrame:
    """Current members whose latest login on or before ``day`` is at least
    ``days`` days old, or who never logged in."""
    profiles = latest_version_per_member(dim_current(dim), ["country"])
    last = member_last_login(fct, dim, until=day)
    d = date_lit(day)
    out = profiles.join(last, "user_id", "left").select(
        "user_id", "country", "last_login",
        F.date_diff(d, F.col("last_login")).cast("int").alias("days_inactive"),
    )
    return out.filter(F.col("last_login").isNull() | (F.col("days_inactive") >= days))


def inactivity_days(dim: DataFrame, fct: DataFrame, day: str | dt.date) -> DataFrame:
    """Days since the last login on or before ``day``, per current member
    that has logged in."""
    profiles = latest_version_per_member(dim_current(dim), ["country"])
    last = member_last_login(fct, dim, until=day)
    return profiles.join(last, "user_id").select(
        "user_id", F.date_diff(date_lit(day), F.col("last_login")).alias("days")
    )


def approx_inactivity_quantiles(
    dim: DataFrame, fct: DataFrame, day: str | dt.date, quantiles=(0.5, 0.9, 0.99)
) -> DataFrame:
    """Quantiles of inactivity from a mergeable sketch (``percentile_approx``
    with rank error 1/10000), which returns values of the set."""
    days = inactivity_days(dim, fct, day)
    qs = [float(q) for q in quantiles]
    est = days.agg(
        F.percentile_approx("days", qs, 10000).alias("v")
    )
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.v").cast("double").alias("days"))


# ---------------------------------------------------------------- matching


def language_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "user_id",
        "country",
        language_items("native_language").alias("native"),
        language_items("practicing_language").alias("practicing"),
    )


def language_pair_supply(dim: DataFrame) -> DataFrame:
    """Members offering each native language while practising another."""
    langs = language_profiles(member_profiles(dim))
    pairs = langs.select(
        "user_id", F.explode("native").alias("native"), "practicing"
    ).select("user_id", "native", F.explode("practicing").alias("practicing"))
    return pairs.groupBy("native", "practicing").agg(F.count(F.lit(1)).alias("members"))


def match_partners(
    dim: DataFrame, fct: DataFrame, k: int = 3, as_of: str | dt.date | None = None
) -> DataFrame:
    """Top-``k`` partners per member, most recently active first.

    ``v`` is a candidate for ``u`` when some native language of ``v`` is
    practised by ``u`` and vice versa. The order of candidates depends only
    on the candidate (last login descending, NULL last, then id), so the
    best ``k`` candidates of ``u`` are among the best ``k + 1`` members of
    each language pair ``(a, b)`` that ``u`` looks for (one extra, since
    ``u`` may be among them). Those short lists replace the all-pairs join;
    Spark computes them with a partial window group limit before the
    shuffle, so even the most popular language pair costs ``k + 1`` rows per
    map task.
    """
    profiles = language_profiles(member_profiles(dim, as_of))
    last = member_last_login(fct, dim, until=as_of)
    members = profiles.join(last, "user_id", "left")

    offers = members.select(
        F.col("user_id").alias("partner_id"),
        F.col("last_login").alias("partner_last_login"),
        F.explode("native").alias("a"),
        "practicing",
    ).select("partner_id", "partner_last_login", "a", F.explode("practicing").alias("b"))
    order = [F.col("partner_last_login").desc_nulls_last(), F.col("partner_id").asc()]
    top = offers.withColumn(
        "_r", F.row_number().over(Window.partitionBy("a", "b").orderBy(*order))
    ).filter(F.col("_r") <= k + 1).drop("_r")

    wants = members.select(
        "user_id", F.explode("practicing").alias("a"), "native"
    ).select("user_id", "a", F.explode("native").alias("b"))

    cands = (
        wants.join(top, ["a", "b"])
        .filter(F.col("partner_id") != F.col("user_id"))
        .select("user_id", "partner_id", "partner_last_login")
        .distinct()
    )
    ranked = cands.withColumn(
        "rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*order))
    ).filter(F.col("rank") <= k)
    return ranked.select(
        "user_id", "partner_id", "partner_last_login", F.col("rank").cast("bigint")
    )


def _subsets(items: str) -> Column:
    """All non-empty subsets of a sorted list, each in the list's order."""
    none = F.array(F.array().cast("array<string>"))
    every = F.aggregate(
        items, none, lambda found, x: F.concat(found, F.transform(found, lambda s: F.concat(s, F.array(x))))
    )
    return F.filter(every, lambda s: F.size(s) > 0)


def candidate_counts(dim: DataFrame) -> DataFrame:
    """Exact number of partner candidates per current member.

    Members are counted for every set of languages they speak together with
    every set they practise. Adding and subtracting those counts over the
    sets a member looks for (inclusion and exclusion) gives how many members
    share at least one language each way, so neither members nor their
    combinations of languages are ever paired. A member lists a few
    languages; each further one doubles that member's sets. Who practises one
    of its own native languages is its own candidate and is subtracted.
    """
    langs = language_profiles(member_profiles(dim)).select(
        "user_id", "country",
        F.array_sort("native").alias("native"),
        F.array_sort("practicing").alias("practicing"),
    )
    combos = langs.groupBy("native", "practicing").agg(F.count(F.lit(1)).alias("n"))
    offers = (
        combos.select(F.explode(_subsets("native")).alias("a"), "practicing", "n")
        .select("a", F.explode(_subsets("practicing")).alias("b"), "n")
        .groupBy("a", "b").agg(F.sum("n").alias("offering"))
    )
    wants = combos.select(
        "native", "practicing", F.explode(_subsets("practicing")).alias("a")
    ).select("native", "practicing", "a", F.explode(_subsets("native")).alias("b"))
    sign = F.when((F.size("a") + F.size("b")) % 2 == 0, 1).otherwise(-1)
    totals = wants.join(offers, ["a", "b"]).groupBy("native", "practicing").agg(
        F.sum(sign * F.col("offering")).alias("total")
    )
    self_match = F.arrays_overlap("native", "practicing").cast("int")
    return langs.join(totals, ["native", "practicing"], "left").select(
        "user_id", "country",
        (F.coalesce("total", F.lit(0)) - self_match).cast("bigint").alias("candidates"),
    )


def reciprocal_pair_counts(dim: DataFrame) -> DataFrame:
    counts = candidate_counts(dim)
    return counts.groupBy("country").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(F.col("candidates") > 0, F.lit(1))).alias("matched_members"),
        F.sum("candidates").cast("bigint").alias("pairs"),
    )


def approx_candidate_counts(dim: DataFrame) -> DataFrame:
    """Candidates per member; the exact count, which is as cheap as an
    estimate here."""
    return (
        candidate_counts(dim)
        .filter(F.col("candidates") > 0)
        .select("user_id", F.col("candidates").cast("double").alias("approx_candidates"))
    )


def language_demand_history(dim: DataFrame, last_day: str | dt.date) -> DataFrame:
    """Per day up to ``last_day`` and language: members who practise it
    (``learners``) and who speak it (``natives``), and how many learners
    ``started`` or ``stopped`` that day.

    A member's versions are merged into spans of days on which it has the
    language, so overlapping or adjoining versions count once and a reordered
    list changes nothing. Only the first day of a span and the day after it
    change a count; running sums over those days give the rest.
    """
    last = date_lit(last_day)
    versions = dim.filter(
        F.col("user_id").isNotNull()
        & (F.col("effective_date") <= F.least("expiration_date", last))
    )
    lists = F.array(
        F.struct(F.lit(True).alias("learns"), language_items("practicing_language").alias("items")),
        F.struct(F.lit(False).alias("learns"), language_items("native_language").alias("items")),
    )
    held = versions.select(
        "user_id", F.col("effective_date").alias("start"),
        F.least("expiration_date", last).alias("end"), F.explode(lists).alias("l"),
    ).select("user_id", "start", "end", "l.learns", F.explode("l.items").alias("language"))

    # One member's versions with one language.
    own = Window.partitionBy("user_id", "learns", "language").orderBy("start", "end")
    before = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > F.date_add(before, 1), F.lit(True)).cast("int")
    spans = (
        held.withColumn("opens", opens)
        .withColumn("span", F.sum("opens").over(own.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "learns", "language", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    changes = spans.select(
        "language", "learns",
        F.explode(F.array(
            F.struct(F.col("start").alias("day"), F.lit(1).alias("change")),
            F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("change")),
        )).alias("c"),
    ).select("language", "learns", "c.day", "c.change").filter(F.col("day") <= last)
    daily = changes.groupBy("language", "day").agg(
        F.count_if(F.col("learns") & (F.col("change") > 0)).alias("started"),
        F.count_if(F.col("learns") & (F.col("change") < 0)).alias("stopped"),
        F.sum(F.when(~F.col("learns"), F.col("change")).otherwise(0)).alias("native_change"),
    )
    # At most one row per calendar day in each language.
    w = Window.partitionBy("language").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(w), 1), last)
    levels = daily.select(
        "language", "started", "stopped", F.col("day").alias("changed"), until.alias("until"),
        F.sum(F.col("started") - F.col("stopped")).over(w).alias("learners"),
        F.sum("native_change").over(w).alias("natives"),
    )
    days = levels.withColumn("day", F.explode(F.sequence("changed", "until")))
    changed = F.col("day") == F.col("changed")
    return days.select(
        "day", "language", "learners", "natives",
        F.when(changed, F.col("started")).otherwise(0).alias("started"),
        F.when(changed, F.col("stopped")).otherwise(0).alias("stopped"),
    ).filter("learners > 0 or natives > 0 or started > 0 or stopped > 0")


# ---------------------------------------------------------------- integrity


def dim_integrity_report(dim: DataFrame) -> DataFrame:
    """Every violation of the versioning rules, one row each."""
    keyed = dim.filter(F.col("user_id").isNotNull())
    several = (
        keyed.filter(F.col("is_current"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
        .filter(F.col("n") >= 2)
        .select(F.lit("several_current").alias("kind"), "id",
                F.lit(None).cast("bigint").alias("other_id"), "user_id")
    )
    proper = keyed.filter(F.col("effective_date") <= F.col("expiration_date")).select(
        "id", "user_id", "effective_date", "expiration_date"
    )
    a, b = proper.alias("a"), proper.alias("b")
    overlap = (
        a.join(
            b,
            (F.col("a.user_id") == F.col("b.user_id"))
            & (F.col("a.id") < F.col("b.id"))
            & (F.col("a.effective_date") <= F.col("b.expiration_date"))
            & (F.col("b.effective_date") <= F.col("a.expiration_date")),
        )
        .select(F.lit("overlap").alias("kind"), F.col("a.id").alias("id"),
                F.col("b.id").alias("other_id"), F.col("a.user_id").alias("user_id"))
    )
    single = dim.select(
        "id", "user_id",
        F.array(
            F.when(F.col("expiration_date") < F.col("effective_date"), F.lit("ends_before_start")),
            F.when(F.col("user_id").isNull(), F.lit("null_user")),
            F.when(F.col("is_current") & (F.col("expiration_date") != date_lit(OPEN_DATE)),
                   F.lit("current_not_open")),
            F.when(~F.col("is_current") & (F.col("expiration_date") == date_lit(OPEN_DATE)),
                   F.lit("closed_open")),
        ).alias("kinds"),
    ).select("id", "user_id", F.explode("kinds").alias("kind")).filter(
        F.col("kind").isNotNull()
    ).select("kind", "id", F.lit(None).cast("bigint").alias("other_id"), "user_id")
    return several.unionByName(overlap).unionByName(single)


def orphan_facts(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts pointing to no version, or to a version not valid that day."""
    versions = dim.select(
        "id", "user_id", "effective_date", "expiration_date", F.lit(True).alias("_v")
    )
    joined = fct.join(versions, "id", "left")
    reason = F.when(F.col("_v").isNull(), F.lit("no_version")).when(
        ~F.col("login_date").between(F.col("effective_date"), F.col("expiration_date")),
        F.lit("outside_validity"),
    )
    return joined.select(
        "id", "login_date",
        F.when(F.col("_v").isNotNull(), F.col("user_id")).alias("user_id"),
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


def login_streaks(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Runs of consecutive login days per member (gaps and islands).

    Login days are taken per member over all its versions; within a run,
    the day minus the day's rank is constant, which labels the run. The
    window is partitioned by member and holds at most one row per day.
    """
    owners = dim.filter(F.col("user_id").isNotNull()).select("id", "user_id")
    days = fct.join(owners, "id").select("user_id", "login_date").distinct()
    w = Window.partitionBy("user_id").orderBy("login_date")
    labelled = days.withColumn(
        "_run", F.date_sub("login_date", F.row_number().over(w).cast("int"))
    )
    return labelled.groupBy("user_id", "_run").agg(
        F.min("login_date").alias("streak_start"),
        F.max("login_date").alias("streak_end"),
        F.count(F.lit(1)).alias("days"),
    ).drop("_run")
