"""Who practises with whom: one-to-one pairs, and news of suitable partners.

Two members are candidates for each other when each speaks a language that
the other practises. A member thus stands in a few classes, one for each
language it speaks with one it practises, and meets the members of the
opposite class. Both jobs work on classes; candidates are never listed in pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tandemhouse.functions.text import language_items
from tandemhouse.sources.workspace import new_run_dir

# Members of one class that one task pairs off.
BUCKET_MEMBERS = 100_000


def _language_pairs(pool: DataFrame) -> DataFrame:
    """``user_id, x, y, gives, takes``: language pairs in which a member can
    practise. ``gives``: it speaks x and practises y; ``takes``: the reverse."""
    return (
        pool.select("user_id", F.explode("native").alias("a"), "practicing")
        .select("user_id", "a", F.explode("practicing").alias("b"))
        .groupBy("user_id", F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y"))
        .agg(F.bool_or(F.col("a") <= F.col("b")).alias("gives"), F.bool_or(F.col("a") >= F.col("b")).alias("takes"))
    )


def _pair_off(open_pairs: DataFrame, live: DataFrame, turn: int) -> DataFrame:
    """``user_id, partner_id`` of the pairs formed in one round.

    Each member joins the first of its live language pairs in an order that
    changes every round, on one side of it. The two sides are lined up and
    members at the same place pair off. A large language pair is dealt into
    buckets that are lined up apart.
    """
    order = F.xxhash64(F.lit(turn), "x", "y")
    chosen = (
        open_pairs.join(live, ["x", "y"])
        .groupBy("user_id")
        .agg(F.min(F.struct(order.alias("order"), "x", "y", "members", "gives", "takes")).alias("p"))
        .select("user_id", "p.*")
    )
    toss = F.xxhash64(F.lit(-turn), "user_id")
    buckets = F.ceil(F.col("members") / BUCKET_MEMBERS)
    dealt = chosen.select(
        "user_id", "x", "y",
        F.when(F.col("gives") & F.col("takes"), F.pmod(toss, F.lit(2)) == 0).otherwise(F.col("gives")).alias("side"),
        F.pmod(F.shiftright(toss, 1), buckets).alias("bucket"),
    )
    line = Window.partitionBy("x", "y", "bucket", "side").orderBy("user_id")
    placed = dealt.withColumn("place", F.row_number().over(line))
    keys = ["x", "y", "bucket", "place"]
    pairs = placed.where("side").join(
        placed.where("not side").select(*keys, F.col("user_id").alias("partner_id")), keys
    )
    return pairs.select(
        F.explode(F.array(
            F.struct("user_id", "partner_id"),
            F.struct(F.col("partner_id").alias("user_id"), F.col("user_id").alias("partner_id")),
        )).alias("p")
    ).select("p.*")


def pair_members(spark: SparkSession, pool: DataFrame) -> DataFrame:
    """``user_id, partner_id``: a pairing of the members of ``pool``
    (``user_id, native, practicing``) in which no two members without a partner
    are candidates for each other; ``partner_id`` is NULL for those.

    Rounds go on while some language pair has open members on both sides. In
    each round at least the language pair that comes first in its order runs out
    of one side or nearly so; the others mostly do too, so a few rounds suffice.
    Each round is written to the run's folder.
    """
    where = new_run_dir(spark, "pair-members")
    _language_pairs(pool).write.parquet(f"{where}/open-0")
    found: DataFrame | None = None
    turn = 0
    while True:
        open_pairs = spark.read.parquet(f"{where}/open-{turn}")
        live = open_pairs.groupBy("x", "y").agg(
            F.count(F.lit(1)).alias("members"),
            F.bool_or("gives").alias("gives"),
            F.bool_or("takes").alias("takes"),
        ).where("members > 1 and gives and takes").select("x", "y", "members")
        if live.isEmpty():
            break
        turn += 1
        _pair_off(open_pairs, live, turn).write.parquet(f"{where}/pairs-{turn}")
        new = spark.read.parquet(f"{where}/pairs-{turn}")
        found = new if found is None else found.unionByName(new)
        # Language pairs with one side left can never match again.
        open_pairs.join(live, ["x", "y"], "left_semi").join(new, "user_id", "left_anti").write.parquet(
            f"{where}/open-{turn}"
        )
    members = pool.select("user_id")
    if found is None:
        return members.withColumn("partner_id", F.lit(None).cast("bigint"))
    return members.join(found, "user_id", "left")


# ---------------------------------------------------------------- news


def _languages(profiles: DataFrame, suffix: str) -> DataFrame:
    return profiles.select(
        "user_id",
        F.array_sort(language_items("native_language")).alias(f"native{suffix}"),
        F.array_sort(language_items("practicing_language")).alias(f"practicing{suffix}"),
    )


def new_candidates(before: DataFrame, after: DataFrame, last_login: DataFrame, k: int = 3) -> DataFrame:
    """``user_id, partner_id, partner_last_login, rank``: the ``k`` most
    recently active members who are candidates by the profiles ``after`` a load
    and were none by those ``before``.

    Members with the same languages before and after are one group. A new
    candidate must come through a class that one of the two has only now, so
    groups meet in those classes alone. Of each group only the ``k + 1`` most
    recently active members can be among anyone's best ``k`` (one more, as a
    member may be in the group itself).
    """
    kind = ["native", "practicing", "native_before", "practicing_before"]
    none = F.array().cast("array<string>")
    members = (
        _languages(after, "")
        .join(_languages(before, "_before"), "user_id", "left")
        .join(last_login, "user_id", "left")
        .select("user_id", "last_login", F.struct(*[F.coalesce(F.col(c), none).alias(c) for c in kind]).alias("kind"))
    )

    def order(who: str) -> list[Column]:
        return [F.col("last_login").desc_nulls_last(), F.col(who).asc()]

    active = Window.partitionBy("kind").orderBy(*order("user_id"))
    best = members.withColumn("r", F.row_number().over(active)).where(F.col("r") <= k + 1).drop("r")

    classes = (
        members.select("kind").distinct()
        .select("kind", F.explode("kind.native").alias("speaks"))
        .select("kind", "speaks", F.explode("kind.practicing").alias("practises"))
        .withColumn("old", F.array_contains("kind.native_before", F.col("speaks"))
                    & F.array_contains("kind.practicing_before", F.col("practises")))
    )
    u, v = classes.alias("u"), classes.alias("v")
    known = F.arrays_overlap("u.kind.native_before", "v.kind.practicing_before") & F.arrays_overlap(
        "v.kind.native_before", "u.kind.practicing_before"
    )

    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(
            right,
            (F.col("u.speaks") == F.col("v.practises")) & (F.col("u.practises") == F.col("v.speaks")) & ~known,
        ).select(F.col("u.kind").alias("kind"), F.col("v.kind").alias("partner_kind"))

    met = meet(u.where("not u.old"), v).union(meet(u.where("u.old"), v.where("not v.old"))).distinct()
    partners = met.join(
        best.select(F.col("kind").alias("partner_kind"), F.col("user_id").alias("partner_id"), "last_login"),
        "partner_kind",
    )
    of_kind = Window.partitionBy("kind").orderBy(*order("partner_id"))
    short = partners.withColumn("r", F.row_number().over(of_kind)).where(F.col("r") <= k + 1)
    own = Window.partitionBy("user_id").orderBy(*order("partner_id"))
    return (
        members.select("user_id", "kind")
        .join(short.select("kind", "partner_id", "last_login"), "kind")
        .where("user_id != partner_id")
        .withColumn("rank", F.row_number().over(own).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("user_id", "partner_id", F.col("last_login").alias("partner_last_login"), "rank")
    )
