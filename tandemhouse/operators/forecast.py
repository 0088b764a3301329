"""How likely members are to log in again soon, learnt from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The days before a forecast whose logins describe a member.
MEMORY_DAYS = 14
# An export may miss the last logins of its own day, so the latest week to learn
# from ends the day before the forecast. Weeks ending earlier are used as well.
PAST_FORECASTS = 5
# A group of members counts as if so many more had behaved like all with its recency.
PRIOR_MEMBERS = 10


def _habits(day: Column) -> list[Column]:
    """Aggregates per member: days since the latest login and number of login
    days, both within ``MEMORY_DAYS`` before ``day``, from what was exported by then."""
    known = (F.col("first_export") <= day) & (F.col("last_login") <= day)
    recent = known & (F.col("last_login") > F.date_sub(day, MEMORY_DAYS))
    return [
        F.coalesce(F.min(F.when(recent, F.date_diff(day, "last_login"))), F.lit(MEMORY_DAYS)).alias("recency"),
        F.count_if(recent).alias("login_days"),
        F.count_if(known).alias("known"),
    ]


def login_forecast(profiles: DataFrame, day: dt.date | str, days: int = 7) -> DataFrame:
    """``user_id, probability`` that each member logs in within ``days`` after ``day``.

    ``profiles`` are typed feed rows; those exported or dated after ``day`` have no
    influence. Members are grouped by how recently and on how many days they logged
    in. The same groups are formed as of several earlier days whose following
    ``days`` are known, and a group's share of returning members is the forecast.
    Without such history the forecast is 0.5.
    """
    today = F.lit(day).cast("date")
    logins = (
        profiles.where(F.col("user_id").isNotNull() & (F.col("feed_date") <= today) & (F.col("last_login") <= today))
        .groupBy("user_id", "last_login")
        .agg(F.min("feed_date").alias("first_export"))
    )
    now = logins.groupBy("user_id").agg(*_habits(today)).drop("known")

    past = [F.date_sub(today, days + 1 + i) for i in range(PAST_FORECASTS)]
    as_of = F.col("as_of")
    came = F.col("last_login").between(F.date_add(as_of, 1), F.date_add(as_of, days))
    history = (
        logins.withColumn("as_of", F.explode(F.array(*past)))
        .groupBy("as_of", "user_id")
        .agg(*_habits(as_of), F.bool_or(came).cast("int").alias("came"))
        .where("known > 0")
    )
    groups = history.groupBy("recency", "login_days").agg(F.count("*").alias("n"), F.sum("came").alias("came"))
    by_recency = groups.groupBy("recency").agg((F.sum("came") / F.sum("n")).alias("usual"))
    # At most one row per recency and number of login days.
    rates = groups.join(by_recency, "recency").select(
        "recency", "login_days",
        ((F.col("came") + PRIOR_MEMBERS * F.col("usual")) / (F.col("n") + PRIOR_MEMBERS)).alias("rate"),
    )
    return (
        now.join(F.broadcast(rates), ["recency", "login_days"], "left")
        .join(F.broadcast(by_recency), "recency", "left")
        .select("user_id", F.coalesce("rate", "usual", F.lit(0.5)).alias("probability"))
    )
