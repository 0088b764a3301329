"""The daily login fact: one row per (version id, login day), no measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandemhouse.functions.dates import date_lit
from tandemhouse.operators.scd2 import dim_current


def lookup_surrogate_keys(logins: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach staged logins to the member's current version(s): an inner
    equi-join on ``user_id``; members without a current version drop out.
    Repeated login rows give repeated fact rows.

    A member shown on every result page repeats many times in one day; the
    join keeps those rows apart, so adaptive execution can split them over
    tasks. Loads that need each fact once use ``fact_rows``.
    """
    joined = logins.join(dim_current(dim).select("id", "user_id"), "user_id")
    return joined.select("id", F.col("last_login").alias("login_date"))


def fact_rows(logins: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct (id, login_date) of staged logins keyed to current versions.
    A member's repeats are collapsed before the shuffle."""
    pairs = logins.select("user_id", "last_login").distinct()
    return pairs.join(dim_current(dim).select("id", "user_id"), "user_id").select(
        "id", F.col("last_login").alias("login_date")
    )


def lookup_surrogate_keys_as_of(pairs: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach each (user_id, last_login) pair to the version(s) valid on the
    login day: an equi-join on ``user_id`` with a range condition."""
    versions = dim.select("id", "user_id", "effective_date", "expiration_date")
    joined = pairs.join(versions, "user_id").filter(
        (F.col("effective_date") <= F.col("last_login"))
        & (F.col("last_login") <= F.col("expiration_date"))
    )
    return joined.select("id", F.col("last_login").alias("login_date"))


def insert_missing(target: DataFrame, batch: DataFrame) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: add the batch's distinct
    (id, login_date) pairs that the target lacks."""
    new = batch.select("id", "login_date").distinct()
    new = new.join(target.select("id", "login_date"), ["id", "login_date"], "left_anti")
    return target.select("id", "login_date").unionByName(new)


def replace_fact_day(
    fct: DataFrame, rows: DataFrame, load_date: str | dt.date
) -> DataFrame:
    """Delete login day D and insert that day's distinct rows; an empty batch
    leaves the day empty."""
    d = date_lit(load_date)
    kept = fct.filter(F.col("login_date") != d).select("id", "login_date")
    day = rows.filter(F.col("login_date") == d).select("id", "login_date").distinct()
    return kept.unionByName(day)
