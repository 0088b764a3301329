"""Builders of small typed inputs for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from tandemhouse.sources.tables import DIM_SCHEMA, FACT_SCHEMA

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("feed_date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("last_login", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("native_language", T.StringType()),
        T.StructField("practicing_language", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in [
        "city", "country", "description", "image_url", "last_login", "name",
        "native_language", "practicing_language", "user_id"]]
    + [T.StructField("feed_date", T.DateType()), T.StructField("exported_at", T.TimestampType())]
)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def profile_row(load_day, user_id, practicing, description="a", last_login=None, name=None,
                country="France", native="French"):
    """A typed feed row of the export that carries load day ``load_day``."""
    day = d(load_day)
    return (
        day + dt.timedelta(days=1), user_id, d(last_login) if last_login else day,
        name or f"member {user_id}", country, native, practicing, description,
        f"/p/{user_id}.jpg", "not provided",
    )


def profiles(spark, rows):
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def empty_dim(spark):
    return spark.createDataFrame([], DIM_SCHEMA)


def empty_facts(spark):
    return spark.createDataFrame([], FACT_SCHEMA)
