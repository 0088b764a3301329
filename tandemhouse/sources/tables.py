"""Names and fixed schemas of the warehouse tables, and how to read them.

A *table root* is a directory holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a directory of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED = "profile_feed"
PAGES = "fetched_pages"
DIMENSION = "member_versions"
FACT = "login_facts"
RUNS = "batch_runs"

# Column order of the daily CSV export (alphabetical, as the crawler writes it).
FEED_TEXT_COLUMNS = [
    "city",
    "country",
    "description",
    "image_url",
    "last_login",
    "name",
    "native_language",
    "practicing_language",
    "user_id",
]

# Columns whose change opens a new version of a member.
TRACKED = ["name", "country", "native_language", "practicing_language"]
# Columns copied into a new version but never compared.
CARRIED = ["description", "image_url"]

DIM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("native_language", T.StringType()),
        T.StructField("practicing_language", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("expiration_date", T.DateType()),
    ]
)
DIM_COLUMNS = [f.name for f in DIM_SCHEMA.fields]

FACT_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("login_date", T.DateType())]
)

# Typed staging rows of a feed, as the bulk load produces them.
PROFILE_COLUMNS = [
    "feed_date",
    "user_id",
    "last_login",
    "name",
    "country",
    "native_language",
    "practicing_language",
    "description",
    "image_url",
    "city",
]

CHANGE_COLUMNS = [
    "user_id",
    "name",
    "country",
    "native_language",
    "practicing_language",
    "description",
    "image_url",
    "is_changed",
    "changed_date",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED)


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PAGES)


def dimension(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DIMENSION).select(*DIM_COLUMNS)


def facts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FACT).select("id", "login_date")


def runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RUNS)
