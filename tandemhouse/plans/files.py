"""Jobs that write and read files: dated CSV exports, their bulk load, and
named staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemhouse.functions.parsing import parse_last_login, parse_user_id
from tandemhouse.operators import staging
from tandemhouse.sources import csv_feed
from tandemhouse.sources import tables as t
from tandemhouse.sources.workspace import new_run_dir


def export_feed(spark: SparkSession, root: str, location: str | None = None,
                compression: str | None = None) -> str:
    """Write the authoritative export of every feed date as dated CSV."""
    location = location or new_run_dir(spark, "feed-csv")
    csv_feed.write_dated_csv(staging.latest_exports(t.feed(spark, root)), location, compression)
    return location


def write_feed_csv(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return csv_feed.exported_files(spark, export_feed(spark, root, location))


def write_feed_csv_gzip(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return csv_feed.exported_files(spark, export_feed(spark, root, location, "gzip"))


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export the feed as CSV and read it back as text."""
    return csv_feed.read_feed_csv(spark, export_feed(spark, root)).drop("path")


def csv_gzip_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return csv_feed.read_feed_csv(spark, export_feed(spark, root, compression="gzip")).drop("path")


def type_loaded_rows(rows: DataFrame) -> DataFrame:
    """Type CSV text rows as the bulk load does (feed_date from the path)."""
    return rows.select(
        "feed_date",
        parse_user_id("user_id").alias("user_id"),
        parse_last_login("last_login").alias("last_login"),
        *[F.col(c) for c in t.PROFILE_COLUMNS[3:]],
    )


def load_csv_files(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """Bulk-load dated CSV files: the typed rows, and the records whose
    user_id or last_login does not type, with a reason (quarantine)."""
    text = csv_feed.read_feed_csv(spark, paths)
    typed = type_loaded_rows(text)
    rejects = text.select(
        "feed_date", "path", "user_id", "last_login", staging.reject_reason().alias("reason")
    ).filter(F.col("reason").isNotNull())
    return typed, rejects


def load_feed_csv(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Export the authoritative feed, then bulk-load the files back. Records
    that do not type are kept with their reason as a table at ``quarantine``
    (a new run folder when None)."""
    typed, rejects = load_csv_files(spark, export_feed(spark, root))
    rejects.write.mode("errorifexists").parquet(quarantine or new_run_dir(spark, "feed-csv-rejects"))
    return typed


def replace_named_table(spark: SparkSession, rows: DataFrame, name: str, location: str) -> DataFrame:
    """Replace the staging table ``name`` wholesale.

    Each replacement is written to a new folder and the name is pointed at
    it, so no row of an earlier write can survive and no file is ever
    overwritten while something may still read it.
    """
    version = new_run_dir(spark, f"table-{name}").rsplit("-", 1)[1]
    path = f"{location.rstrip('/')}/{name}/v-{version}"
    rows.write.mode("errorifexists").parquet(path)
    spark.read.parquet(path).createOrReplaceTempView(name)
    return spark.table(name)


def replace_table(spark: SparkSession, root: str, name: str = "staged_logins",
                  location: str | None = None) -> DataFrame:
    """Write the login set of 2024-03-02 under ``name``, then replace it
    with that of 2024-03-03, and read the table back."""
    location = location or new_run_dir(spark, "staging-tables")
    profiles = staging.parse_profiles(t.feed(spark, root))
    replace_named_table(spark, staging.stage_logins(profiles, "2024-03-02"), name, location)
    replace_named_table(spark, staging.stage_logins(profiles, "2024-03-03"), name, location)
    return spark.table(name)
