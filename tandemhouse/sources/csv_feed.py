"""Dated CSV exports of the profile feed, and the bulk load that reads them.

One export per feed date, with a header of the nine columns in the order
the crawler writes them. A value holding a comma, quote, CR or LF is
quoted with quotes doubled; NULL and '' are both written as an empty field
and read back as NULL. Values are never trimmed on either side. Multi-line
and gzip files cannot be split, so a load's parallelism comes from having
many files (one per date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tandemhouse.sources.tables import FEED_TEXT_COLUMNS

TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS])

_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # Bind columns by position: the header is skipped, never matched.
    "enforceSchema": "true",
}


def write_dated_csv(
    rows: DataFrame,
    location: str,
    compression: str | None = None,
    files_per_date: int = 1,
) -> None:
    """Write the CSV export of each ``feed_date`` under ``location/feed_date=<date>``.

    By default rows are shuffled by date so that each date lands in exactly
    one file, which is what consumers of the daily export expect; a very
    large export can instead be spread over ``files_per_date`` files, each
    with its own header, written in parallel. A date being rewritten
    replaces only its own folder (dynamic partition overwrite), and other
    dates are left as they are.
    """
    out = rows.select(*FEED_TEXT_COLUMNS, "feed_date")
    if files_per_date > 1:
        spread = F.pmod(F.xxhash64(*FEED_TEXT_COLUMNS), F.lit(files_per_date))
        # An explicit partition count keeps adaptive execution from merging
        # the spread back into one task per date.
        parts = max(files_per_date, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        out = out.repartition(parts, "feed_date", spread)
    else:
        out = out.repartition("feed_date")
    writer = (
        out
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_WRITE_OPTIONS)
        .partitionBy("feed_date")
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(location)


def read_feed_csv(spark: SparkSession, paths: str | list[str], failfast: bool = True) -> DataFrame:
    """Read dated CSV files as text, binding the nine columns by position.

    ``feed_date`` is the ``yyyy-mm-dd`` date found in each file's path. With
    ``failfast`` a record with the wrong number of fields fails the load.
    Gzip files are recognised by their ``.gz`` suffix.
    """
    reader = spark.read.schema(TEXT_SCHEMA).options(**_READ_OPTIONS).option(
        "mode", "FAILFAST" if failfast else "PERMISSIVE"
    )
    df = reader.csv(paths if isinstance(paths, list) else [paths])
    path = F.col("_metadata.file_path")
    feed_date = F.regexp_extract(path, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return df.select(
        *FEED_TEXT_COLUMNS,
        F.to_date(F.nullif(feed_date, F.lit("")), "yyyy-MM-dd").alias("feed_date"),
        path.alias("path"),
    )


def exported_files(spark: SparkSession, location: str) -> DataFrame:
    """One row per written file: its feed date, path and record count."""
    rows = read_feed_csv(spark, location)
    return rows.groupBy("feed_date", "path").agg(F.count(F.lit(1)).alias("records"))
