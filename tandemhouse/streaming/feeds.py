"""Structured Streaming over arriving exports and archived pages.

Exports and pages arrive as files. Each job reads them with a file stream
source, so every micro-batch holds only newly arrived files and nothing is
reread; progress lives in the stream's checkpoint and in the tables the
job writes, so a restarted job resumes after the last completed batch.
Feed exports are staged exactly once by the stream; warehouse loads and
daily volumes then follow from comparing what has arrived with what was
loaded or counted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemhouse.operators import pages as pg
from tandemhouse.operators import staging
from tandemhouse.plans import loads
from tandemhouse.sources import tables as t
from tandemhouse.sources.warehouse import Warehouse
from tandemhouse.sources.workspace import new_run_dir


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table stored either as a
    directory or as a single file: the last segment as a one-item glob."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/{{{name}}}"


def read_stream(spark: SparkSession, root: str, table: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream the files of a table, at most ``files_per_batch`` new files at a
    time: batches run one after another, the files of one side by side."""
    path = t.table_path(root, table)
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(stream_path(path))
    )


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything that has arrived, then stop (``availableNow``);
    the checkpoint lets the next run continue where this one ended."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ------------------------------------------------------------ arrivals


@dataclass(frozen=True)
class Export:
    """An export, and how many of its rows have arrived."""

    feed_date: dt.date
    export: int  # when it was written, in microseconds
    rows: int

    @property
    def load_date(self) -> dt.date:
        return self.feed_date - dt.timedelta(days=1)

    @property
    def tag(self) -> str:
        return f"export {self.feed_date.isoformat()} {self.export} rows {self.rows}"


def stage_arrivals(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Type the feed files that arrived since the last run and add them to a
    staging table partitioned by export; returns the whole table.

    The table's commit log takes each file exactly once, also when a batch
    is replayed, so an export may come in any number of files and order.
    """
    feed = read_stream(spark, root, t.FEED)
    written = F.unix_micros(F.col("exported_at").cast("timestamp"))
    typed = (
        staging.type_profiles(feed, keep=("exported_at",))
        .filter(F.col("feed_date").isNotNull() & F.col("exported_at").isNotNull())
        .withColumn("export", written)
        .drop("exported_at")
    )
    sink = f"{location}/arrived"
    run_until_caught_up(
        typed.writeStream.format("parquet").option("path", sink).partitionBy("feed_date", "export"),
        f"{location}/checkpoints/arrived",
    )
    return spark.read.schema(typed.schema).parquet(sink)


def current_exports(staged: DataFrame) -> list[Export]:
    """The latest export of each feed date. Only partition values and the row
    counts in file footers are read; one row per export reaches the driver."""
    rows = staged.groupBy("feed_date", "export").count().collect()
    latest = {r["feed_date"]: Export(*r) for r in sorted(rows)}
    return list(latest.values())


def rows_of(staged: DataFrame, exports: list[Export]) -> DataFrame:
    """The staged rows of the given exports; other partitions are not read."""
    chosen = staged.sparkSession.createDataFrame(
        [(e.feed_date, e.export) for e in exports], "feed_date date, export long"
    )
    return staged.join(F.broadcast(chosen), ["feed_date", "export"], "left_semi")


# ------------------------------------------------------------ warehouse ingest


def ingest_exports(spark: SparkSession, root: str, location: str) -> Warehouse:
    """Load the exports that have arrived into the warehouse at ``location``.

    An export of feed date F loads day D = F - 1 (gate off). A run takes all
    files present when it starts, so start it when an export is delivered.
    Each load is tagged with its export and row count. Where the tag
    of a day differs from what has arrived (a new export, a later one of a day
    already loaded, or files that came after the load) the warehouse is rewound
    to the first such day, and that day and all later ones are loaded from the
    staging table. Days loaded from what is current are left alone, so a
    stopped run continues where it ended.
    """
    wh = loads.open_run(spark, root, location, "feed-ingest")
    staged = stage_arrivals(spark, root, location)
    exports = current_exports(staged)
    loaded = wh.loaded_sources()
    stale = [e.load_date for e in exports if loaded.get(e.load_date) != e.tag]
    if not stale:
        return wh
    first = min(stale)
    if any(d >= first for d in loaded):
        wh.rewind(first)
    due = [e for e in exports if e.load_date >= first]
    profiles = rows_of(staged, due).select(*t.PROFILE_COLUMNS)
    days = loads.StagedDays(spark, profiles, f"{location}/work-{wh.begin()}")
    for e in due:
        loads.load_day(wh, profiles, e.load_date, gate=False, refuse_past=False, source=e.tag, days=days)
    return wh


def streaming_feed_ingest(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Final dimension after ingesting every export that has arrived."""
    location = location or new_run_dir(spark, "feed-ingest")
    return ingest_exports(spark, root, location).dimension()


# ------------------------------------------------------------ live volumes

COUNTS_SCHEMA = (
    "feed_date date, export bigint, rows bigint, staged_rows bigint, distinct_users bigint"
)


def live_login_counts(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Per-day staged volumes kept up to date as exports arrive.

    Each run counts only the exports that are new or have grown since they
    were last counted, and appends a row for each; the volume of a day is the
    last count of its latest export.
    """
    staged = stage_arrivals(spark, root, location)
    exports = current_exports(staged)
    path = f"{location}/counts"
    spark.createDataFrame([], COUNTS_SCHEMA).write.mode("append").parquet(path)
    counted = {tuple(r) for r in spark.read.parquet(path).select("feed_date", "export", "rows").collect()}
    new = [e for e in exports if astuple(e) not in counted]
    is_login = F.col("user_id").isNotNull() & (F.col("last_login") == F.date_sub("feed_date", 1))
    if new:
        rows_of(staged, new).groupBy("feed_date", "export").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_login).alias("staged_rows"),
            F.count_distinct(F.when(is_login, F.col("user_id"))).alias("distinct_users"),
        ).write.mode("append").parquet(path)
    last = F.max(F.struct("export", "rows", "staged_rows", "distinct_users")).alias("_l")
    return spark.read.parquet(path).groupBy("feed_date").agg(last).select(
        F.date_sub("feed_date", 1).alias("load_date"),
        F.col("_l.staged_rows").alias("staged_rows"),
        F.col("_l.distinct_users").alias("distinct_users"),
    )


def streaming_login_counts(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return live_login_counts(spark, root, location or new_run_dir(spark, "login-counts"))


# ------------------------------------------------------------ first seen

SIGHTING_SCHEMA = "user_id bigint, feed_date date, exported_at timestamp, is_new boolean"


def earliest(rows: DataFrame) -> DataFrame:
    first = F.min(F.struct("feed_date", "exported_at")).alias("first")
    return rows.groupBy("user_id").agg(first)


def new_sightings(batch: DataFrame, known: DataFrame, sightings: DataFrame) -> DataFrame:
    """What a batch adds to the ``sightings`` of members who are not ``known``.

    Both tables grow with the members, so they are merged in by key; sent to
    every task, they would pass through the driver with each batch.
    """
    stored = earliest(sightings).withColumnRenamed("first", "stored")
    unknown = earliest(batch).join(known.hint("merge"), "user_id", "left_anti")
    return (
        unknown.join(stored.hint("merge"), "user_id", "left")
        .filter(F.col("stored").isNull() | (F.col("first") < F.col("stored")))
        .select("user_id", "first.*", F.col("stored").isNull().alias("is_new"))
    )


def first_seen(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Members in the feed who are not in the dimension, with when they first
    appeared.

    Each batch is reduced to the earliest (feed date, export) per member. A
    member is announced once (``is_new``), in the first batch that has it. An
    export of an older feed date that arrives later adds a correction; the
    earliest sighting counts, so the order of arrival does not matter.
    """
    known = t.dimension(spark, root).select("user_id").filter(F.col("user_id").isNotNull())
    sightings = f"{location}/sightings"
    spark.createDataFrame([], SIGHTING_SCHEMA).write.mode("append").parquet(sightings)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        new_sightings(batch, known, spark.read.parquet(sightings)).write.mode("append").parquet(sightings)

    stream = read_stream(spark, root, t.FEED)
    members = staging.type_profiles(stream, keep=("exported_at",)).filter(F.col("user_id").isNotNull())
    run_until_caught_up(
        members.writeStream.foreachBatch(apply_batch), f"{location}/checkpoints/first-seen"
    )
    return earliest(spark.read.parquet(sightings)).select(
        "user_id",
        F.col("first.feed_date").alias("first_feed_date"),
        F.col("first.exported_at").alias("first_exported_at"),
    )


def first_seen_members(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return first_seen(spark, root, location or new_run_dir(spark, "first-seen"))


# ------------------------------------------------------------ pages


def extract_arriving_pages(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Extract member rows from pages as the crawler archives them, into a
    Parquet sink whose commit log makes each batch land exactly once."""
    rows = pg.extract_profiles(read_stream(spark, root, t.PAGES))
    sink = f"{location}/rows"
    run_until_caught_up(
        rows.writeStream.format("parquet").option("path", sink).outputMode("append"),
        f"{location}/checkpoints/pages",
    )
    return spark.read.parquet(sink)


def streaming_page_extraction(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return extract_arriving_pages(spark, root, location or new_run_dir(spark, "page-stream"))
