"""The daily load and the jobs built from it: backfill, rewind, replay and
the scheduler's sequence of runs.

A load of day D stages the export dated D + 1, checks its volume, merges
it into the member dimension (rollback, detect, expire, append) and
replaces login day D of the fact with the staged logins keyed to the
members' current versions. A load writes the dimension, then the fact, then
its row in the table of runs, so a stop between days resumes at the next day
and a crash inside a day leaves nothing visible.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemhouse.functions.dates import as_date, date_lit
from tandemhouse.operators import analytics, facts, partners, quality, staging
from tandemhouse.plans.defaults import FIRST_LOAD_DAY, MID_HISTORY_DAY, REPLAY_FROM_DAY
from tandemhouse.plans.runs import with_batch_dates
from tandemhouse.sources import tables as t
from tandemhouse.sources.warehouse import Warehouse, open_tables
from tandemhouse.sources.workspace import new_run_dir


@dataclass
class LoadReport:
    load_date: dt.date
    status: str  # loaded, blocked or refused
    gate_status: str | None = None
    observed: int | None = None
    lower: object = None
    upper: object = None
    staged_rows: int | None = None
    changes: int | None = None
    new_versions: int | None = None
    fact_rows: int | None = None
    rejected_rows: int | None = None


# ------------------------------------------------------------------ staging


def stage_feed(spark: SparkSession, feed: DataFrame, location: str) -> DataFrame:
    """Type the authoritative exports once and keep them as a staging table
    partitioned by feed date, so each day's load reads only its own slice
    and the lineage of later loads starts at this table."""
    path = f"{location}/staging/profiles"
    staging.parse_profiles(feed).write.mode("errorifexists").partitionBy(
        "feed_date"
    ).parquet(path)
    return spark.read.parquet(path)


def open_run(spark: SparkSession, root: str | None, location: str | None, job: str) -> Warehouse:
    """A warehouse at ``location`` (a new run folder when None) that adopts
    the tables under ``root`` as its starting state when it has no run.
    On a new site, where they do not exist or ``root`` is None, it starts
    with empty ones."""
    location = location or new_run_dir(spark, job)
    wh = Warehouse(spark, location)
    if wh.is_empty():
        paths = [t.table_path(root or location, name) for name in (t.DIMENSION, t.FACT)]
        for n, table in enumerate(open_tables(spark, *paths)):
            if not table.inputFiles():
                paths[n] = f"{location}/initial-{uuid.uuid4().hex[:12]}"
                table.write.parquet(paths[n])
        wh.adopt(*paths)
    return wh


def loadable_days(profiles: DataFrame) -> list[dt.date]:
    """Load days (feed date minus one) that have an export, in order. One
    value per calendar day reaches the driver."""
    rows = profiles.select(F.date_sub("feed_date", 1).alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows)


def last_fact_day(wh: Warehouse) -> dt.date | None:
    days = [d for d, n in wh.day_counts().items() if n > 0]
    return max(days) if days else None


# ------------------------------------------------------------------ one day

@dataclass
class DayInput:
    """What one load day needs: its normalised profiles (one row per member),
    its staged logins and, when already known, its volume."""

    load_date: dt.date
    changes_in: DataFrame
    logins: DataFrame
    staged_rows: int | None = None
    distinct_users: int | None = None

    @classmethod
    def from_profiles(cls, profiles: DataFrame, load_date) -> "DayInput":
        d = as_date(load_date)
        return cls(d, staging.day_changeset_input(profiles, d), staging.stage_logins(profiles, d))


class StagedDays:
    """Inputs of many load days prepared in one pass: every day's normalised
    profiles written as one table partitioned by load day, and every day's
    volume counted in one job (one row per day reaches the driver)."""

    def __init__(self, spark: SparkSession, profiles: DataFrame, location: str):
        self.profiles = profiles
        path = f"{location}/day_changes"
        staging.all_days_changeset_input(profiles).withColumn(
            "load_date", F.col("changed_date")
        ).hint("rebalance", "load_date").write.mode("errorifexists").partitionBy("load_date").parquet(path)
        self.changes = spark.read.parquet(path)
        self.volumes = {
            r["load_date"]: (int(r["staged_rows"]), int(r["distinct_users"]))
            for r in staging.all_days_volume(profiles).collect()
        }

    def get(self, load_date) -> DayInput:
        d = as_date(load_date)
        changes_in = self.changes.filter(F.col("load_date") == date_lit(d)).select(*t.CHANGE_COLUMNS)
        rows, users = self.volumes.get(d, (0, 0))
        return DayInput(d, changes_in, staging.stage_logins(self.profiles, d), rows, users)


def load_day(
    wh: Warehouse,
    profiles: DataFrame | None,
    load_date: str | dt.date,
    gate: bool = True,
    rewind: bool = False,
    refuse_past: bool = True,
    source: str | None = None,
    days: StagedDays | None = None,
    rejects: DataFrame | None = None,
    strict_gate: bool = False,
    count_rows: bool = False,
) -> LoadReport:
    """Load one day into the warehouse.

    Refuses a day before the latest login day of the fact unless ``rewind``
    is set, in which case the warehouse is first rewound to before that day.
    A failed gate leaves both tables unchanged. ``days`` supplies inputs
    prepared for many days at once; otherwise they come from ``profiles``.
    ``rejects`` are the export's rows that cannot be loaded; they are kept
    in quarantine and counted in the report, also where the gate blocks.
    ``strict_gate`` compares with the day before D only, and ``count_rows``
    observes staged rows instead of distinct members (the original rules).
    """
    d = as_date(load_date)
    if refuse_past:
        last = last_fact_day(wh)
        if last is not None and d < last:
            if not rewind:
                return LoadReport(d, "refused")
            wh.rewind(d)
    inp = days.get(d) if days is not None else DayInput.from_profiles(profiles, d)
    if inp.staged_rows is None:
        volume = quality.batch_volume(inp.logins, d).first()
        inp.staged_rows, inp.distinct_users = volume["staged_rows"], volume["distinct_users"]
    report = LoadReport(d, "loaded", staged_rows=inp.staged_rows, observed=inp.distinct_users)
    run = wh.begin()
    if rejects is not None:
        report.rejected_rows = wh.write_quarantine(run, rejects)
    if gate:
        if count_rows:
            report.observed = inp.staged_rows
        verdict = quality.gate_verdict(report.observed, wh.day_counts(), d, strict=strict_gate)
        report.gate_status = verdict["status"]
        report.lower, report.upper = verdict["lower"], verdict["upper"]
        if not verdict["passed"]:
            report.status = "blocked"
            return report

    merged = wh.merge(run, inp.changes_in, d)
    report.fact_rows = wh.write_facts(run, facts.fact_rows(inp.logins, wh.current_versions(run)))
    report.new_versions = report.changes = merged["new_versions"]
    wh.finish_load(
        run, d, report.fact_rows, staged_rows=report.staged_rows, gate_status=report.gate_status,
        source=source, rejected_rows=report.rejected_rows, **merged,
    )
    return report


def backfill(
    spark: SparkSession,
    root: str,
    location: str | None = None,
    from_day: str | dt.date | None = None,
) -> Warehouse:
    """Apply every loadable feed day in order, gate off. Resumes after the
    last loaded day when ``location`` already holds a run."""
    wh = open_run(spark, root, location, "backfill")
    apply_days(wh, staged_days(wh, root), from_day=from_day)
    return wh


def staged_days(wh: Warehouse, root: str) -> StagedDays:
    """Every load day of the feed under ``root``, staged beside the warehouse."""
    work = f"{wh.location}/work-{wh.begin()}"
    return StagedDays(wh.spark, stage_feed(wh.spark, t.feed(wh.spark, root), work), work)


def apply_days(
    wh: Warehouse,
    days: StagedDays,
    from_day: str | dt.date | None = None,
    gate: bool = False,
) -> list[LoadReport]:
    """Load, in order, every staged day not yet loaded (and not before
    ``from_day``)."""
    done = wh.last_load_date()
    reports = []
    for d in loadable_days(days.profiles):
        if from_day is not None and d < as_date(from_day):
            continue
        if done is not None and d <= done:
            continue
        reports.append(load_day(wh, days.profiles, d, gate=gate, refuse_past=False, days=days))
    return reports


# ------------------------------------------------------------------ jobs


def daily_load(
    spark: SparkSession,
    root: str,
    load_date=FIRST_LOAD_DAY,
    location: str | None = None,
    rewind: bool = False,
    raise_on_block: bool = False,
) -> DataFrame:
    """The daily job for load day D; returns the resulting dimension.

    When the gate blocks the load, both tables stay unchanged and the
    dimension is returned as it was, or ``VolumeGateError`` is raised when
    ``raise_on_block`` is set.
    """
    wh = open_run(spark, root, location, "daily-load")
    report = run_daily(spark, wh, root, load_date, rewind=rewind)
    if report.status == "blocked" and raise_on_block:
        raise quality.VolumeGateError(report.load_date, report.observed, report.lower, report.upper)
    return wh.dimension()


def daily_fact_load(spark: SparkSession, root: str, load_date=FIRST_LOAD_DAY,
                    location: str | None = None) -> DataFrame:
    """The login fact as the daily job leaves it."""
    wh = open_run(spark, root, location, "daily-load")
    run_daily(spark, wh, root, load_date)
    return wh.facts()


def new_partner_alerts(spark: SparkSession, root: str, load_date=FIRST_LOAD_DAY, k: int = 3,
                       location: str | None = None) -> DataFrame:
    """Partners who became suitable for each member through the load of day
    D, most recently active first. A blocked or repeated load alerts nobody."""
    wh = open_run(spark, root, location, "daily-load")
    before = wh.dimension()
    run_daily(spark, wh, root, load_date)
    after = wh.dimension()
    return partners.new_candidates(
        analytics.member_profiles(before), analytics.member_profiles(after),
        analytics.member_last_login(wh.facts(), after), k,
    )


def run_daily(spark: SparkSession, wh: Warehouse, root: str, load_date, rewind: bool = False) -> LoadReport:
    """The daily job on the export of D + 1: quarantine, gate, merge, facts."""
    feed = t.feed(spark, root)
    export_date = staging.feed_date_of(load_date)
    rejects = staging.reject_bad_rows(feed).filter(F.col("feed_date") == date_lit(export_date))
    report = load_day(
        wh, staging.parse_profiles(feed), load_date, gate=True, rewind=rewind, rejects=rejects
    )
    record_run(wh, report)
    return report


REPORT_SCHEMA = (
    "load_date date, status string, gate_status string, observed bigint, "
    "lower decimal(22,1), upper decimal(22,1), staged_rows bigint, changes bigint, "
    "new_versions bigint, fact_rows bigint, rejected_rows bigint"
)


def record_run(wh: Warehouse, report: LoadReport, run_order: int = 1) -> None:
    """Keep the report of a daily run, blocked and refused ones too, in the
    table ``runs`` of the warehouse."""
    row = wh.spark.createDataFrame([astuple(report)], REPORT_SCHEMA)
    row = row.select(F.lit(run_order).alias("run_order"), "*").coalesce(1)
    row.write.mode("append").parquet(f"{wh.location}/runs")


def replace_fact_slice(wh: Warehouse, rows: DataFrame, load_date) -> None:
    """Replace login day D of the stored fact with the distinct rows of D; an
    empty batch leaves the day empty."""
    d = as_date(load_date)
    wh.replace_day(d, rows.filter(F.col("login_date") == date_lit(d)).select("id", "login_date").distinct())


def backfill_history(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return backfill(spark, root, location).dimension()


def backfill_facts(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return backfill(spark, root, location).facts()


def first_warehouse_load(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Set up the warehouse of a new site: create its dimension and fact and
    load every available export in order, whatever tables ``root`` has."""
    wh = open_run(spark, None, location, "first-load")
    apply_days(wh, staged_days(wh, root))
    return wh.dimension()


def rewind_warehouse(spark: SparkSession, root: str, load_date=MID_HISTORY_DAY,
                     location: str | None = None) -> DataFrame:
    wh = open_run(spark, root, location, "rewind")
    wh.rewind(as_date(load_date))
    return wh.dimension()


def replay_from_day(spark: SparkSession, root: str, load_date=REPLAY_FROM_DAY,
                    location: str | None = None) -> DataFrame:
    """Backfill, rewind to before D, then reload every later feed day. Both
    passes load the days staged once."""
    wh = open_run(spark, root, location, "backfill")
    days = staged_days(wh, root)
    apply_days(wh, days)
    wh.rewind(as_date(load_date))
    apply_days(wh, days, from_day=load_date)
    return wh.dimension()


def scheduled_runs(runs: DataFrame) -> list[dt.date]:
    """Load days of the successful runs in the order they started (one row
    per scheduler run reaches the driver)."""
    rows = (
        with_batch_dates(runs)
        .filter(F.col("state") == "success")
        .select("run_id", "start_date", "load_date")
        .collect()
    )
    rows.sort(key=lambda r: (r["start_date"] is None, r["start_date"], r["run_id"]))
    return [r["load_date"] for r in rows]


def run_schedule(spark: SparkSession, root: str, location: str | None = None):
    wh = open_run(spark, root, location, "scheduled")
    work = f"{wh.location}/work-{wh.begin()}"
    profiles = stage_feed(spark, t.feed(spark, root), work)
    days = StagedDays(spark, profiles, work)
    staging.reject_bad_rows(t.feed(spark, root)).write.partitionBy("feed_date").parquet(f"{work}/rejects")
    rejects = spark.read.schema(REJECT_SCHEMA).parquet(f"{work}/rejects")
    reports = []
    for n, d in enumerate(scheduled_runs(t.runs(spark, root)), start=1):
        own = rejects.filter(F.col("feed_date") == date_lit(staging.feed_date_of(d)))
        reports.append(load_day(wh, profiles, d, gate=True, days=days, rejects=own))
        record_run(wh, reports[-1], n)
    return wh, reports


REJECT_SCHEMA = "user_id string, last_login string, reason string, feed_date date"


def scheduled_load_report(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """One row per successful scheduler run, in start order: the load day,
    whether it loaded, was blocked by the gate or refused, the gate's
    numbers and the load's counts. With the ``location`` of scheduled loads
    that have run, their stored reports are read and nothing is loaded."""
    if location is None:
        location = run_schedule(spark, root)[0].location
    return spark.read.schema(f"run_order int, {REPORT_SCHEMA}").parquet(f"{location}/runs")


def scheduled_loads(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Run the daily job for each successful scheduler run, in start order;
    blocked or refused runs change nothing."""
    wh, _ = run_schedule(spark, root, location)
    return wh.dimension()


def open_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The dimension stored under ``root`` with its fixed schema (empty when
    absent); the fact is opened alongside. Nothing is created on disk."""
    dim, _fact = open_tables(
        spark, t.table_path(root, t.DIMENSION), t.table_path(root, t.FACT)
    )
    return dim
