"""Storage of the member dimension and the login fact.

Both are Parquet tables partitioned by load run, beside a plain table of runs
(``loads``, one small row each):

* ``dimension/run=<id>/state=current|opened|closed|changed``: versions a load
  kept current, opened and closed, and the profiles it opened them for;
* ``fact/run=<id>``: the login day a load replaced.

A run writes only its own partitions, and its row last, so what an attempt that
crashed left behind is never read, and a job may read the tables while it loads.
The dimension is the current versions of the latest run with all that runs in
effect closed; closed versions are written once. Loading or rewinding day D
takes the runs of D and later out of effect. The first run only names existing tables,
which are read in place until the first load.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tandemhouse.operators import scd2
from tandemhouse.sources.tables import DIM_COLUMNS, DIM_SCHEMA, FACT_SCHEMA

# `state_date`: the last day the dimension covers after the run (NULL for runs
# that leave it alone); `stores`: "all" of the dimension, its "changes" or NULL.
RUN_COLUMNS = """
    run string, action string, load_date date, state_date date, stores string,
    fact_days map<date, bigint>, max_id bigint, dimension_path string, fact_path string,
    staged_rows bigint, new_versions bigint, gate_status string, source string, rejected_rows bigint
"""


def path_exists(spark: SparkSession, path: str) -> bool:
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


class Warehouse:
    """A dimension and a fact stored under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._runs: list[dict] | None = None

    # ------------------------------------------------------------ runs
    def log(self) -> list[dict]:
        """All finished runs in order."""
        if self._runs is None:
            path = f"{self.location}/loads"
            found = self.spark.read.schema(RUN_COLUMNS).parquet(path).collect() if path_exists(self.spark, path) else []
            self._runs = sorted((r.asDict() for r in found), key=lambda r: r["run"])
        return self._runs

    def is_empty(self) -> bool:
        return not self.log()

    def in_effect(self, before: dt.date | None = None) -> list[dict]:
        """Runs that still count, or those that count for a load of ``before``."""
        kept: list[dict] = []
        for run in [*self.log(), {"state_date": before, "load_date": before}]:
            if run["state_date"]:
                kept = [k for k in kept if k["state_date"] is None or k["state_date"] < run["load_date"]]
            kept.append(run)
        return kept[:-1]

    def loaded_sources(self) -> dict[dt.date, str | None]:
        """Load days in effect, each with what it was loaded from."""
        return {r["load_date"]: r["source"] for r in self.in_effect() if r["action"] == "load"}

    def last_load_date(self) -> dt.date | None:
        return max(self.loaded_sources(), default=None)

    def _day_runs(self) -> dict[dt.date, dict]:
        """The run that holds each login day of the fact."""
        days: dict[dt.date, dict] = {}
        for run in self.log():
            if run["action"] == "rewind":
                days = {d: r for d, r in days.items() if d < run["load_date"]}
            days |= dict.fromkeys(run["fact_days"] or {}, run)
        counting = {r["run"] for r in self.in_effect()}
        return {d: r for d, r in days.items() if r["run"] in counting}

    def day_counts(self) -> dict[dt.date, int]:
        """Fact rows per login day."""
        return {d: r["fact_days"][d] for d, r in self._day_runs().items()}

    # ------------------------------------------------------------ read
    def _read(self, table: str, runs: list[str], schema: str) -> DataFrame:
        base = f"{self.location}/{table}"
        paths = [f"{base}/run={r}" for r in runs]
        return self.spark.read.schema(schema).option("basePath", base).parquet(*paths)

    def _given(self, column: str, schema: T.StructType) -> DataFrame:
        """A table the first run names; without one the warehouse started empty."""
        path = self.log()[0][column] if self.log() else None
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def _versions(self, runs: list[str]) -> DataFrame:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DIM_SCHEMA.fields)
        return self._read("dimension", runs, f"{columns}, run string, state string")

    def current_versions(self, run: str) -> DataFrame:
        return self._versions([run]).filter(F.col("state").isin("current", "opened")).select(*DIM_COLUMNS)

    def dimension(self) -> DataFrame:
        runs = self.in_effect()
        stored = [r for r in runs if r["stores"]]
        if not stored:
            return self._given("dimension_path", DIM_SCHEMA)
        first = max(n for n, r in enumerate(stored) if r["stores"] == "all")
        names = [r["run"] for r in stored[first:]]
        closed = F.col("state") == "closed"
        current = (F.col("run") == names[-1]) & F.col("state").isin("current", "opened")
        return self._versions(names).filter(closed | current).select(*DIM_COLUMNS)

    def facts(self) -> DataFrame:
        """Login days from the partitions of the runs that hold them."""
        days = {d: r for d, r in self._day_runs().items() if r["fact_days"][d]}
        own = sorted({r["run"] for r in days.values() if not r["fact_path"]})
        given = [d for d, r in days.items() if r["fact_path"]]
        facts = self.spark.createDataFrame([], FACT_SCHEMA)
        if own:
            facts = self._read("fact", own, "id bigint, login_date date, run string").select("id", "login_date")
        if given:
            start = self._given("fact_path", FACT_SCHEMA).filter(F.col("login_date").isin(given))
            facts = start.unionByName(facts) if own else start
        return facts

    # ------------------------------------------------------------ write
    def begin(self) -> str:
        """Id of the next run: its number and a suffix of its own."""
        return f"{len(self.log()):09d}-{uuid.uuid4().hex[:8]}"

    def _finish(self, run: str, action: str, **values) -> dict:
        """Add the row that puts a run into effect."""
        row = dict.fromkeys(T._parse_datatype_string(RUN_COLUMNS).fieldNames()) | values
        row |= {"run": run, "action": action}
        made = self.spark.createDataFrame([tuple(row.values())], RUN_COLUMNS)
        made.coalesce(1).write.mode("append").parquet(f"{self.location}/loads")
        self.log().append(row)
        return row

    def adopt(self, dimension_path: str, fact_path: str) -> None:
        """Start from existing tables, which are only ever read."""
        days = self.spark.read.schema(FACT_SCHEMA).parquet(fact_path).groupBy("login_date").count().collect()
        self._finish(self.begin(), "start", dimension_path=dimension_path, fact_path=fact_path,
                     fact_days={r["login_date"]: r["count"] for r in days})

    def _start_of(self, day: dt.date) -> tuple[DataFrame, int | None]:
        """The versions a load of ``day`` starts from, and the greatest id if
        closed versions may stay where they are."""
        stored = [r for r in self.in_effect(day) if r["stores"]]
        if stored:
            return self.current_versions(stored[-1]["run"]), stored[-1]["max_id"]
        return scd2.reopen_versions(self._given("dimension_path", DIM_SCHEMA), day), None

    def merge(self, run: str, changes_in: DataFrame, day: dt.date) -> dict:
        """Merge the profiles of ``day`` into the dimension: one pass writes what
        stays, what is closed and what changed, then the changes get their ids.
        Returns the values of the run's row."""
        start, max_id = self._start_of(day)
        path = f"{self.location}/dimension/run={run}"
        merged = scd2.merge_day(start, changes_in, day)
        merged.write.partitionBy("state").parquet(path)
        changed = self._versions([run]).filter("state = 'changed'")
        count, stores = changed.count(), "changes"
        if max_id is None:
            max_id, stores = scd2.max_id(self._versions([run])), "all"
        scd2.append_versions(changed, day, max_id, count).write.parquet(f"{path}/state=opened")
        return {"stores": stores, "max_id": max_id + count, "new_versions": count}

    def write_facts(self, run: str, rows: DataFrame) -> int:
        """Store a run's distinct ``id, login_date`` rows; returns their number."""
        rows.select("id", "login_date").write.parquet(f"{self.location}/fact/run={run}")
        return self._read("fact", [run], "id bigint, login_date date, run string").count()

    def write_quarantine(self, run: str, rows: DataFrame) -> int:
        """Keep a run's rejected feed rows; returns their number."""
        path = f"{self.location}/quarantine/run={run}"
        rows.write.parquet(path)
        return self.spark.read.parquet(path).count()

    def finish_load(self, run: str, day: dt.date, fact_rows: int, **values) -> None:
        self._finish(run, "load", load_date=day, state_date=day, fact_days={day: fact_rows}, **values)

    def replace_day(self, day: dt.date, rows: DataFrame) -> None:
        """Replace one login day of the fact; the dimension stays as it is."""
        run = self.begin()
        self._finish(run, "fact", load_date=day, fact_days={day: self.write_facts(run, rows)})

    def rewind(self, day: dt.date) -> None:
        """Undo every load from ``day`` on and clear those login days. Where an
        earlier load is in effect its dimension counts again."""
        run, values = self.begin(), {}
        start, max_id = self._start_of(day)
        if max_id is None:
            state = F.when(F.col("is_current"), "current").otherwise("closed")
            start.withColumn("state", state).write.partitionBy("state").parquet(f"{self.location}/dimension/run={run}")
            values = {"stores": "all", "max_id": scd2.max_id(self._versions([run]))}
        self._finish(run, "rewind", load_date=day, state_date=day - dt.timedelta(days=1), **values)


def open_tables(spark: SparkSession, dim_path: str, fact_path: str) -> tuple[DataFrame, DataFrame]:
    """The dimension and fact stored at two Parquet paths, with their fixed
    schemas; a table that does not exist reads as empty. Nothing is created."""

    def read(path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])

    return read(dim_path, DIM_SCHEMA), read(fact_path, FACT_SCHEMA)
