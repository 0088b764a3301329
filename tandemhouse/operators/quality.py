"""The day-over-day volume gate that blocks a load whose size looks wrong.

The observed side counts the distinct members staged for the load day; the
accepted range is 90% to 110% of the fact rows on the latest earlier loaded
day, computed in exact decimal arithmetic (as a double, 100 * 1.1 is not
110). With no earlier day the gate passes as ``no_baseline``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandemhouse.functions.dates import date_lit

LOW = Decimal("0.9")
HIGH = Decimal("1.1")


def batch_volume(logins: DataFrame, load_date: str | dt.date) -> DataFrame:
    """One row: staged rows (repeats included) and distinct members."""
    return logins.agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_distinct("user_id").alias("distinct_users"),
    ).select(
        date_lit(load_date).alias("load_date"),
        F.col("staged_rows").cast("bigint"),
        F.col("distinct_users").cast("bigint"),
    )


def scaled_bounds(baseline: F.Column, low: Decimal = LOW, high: Decimal = HIGH):
    """Exact decimal bounds ``baseline * low`` and ``baseline * high``."""
    base = baseline.cast("decimal(20,0)")
    lower = (base * F.lit(str(low)).cast("decimal(2,1)")).cast("decimal(22,1)")
    upper = (base * F.lit(str(high)).cast("decimal(2,1)")).cast("decimal(22,1)")
    return lower, upper


def volume_bounds(
    fct: DataFrame,
    load_date: str | dt.date,
    low: Decimal = LOW,
    high: Decimal = HIGH,
    strict: bool = False,
) -> DataFrame:
    """One row: the latest fact day before D, its row count and the bounds.

    With ``strict`` the baseline is always the day before D, counted as 0
    when it has no facts, so an empty day gives bounds of 0 to 0 and blocks
    every later non-empty load (the stricter rule of the original loader).
    """
    d = date_lit(load_date)
    before = F.col("login_date") < d
    if strict:
        before = F.col("login_date") == F.date_sub(d, 1)
    per_day = (
        fct.filter(before)
        .groupBy("login_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    last = per_day.agg(
        F.max("login_date").alias("baseline_date"),
        F.max_by("n", "login_date").alias("baseline"),
    )
    lower, upper = scaled_bounds(F.coalesce(F.col("baseline"), F.lit(0)), low, high)
    base_date = F.date_sub(d, 1) if strict else F.col("baseline_date")
    return last.select(
        d.alias("load_date"),
        base_date.alias("baseline_date"),
        F.coalesce(F.col("baseline"), F.lit(0)).cast("bigint").alias("baseline"),
        lower.alias("lower"),
        upper.alias("upper"),
    )


def gate_status(observed: F.Column, baseline_date: F.Column, lower, upper) -> F.Column:
    obs = observed.cast("decimal(22,1)")
    return (
        F.when(baseline_date.isNull(), F.lit("no_baseline"))
        .when((obs >= lower) & (obs <= upper), F.lit("pass"))
        .otherwise(F.lit("fail"))
    )


def check_volume(volume: DataFrame, bounds: DataFrame, distinct: bool = True) -> DataFrame:
    """Combine the observed volume and the bounds (both one row keyed by
    ``load_date``) into the gate's verdict. The observed side is the number
    of distinct members, or with ``distinct=False`` the staged rows,
    repeats included."""
    row = volume.join(bounds, "load_date")
    observed = F.col("distinct_users") if distinct else F.col("staged_rows")
    status = gate_status(observed, F.col("baseline_date"), F.col("lower"), F.col("upper"))
    return row.select(
        "load_date",
        observed.alias("observed"),
        "baseline_date",
        "baseline",
        "lower",
        "upper",
        status.alias("status"),
        (status != F.lit("fail")).alias("passed"),
    )


def gate_verdict(
    observed: int,
    day_counts: dict[dt.date, int],
    load_date: dt.date,
    low: Decimal = LOW,
    high: Decimal = HIGH,
    strict: bool = False,
) -> dict:
    """The gate for one load from known per-day fact counts (a small dict
    kept by the warehouse), with the same rules as ``check_volume``;
    ``strict`` compares with the day before D only, as ``volume_bounds``."""
    if strict:
        base_date = load_date - dt.timedelta(days=1)
        base = day_counts.get(base_date, 0)
    else:
        earlier = {d: n for d, n in day_counts.items() if n > 0 and d < load_date}
        base_date = max(earlier) if earlier else None
        base = earlier[base_date] if earlier else 0
    lower, upper = Decimal(base) * low, Decimal(base) * high
    if base_date is None:
        status = "no_baseline"
    else:
        status = "pass" if lower <= observed <= upper else "fail"
    return {
        "load_date": load_date, "observed": observed, "baseline_date": base_date,
        "baseline": base, "lower": lower, "upper": upper, "status": status,
        "passed": status != "fail",
    }


class VolumeGateError(RuntimeError):
    """Raised when a load's volume is outside the accepted range."""

    def __init__(self, load_date, observed, lower, upper):
        super().__init__(
            f"volume gate failed for {load_date}: observed {observed} "
            f"outside [{lower}, {upper}]"
        )
        self.load_date = load_date
        self.observed = observed
        self.lower = lower
        self.upper = upper
