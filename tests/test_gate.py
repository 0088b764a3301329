"""The day-over-day volume gate at its boundaries."""

import datetime as dt
from decimal import Decimal

import pytest

from helpers import d
from tandemhouse.operators import quality
from tandemhouse.sources.tables import FACT_SCHEMA

P, D = d("2024-03-01"), d("2024-03-02")


@pytest.mark.parametrize(
    "baseline, observed, status",
    [
        (100, 89, "fail"),
        (100, 90, "pass"),
        (100, 110, "pass"),
        (100, 111, "fail"),
        (15, 13, "fail"),  # the lower bound is 13.5
        (15, 14, "pass"),
        (0, 5, "no_baseline"),
        (0, 0, "no_baseline"),
    ],
)
def test_gate_verdict(baseline, observed, status):
    counts = {P: baseline} if baseline else {}
    verdict = quality.gate_verdict(observed, counts, D)
    assert verdict["status"] == status
    assert verdict["passed"] == (status != "fail")


def test_bounds_are_exact_decimals():
    v = quality.gate_verdict(0, {P: 15}, D)
    assert (v["lower"], v["upper"]) == (Decimal("13.5"), Decimal("16.5"))
    v = quality.gate_verdict(0, {P: 100}, D)
    assert (v["lower"], v["upper"]) == (Decimal("90.0"), Decimal("110.0"))


def test_baseline_is_latest_earlier_day_with_rows():
    v = quality.gate_verdict(10, {d("2024-02-20"): 10, P - dt.timedelta(days=5): 50}, D)
    assert v["baseline_date"] == P - dt.timedelta(days=5)


@pytest.mark.parametrize("baseline, observed, status", [(100, 89, "fail"), (100, 90, "pass"),
                                                        (100, 110, "pass"), (100, 111, "fail"),
                                                        (15, 13, "fail"), (0, 5, "no_baseline")])
def test_check_volume_frame(spark, baseline, observed, status):
    facts = spark.createDataFrame([(i, P) for i in range(baseline)], FACT_SCHEMA)
    logins = spark.createDataFrame([(i, D) for i in range(observed)], "user_id bigint, last_login date")
    row = quality.check_volume(
        quality.batch_volume(logins, D), quality.volume_bounds(facts, D)
    ).first()
    assert row["status"] == status
    assert row["observed"] == observed
    assert row["baseline"] == baseline
    assert row["lower"] == Decimal(baseline) * Decimal("0.9")


def test_distinct_members_not_rows_are_observed(spark):
    facts = spark.createDataFrame([(i, P) for i in range(100)], FACT_SCHEMA)
    # 120 staged rows but 100 distinct members: passes on distinct members.
    logins = spark.createDataFrame([(i % 100, D) for i in range(120)], "user_id bigint, last_login date")
    vol = quality.batch_volume(logins, D).first()
    assert (vol["staged_rows"], vol["distinct_users"]) == (120, 100)
    row = quality.check_volume(quality.batch_volume(logins, D), quality.volume_bounds(facts, D)).first()
    assert row["status"] == "pass"


def test_strict_rule_uses_the_day_before_only():
    # Facts on an earlier day but none on the day before D: strict bounds are 0..0.
    v = quality.gate_verdict(5, {d("2024-02-27"): 100}, D, strict=True)
    assert (v["baseline"], v["status"]) == (0, "fail")
    v = quality.gate_verdict(0, {}, D, strict=True)
    assert v["status"] == "pass"


def test_raw_row_count_option(spark):
    facts = spark.createDataFrame([(i, P) for i in range(100)], FACT_SCHEMA)
    logins = spark.createDataFrame([(i % 100, D) for i in range(120)], "user_id bigint, last_login date")
    row = quality.check_volume(
        quality.batch_volume(logins, D), quality.volume_bounds(facts, D), distinct=False
    ).first()
    assert (row["observed"], row["status"]) == (120, "fail")
    strict = quality.volume_bounds(facts.filter("login_date < '2024-03-01'"), D, strict=True).first()
    assert (strict["baseline_date"], strict["baseline"]) == (P, 0)
