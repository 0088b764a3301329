"""The login forecast, against who really came back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tandemhouse.operators.forecast import login_forecast
from tandemhouse.operators.staging import parse_profiles
from tandemhouse.sources import tables

DAY = dt.date(2024, 3, 23)
SCHEMA = "user_id long, feed_date date, last_login date"


def feed_row(user, before, exported_after=1):
    """A login so many days before the forecast, exported a day later."""
    login = DAY - dt.timedelta(days=before)
    return user, login + dt.timedelta(days=exported_after), login


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_members_who_come_back_rank_higher(spark, data_dir, scale):
    rows = parse_profiles(tables.feed(spark, f"{data_dir}/{scale}"))
    week = F.date_diff("last_login", F.lit(DAY)).between(1, 7)
    back = {r.user_id for r in rows.where(week).select("user_id").distinct().collect()}
    found = {r.user_id: r.probability for r in login_forecast(rows, DAY).collect()}
    yes = [p for u, p in found.items() if u in back]
    no = [p for u, p in found.items() if u not in back]
    better = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert better >= 0.75 * len(yes) * len(no)
    assert abs(sum(found.values()) / len(found) - len(yes) / len(found)) < 0.05


def test_later_and_repeated_rows_change_nothing(spark):
    # Even members come every day; odd ones came once, 10 to 21 days ago.
    rows = [feed_row(u, b) for u in range(0, 40, 2) for b in range(1, 22)]
    rows += [feed_row(u, 10 + u // 2 % 12) for u in range(1, 40, 2)]
    later = [feed_row(u, -2) for u in range(0, 50, 3)] + [feed_row(u, 3, 9) for u in range(0, 50, 2)]
    odd = [(None, DAY, DAY), (99, DAY, None), (98, None, DAY)]
    one = login_forecast(spark.createDataFrame(rows, SCHEMA), DAY)
    two = login_forecast(spark.createDataFrame(rows * 2 + later + odd, SCHEMA), str(DAY))
    found = {r.user_id: r.probability for r in one.collect()}
    assert found == {r.user_id: r.probability for r in two.collect()} and set(found) == {r[0] for r in rows}
    assert all(0 <= p <= 1 for p in found.values())
    assert found[0] > 0.9 and found[1] < 0.1


def test_without_history(spark):
    assert login_forecast(spark.createDataFrame([], SCHEMA), DAY).collect() == []
    new = spark.createDataFrame([feed_row(1, 1)], SCHEMA)
    assert [tuple(r) for r in login_forecast(new, DAY).collect()] == [(1, 0.5)]
