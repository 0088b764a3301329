"""Typing rules of the text feed."""

import datetime as dt

import pytest

from tandemhouse.functions.parsing import parse_last_login, parse_user_id
from tandemhouse.functions.text import language_items, normalize_space, strip_outer


@pytest.mark.parametrize(
    "text, expected",
    [(" 1234", 1234), ("1234", 1234), ("1234#top", None), ("", None), (None, None),
     ("12a", None), ("-5", None), ("99999999999999999999", None), ("0042", 42), ("１２", None)],
)
def test_user_id(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_user_id("s").alias("v")).first()["v"]
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [("March 4, 2024", dt.date(2024, 3, 4)), ("March 04, 2024 ", dt.date(2024, 3, 4)),
     ("march 4, 2024", dt.date(2024, 3, 4)), ("MARCH 4, 2024", dt.date(2024, 3, 4)),
     ("2024-03-04", dt.date(2024, 3, 4)), ("February 30, 2024", None), ("March 4 2024", None),
     ("Mar 4, 2024", None), ("March 4, 24", None), ("2024-3-4", None), ("", None), (None, None),
     ("yesterday", None)],
)
def test_last_login(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_last_login("s").alias("v")).first()["v"]
    assert got == expected


def test_strip_and_normalize(spark):
    row = spark.createDataFrame([("  a b\t\n",)], "s string").select(
        strip_outer("s").alias("stripped"), normalize_space("s").alias("normalized")
    ).first()
    assert row["stripped"] == "a b"
    # normalize-space only treats space, tab, CR and LF as whitespace.
    assert row["normalized"] == " a b"


def test_language_items(spark):
    row = spark.createDataFrame([("English,,French,English",)], "s string").select(
        language_items("s").alias("v")
    ).first()
    assert row["v"] == ["English", "French"]
