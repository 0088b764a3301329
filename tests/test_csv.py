"""Dated CSV exports and their bulk load."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from helpers import FEED_SCHEMA, d
from tandemhouse.operators import staging
from tandemhouse.plans import files
from tandemhouse.plans.files import load_csv_files
from tandemhouse.sources import csv_feed
from tandemhouse.sources import tables as t

# Made-up export rows for the test.
FEED_CSV = (
    "city,country,description,image_url,last_login,name,native_language,practicing_language,user_id\n"
    'Lyon,France,"Says ""salut"", often",/p/7.jpg,"July 4, 2022",Zoé,French,"English,German",7\n'
    'not provided,Japan,,,"July 03, 2022",Rin,Japanese,,8\n'
)


def write(folder, name, text, zipped=False):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    if zipped:
        with gzip.open(path, "wt", encoding="utf-8") as fh:
            fh.write(text)
    else:
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
    return path


def local(run_dir):
    return run_dir.replace("file:", "")


@pytest.mark.parametrize("zipped", [False, True])
def test_load_two_rows(spark, run_dir, zipped):
    name = "feed_2022-07-05.csv" + (".gz" if zipped else "")
    path = write(local(run_dir), name, FEED_CSV, zipped)
    typed, rejects = load_csv_files(spark, path)
    rows = sorted(typed.collect(), key=lambda r: r.user_id)
    assert [r.user_id for r in rows] == [7, 8]
    assert rows[0].last_login == d("2022-07-04") and rows[1].last_login == d("2022-07-03")
    assert rows[0].description == 'Says "salut", often'
    assert rows[0].practicing_language == "English,German"
    assert rows[1].description is None and rows[1].image_url is None
    assert rows[1].practicing_language is None
    assert {r.feed_date for r in rows} == {d("2022-07-05")}
    assert rejects.count() == 0


def test_header_only_file(spark, run_dir):
    path = write(local(run_dir), "feed_2022-07-05.csv", FEED_CSV.splitlines(True)[0])
    typed, _ = load_csv_files(spark, path)
    assert typed.count() == 0


def test_newline_inside_quotes(spark, run_dir):
    text = FEED_CSV.splitlines(True)[0] + 'Lyon,France,"line one\nline two",/p/7.jpg,"July 4, 2022",Zoé,French,English,7\n'
    path = write(local(run_dir), "feed_2022-07-05.csv", text)
    typed, _ = load_csv_files(spark, path)
    assert typed.first().description == "line one\nline two"


def test_bad_user_id_is_quarantined(spark, run_dir):
    text = FEED_CSV + 'Lyon,France,x,/p/9.jpg,"July 4, 2022",Kim,Korean,English,abc\n'
    path = write(local(run_dir), "feed_2022-07-05.csv", text)
    typed, rejects = load_csv_files(spark, path)
    assert typed.count() == 3
    assert [(r.user_id, r.reason) for r in rejects.collect()] == [("abc", "bad_user_id")]


def test_wrong_field_count_fails_the_file(spark, run_dir):
    text = FEED_CSV + "Lyon,France,too,few\n"
    path = write(local(run_dir), "feed_2022-07-05.csv", text)
    typed, _ = load_csv_files(spark, path)
    with pytest.raises(Exception):
        typed.collect()


def test_export_round_trip_keeps_values(spark, run_dir):
    import datetime as dt

    # Made-up rows with awkward text: commas, quotes, CR/LF, emoji,
    # no-break spaces and outer spaces must survive unchanged.
    values = [
        ("a, b", 'say "hi"', "x\r\ny", "😊", " March 4, 2024 ", "Zoé ", "", None, "1"),
        ("not provided", "", "  lead", "/p.jpg", "March 4, 2024", "名", "A,B", "C", " 2"),
    ]
    rows = [v + (d("2024-03-05"), dt.datetime(2024, 3, 6, 1, 0)) for v in values]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    csv_feed.write_dated_csv(feed, run_dir)
    back = csv_feed.read_feed_csv(spark, run_dir).drop("path")
    want = feed.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in csv_feed.FEED_TEXT_COLUMNS], "feed_date")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    files = csv_feed.exported_files(spark, run_dir).collect()
    assert len(files) == 1 and "2024-03-05" in files[0].path and files[0].records == 2


def test_rewriting_a_date_replaces_its_file(spark, run_dir):
    import datetime as dt

    def export(n):
        rows = [("c", "x", "", "", "March 4, 2024", f"n{i}", "", "", str(i), d("2024-03-05"),
                 dt.datetime(2024, 3, 6)) for i in range(n)]
        csv_feed.write_dated_csv(spark.createDataFrame(rows, FEED_SCHEMA), run_dir)

    export(3)
    export(2)
    files = csv_feed.exported_files(spark, run_dir).collect()
    assert [(f.feed_date, f.records) for f in files] == [(d("2024-03-05"), 2)]


def test_gzip_export_is_really_gzip(spark, run_dir):
    import datetime as dt

    rows = [("c", "x", "", "", "March 4, 2024", "n", "", "", "1", d("2024-03-05"), dt.datetime(2024, 3, 6))]
    csv_feed.write_dated_csv(spark.createDataFrame(rows, FEED_SCHEMA), run_dir, "gzip")
    files = csv_feed.exported_files(spark, run_dir).collect()
    path = files[0].path.replace("file:", "")
    assert path.endswith(".csv.gz")
    with open(path, "rb") as fh:
        assert fh.read(2) == b"\x1f\x8b"


def test_large_export_can_spread_over_files(spark, run_dir):
    import datetime as dt

    rows = [("c", "x", f"d{i}", "", "March 4, 2024", f"n{i}", "", "", str(i), d("2024-03-05"),
             dt.datetime(2024, 3, 6)) for i in range(200)]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    csv_feed.write_dated_csv(feed, run_dir, files_per_date=4)
    files = csv_feed.exported_files(spark, run_dir).collect()
    assert 1 < len(files) <= 4 and sum(f.records for f in files) == 200


def test_feed_load_keeps_rejects(spark, data_dir, run_dir):
    root = f"{data_dir}/sf0.001"
    typed = files.load_feed_csv(spark, root, f"{run_dir}/rejects")
    kept = spark.read.parquet(f"{run_dir}/rejects")
    want = staging.reject_bad_rows(t.feed(spark, root))
    columns = ["feed_date", "user_id", "last_login", "reason"]
    empty_as_null = [F.nullif(c, F.lit("")).alias(c) if c in ("user_id", "last_login") else F.col(c) for c in columns]
    got, want = (sorted(map(str, df.select(*empty_as_null).collect())) for df in (kept, want))
    assert got == want and got
    assert len(got) == typed.filter("user_id is null or last_login is null").count()
