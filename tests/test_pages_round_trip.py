"""Rows rendered into result pages and extracted back come out unchanged."""

import datetime as dt
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tandemhouse.operators import pages as pg
from tandemhouse.operators import staging
from tandemhouse.sources import tables as t


def esc(c):
    """HTML-escape a text column."""
    out = F.regexp_replace(c, "&", "&amp;")
    out = F.regexp_replace(out, "<", "&lt;")
    return F.regexp_replace(out, ">", "&gt;")


def divs(c):
    """A language list as one div with a line break between items."""
    return F.concat(F.lit("<div>"), F.array_join(F.transform(F.split(esc(c), ","), lambda x: x), "<br>"), F.lit("</div>"))


def render_rows(rows):
    """One result-table row per member, in the site's markup."""
    city = F.when(F.col("city") == "not provided", F.lit("")).otherwise(F.concat(F.lit("<br>"), esc(F.col("city"))))
    return rows.select(
        "page", "pos",
        F.concat(
            F.lit('<tr>\n  <td class="userdata">\n    <a href="MemberInfo.asp?id='), F.col("user_id").cast("string"),
            F.lit('"> <img src="'), esc(F.col("image_url")), F.lit('"></a><a href="MemberInfo.asp?id='),
            F.col("user_id").cast("string"), F.lit('">'), esc(F.col("name")), F.lit("</a>\n    <small><font>"),
            F.col("login_text"), F.lit("</font></small></td>\n"),
            F.lit('  <td data-th="Country(City)"><table><tr><td><div>'), esc(F.col("country")), city,
            F.lit("</div></td></tr></table></td>\n"),
            F.lit('  <td data-th="Native Language"><table><tr><td>'), divs(F.col("native_language")),
            F.lit("</td></tr></table></td>\n"),
            F.lit('  <td data-th="Practicing Language"><table><tr><td>'), divs(F.col("practicing_language")),
            F.lit("</td></tr></table></td>\n"),
            F.lit('  <td data-th="Description"><span>'), esc(F.col("description")), F.lit("</span></td>\n</tr>"),
        ).alias("tr"),
    )


def test_render_then_extract_round_trip(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    # Complete, distinct member rows of one export, newest login first.
    src = (
        staging.parse_profiles(t.feed(spark, root))
        .filter(F.col("feed_date") == "2024-03-10")
        .dropna(subset=["user_id", "last_login", "name", "country", "native_language",
                        "practicing_language", "description", "image_url", "city"])
        .dropDuplicates(["user_id"])
        .withColumn("login_text", F.date_format("last_login", "MMMM d, yyyy"))
    )
    ordered = src.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("last_login").desc(), "user_id")))
    rows = ordered.withColumn("page", F.floor((F.col("rank") - 1) / 7)).withColumn(
        "pos", (F.col("rank") - 1) % 7 + 1)
    trs = render_rows(rows)
    pages_df = trs.groupBy("page").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "tr"))), lambda x: x["tr"]), "\n").alias("body")
    ).select(
        (F.col("page") + 1).cast("bigint").alias("page_id"),
        F.concat(F.lit("https://example.org/search.asp?selCountry=1&nRows=7&Cnt="), (F.col("page") + 1).cast("string")).alias("url"),
        F.lit(dt.datetime(2024, 3, 10, 1, 0)).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.concat(F.lit('<html><body><table class="TblSrchResults">'), F.col("body"), F.lit("</table></body></html>")).alias("html"),
    )
    got = pg.extract_profiles(pages_df)
    assert got.filter(F.col("error").isNotNull()).count() == 0
    back = got.select(
        (F.col("page_id") - 1).alias("page"), F.col("row_pos").alias("pos"), "city", "country", "description",
        "image_url", F.col("last_login").alias("login_text"), "name", "native_language", "practicing_language",
        F.col("user_id").cast("bigint").alias("user_id"),
    )
    want = rows.select(
        "page", "pos", "city", "country", "description", "image_url", "login_text", "name",
        "native_language", "practicing_language", "user_id",
    )
    # The feed's text is already whitespace-normalised, which is exactly
    # what extraction yields, so source rows compare unchanged.
    want_rows = Counter(tuple(r) for r in want.collect())
    back_rows = Counter(tuple(r) for r in back.collect())
    assert sum(want_rows.values()) > 20
    assert back_rows == want_rows, (list((back_rows - want_rows))[:3], list((want_rows - back_rows))[:3])
