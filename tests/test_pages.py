"""Extraction from archived pages, on made-up pages."""

import datetime as dt

import pytest

from helpers import d
from tandemhouse.operators import pages as pg

PAGE_SCHEMA = "page_id bigint, url string, fetched_at timestamp, http_status int, html string"
URL = "https://example.org/search.asp?selCountry=11&nRows=250&Cnt=2"

# Made-up search form and result page for the test.
FORM = """<html><body><form>
<select id="selCountry">
  <option value="null">- All -</option><option value="11">France</option><option value="12">Japan</option>
</select>
<select name="selOrder"><option value="1">Name</option><option value="4"> Login  Date </option></select>
</form></body></html>"""

ROW = """<tr>
  <td class="userdata">
    <a href="MemberInfo.asp?id=7"> <img src="/p/7.jpg"></a><a href="MemberInfo.asp?id=7"> Zo&eacute; </a>
    <small><font>July 4, 2022</font></small></td>
  <td data-th="Country(City)"><table><tr><td><div>France<br>Lyon</div></td></tr></table></td>
  <td data-th="Native Language"><table><tr><td><div>French</div></td></tr></table></td>
  <td data-th="Practicing Language"><table><tr><td><div>English<br> German</div></td></tr></table></td>
  <td data-th="Description"><span> Says  "salut", often<br>second line</span></td>
</tr>"""

ARROWS = """<a class="PageArrow" href="search.asp?selCountry=11&amp;Cnt=1">Back</a>
<a class="PageArrow" href="search.asp?selCountry=11&amp;Cnt=3">Next</a>"""


def page(body, arrows=ARROWS):
    return f'<html><body><table class="TblSrchResults">{body}</table>{arrows}</body></html>'


def frame(spark, *pages):
    rows = [
        (i + 1, url, dt.datetime(2022, 7, 6, 1, 0), 200, html)
        for i, (url, html) in enumerate(pages)
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def extract(spark, html, url=URL):
    return pg.extract_profiles(frame(spark, (url, html))).orderBy("row_pos").collect()


def test_result_row_fields(spark):
    [r] = extract(spark, page(ROW))
    assert (r.city, r.country, r.image_url, r.last_login, r.name) == (
        "Lyon", "France", "/p/7.jpg", "July 4, 2022", "Zoé")
    assert (r.native_language, r.practicing_language, r.user_id) == ("French", "English,German", "7")
    assert r.description == 'Says "salut", often'
    assert r.error is None and r.row_pos == 1


@pytest.mark.parametrize(
    "old, new, field, value",
    [
        ("France<br>Lyon", "France", "city", "not provided"),
        (' <img src="/p/7.jpg">', " ", "image_url", None),
        ("<div>French</div>", "", "native_language", ""),
        ('<td data-th="Description"><span> Says  "salut", often<br>second line</span></td>', "",
         "description", None),
        ('<span> Says  "salut", often<br>second line</span>', "plain", "description", ""),
    ],
)
def test_missing_parts(spark, old, new, field, value):
    [r] = extract(spark, page(ROW.replace(old, new)))
    assert getattr(r, field) == value
    assert r.error is None


def test_single_name_link_is_an_error(spark):
    html = page(ROW.replace('<a href="MemberInfo.asp?id=7"> <img src="/p/7.jpg"></a>', '<img src="/p/7.jpg">'))
    [r] = extract(spark, html)
    assert r.error == "no_name" and r.name is None and r.user_id == "7"


def test_missing_country_is_an_error(spark):
    [r] = extract(spark, page(ROW.replace("<div>France<br>Lyon</div>", "")))
    assert r.error == "no_country" and r.country is None


def test_empty_table_and_tbody(spark):
    assert extract(spark, page("")) == []
    # Rows wrapped in tbody are not direct children of the results table.
    assert extract(spark, page(f"<tbody>{ROW}</tbody>")) == []


def test_truncated_and_error_pages_are_skipped(spark):
    pages = frame(spark, (URL, page(ROW)[:-20]))
    assert pg.extract_profiles(pages).count() == 0
    bad = spark.createDataFrame([(1, URL, dt.datetime(2022, 7, 6), 503, page(ROW))], PAGE_SCHEMA)
    assert pg.extract_profiles(bad).count() == 0


def test_unclosed_cells_and_rows(spark):
    html = page(ROW.replace("</td>", "").replace("</tr>", "") + ROW.replace("id=7", "id=8"))
    rows = extract(spark, html)
    assert [r.user_id for r in rows] == ["7", "8"]
    assert rows[0].country == "France" and rows[0].practicing_language == "English,German"


def test_next_link_and_annotation(spark):
    fetched = frame(spark, ("https://example.org/search.asp", FORM), (URL, page(ROW)))
    links = {r.page_id: r.next_url for r in pg.next_links(fetched).collect()}
    assert links == {2: "https://example.org/search.asp?selCountry=11&Cnt=3"}
    options = pg.select_options(fetched)
    lookup = pg.country_lookup(options, fetched)
    assert {(r.country_id, r.country) for r in lookup.collect()} == {(11, "France"), (12, "Japan")}
    [a] = pg.annotate_pages(fetched, lookup).collect()
    assert (a.page_id, a.country_id, a.country, a.page_no, a.n_rows) == (2, 11, "France", 2, 250)


def test_no_arrows_gives_no_link(spark):
    assert pg.next_links(frame(spark, (URL, page(ROW, arrows="")))).count() == 0


def test_select_options_and_search_urls(spark):
    fetched = frame(spark, ("https://example.org/search.asp", FORM))
    opts = {(r.kind, r.label, r.value, r.pos) for r in pg.select_options(fetched).collect()}
    assert opts == {
        ("country", "- All -", "null", 1), ("country", "France", "11", 2),
        ("country", "Japan", "12", 3), ("sort", "Name", "1", 1), ("sort", "Login Date", "4", 2),
    }
    urls = pg.search_urls(pg.select_options(fetched), fetched).collect()
    assert sorted(r.country for r in urls) == ["France", "Japan"]
    for r in urls:
        assert r.url.startswith("https://example.org/search.asp?")
        assert "selOrder=4" in r.url and "nRows=250" in r.url and f"selCountry={r.country_value}" in r.url


def test_repeated_label_keeps_last_option(spark):
    form = FORM.replace('<option value="12">Japan</option>', '<option value="12">Japan</option><option value="13">France</option>')
    opts = pg.select_options(frame(spark, ("https://example.org/search.asp", form)))
    france = [r for r in opts.collect() if r.label == "France"]
    assert [(r.value, r.pos) for r in france] == [("13", 4)]


@pytest.mark.parametrize("fetched_day, continues", [(6, True), (7, False)])
def test_frontier_cutoff(spark, fetched_day, continues):
    # Fetched at 09:00 in the scheduler's zone, so the cutoff is that day minus two.
    rows = [(1, URL, dt.datetime(2022, 7, fetched_day, 1, 0), 200, page(ROW))]
    fetched = spark.createDataFrame(rows, PAGE_SCHEMA)
    frontier = pg.next_frontier(fetched).collect()
    assert bool(frontier) == continues


def test_pages_until_cutoff_keeps_first_crossing_page(spark):
    def url(n):
        return f"https://example.org/search.asp?selCountry=11&nRows=250&Cnt={n}"

    def with_login(text):
        return page(ROW.replace("July 4, 2022", text))

    fetched = frame(
        spark,
        (url(1), with_login("July 5, 2022")),
        (url(2), with_login("July 3, 2022")),
        (url(3), with_login("July 2, 2022")),
    )
    for last in (pg.page_ends(fetched), pg.last_rows(pg.extract_profiles(fetched))):
        kept = pg.pages_until_cutoff(fetched, last).collect()
        assert {(r.page_no, r.crosses) for r in kept} == {(1, False), (2, True)}
        assert all(r.crawl_date == d("2022-07-06") for r in kept)


@pytest.mark.parametrize(
    "logins, arrow_to, status, pages, members",
    [
        # Page number to the login on it, all one member.
        ({1: "July 5, 2022", 2: "July 3, 2022", 3: "July 2, 2022"}, 9, "cutoff", 2, 1),
        ({1: "July 5, 2022", 2: "July 5, 2022"}, 1, "end", 2, 1),
        ({1: "July 5, 2022", 2: "July 5, 2022"}, None, "end", 2, 1),
        ({1: "July 5, 2022", 2: "July 5, 2022"}, 3, "stopped", 2, 1),
        ({1: "July 5, 2022", 3: "July 5, 2022"}, 4, "stopped", 1, 1),
        ({2: "July 5, 2022"}, 3, "missing", 0, 0),
    ],
)
def test_crawl_coverage(spark, logins, arrow_to, status, pages, members):
    url = "https://example.org/search.asp?selCountry=11&nRows=250&Cnt="
    arrows = f'<a class="PageArrow" href="search.asp?selCountry=11&amp;Cnt={arrow_to}">Go</a>' if arrow_to else ""
    results = [(f"{url}{n}", page(ROW.replace("July 4, 2022", text), arrows)) for n, text in logins.items()]
    fetched = frame(spark, ("https://example.org/search.asp", FORM), *results)
    lookup = pg.country_lookup(pg.select_options(fetched), fetched)
    rows = {r.country: tuple(r) for r in pg.crawl_coverage(fetched, lookup).collect()}
    assert rows == {
        "France": (d("2022-07-06"), 11, "France", status, pages, members),
        "Japan": (d("2022-07-06"), 12, "Japan", "missing", 0, 0),
    }


@pytest.mark.parametrize(
    "query, page_no, n_rows",
    [("selCountry=11&Cnt=&Cnt=3", 3, None), ("selCountry=11&Cnt=2&Cnt=5", 2, None),
     ("selCountry=11&nRows=%3240", 1, 240), ("selCountry=11&Cnt=x", None, None)],
)
def test_query_values_read_like_parse_qs(spark, query, page_no, n_rows):
    fetched = frame(spark, (f"https://example.org/search.asp?{query}", page(ROW)))
    lookup = spark.createDataFrame([(11, "France")], "country_id int, country string")
    [a] = pg.annotate_pages(fetched, lookup).collect()
    assert (a.country, a.page_no, a.n_rows) == ("France", page_no, n_rows)


def test_crawl_feed_rows_follow_the_cutoff(spark, data_dir, run_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tandemhouse.plans import crawl

    root = f"{data_dir}/sf0.01"
    rows, kept, profiles = crawl.crawl_feed_rows(spark, root, run_dir)
    crawl_days = {r.crawl_date for r in kept.select("crawl_date").distinct().collect()}
    feed_days = {r.feed_date for r in rows.select("feed_date").distinct().collect()}
    assert feed_days == {c - dt.timedelta(days=1) for c in crawl_days}
    complete = profiles.filter(F.col("error").isNull()).join(kept.select("page_id"), "page_id")
    assert rows.count() == complete.count()
    # Within a crawl and country, no kept page comes after a crossing page.
    w = Window.partitionBy("crawl_date", "country_id").orderBy("page_no")
    after = kept.withColumn("prev_crossed", F.lag("crosses").over(w)).filter(F.col("prev_crossed"))
    assert after.count() == 0
