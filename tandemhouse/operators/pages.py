"""Extraction from archived crawler pages, as Spark jobs.

The crawler archives every HTTP response (``fetched_pages``): a search
form page with the country and sort choices, then result pages per
country, newest login first, paginated by ``PageArrow`` links. These
operators turn that archive into profile rows and crawl bookkeeping.

Only the HTML scan runs in Python (``mapInArrow``, one pass over the
pages, no shuffle); everything else is column expressions, joins and
windows. The scanning module is shipped to the workers with the task
closure, so nothing has to be installed on them.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandemhouse.functions.dates import local_date
from tandemhouse.functions.parsing import parse_last_login, parse_user_id
from tandemhouse.functions.text import normalize_space, strip_outer
from tandemhouse.operators import html_scan

cloudpickle.register_pickle_by_value(html_scan)

PROFILE_FIELDS = [
    "city", "country", "description", "image_url", "last_login", "name",
    "native_language", "practicing_language", "user_id",
]


def ok_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("http_status") == 200)


def complete_pages(pages: DataFrame) -> DataFrame:
    """Successful responses whose body was not truncated."""
    return ok_pages(pages).filter(F.col("html").contains("</html>"))


def spread_for_parsing(pages: DataFrame) -> DataFrame:
    """Parsing HTML is CPU-bound Python. When the scan gives fewer
    partitions than the cluster has cores (a few large files), deal the
    pages round-robin over the cores; a large archive already scans into
    many partitions and is left as it is, so no shuffle is added there. What
    a stream's next batch holds is not known, so its pages are always dealt."""
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.isStreaming or pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores)
    return pages


def _elem(arr: str, i: int):
    return F.try_element_at(F.col(arr), F.lit(i))


def _joined(arr: str):
    """Stripped items of a text-node array joined by commas ('' if none)."""
    return F.array_join(F.transform(F.col(arr), lambda x: strip_outer(x)), ",")


def extract_profiles(pages: DataFrame) -> DataFrame:
    """One row per listed member of each complete result page.

    ``error`` is ``no_name``, ``no_user_id`` or ``no_country`` when a
    required field is missing (in that order of precedence); absent
    fields are NULL.
    """
    raw = spread_for_parsing(complete_pages(pages).select("page_id", "html")).mapInArrow(
        html_scan.scan_rows, html_scan.ROWS_SCHEMA
    )
    rows = raw.select("page_id", F.explode("rows").alias("r")).select("page_id", "r.*")
    name = strip_outer(_elem("link_texts", 2))
    user_id = F.substring_index(_elem("link_hrefs", 1), "=", -1)
    country = strip_outer(_elem("country_texts", 1))
    out = rows.select(
        "page_id",
        "row_pos",
        F.coalesce(strip_outer(_elem("country_texts", 2)), F.lit("not provided")).alias("city"),
        country.alias("country"),
        F.when(
            F.col("has_description"),
            F.coalesce(normalize_space(_elem("span_texts", 1)), F.lit("")),
        ).alias("description"),
        _elem("img_srcs", 1).alias("image_url"),
        _elem("login_texts", 1).alias("last_login"),
        name.alias("name"),
        _joined("native_texts").alias("native_language"),
        _joined("practicing_texts").alias("practicing_language"),
        user_id.alias("user_id"),
    )
    error = (
        F.when(F.col("name").isNull(), F.lit("no_name"))
        .when(F.col("user_id").isNull(), F.lit("no_user_id"))
        .when(F.col("country").isNull(), F.lit("no_country"))
    )
    return out.withColumn("error", error)


def select_options(pages: DataFrame) -> DataFrame:
    """Country and sort choices of search form pages; for a label repeated
    in one select, the last option wins. Only pages with a select are parsed."""
    forms = ok_pages(pages).filter(F.lower("html").contains("<select"))
    raw = spread_for_parsing(forms.select("page_id", "html")).mapInArrow(
        html_scan.scan_options, html_scan.OPTIONS_SCHEMA
    )
    opts = raw.select("page_id", F.explode("options").alias("o")).select("page_id", "o.*")
    label = F.when(
        F.col("kind") == "sort", F.coalesce(normalize_space(F.col("text")), F.lit(""))
    ).otherwise(F.col("text"))
    opts = opts.select("page_id", "kind", label.alias("label"), "value", "pos", "select_index")
    last = F.max(F.struct("select_index", "pos", "value")).alias("_last")
    return opts.groupBy("page_id", "kind", "label").agg(last).select(
        "page_id", "kind", "label", F.col("_last.value").alias("value"),
        F.col("_last.pos").alias("pos"),
    )


def country_lookup(options: DataFrame, pages: DataFrame) -> DataFrame:
    """Site country id to name; the latest fetched page decides, then the
    greatest position within it."""
    countries = options.filter(F.col("kind") == "country").select(
        "page_id", "label", "pos", F.col("value").try_cast("int").alias("country_id")
    ).filter(F.col("country_id").isNotNull())
    fetched = pages.select("page_id", "fetched_at")
    best = F.max(F.struct("fetched_at", "pos", "label")).alias("_b")
    return (
        countries.join(fetched, "page_id")
        .groupBy("country_id")
        .agg(best)
        .select("country_id", F.col("_b.label").alias("country"))
    )


def search_urls(options: DataFrame, pages: DataFrame, rows_per_page: int = 250) -> DataFrame:
    """One login-date-sorted search request per country of each form page."""
    sort = options.filter((F.col("kind") == "sort") & (F.col("label") == "Login Date")).select(
        "page_id", F.col("value").alias("sort_code")
    )
    countries = options.filter(
        (F.col("kind") == "country") & (F.col("label") != "- All -")
    ).select("page_id", F.col("label").alias("country"), F.col("value").alias("country_value"))
    base = pages.select(
        "page_id", F.regexp_extract("url", r"^([^?#]*/)", 1).alias("_base")
    )
    out = countries.join(sort, "page_id").join(base, "page_id")
    url = F.format_string(
        "%ssearch.asp?selCountry=%s&selOrder=%s&nRows=%d",
        F.col("_base"),
        F.url_encode(F.coalesce(F.col("country_value"), F.lit(""))),
        F.url_encode(F.coalesce(F.col("sort_code"), F.lit(""))),
        F.lit(rows_per_page),
    )
    return out.select(
        "page_id", "country", "country_value", "sort_code",
        F.lit(rows_per_page).cast("int").alias("rows_per_page"), url.alias("url"),
    )


def _query_value(key: str, url: str = "url"):
    """First non-blank, URL-decoded value of a query parameter (the way
    ``parse_qs`` reads a query: blank values are ignored)."""
    query = F.try_parse_url(F.col(url), F.lit("QUERY"))
    raw = F.regexp_extract_all(query, F.lit(f"(?:^|&){key}=([^&]*)"), F.lit(1))
    values = F.filter(F.transform(raw, lambda v: F.try_url_decode(v)), lambda v: v != F.lit(""))
    return F.try_element_at(values, F.lit(1))


def _page_number(url: str):
    """Number of a result page by its URL: 1 if absent, NULL if no number."""
    text = _query_value("Cnt", url)
    return F.when(text.isNull(), 1).otherwise(text.try_cast("int"))


def page_places(pages: DataFrame) -> DataFrame:
    """Country id, page number and page size of each result page, read from
    its URL."""
    path = F.try_parse_url(F.col("url"), F.lit("PATH"))
    query = F.try_parse_url(F.col("url"), F.lit("QUERY"))
    results = ok_pages(pages).filter(
        path.endswith("search.asp") & query.isNotNull() & (query != "")
    )
    return results.select(
        "page_id",
        _query_value("selCountry").try_cast("int").alias("country_id"),
        _page_number("url").alias("page_no"),
        _query_value("nRows").try_cast("int").alias("n_rows"),
    )


def annotate_pages(pages: DataFrame, lookup: DataFrame) -> DataFrame:
    """The place of each result page with its country's name from the
    lookup, else 'undefined'."""
    return page_places(pages).join(lookup, "country_id", "left").select(
        "page_id", "country_id", F.coalesce(F.col("country"), F.lit("undefined")).alias("country"),
        "page_no", "n_rows",
    )


def next_links(pages: DataFrame) -> DataFrame:
    """The pagination link a crawler would follow from each page."""
    return (
        spread_for_parsing(ok_pages(pages).select("page_id", "url", "html"))
        .mapInArrow(html_scan.scan_links, html_scan.LINKS_SCHEMA)
        .filter(F.col("next_url").isNotNull())
    )


def page_ends(pages: DataFrame) -> DataFrame:
    """Per complete page, the login date of its last result row and the link
    a crawler would follow (each NULL if there is none)."""
    return (
        spread_for_parsing(complete_pages(pages).select("page_id", "url", "html"))
        .mapInArrow(html_scan.scan_page_ends, html_scan.ENDS_SCHEMA)
        .select("page_id", parse_last_login("last_login").alias("last_date"), "next_url")
    )


def last_rows(profiles: DataFrame) -> DataFrame:
    """The login dates of :func:`page_ends`, from profiles already extracted."""
    last = F.max(F.struct("row_pos", "last_login")).alias("_l")
    return profiles.groupBy("page_id").agg(last).select(
        "page_id", parse_last_login(F.col("_l.last_login")).alias("last_date")
    )


def next_frontier(pages: DataFrame) -> DataFrame:
    """Pages still to fetch: a page continues while its last row's login is
    on or after its cutoff (fetch day in the scheduler's zone minus 2)."""
    cutoff = pages.select("page_id", F.date_sub(local_date("fetched_at"), 2).alias("cutoff"))
    ends = page_ends(pages).filter("last_date is not null and next_url is not null")
    cont = ends.join(cutoff, "page_id").filter(F.col("last_date") >= F.col("cutoff"))
    fetched = pages.select(F.col("url").alias("next_url")).distinct()
    return (
        cont.join(page_places(pages).select("page_id", "country_id"), "page_id", "left")
        .join(fetched, "next_url", "left_anti")
        .select("page_id", "country_id", "next_url")
    )


def pages_until_cutoff(pages: DataFrame, last: DataFrame) -> DataFrame:
    """Per crawl day and country, the result pages up to and including the
    first whose last row crosses the cutoff (only the latest fetch of each
    URL within a crawl counts). ``last`` has the login date of each page's
    last row, as :func:`page_ends` gives it."""
    fetched = pages.select(
        "page_id", "url", "fetched_at", local_date("fetched_at").alias("crawl_date")
    )
    ann = page_places(pages).join(fetched, "page_id")
    latest = ann.groupBy("crawl_date", "url").agg(F.max("fetched_at").alias("fetched_at"))
    ann = ann.join(latest, ["crawl_date", "url", "fetched_at"], "left_semi")
    ann = ann.join(last.select("page_id", "last_date"), "page_id", "left").withColumn(
        "crosses",
        F.coalesce(F.col("last_date") < F.date_sub("crawl_date", 2), F.lit(True)),
    )
    # A crawl's pages of one country: bounded by the pages of one crawl.
    w = Window.partitionBy("crawl_date", "country_id").orderBy("page_no").rangeBetween(
        Window.unboundedPreceding, -1
    )
    earlier = F.max(F.col("crosses").cast("int")).over(w)
    return ann.withColumn("_earlier", earlier).filter(
        F.coalesce(F.col("_earlier"), F.lit(0)) == 0
    ).select("page_id", "crawl_date", "country_id", "page_no", "crosses")


def crawl_coverage(pages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per crawl day and country, how far the crawler got: ``cutoff`` (members
    there no longer logged in lately), ``end`` (no further page), ``stopped``
    or ``missing``; the unbroken run of pages from the first, and the distinct
    members on them."""
    ends = page_ends(pages)
    fetched = pages.select("page_id", "fetched_at")
    latest = F.max(F.struct("fetched_at", "page_id")).alias("latest")
    crawl = ["crawl_date", "country_id"]
    numbered = (
        pages_until_cutoff(pages, ends).filter("page_no >= 1").join(fetched, "page_id")
        .groupBy(*crawl, "page_no").agg(latest)
        .select(*crawl, "page_no", F.col("latest.page_id").alias("page_id"))
    )
    # The pages of one crawl of a country; without a gap, number and rank agree.
    w = Window.partitionBy(*crawl).orderBy("page_no")
    unbroken = numbered.withColumn("rank", F.row_number().over(w)).filter("page_no = rank").drop("rank")

    listed = extract_profiles(pages.join(unbroken, "page_id", "left_semi"))
    members = (
        unbroken.join(listed.select("page_id", parse_user_id("user_id").alias("member")), "page_id")
        .groupBy(*crawl).agg(F.count_distinct("member").alias("members"))
    )
    further = F.coalesce(_page_number("next_url") > F.col("page_no"), F.lit(True))
    status = (
        F.when(F.col("last_date") < F.date_sub("crawl_date", 2), "cutoff")
        .when(F.col("complete") & (F.col("next_url").isNull() | ~further), "end")
        .otherwise("stopped")
    )
    reached = (
        unbroken.groupBy(*crawl).agg(F.max(F.struct("page_no", "page_id")).alias("last"))
        .select(*crawl, "last.*")
        .join(ends.withColumn("complete", F.lit(True)), "page_id", "left")
        .withColumn("complete", F.coalesce("complete", F.lit(False)))
        .select(*crawl, "page_no", status.alias("status"))
    )
    # One date per day of crawling reaches the driver.
    dates = [r[0] for r in pages.select(local_date("fetched_at")).distinct().collect()]
    days = F.array(*map(F.lit, dates)).cast("array<date>")
    return (
        lookup.withColumn("crawl_date", F.explode(days))
        .join(reached, crawl, "left").join(members, crawl, "left")
        .select(
            *crawl, "country", F.coalesce("status", F.lit("missing")).alias("status"),
            F.coalesce("page_no", F.lit(0)).alias("pages"), F.coalesce("members", F.lit(0)).alias("members"),
        )
    )


def extraction_errors(profiles: DataFrame) -> DataFrame:
    return (
        profiles.filter(F.col("error").isNotNull())
        .groupBy("page_id", "error")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def page_country_mismatch(profiles: DataFrame, annotated: DataFrame) -> DataFrame:
    rows = profiles.filter(F.col("error").isNull())
    return rows.join(annotated.select("page_id", F.col("country").alias("page_country")), "page_id").filter(
        F.col("country") != F.col("page_country")
    ).select("page_id", "row_pos", "user_id", F.col("country").alias("row_country"), "page_country")


def page_fetch_report(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    fetched = pages.select(
        "page_id", "url", "http_status", "html", local_date("fetched_at").alias("crawl_date")
    )
    per_day = fetched.groupBy("crawl_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("http_status") != 200, F.lit(1))).alias("error_pages"),
        F.count(
            F.when((F.col("http_status") == 200) & ~F.col("html").contains("</html>"), F.lit(1))
        ).alias("truncated_pages"),
    )
    refetched = (
        fetched.groupBy("crawl_date", "url").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .groupBy("crawl_date").agg(F.count(F.lit(1)).alias("refetched_urls"))
    )
    rows = (
        profiles.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"))
        .join(fetched.select("page_id", "crawl_date"), "page_id")
        .groupBy("crawl_date").agg(F.sum("n").alias("result_rows"))
    )
    out = per_day.join(refetched, "crawl_date", "left").join(rows, "crawl_date", "left")
    return out.select(
        "crawl_date",
        F.col("pages").cast("bigint"),
        F.col("error_pages").cast("bigint"),
        F.col("truncated_pages").cast("bigint"),
        F.coalesce(F.col("refetched_urls"), F.lit(0)).cast("bigint").alias("refetched_urls"),
        F.coalesce(F.col("result_rows"), F.lit(0)).cast("bigint").alias("result_rows"),
    )


def crawl_rows(kept: DataFrame, profiles: DataFrame) -> DataFrame:
    """Complete rows of the kept pages as feed text, dated the day before
    their crawl (the crawl of day L exports feed date L - 1)."""
    rows = profiles.filter(F.col("error").isNull()).join(
        kept.select("page_id", "crawl_date"), "page_id"
    )
    return rows.select(
        *PROFILE_FIELDS, F.date_sub("crawl_date", 1).alias("feed_date")
    )
