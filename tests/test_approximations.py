"""Estimates and page reports, against exact counts in Python."""

from collections import Counter, defaultdict
from datetime import UTC, date, timedelta

from tandemhouse.operators.analytics import member_last_login
from tandemhouse.plans import crawl, feed_queries, reports
from tandemhouse.sources import tables

SHANGHAI = timedelta(hours=8)


def test_members_per_day_and_country(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    latest = feed_queries.parse_profiles(spark, root).select("feed_date", "country", "user_id").collect()
    days, countries = defaultdict(set), defaultdict(set)
    for r in latest:
        for groups, key in ((days, (r.feed_date,)), (countries, (r.feed_date, r.country))):
            groups[key] |= {r.user_id} - {None}
    for job, exact in ((feed_queries.approx_daily_members, days), (feed_queries.approx_country_members, countries)):
        found = {tuple(r)[:-1]: r.approx_users for r in job(spark, root).collect()}
        assert set(found) == set(exact) and found
        assert all(abs(found[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_inactivity_quantiles(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    last = member_last_login(tables.facts(spark, root), tables.dimension(spark, root)).collect()
    current = {r.user_id for r in tables.dimension(spark, root).where("is_current").select("user_id").collect()}
    days = [(date(2024, 2, 29) - r.last_login).days for r in last if r.last_login and r.user_id in current]
    found = {r.q: r.days for r in reports.approx_inactivity_quantiles(spark, root).collect()}
    assert set(found) == {0.5, 0.9, 0.99}
    for q, value in found.items():
        assert value in days
        assert sum(d < value for d in days) / len(days) <= q + 0.01
        assert sum(d <= value for d in days) / len(days) >= q - 0.01


def test_page_reports(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    pages = spark.read.parquet(f"{root}/fetched_pages.parquet").collect()
    rows = crawl.extract_profiles(spark, root).collect()
    day = {p.page_id: (p.fetched_at.astimezone(UTC) + SHANGHAI).date() for p in pages}
    fetches = Counter((day[p.page_id], p.url) for p in pages)
    expected = {
        d: (
            sum(day[p.page_id] == d for p in pages),
            sum(day[p.page_id] == d and p.http_status != 200 for p in pages),
            sum(day[p.page_id] == d and p.http_status == 200 and "</html>" not in p.html for p in pages),
            sum(n > 1 for (when, _), n in fetches.items() if when == d),
            sum(day[r.page_id] == d for r in rows),
        )
        for d in set(day.values())
    }
    assert {r[0]: tuple(r)[1:] for r in crawl.page_fetch_report(spark, root).collect()} == expected

    errors = Counter((r.page_id, r.error) for r in rows if r.error is not None)
    assert {tuple(r)[:2]: r.rows for r in crawl.extraction_errors(spark, root).collect()} == errors

    asked = {r.page_id: r.country for r in crawl.annotate_pages(spark, root).collect()}
    strangers = {
        (r.page_id, r.row_pos, r.user_id, r.country, asked[r.page_id])
        for r in rows
        if r.error is None and r.country and asked.get(r.page_id) and r.country != asked[r.page_id]
    }
    assert {tuple(r) for r in crawl.page_country_mismatch(spark, root).collect()} == strangers
