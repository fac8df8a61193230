"""Test extraction from stored pages. All pages, including malformed ones, are synthetic."""

from __future__ import annotations

import statistics

from tallywell.plans.web import geocoding, pages, places, queries, vacancies
from tallywell.plans.web.vacancies import MISSING
from tallywell.sources.datasets import Datasets
from tests.brute_force import find_connected_components, find_pairs_within_distance
from tests.support import assert_rows_match, at, create_df, write_dataset

JOB = "https://jobs.example/job/"
PLACE = "https://places.example/place/"
JOB_LIST = pages.JOB_LISTS.prefix
PLACE_LIST = pages.PLACE_LISTS.prefix


def make_fetched_pages(*rows):
    """Build stored page rows with sequential IDs from ``(url, day of July, html)`` tuples."""
    return [
        (n, url, at(f"2025-07-0{d}"), html) for n, (url, d, html) in enumerate(rows)
    ]


def links(link_type, *urls):
    return "".join(f'<a class="{link_type}-link" href="{url}">x</a>' for url in urls)


def test_crawl_frontier_uses_latest_successful_fetch(spark):
    html = '<a class="job-link">none</a>' + links(
        "job", f"{JOB}1?a&amp;b", f"{JOB}2", f"{JOB}2"
    )
    rows = make_fetched_pages(
        (JOB_LIST, 2, links("job", "lost the tie")),
        (JOB_LIST, 2, html + links("place", "wrong site")),
        (JOB_LIST, 1, links("job", "older")),
        (JOB_LIST, 3, None),
        (f"{JOB}1?a&b", 1, links("job", "not a list")),
        (f"{JOB}2", 1, None),
        (PLACE_LIST, 1, links("place", JOB_LIST)),
    )
    expected = [
        (JOB_LIST, 1, f"{JOB}1?a&b", True),
        (JOB_LIST, 2, f"{JOB}2", False),
        (JOB_LIST, 3, f"{JOB}2", False),
        (PLACE_LIST, 1, JOB_LIST, True),
    ]
    assert_rows_match(
        pages.crawl_frontier(create_df(spark, rows, "stored_pages")), expected
    )


def test_vacancy_extraction_applies_fallbacks_and_is_idempotent(spark, store, tmp_path):
    full_html = """<link rel=canonical href=/1><H1 CLASS='job-title'> Cook &amp; baker </H1>
        <span class=pay>decoy</span><div class=pay-box><div></div>
        <span class=pay>90&nbsp;000 ₽&nbsp;<span>до вычета налогов</span> *</span></div>
        <div class=employer><p>Mill</p></div><a class=city><span>Town</span></a>
        <div class=job-body><div><p>one</p></div><p><b>two</b></p></div>
        <p class=posted>on <span>5 July ₽</span><span>*</span></p>"""
    partial_html = (
        "<div class=employer><p>Mill<p>Village</div><div class=job-body><p>one</div><p>"
    )
    rows = make_fetched_pages(
        (JOB_LIST, 1, links("job", *(f"{JOB}{n}" for n in (1, 1, 2, 3, 4)))),
        (f"{JOB}1", 1, full_html),
        (f"{JOB}2", 1, partial_html),
        (f"{JOB}3", 1, "<![<h1"),
        (f"{JOB}unlinked", 1, full_html),
    )
    write_dataset(tmp_path, "stored_pages", rows)
    for _ in range(2):
        records = vacancies.run_vacancy_extraction(
            Datasets(spark, str(tmp_path)), store
        )
    expected = [
        (f"{JOB}1", "Cook & baker", "90 000 ₽", "Town", "two", "5 July", "/1"),
        (f"{JOB}2", MISSING, MISSING, "Village", MISSING, MISSING, None),
        (f"{JOB}3", *[MISSING] * 5, None),
    ]
    assert_rows_match(records, expected)


def test_place_cards_pair_days_with_hours_or_are_skipped(spark, store, tmp_path):
    fields = [
        ("day", "Mon"),
        ("day", "Tue"),
        ("hours", "9–5"),
        ("hours", ""),
        ("address", "Main 1"),
    ]
    fields += [
        ("stop-name", "Park"),
        ("stop-distance", "80 m"),
        ("review", "ok"),
        ("review", ""),
    ]
    rows = make_fetched_pages(
        (PLACE_LIST, 1, links("place", *(f"{PLACE}{n}" for n in (1, 2, 3)))),
        (
            f"{PLACE}1",
            1,
            "".join(f"<div class={name}>{text}</div>" for name, text in fields),
        ),
        (f"{PLACE}2", 1, "<b class=stop-name>Park</b>"),
        (f"{PLACE}3", 1, "<b class=day>Mon</b>"),
    )
    write_dataset(tmp_path, "stored_pages", rows)
    now = at("2025-08-01 12:00")
    expected = [
        (
            f"{PLACE}1",
            "Main 1",
            "Mon : 9–5\nTue : ",
            "Park  80 m",
            ["ok", ""],
            [],
            [],
            now,
        ),
        (f"{PLACE}2", "", "", None, [], [], [], now),
    ]
    records = places.run_place_harvest(Datasets(spark, str(tmp_path)), store, now)
    assert_rows_match(records, expected)
    assert_rows_match(store.load("skipped_cards"), [(f"{PLACE}3", 1, 0)])


def test_geocode_requires_both_latitude_and_longitude(spark):
    images = {
        "a 1": "?center=56.3%2C-44&amp;zoom=1",
        "b": "?center=1.5%2C2",
        "c": "?center=1%2Cno",
    }
    images |= {"d": "?center=7&zoom=1", "e": "1%2C2"}
    tag = '<meta content="{}" itemprop=image>'
    rows = make_fetched_pages(
        *((geocoding.MAP_PREFIX + a, 1, tag.format(url)) for a, url in images.items())
    )
    addresses = create_df(
        spark, [(a, "x") for a in ("a/1", "a/1", *"bcde", "b ", None)], "addresses"
    )
    actual = geocoding.geocode(addresses, create_df(spark, rows, "stored_pages"))
    expected = [("a 1", 56.3, -44.0), ("a 1", 56.3, -44.0), ("b", 1.5, 2.0)]
    expected += [(address, None, None) for address in (*"cde", "b ", None)]
    assert_rows_match(actual.select("address", "lat", "lon"), expected)


def test_sample_address_clusters_match_brute_force(spark, sample):
    geocoded = queries.address_geocoding(spark, sample)
    valid_rows = geocoded.filter(
        "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
    ).collect()
    addresses, lats, lons = zip(
        *sorted({(row.address, row.lat, row.lon) for row in valid_rows})
    )
    expected = []
    for members in find_connected_components(
        range(len(addresses)), find_pairs_within_distance(list(zip(lats, lons)), 500)
    ):
        centroid = [statistics.mean(axis[m] for m in members) for axis in (lats, lons)]
        expected += [
            (addresses[m], addresses[members[0]], len(members), *centroid)
            for m in members
        ]
    assert_rows_match(geocoding.address_clusters(geocoded), expected)


def test_salary_is_parsed_from_first_amount(spark):
    salaries = [
        "от 85 000 ₽",
        "10\N{NO-BREAK SPACE}000 – 20 000 ₽",
        "1\u202f000 ₽",
        "900 $",
        "₽",
    ]
    rows = [*(("Town", salary) for salary in salaries), (MISSING, MISSING)]
    actual = vacancies.summarize_salary_by_city(
        create_df(spark, rows, "city string, salary string")
    )
    expected = [
        ("Town", 5, 3, 5500.0, 10000.0, 47500.0),
        (MISSING, 1, 0, None, None, None),
    ]
    assert_rows_match(actual, expected)
