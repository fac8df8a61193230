"""Select the latest page for each URL and follow links from search result pages.

Pages are parsed before any shuffle, so only their keys and parsed fields are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, posexplode, transform

from tallywell.functions.tags import (
    get_attribute,
    decode_char_references,
    has_class,
    extract_start_tags,
)
from tallywell.operators.joins import mark_exists, prefilter_by_keys
from tallywell.operators.ranking import latest_rows
from tallywell.operators.reshape import union_all
from tallywell.session import materialize

FETCH_ORDER = ("fetched_at", "page_id")
# Replaces the ``html`` column with the fields parsed from it, and keeps the other columns.
Parser = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ResultList:
    """The URL prefix of a site's search result pages and the CSS class of their links."""

    prefix: str
    link_class: str


JOB_LISTS = ResultList("https://jobs.example/search", "job-link")
PLACE_LISTS = ResultList("https://places.example/search", "place-link")


def parse_latest_pages(fetches: DataFrame, prefix: str, parser: Parser) -> DataFrame:
    """Return the parsed record of the latest successful fetch of each URL starting with ``prefix``."""
    fetched = fetches.filter(col("html").isNotNull() & col("url").startswith(prefix))
    return latest_rows(parser(fetched), ["url"], FETCH_ORDER)


def extract_result_links(fetches: DataFrame, site: ResultList) -> DataFrame:
    """Extract the links from the latest search result pages, numbered from 1 in page order."""
    anchors = F.filter(
        extract_start_tags("html", "a"), lambda tag: has_class(tag, site.link_class)
    )
    hrefs = array_compact(transform(anchors, lambda tag: get_attribute(tag, "href")))

    def parse_hrefs(pages: DataFrame) -> DataFrame:
        return pages.withColumn("hrefs", transform(hrefs, decode_char_references)).drop(
            "html"
        )

    links = parse_latest_pages(fetches, site.prefix, parse_hrefs).select(
        "url", posexplode("hrefs")
    )
    return links.selectExpr("url AS page_url", "pos + 1 AS link_number", "col AS href")


def parse_linked_pages(
    fetches: DataFrame, site: ResultList, parser: Parser
) -> DataFrame:
    """Return the ``url`` and parsed record of the latest page for each search result link."""
    target_urls = (
        extract_result_links(fetches, site).selectExpr("href AS url").distinct()
    )
    latest_pages = parse_latest_pages(fetches, "", lambda pages: pages.drop("html"))
    target_ids = materialize(latest_pages.join(target_urls, "url").select("page_id"))
    candidates = prefilter_by_keys(
        fetches.select("page_id", "url", "html"), target_ids, "page_id"
    )
    return parser(candidates).join(target_ids, "page_id").drop("page_id")


def crawl_frontier(
    fetches: DataFrame, sites: Sequence[ResultList] = (JOB_LISTS, PLACE_LISTS)
) -> DataFrame:
    """Return all search result links, each flagged with whether its page has been fetched."""
    links = materialize(
        union_all(extract_result_links(fetches, site) for site in sites)
    )
    fetched = fetches.filter("html IS NOT NULL").selectExpr("url AS href")
    return mark_exists(links, fetched, ["href"], "is_fetched", salted=True)
