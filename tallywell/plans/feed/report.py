"""The daily KPI report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, format_string, lit, when

from tallywell.functions.times import DAY, in_date_range
from tallywell.plans.feed import LOGS
from tallywell.plans.feed.audience import audience_flow, pivot_audience_flow
from tallywell.plans.feed.metrics import combined_actions, daily_kpis
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore

# Eight days, so that the report starts and ends on the same weekday.
REPORT_DAYS = 8

# Format string for the chat message.
DIGEST_TEMPLATE = """\
Key metrics for %s:
DAU: %d (organic: %d, ads: %d)
views: %d
likes: %d
CTR: %s
count messages: %d"""


def recent_kpis(
    feed: DataFrame, messages: DataFrame, run_date: date, days: int = REPORT_DAYS
) -> DataFrame:
    """Compute KPIs for the days before ``run_date``, with a chat ``digest`` on yesterday's row."""
    yesterday = run_date - DAY
    actions = combined_actions(feed, messages)
    kpis = daily_kpis(
        actions.filter(in_date_range("time", run_date - days * DAY, yesterday))
    )
    formatted_ctr = expr("IF(ctr IS NULL, 'n/a', format_string('%.2f', ctr))")
    digest_columns = (
        "dau",
        "organic_users",
        "ads_users",
        "views",
        "likes",
        formatted_ctr,
        "messages",
    )
    digest = format_string(DIGEST_TEMPLATE, col("day").cast("string"), *digest_columns)
    return kpis.withColumn("digest", when(col("day") == lit(yesterday), digest))


def run_kpi_report(inputs: Datasets, store: ResultStore, run_date: date) -> DataFrame:
    """Write recent KPIs and the weekly audience flow, and post yesterday's digest once."""
    recent_logs = [
        inputs.read(name, since=run_date - REPORT_DAYS * DAY) for name in LOGS
    ]
    feed = inputs.read("feed_actions")
    kpis = store.save_all(
        {
            "recent_kpis": lambda: recent_kpis(*recent_logs, run_date),
            "weekly_audience_flow": lambda: pivot_audience_flow(
                audience_flow(feed, run_date)
            ),
        }
    )["recent_kpis"]
    digest = kpis.select(lit(f"kpi-{run_date}"), "digest").toDF("message_id", "text")
    store.outbox.post(digest.dropna())
    return kpis
