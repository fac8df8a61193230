"""Feed and messenger queries, run on a dataset folder as of a given time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallywell.functions.times import DAY
from tallywell.operators.reshape import union_all
from tallywell.plans.feed import (
    activity,
    alerts,
    audience,
    drilldown,
    messenger,
    metrics,
    outages,
    report,
)
from tallywell.plans.feed.mart import ActivityMart, run_daily_load
from tallywell.session import materialize
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore

NOW = datetime(2025, 4, 16, 20, 15, 30, tzinfo=timezone.utc)
RUN_DATE = NOW.date()
END_OF_RUN_DATE = datetime(2025, 4, 17, 0, 0, 30, tzinfo=timezone.utc)
ALERT_RUNS = (
    *(NOW.replace(day=day) for day in (5, 8, 15)),
    *(NOW.replace(hour=21, minute=minute) for minute in (15, 30)),
)
DASHBOARD = "https://bi.example/feed"


def _read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return Datasets(spark, folder).read("feed_actions")


def _read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return Datasets(spark, folder).read("message_actions")


def _read_actions(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.combined_actions(
        _read_feed(spark, folder), _read_messages(spark, folder)
    )


def user_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count views, likes and messages per user and day, over all history."""
    return activity.user_activity(
        _read_feed(spark, folder), _read_messages(spark, folder)
    )


def daily_activity_mart(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily load twice on a new activity mart to simulate a retry, and return the mart."""
    inputs = Datasets(spark, folder)
    store = ResultStore.scratch(spark, "mart")
    run_daily_load(inputs, store, run_date)
    return run_daily_load(inputs, store, run_date)


def activity_mart_backfill(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the activity mart for all history by running a partial backfill and resuming it."""
    mart = ActivityMart.of(
        Datasets(spark, folder), ResultStore.scratch(spark, "backfill")
    )
    mart.backfill(last=run_date - 21 * DAY)
    mart.backfill()
    return mart.table.read()


def activity_mart_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many active users the mart omits or counts more than once each day."""
    return activity.slice_coverage(
        _read_feed(spark, folder), _read_messages(spark, folder)
    )


def daily_kpi_report(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily report and return its eight days of KPIs."""
    return report.run_kpi_report(
        Datasets(spark, folder), ResultStore.scratch(spark, "kpis"), run_date
    )


def weekly_audience_flow(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count retained, new and churned feed users per week, with one column per status."""
    return audience.pivot_audience_flow(
        audience.audience_flow(_read_feed(spark, folder), run_date)
    )


def audience_flow_approx(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate feed users per week and status."""
    return audience.estimated_audience_flow(_read_feed(spark, folder), run_date)


def user_visit_weeks(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each user's active weeks and current audience flow status."""
    return audience.visit_weeks(_read_feed(spark, folder), run_date)


def weekly_service_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count weekly users of the feed only, the messenger only, and both services."""
    return audience.service_overlap(_read_actions(spark, folder))


def rolling_active_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day."""
    return audience.rolling_active_users(_read_feed(spark, folder))


def feed_retention_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Compare 14-day retention of organic and ad-acquired users."""
    return audience.retention_by_source(_read_feed(spark, folder))


def interval_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute feed and messenger metrics per 15-minute interval, over all history."""
    return metrics.interval_metrics(_read_actions(spark, folder))


def silent_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Find total outages of the feed or the messenger."""
    return metrics.silent_intervals(_read_actions(spark, folder))


def metric_drop_alerts(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Run the 15-minute alert job and return its five scored metrics."""
    store = ResultStore.scratch(spark, "alerts")
    return alerts.run_drop_alerts(Datasets(spark, folder), store, now, DASHBOARD)


def alert_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return every alert that the three-sigma rule would have raised."""
    return alerts.all_alerts(interval_metrics(spark, folder))


def outage_aware_alerts(
    spark: SparkSession, folder: str, now: datetime = END_OF_RUN_DATE
) -> DataFrame:
    """Backtest alerts up to ``now``, zero-filling empty intervals and including messenger users."""
    logged_metrics = materialize(metrics.logged_intervals(_read_actions(spark, folder)))
    return outages.alerts_until(logged_metrics, now)


def live_outage_alerts(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = ALERT_RUNS
) -> DataFrame:
    """Run the outage job at each of ``run_times`` and return its scores and posted messages."""
    inputs = Datasets(spark, folder)
    store = ResultStore.scratch(spark, "outages")
    scores = union_all(
        outages.run_outage_alerts(inputs, store, now, DASHBOARD) for now in run_times
    )
    return alerts.with_messages_posted(scores, store.outbox)


def alert_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each feed alert's drop by gender, age, OS and traffic source."""
    return drilldown.alert_drilldown(_read_feed(spark, folder))


def alert_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Post a chat message for every interval that would have alerted, and return the messages."""
    digests = materialize(
        alerts.alert_digests(alert_backtest(spark, folder), DASHBOARD)
    )
    alerts.post_digests(digests, ResultStore.scratch(spark, "digests").outbox)
    return digests


def messenger_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Group messenger users into connected components of mutual contacts."""
    return messenger.mutual_contact_components(_read_messages(spark, folder))
