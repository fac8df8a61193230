"""Entry points that run the app analyses on a folder of datasets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywell.plans.app import behaviour, events, paths, sessions
from tallywell.plans.app.dashboard import run_dashboard
from tallywell.plans.app.propensity import run_propensity_model
from tallywell.plans.app.study import run_behaviour_study
from tallywell.session import materialize
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore

HOLDOUT_FROM = date(2025, 5, 24)


def _read_log(spark: SparkSession, folder: str) -> events.AppLog:
    return events.AppLog.read(Datasets(spark, folder))


def _read_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    return events.user_actions(_read_log(spark, folder))


def app_behaviour_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full app behaviour study and return the per-action report."""
    return run_behaviour_study(
        Datasets(spark, folder), ResultStore.scratch(spark, "behaviour")
    )


def app_events_prepared(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned event log joined with install sources."""
    return _read_log(spark, folder).rows(Datasets(spark, folder).read("mobile_events"))


def app_log_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the log's size, date range and events per user."""
    return events.log_overview(materialize(_read_user_actions(spark, folder)))


def app_daily_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily event volume, used to detect days with missing or inflated data."""
    return events.daily_events(_read_log(spark, folder))


def app_dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Run the dashboard job and return events and users by day, install source and action."""
    return run_dashboard(
        Datasets(spark, folder), ResultStore.scratch(spark, "dashboard")
    )


def app_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout."""
    return sessions.app_sessions(_read_log(spark, folder))


def session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the distributions of session duration, sessions per user and events per session."""
    session_metrics = app_sessions(spark, folder).select(
        "user_id", "duration_seconds", "events"
    )
    return sessions.session_stats(materialize(session_metrics))


def session_timeout_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare session count and duration across inactivity timeouts."""
    return sessions.timeout_sensitivity(_read_log(spark, folder))


def install_source_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compare install sources by session and conversion metrics."""
    return sessions.source_quality(_read_log(spark, folder))


def path_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's numbered transitions between actions."""
    return paths.path_steps(_read_log(spark, folder))


def sessions_per_step(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions at each step, to help choose the depth of the flow diagram."""
    return paths.sessions_per_step(path_steps(spark, folder))


def flow_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered nodes of the five-step flow diagram."""
    return paths.flow_nodes(paths.count_initial_transitions(path_steps(spark, folder)))


def flow_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges of the five-step flow diagram, excluding rare transitions."""
    return paths.flow_edges(paths.count_initial_transitions(path_steps(spark, folder)))


def converting_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the short action sequences that lead to a contact view."""
    return paths.converting_paths(_read_log(spark, folder))


def path_conversion_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each action's probability of leading to a contact view in the same session."""
    return paths.conversion_probability(_read_log(spark, folder))


def scenario_funnels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six ordered funnels that end in a contact view."""
    return behaviour.scenario_funnels(_read_user_actions(spark, folder))


def user_event_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user-by-action matrix in wide format."""
    return behaviour.event_matrix(_read_user_actions(spark, folder))


def event_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of per-user action counts."""
    return behaviour.event_correlation(_read_user_actions(spark, folder))


def segment_conversion_ztests(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether conversion differs for users who click tips, or searchers who view photos."""
    return behaviour.segment_tests(_read_user_actions(spark, folder))


def contact_propensity_model(
    spark: SparkSession, folder: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Fit the propensity model and return every user's score."""
    store = ResultStore.scratch(spark, "propensity")
    return run_propensity_model(Datasets(spark, folder), store, holdout_from)
