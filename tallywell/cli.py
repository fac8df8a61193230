"""Command-line entry points: ``python -m tallywell <job> --input ... --output ...``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from typing import Any

from pyspark.sql import SparkSession

from tallywell.operators.cohorts import HORIZON_DAYS
from tallywell.plans.app.dashboard import run_dashboard
from tallywell.plans.app.propensity import run_propensity_model, run_scoring
from tallywell.plans.app.study import run_behaviour_study
from tallywell.plans.experiment.evaluation import Experiment, run_experiment_report
from tallywell.plans.feed.alerts import run_drop_alerts
from tallywell.plans.feed.ingest import run_ingest
from tallywell.plans.feed.mart import ActivityMart, run_daily_load
from tallywell.plans.feed.messenger import DAILY_SUMMARY_QUERY, run_warehouse_load
from tallywell.plans.feed.outages import run_outage_alerts
from tallywell.plans.feed.report import run_kpi_report
from tallywell.plans.games.catalogue import PLANNING_FROM_YEAR
from tallywell.plans.games.hits import run_game_scoring, run_hit_model
from tallywell.plans.games.study import run_market_study
from tallywell.plans.listings.review import run_listing_review
from tallywell.plans.listings.study import run_price_study
from tallywell.plans.listings.valuation import run_price_model, run_valuation
from tallywell.plans.marketing.logs import LOGS, run_files_load
from tallywell.plans.marketing.profile_table import ProfileTable
from tallywell.plans.marketing.study import run_payback_study
from tallywell.plans.web.geocoding import run_geocoding
from tallywell.plans.web.places import run_place_harvest
from tallywell.plans.web.vacancies import run_vacancy_extraction
from tallywell.queries import get_all_queries
from tallywell.session import build_session, intermediate_table_scope
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore
from tallywell.sources.warehouse import JdbcPartitioning, open_warehouse
from tallywell.streaming.app import SessionStream
from tallywell.streaming.experiment import FunnelStream
from tallywell.streaming.feed import (
    DailyKpiStream,
    DropAlertStream,
    IntervalMetricStream,
    OutageAlertStream,
)
from tallywell.streaming.job import StreamJob
from tallywell.streaming.keyed import KeyedUpsertStream
from tallywell.streaming.vacancies import VacancyStream
from tallywell.streaming.watermarked import (
    FinalizedAlertStream,
    FinalizedIntervalStream,
)

# A job's entry point and the CLI options it accepts in addition to ``inputs`` and ``store``.
Job = tuple[Callable[..., Any], list[str]]
# Parameters required by some queries. The first two default to the current date and time.
QUERY_OPTIONS = ["run-date", "now", "city", "holdout-from", "holdout-year"]


def _backfill_mart(
    inputs: Datasets,
    store: ResultStore,
    first: date | None,
    last: date | None,
    force: bool,
) -> None:
    """Backfill the activity mart for a date range, resuming an interrupted run."""
    ActivityMart.of(inputs, store, first).backfill(first, last, force=force)


def _merge_late_data(
    inputs: Datasets, store: ResultStore, late_input: str, delivery: int
) -> None:
    """Merge a delivery of late-arriving feed and message rows into the activity mart."""
    late_data = Datasets(inputs.spark, late_input)
    mart = ActivityMart.of(inputs, store)
    mart.merge_late(
        delivery, late_data.read("feed_actions"), late_data.read("message_actions")
    )


def _merge_profiles(inputs: Datasets, store: ResultStore, delivery: int) -> None:
    """Merge a delivery of visits, purchases and spend into the stored profiles."""
    ProfileTable(store).merge(delivery, *(log.read(inputs) for log in LOGS))


def _report_experiment(
    inputs: Datasets,
    store: ResultStore,
    controls: list[int],
    treatment: int,
    steps: list[str],
) -> None:
    """Write an experiment's funnels and significance tests for each screen's reach."""
    run_experiment_report(
        inputs, store, Experiment(tuple(controls), treatment, tuple(steps))
    )


def _run_and_save_query(
    inputs: Datasets, store: ResultStore, name: str, **given: Any
) -> None:
    """Run a registered query and save the result under its name."""
    query, given = get_all_queries()[name], {**given, "runs": [given["now"]]}
    params = {key: given[key] for key in list(inspect.signature(query).parameters)[2:]}
    if missing := [
        f"--{key.replace('_', '-')}" for key, value in params.items() if value is None
    ]:
        raise SystemExit(f"{name} needs {' and '.join(missing)}")
    store.save(name, query(inputs.spark, inputs.location, **params))


def _make_streaming_job(job_class: type[StreamJob], *options: str) -> Job:
    def run(
        inputs: Datasets, store: ResultStore, every: str | None, **settings: Any
    ) -> None:
        stream_inputs = dataclasses.replace(
            inputs, files_per_batch=settings.pop("files_per_batch")
        )
        job_class(stream_inputs, store, **settings).run(every)

    run.__doc__ = job_class.__doc__
    return run, ["every", "files-per-batch", *options]


JOBS: dict[str, Job] = {
    "ingest": (run_ingest, ["delivery"]),
    "activity-mart": (run_daily_load, ["run-date"]),
    "activity-backfill": (_backfill_mart, ["first", "last", "force"]),
    "activity-late-merge": (_merge_late_data, ["late-input", "delivery"]),
    "kpi-report": (run_kpi_report, ["run-date"]),
    "drop-alerts": (run_drop_alerts, ["now", "dashboard"]),
    "outage-alerts": (run_outage_alerts, ["now", "dashboard"]),
    "marketing-load": (run_files_load, []),
    "profiles-merge": (_merge_profiles, ["delivery"]),
    "payback-study": (run_payback_study, ["observation-date", "horizon"]),
    "behaviour-study": (run_behaviour_study, []),
    "app-dashboard": (run_dashboard, []),
    "propensity-model": (run_propensity_model, ["holdout-from"]),
    "score-users": (run_scoring, ["model-folder"]),
    "experiment-report": (_report_experiment, ["controls", "treatment", "steps"]),
    "game-study": (run_market_study, ["since"]),
    "hit-model": (run_hit_model, ["holdout-year"]),
    "score-games": (run_game_scoring, ["model-folder"]),
    "listing-review": (run_listing_review, []),
    "flat-study": (run_price_study, ["city"]),
    "price-model": (run_price_model, ["holdout-from"]),
    "price-listings": (run_valuation, ["model-folder"]),
    "vacancy-harvest": (run_vacancy_extraction, []),
    "place-harvest": (run_place_harvest, ["loaded-at"]),
    "geocoding": (run_geocoding, []),
    "query": (_run_and_save_query, ["name", *QUERY_OPTIONS]),
    "stream-intervals": _make_streaming_job(IntervalMetricStream),
    "stream-kpis": _make_streaming_job(DailyKpiStream),
    "stream-alerts": _make_streaming_job(DropAlertStream, "dashboard"),
    "stream-outage-alerts": _make_streaming_job(OutageAlertStream, "dashboard"),
    "stream-closed-intervals": _make_streaming_job(FinalizedIntervalStream, "lateness"),
    "stream-closed-alerts": _make_streaming_job(
        FinalizedAlertStream, "lateness", "dashboard"
    ),
    "stream-sessions": _make_streaming_job(SessionStream),
    "stream-funnel": _make_streaming_job(FunnelStream, "buckets", "merge-every"),
    "stream-vacancies": _make_streaming_job(VacancyStream, "buckets", "merge-every"),
}


def _build_option_specs(now: datetime) -> dict[str, dict[str, Any]]:
    date_spec = {"type": date.fromisoformat}
    time_spec = {"type": datetime.fromisoformat, "default": now}
    return {
        "run-date": {
            **date_spec,
            "default": now.date(),
            "help": "default: today in UTC",
        },
        "first": {**date_spec, "help": "default: the start of history"},
        "last": {**date_spec, "help": "default: the end of history"},
        "force": {"action": "store_true", "help": "load finished days again"},
        "observation-date": {
            **date_spec,
            "help": "default: the latest acquisition date",
        },
        "holdout-from": {
            **date_spec,
            "required": True,
            "help": "later rows check the model",
        },
        "holdout-year": {
            "type": int,
            "required": True,
            "help": "releases from then on check it",
        },
        "now": {**time_spec, "help": "clock time, in UTC unless it names a zone"},
        "loaded-at": {**time_spec, "help": "time stamped on the records"},
        "dashboard": {"required": True, "help": "link at the end of each message"},
        "model-folder": {
            "required": True,
            "help": "output of the job that fitted the model",
        },
        "name": {
            "required": True,
            "choices": sorted(get_all_queries()),
            "metavar": "QUERY",
        },
        "late-input": {"required": True, "help": "folder of the late rows"},
        "delivery": {
            "type": int,
            "required": True,
            "help": "number that makes a replay harmless",
        },
        "horizon": {
            "type": int,
            "default": HORIZON_DAYS,
            "help": "lifetime days to follow",
        },
        "controls": {"type": int, "nargs": "+", "default": Experiment.controls},
        "treatment": {"type": int, "default": Experiment.treatment},
        "steps": {
            "nargs": "+",
            "default": Experiment.steps,
            "help": "funnel screens in order",
        },
        "since": {
            "type": int,
            "default": PLANNING_FROM_YEAR,
            "help": "first planning year",
        },
        "city": {
            "required": True,
            "help": "locality to price by distance from its centre",
        },
        "every": {
            "help": "interval such as '1 minute'; default: stop when the input runs dry"
        },
        "files-per-batch": {
            "type": int,
            "help": "paces a backlog; default: all new files",
        },
        "lateness": {
            "type": _parse_minutes,
            "required": True,
            "help": "minutes to wait for late rows",
        },
        "buckets": {
            "type": int,
            "default": KeyedUpsertStream.buckets,
            "help": "fixed per output",
        },
        "merge-every": {
            "type": int,
            "default": KeyedUpsertStream.merge_every,
            "help": "batches per rewrite; fixed per output",
        },
    }


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="tallywell", description="Product analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    option_specs = _build_option_specs(datetime.now(timezone.utc))
    for name, (run_job, job_options) in JOBS.items():
        summary = run_job.__doc__.splitlines()[0].replace("``", "")
        job_parser = subparsers.add_parser(name, help=summary, description=summary)
        job_parser.add_argument(
            "--input", required=True, help="folder of datasets, or catalog:<database>"
        )
        job_parser.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
        job_parser.add_argument(
            "--multiline", action="store_true", help="CSV values hold line breaks"
        )
        for option in job_options:
            overrides = (
                {"required": False} if name == "query" and option != "name" else {}
            )
            job_parser.add_argument(f"--{option}", **(option_specs[option] | overrides))

    load_parser = subparsers.add_parser(
        "warehouse-load", help="Load a query's daily result into a warehouse."
    )
    load_parser.add_argument(
        "--warehouse", required=True, help="catalog database or jdbc: url"
    )
    load_parser.add_argument(
        "--table", required=True, help="result table, created if absent"
    )
    load_parser.add_argument(
        "--query", default=DAILY_SUMMARY_QUERY, help="default: messages per day"
    )
    load_parser.add_argument("--day", default="day", help="the result's date column")
    load_parser.add_argument(
        "--split",
        nargs=len(JdbcPartitioning._fields),
        metavar=tuple(map(str.upper, JdbcPartitioning._fields)),
        help="fetch a JDBC result in ranges of a column; default: over one connection",
    )
    subparsers.add_parser("list", help="List the analyses that the query job can run.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified on the command line."""
    settings = vars(build_parser().parse_args(argv))
    name = settings.pop("job")
    if name == "list":
        print(
            "\n".join(
                f"{key}: {query.__doc__}" for key, query in get_all_queries().items()
            )
        )
        return
    spark = spark or build_session(f"tallywell {name}")
    if name == "warehouse-load":
        settings["split"] = settings["split"] and JdbcPartitioning(*settings["split"])
        run_warehouse_load(open_warehouse(spark, settings.pop("warehouse")), **settings)
        return
    run_job, _ = JOBS[name]
    inputs = Datasets(spark, settings.pop("input"), settings.pop("multiline"))
    with intermediate_table_scope(spark):
        run_job(inputs, ResultStore(spark, settings.pop("output")), **settings)
