"""Propensity model that predicts which users view sellers' contacts from their other activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallywell.functions.times import to_utc_datetime
from tallywell.operators.regression import fit_logistic, evaluate_auc
from tallywell.plans.app.behaviour import ACTIONS, event_matrix
from tallywell.plans.app.events import CONTACTS, AppLog, user_actions
from tallywell.session import materialize
from tallywell.sources.datasets import Datasets
from tallywell.sources.models import load_model, save_model
from tallywell.sources.store import ResultStore

MODEL = "propensity_model"

# A call can only follow a view of the contacts, so both events would cause target leakage.
LEAKAGE_EVENTS = (CONTACTS, "contacts_call")
FEATURES = [
    f"log1p(n_{name})" for name in (*ACTIONS, "other") if name not in LEAKAGE_EVENTS
]


def user_features(log: AppLog) -> DataFrame:
    """Return each user's action counts and install source (alphabetically first if several)."""
    installs = log.installs.groupBy("user_id").agg(F.min("source").alias("source"))
    return event_matrix(user_actions(log)).join(installs, "user_id")


def run_propensity_model(
    inputs: Datasets, store: ResultStore, holdout_from: date
) -> DataFrame:
    """Fit on users first seen before ``holdout_from``; save the model, scores and holdout AUC."""
    flags = {
        "converted": col("first_contact_time").isNotNull(),
        "holdout": col("first_event_time") >= lit(to_utc_datetime(holdout_from)),
    }
    users = materialize(user_features(AppLog.read(inputs)).withColumns(flags))
    model = fit_logistic(
        users.filter("NOT holdout"), FEATURES, ["source"], col("converted")
    )
    save_model(store, MODEL, model)
    scores = model.probability(users, "score").select("user_id", *flags, "score")
    scores = store.save("user_scores", scores)
    holdout_metrics = evaluate_auc(
        scores.filter("holdout"), "converted", "users", "converters"
    )
    store.save("holdout_quality", holdout_metrics)
    return scores


def run_scoring(inputs: Datasets, store: ResultStore, model_folder: str) -> DataFrame:
    """Score the users in a new log with a saved model."""
    model = load_model(ResultStore(store.spark, model_folder), MODEL)
    scores = model.probability(user_features(AppLog.read(inputs)), "score")
    return store.save("new_user_scores", scores.select("user_id", "score"))
