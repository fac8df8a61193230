"""Logistic regression model that predicts whether a game will sell a million copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallywell.operators.regression import fit_logistic, evaluate_auc
from tallywell.plans.games.catalogue import MISSING_SCORE, clean_games
from tallywell.sources.datasets import Datasets
from tallywell.sources.models import load_model, save_model
from tallywell.sources.store import ResultStore

MODEL = "hit_model"
HIT_SALES_THRESHOLD = 1

CATEGORIES = ["platform", "genre", "rating"]
FEATURES = [
    "critic_score / 100",
    "pow(critic_score / 100, 2)",
    "critic_score IS NULL",
    "user_score / 10",
    f"user_score = {MISSING_SCORE}",
    "user_score IS NULL",
]
_DISPLAY_COLUMNS = ("name", "platform", "year_of_release", "genre")


def run_hit_model(inputs: Datasets, store: ResultStore, holdout_year: int) -> DataFrame:
    """Train on games released before ``holdout_year``; save the model, scores and two reports.

    The reports contain the AUC on the holdout set and the influence of each feature.
    """
    flags = {
        "hit": col("total_sales") >= HIT_SALES_THRESHOLD,
        "holdout": (col("year_of_release") >= holdout_year).eqNullSafe(True),
    }
    games = clean_games(inputs.read("games")).withColumns(flags)
    train_df = games.filter("NOT holdout")
    model = fit_logistic(train_df, FEATURES, CATEGORIES, col("hit"))
    save_model(store, MODEL, model)
    scores = model.probability(games, "score").select(
        *_DISPLAY_COLUMNS, *flags, "score"
    )
    scores = store.save("game_scores", scores)
    store.save(
        "holdout_quality",
        evaluate_auc(scores.filter("holdout"), "hit", "games", "hits"),
    )
    store.save(
        "influence",
        model.influence(train_df, [*CATEGORIES, "critic_score", "user_score"]),
    )
    return scores


def run_game_scoring(
    inputs: Datasets, store: ResultStore, model_folder: str
) -> DataFrame:
    """Score the games in a new catalogue with a saved model."""
    model = load_model(ResultStore(store.spark, model_folder), MODEL)
    scores = model.probability(clean_games(inputs.read("games")), "score")
    return store.save("new_game_scores", scores.select(*_DISPLAY_COLUMNS, "score"))
