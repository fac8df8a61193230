"""End-to-end game market study pipeline, from the raw catalogue to the report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywell.operators.profiling import null_profile
from tallywell.plans.games import catalogue, platforms, preferences
from tallywell.plans.games.catalogue import PLANNING_FROM_YEAR
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore


def run_market_study(
    inputs: Datasets, store: ResultStore, since: int = PLANNING_FROM_YEAR
) -> DataFrame:
    """Write the study's tables and return the regional favourites from year ``since`` onwards."""
    raw = inputs.read("games")
    games = store.save("games", catalogue.clean_games(raw))
    current_games = catalogue.current_games(games, since)
    reviewed_games = catalogue.reviewed_games(current_games)
    return store.save_all(
        {
            "genre_ranking": lambda: preferences.genre_ranking(reviewed_games),
            "regional_favourites": lambda: preferences.regional_favourites(
                reviewed_games
            ),
            "platform_lifespans": lambda: platforms.lifespans(games),
            "platform_sales_boxes": lambda: platforms.sales_boxplot_stats(
                current_games
            ),
            "platform_yearly_sales": lambda: platforms.yearly_sales(games, since),
            "score_correlations": lambda: platforms.score_correlations(reviewed_games),
            "score_tests": lambda: preferences.score_tests(reviewed_games),
            "null_profile": lambda: null_profile({"games": raw}),
        }
    )["regional_favourites"]
