"""Game catalogue queries that run on a dataset folder, with 2014 as the first planning year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywell.plans.games import catalogue, forecast, hits, platforms, preferences
from tallywell.plans.games.study import run_market_study
from tallywell.sources.datasets import Datasets
from tallywell.sources.store import ResultStore

HOLDOUT_YEAR = 2016


def _read_reviewed_games(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.reviewed_games(catalogue.current_games(games_clean(spark, folder)))


def game_market_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full market study and return the top-selling categories by region."""
    return run_market_study(
        Datasets(spark, folder), ResultStore.scratch(spark, "games")
    )


def games_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned catalogue with worldwide sales."""
    return catalogue.clean_games(Datasets(spark, folder).read("games"))


def platform_yearly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate releases and sales by platform and year."""
    return platforms.yearly_sales(games_clean(spark, folder))


def platform_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute platform lifespans and the mean number of new platforms per year."""
    return platforms.lifespans(games_clean(spark, folder))


def platform_sales_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of sales per game for each current platform."""
    return platforms.sales_boxplot_stats(
        catalogue.current_games(games_clean(spark, folder))
    )


def score_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of review scores with sales for each current platform."""
    return platforms.score_correlations(_read_reviewed_games(spark, folder))


def genre_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank genres by total, median and mean sales."""
    return preferences.genre_ranking(_read_reviewed_games(spark, folder))


def user_score_ttests(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether mean user scores differ between two platforms and between two genres."""
    return preferences.score_tests(_read_reviewed_games(spark, folder))


def next_year_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next year's sales by platform and genre for campaign planning."""
    return forecast.forecast_sales(forecast.aggregate_sales(games_clean(spark, folder)))


def sales_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the sales forecast on each of the last three years."""
    return forecast.backtest(forecast.aggregate_sales(games_clean(spark, folder)))


def game_hit_model(
    spark: SparkSession, folder: str, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Fit the hit model and return each game's probability of selling a million copies."""
    return hits.run_hit_model(
        Datasets(spark, folder), ResultStore.scratch(spark, "hits"), holdout_year
    )
