"""Game catalogue cleaning and the filters used for planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallywell.functions.numbers import parse_decimal, round_even, row_total
from tallywell.operators.cleaning import nan_to_null, filter_not_null

# The regional sales columns, and the earliest year representative of the current market.
SALES = ("na_sales", "eu_sales", "jp_sales", "other_sales")
PLANNING_FROM_YEAR = 2014
MISSING_SCORE = 0.0


def clean_games(raw_games: DataFrame) -> DataFrame:
    """Drop games missing a name, year or genre, cast columns and add worldwide ``total_sales``.

    A missing user score becomes 0 and a placeholder such as ``tbd`` becomes null, which
    distinguishes "never rated" from "not rated yet".
    """
    is_unrated = col("user_score").isNull()
    valid_games = filter_not_null(
        nan_to_null(raw_games), ["name", "year_of_release", "genre"]
    )
    return valid_games.withColumns(
        {
            "year_of_release": col("year_of_release").try_cast("int"),
            "user_score": when(is_unrated, MISSING_SCORE).otherwise(
                parse_decimal("user_score")
            ),
            "total_sales": round_even(row_total(SALES), 6),
        }
    )


def current_games(games: DataFrame, min_year: int = PLANNING_FROM_YEAR) -> DataFrame:
    """Return games released in or after ``min_year``, the period relevant to next year's market."""
    return games.filter(col("year_of_release") >= min_year)


def reviewed_games(games: DataFrame) -> DataFrame:
    """Return games whose user score is present or pending."""
    return games.filter(~col("user_score").eqNullSafe(MISSING_SCORE))
