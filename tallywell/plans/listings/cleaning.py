"""Clean property listings: impute missing values, correct data entry errors and remove outliers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    nanvl,
    rint,
)

from tallywell.functions.aggregates import sum_columns
from tallywell.functions.numbers import percent, position_category, ratio
from tallywell.functions.text import recode, replace_text
from tallywell.functions.times import calendar_parts, parse_time
from tallywell.operators import cleaning
from tallywell.operators.joins import with_scalar_columns
from tallywell.operators.ranking import top_rows
from tallywell.operators.reshape import literal_rows, union_all
from tallywell.session import run_concurrently

# Replacements that normalize the spelling of "settlement" in locality names, applied in order.
LOCALITY_SPELLINGS = (("посёлок", "поселок"), ("поселок городского типа", "поселок"))
# Maps ceiling heights with a misplaced decimal point to the intended value in metres.
HEIGHT_CORRECTIONS = {
    22.6: 2.3,
    24.0: 2.4,
    25.0: 2.5,
    26.0: 2.6,
    27.0: 2.7,
    27.5: 2.8,
    32.0: 3.2,
}
# SQL predicates that a repaired listing must satisfy, keyed by rejection reason.
# A price of 12,190 is a known data entry error.
VALIDATION_RULES = {
    "no_floors_total": "floors_total IS NOT NULL",
    "no_locality": "locality_name IS NOT NULL",
    "ceiling_height": "ceiling_height > 2 AND ceiling_height <= 4.5",
    "last_price": "last_price < 30000000 AND last_price <> 12190",
    "rooms": "rooms < 7",
    "total_area": "total_area < 200",
}
STATUS_KEPT = "kept"
AREA_COMPONENTS = ("living_area", "kitchen_area")
IMPLAUSIBLE_HEIGHT = 5


@dataclass(frozen=True)
class ImputationValues:
    """Values used for imputation: median ceiling height and each component's share of total area."""

    ceiling_height: float | None
    area_shares: Mapping[str, float | None]

    @classmethod
    def fit(cls, raw: DataFrame) -> ImputationValues:
        """Compute the imputation values once so they are consistent across uses of the clean table."""
        raw = cleaning.nan_to_null(raw)
        with_floors = raw.dropna(subset="floors_total")
        tasks = [
            lambda: cleaning.compute_median(raw, "ceiling_height"),
            lambda: cleaning.compute_mean_ratios(
                with_floors, AREA_COMPONENTS, "total_area"
            ),
        ]
        return cls(*run_concurrently(raw.sparkSession, tasks))


def repair_listings(raw: DataFrame, imputation: ImputationValues) -> DataFrame:
    """Impute missing values, correct data entry errors and cast columns without dropping rows."""
    height = coalesce("ceiling_height", lit(imputation.ceiling_height))
    imputed = cleaning.impute_by_ratio(
        cleaning.nan_to_null(raw), imputation.area_shares, "total_area"
    )
    repaired = imputed.fillna({"is_apartment": False, "balcony": 0}).withColumns(
        {
            "ceiling_height": recode(height, HEIGHT_CORRECTIONS),
            "locality_name": replace_text("locality_name", LOCALITY_SPELLINGS),
            "rooms": expr("IF(rooms = 0 AND NOT studio, 1, rooms)"),
            "first_day_exposition": parse_time(
                "first_day_exposition", "yyyy-MM-ddTHH:mm:ss"
            ),
        }
    )
    return cleaning.cast_columns(repaired, {"floors_total": "int", "balcony": "int"})


def clean_listings(
    raw: DataFrame, imputation: ImputationValues | None = None
) -> DataFrame:
    """Return the repaired listings that pass all validation rules."""
    repaired = repair_listings(raw, imputation or ImputationValues.fit(raw))
    return repaired.filter(" AND ".join(VALIDATION_RULES.values()))


def cleaning_audit(
    raw: DataFrame, imputation: ImputationValues | None = None
) -> DataFrame:
    """Count raw listings by outcome: the first validation rule they fail, or ``STATUS_KEPT``."""
    height = nanvl("ceiling_height", lit(None))
    indicators = {
        "listings": lit(1),
        "imputed_heights": height.isNull().cast("int"),
        "repaired_heights": height.isin(*HEIGHT_CORRECTIONS).cast("int"),
    }
    outcome = cleaning.first_failure(
        {name: expr(rule) for name, rule in VALIDATION_RULES.items()}, STATUS_KEPT
    )
    repaired = repair_listings(
        raw.withColumns(indicators), imputation or ImputationValues.fit(raw)
    )
    all_outcomes = literal_rows(
        raw.sparkSession, zip([*VALIDATION_RULES, STATUS_KEPT]), "outcome string"
    )
    audit_df = union_all(
        [all_outcomes, repaired.select(outcome.alias("outcome"), *indicators)]
    )
    counts = audit_df.groupBy("outcome").agg(*sum_columns(indicators))
    return with_scalar_columns(
        counts, raw.agg(count("*").alias("all_listings"))
    ).select(
        "outcome",
        "listings",
        percent("listings", "all_listings").alias("listings_pct"),
        "imputed_heights",
        "repaired_heights",
    )


def tallest_ceilings(raw: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` raw ceiling height outliers, for reviewing ``HEIGHT_CORRECTIONS``."""
    numeric_cols = ["ceiling_height", "last_price", "total_area"]
    listings = cleaning.nan_to_null(raw.select(*numeric_cols, "locality_name"))
    order_by = [*map(desc_nulls_last, numeric_cols), asc_nulls_last("locality_name")]
    outliers = listings.filter(col("ceiling_height") > IMPLAUSIBLE_HEIGHT)
    return top_rows(outliers, order_by, k, "height_rank").select(
        "height_rank", *listings.columns
    )


def unit_price() -> Column:
    """Return the price per square metre, or null if the area is 0."""
    return ratio("last_price", "total_area")


def with_features(listings: DataFrame) -> DataFrame:
    """Add unit price, publication date parts, floor category and rounded km to the city centre."""
    date_parts = calendar_parts("first_day_exposition")
    return listings.withColumns(
        {
            "price_square_meter": unit_price(),
            **{
                f"{part}_exposition": date_parts[part]
                for part in ("weekday", "month", "year")
            },
            "floor_category": position_category("floor", "floors_total"),
            "centre_km": rint(col("city_centers_nearest") / 1000).try_cast("bigint"),
        }
    )
