"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

All rules share one strictness level. For each stratum, the levels are tested in order on labelled
good documents using an exact binomial bound. The levels are nested, so fixed-sequence testing needs
no multiple-testing correction; a Bonferroni correction is applied across strata. See
Angelopoulos et al., "Learn then Test" (2021).
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tallywell.llm.frames import broadcast_or_salted_join, write_intermediate
from tallywell.llm.statistics import COUNT_FIELDS, RATIOS, text_counts

# Base checks for all strata: minimum word count and maximum percentage of words in repeated n-grams.
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

# Maximum allowed value of each ratio at the most lenient and the strictest level.
CUTOFF_RANGES = {
    "symbol_share": (0.3, 0.02),
    "mark_share": (0.4, 0.05),
    "capital_share": (0.7, 0.15),
    "digit_share": (0.7, 0.15),
    "top_word_share": (0.7, 0.2),
    "doubled_word_share": (0.5, 0.1),
    "phrase_share": (0.9, 0.3),
    "dup_line_share": (0.9, 0.3),
    "word_length": (25.0, 10.0),
}

_SELECTED_LEVEL_SCHEMA = (
    "pool bigint, level int, n_good bigint, good_rejected bigint, n_bad bigint,"
    " bad_rejected bigint, risk_bound double"
)


@dataclass(frozen=True)
class RiskControl:
    """Settings that bound the false rejection rate of all strata by ``risk``, with ``confidence``.

    The guarantee applies to documents that pass the base checks. The labelled documents must be a
    random sample of their stratum that was not used to set the cutoff ranges in ``ladders``.
    """

    risk: float = 0.05
    confidence: float = 0.95
    levels: int = 40
    ladders: Mapping[str, tuple[float, float]] = field(
        default_factory=CUTOFF_RANGES.copy
    )

    def __post_init__(self) -> None:
        cutoffs_decrease = self.ladders and all(
            high > low for high, low in self.ladders.values()
        )
        if not (
            0 < self.risk < 1
            and 0.5 <= self.confidence < 1
            and self.levels > 1
            and cutoffs_decrease
        ):
            raise ValueError(f"Invalid {self}")

    def cutoff(self, ratio: str, level: Column) -> Column:
        """Return a rule's cutoff at ``level``, or null at level 0, where no rule applies."""
        lenient, strict = self.ladders[ratio]
        return when(
            level > 0, lenient + (strict - lenient) * (level - 1) / (self.levels - 1)
        )

    def first_failure(self, ratio: str) -> Column:
        """Return the lowest level at which a document's ``ratio`` exceeds the cutoff."""
        (lenient, strict), (numerator, denominator) = self.ladders[ratio], RATIOS[ratio]
        value = col(numerator) / greatest(denominator, lit(1))
        level = floor((lenient - value) / (lenient - strict) * (self.levels - 1)) + 2
        return least(greatest(level, lit(1)), lit(self.levels + 1))


def measure(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Compute and materialize ``doc_id``, ``stratum``, text counts and ``base_failed`` per row.

    Counts cover the full text. Null and empty texts have zero counts and fail the base checks. Null
    ids and duplicate rows are kept, and other columns are ignored. Empty input gives empty output.
    """
    counts = text_counts(col("text").cast("string")).alias("counts")
    doc_stats = docs.select(
        "doc_id", col(stratum_col).cast("string").alias("stratum"), counts
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    doc_stats = doc_stats.select("doc_id", "stratum", "counts.*").withColumn(
        "base_failed", expr(base_failed_sql)
    )
    return write_intermediate(doc_stats)


def calibrate_thresholds(
    doc_stats: DataFrame,
    labels: DataFrame,
    config: RiskControl = RiskControl(),
    label_col: str = "quality",
) -> DataFrame:
    """Return each stratum's ``level``, ``cutoffs``, holdout errors and ``risk_bound``.

    Among the levels that meet the risk bound, select the one with the fewest misclassifications, or
    the middle one on a tie. Strata with too few good labels to meet the bound are ``pooled``, and
    the guarantee applies to the pool. If no level qualifies, the level is 0 and no rule applies.
    Null is treated as its own stratum. Null ids and labels are ignored. Each id counts once: as
    good if any of its labels is 1, and as rejected if any of its rows is rejected.
    """
    valid_labels = labels.select(
        "doc_id", (col(label_col).cast("double") == 1).alias("good")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("good").alias("good"))
    failure_level = array_min(array(*map(config.first_failure, config.ladders)))
    eligible = doc_stats.filter("NOT base_failed").groupBy("doc_id", "stratum")
    holdout = eligible.agg(F.min(failure_level).alias("failure")).join(
        doc_labels, "doc_id"
    )
    label_counts = holdout.selectExpr(
        "stratum", "failure", "int(good) AS good", "int(NOT good) AS bad"
    )
    zero_counts = doc_stats.selectExpr(
        "stratum", "1L AS failure", "0 AS good", "0 AS bad"
    )
    sums = [F.sum(name).alias(name) for name in ("good", "bad")]
    label_counts = write_intermediate(
        label_counts.unionByName(zero_counts).groupBy("stratum", "failure").agg(*sums)
    )

    strata = label_counts.groupBy("stratum").agg(F.sum("good").alias("evidence"))
    alpha = (1 - config.confidence) / max(strata.count(), 1)
    min_good_labels = math.log(alpha) / math.log(1 - config.risk)
    pool_key = when(col("evidence") >= min_good_labels, _stratum_key())
    strata = write_intermediate(
        strata.select("stratum", _stratum_key().alias("key"), pool_key.alias("pool"))
    )
    pooled_counts = broadcast_or_salted_join(
        label_counts.withColumn("key", _stratum_key()), strata.drop("stratum"), ["key"]
    )

    def choose_pool_level(histogram: pa.Table) -> pa.Table:
        return _choose_level(histogram, config, alpha)

    histograms = pooled_counts.groupBy("pool", "failure").agg(*sums).groupBy("pool")
    pool_levels = write_intermediate(
        histograms.applyInArrow(choose_pool_level, _SELECTED_LEVEL_SCHEMA)
    )
    cutoffs = (
        config.cutoff(ratio, col("level")).alias(ratio) for ratio in config.ladders
    )
    output_columns = {"pooled": isnull("pool"), "cutoffs": struct(*cutoffs)}
    return write_intermediate(
        broadcast_or_salted_join(strata, pool_levels, ["pool"])
        .withColumns(output_columns)
        .drop("key", "pool")
    )


def apply_quality_rules(
    doc_stats: DataFrame, thresholds: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Add ``failed_rules`` and a ``kept`` flag to every row of ``doc_stats``, including duplicates.

    Only the base checks apply to strata missing from ``thresholds``.
    """
    levels = thresholds.select(_stratum_key().alias("key"), "level")
    df = broadcast_or_salted_join(
        doc_stats.withColumn("key", _stratum_key()), levels, ["key"], "left"
    )
    failed_rules = (
        when(config.first_failure(ratio) <= col("level"), ratio)
        for ratio in config.ladders
    )
    df = df.withColumn("failed_rules", array_compact(array(*failed_rules)))
    passes_checks = expr("NOT base_failed AND size(failed_rules) = 0").alias("kept")
    return df.select(
        "doc_id", "stratum", *COUNT_FIELDS, "base_failed", passes_checks, "failed_rules"
    )


def clopper_pearson_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which ``P(X <= failures) = alpha``."""
    if failures >= trials:
        return 1.0
    # Terms more than ten standard deviations below the last one are negligible in double precision.
    counts = np.arange(max(0, failures - 10 * math.isqrt(failures) - 50), failures + 1)
    log_coefficients = [
        math.lgamma(k + 1) + math.lgamma(trials - k + 1) for k in counts.tolist()
    ]
    log_coefficients = math.lgamma(trials + 1) - np.array(log_coefficients)
    low, high = failures / trials, 1.0
    while low < (rate := (low + high) / 2) < high:
        pmf = np.exp(
            log_coefficients
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        )
        low, high = (rate, high) if pmf.sum() > alpha else (low, rate)
    return high


def _stratum_key() -> Column:
    return xxhash64("stratum", isnull("stratum"))


def _choose_level(histogram: pa.Table, config: RiskControl, alpha: float) -> pa.Table:
    """Select a pool's level, testing from lenient to strict until one exceeds the risk limit."""
    failure_levels = histogram["failure"].to_numpy()
    good_rejected, bad_rejected = (
        np.bincount(failure_levels, histogram[name].to_numpy(), config.levels + 2)
        .cumsum()
        .astype(int)
        for name in ("good", "bad")
    )
    bounds = [0.0]
    for n_rejected in good_rejected[1:-1].tolist():
        if (
            bound := clopper_pearson_upper_bound(
                n_rejected, int(good_rejected[-1]), alpha
            )
        ) > config.risk:
            break
        bounds.append(bound)
    net_errors = (good_rejected - bad_rejected)[: len(bounds)]
    best_levels = np.flatnonzero(net_errors == net_errors.min())
    level = best_levels[len(best_levels) // 2]
    return pa.table(
        {
            "pool": histogram["pool"][:1],
            "level": pa.array([level], pa.int32()),
            "n_good": [good_rejected[-1]],
            "good_rejected": [good_rejected[level]],
            "n_bad": [bad_rejected[-1]],
            "bad_rejected": [bad_rejected[level]],
            "risk_bound": [bounds[level]],
        }
    )
