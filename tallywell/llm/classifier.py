"""A quality classifier that uses gradient-boosted trees with only text statistics as features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    col,
    lit,
    pmod,
    xxhash64,
)

from tallywell.llm.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from tallywell.llm.frames import (
    broadcast_or_salted_join,
    select_id_and_text,
    write_intermediate,
)
from tallywell.llm.statistics import COUNT_FIELDS, RATIOS, count_texts, text_counts

MAX_TRAINING_ROWS = 100_000
ACCEPT_THRESHOLD = 0.3

_SIZE_FEATURES = ("n_words", "n_lines")
_SAMPLING_BUCKETS = 1 << 40


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Train on ``labels[label_col]``, 0 or 1 per ``doc_id``, using at most ``max_rows`` documents.

    Above that limit, the ids with the lowest hashes are used so that sampling is deterministic.
    Only their statistics are collected to the driver. Null ids and labels are ignored, conflicting
    labels for an id are averaged, and documents are deduplicated by id. With no training data, the
    model scores every text 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    # Downsample first so that the sort scales with max_rows rather than the number of labels.
    n_ids = valid_labels.agg(approx_count_distinct("doc_id")).first()[0]
    hash_bucket = pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))
    sampled_labels = valid_labels.filter(
        hash_bucket < _SAMPLING_BUCKETS * min(1.0, (2 * max_rows + 100) / max(n_ids, 1))
    )
    mean_labels = sampled_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    training_labels = write_intermediate(
        mean_labels.orderBy(hash_bucket, "doc_id").limit(max_rows)
    )

    labelled_docs = broadcast_or_salted_join(
        select_id_and_text(docs), training_labels, ["doc_id"]
    )
    doc_stats = labelled_docs.select(
        "doc_id", "label", text_counts("text").alias("counts")
    )
    deduplicated = doc_stats.groupBy("doc_id", "label").agg(
        F.max("counts").alias("counts")
    )
    table = (
        deduplicated.select("doc_id", "label", "counts.*").toArrow().sort_by("doc_id")
    )
    features = _build_features({name: table[name].to_numpy() for name in COUNT_FIELDS})
    return fit_boosted_trees(features, table["label"].to_numpy(), params)


def quality_score(model: TreeEnsemble, text: Column | str = "text") -> Column:
    """Return the probability of label 1 for the full text. Null text is treated as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(_build_features(count_texts(texts))))

    return score(text)


def score_documents(
    docs: DataFrame, model: TreeEnsemble, accept_from: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row, including duplicates and null ids.

    Long texts are not truncated, and the ``accept_from`` threshold is inclusive. Extra columns
    are ignored, and empty input gives an empty result.
    """
    scored = select_id_and_text(docs).select(
        "doc_id", quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= accept_from).cast("int"))


def filter_accepted(
    docs: DataFrame, model: TreeEnsemble, accept_from: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least ``accept_from``. Preserves all columns and does not shuffle."""
    return docs.filter(quality_score(model, col("text").cast("string")) >= accept_from)


def _build_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in RATIOS.values()
    ]
    return np.column_stack([*ratios, *(counts[name] for name in _SIZE_FEATURES)])
