"""Linear and logistic models, fitted with MLlib and scored with plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    exp,
    expr,
    lit,
    stddev_pop,
    when,
)

from tallywell.operators.joins import stored_lookup_join
from tallywell.session import materialize

# Target encoding smoothing: each category value gets this many pseudo-rows at the global mean.
PRIOR_ROWS = 2
RIDGE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with an intercept, a weight per SQL feature expression and target encodings.

    Each categorical column is encoded as the feature ``<category>_level``. The encodings in
    ``levels`` are kept as DataFrames to support any cardinality. Null or non-finite features and
    unseen category values are treated as 0.
    """

    intercept: float
    weights: Mapping[str, float]
    levels: Mapping[str, DataFrame]

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the linear predictor as ``output_col``."""
        predictor = self._sum(list(self.weights)) + self.intercept
        return _with_levels(df, self.levels).select(
            *df.columns, predictor.alias(output_col)
        )

    def probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a logistic model's predicted probability as ``output_col``."""
        return self.apply(df, output_col).withColumn(
            output_col, 1 / (1 + exp(-col(output_col)))
        )

    def influence(self, df: DataFrame, inputs: Sequence[str]) -> DataFrame:
        """Return feature importance as the standard deviation of each ``input``'s contribution."""
        importances = [
            stddev_pop(self._sum([f for f in self.weights if name in f])).alias(name)
            for name in inputs
        ]
        return (
            _with_levels(df, self.levels)
            .agg(*importances)
            .unpivot([], None, "input", "influence")
        )

    def _sum(self, features: Sequence[str]) -> Column:
        terms = (
            f"{self.weights[feature]!r}D * {_finite_or_zero_sql(feature)}"
            for feature in features
        )
        return expr(" + ".join(["0D", *terms]))


def fit_linear(
    df: DataFrame, features: Sequence[str], categories: Sequence[str], label: Column
) -> LinearModel:
    """Fit a ridge regression from sufficient statistics collected in a single pass."""
    return _fit("gaussian", df, features, categories, label)


def fit_logistic(
    df: DataFrame, features: Sequence[str], categories: Sequence[str], label: Column
) -> LinearModel:
    """Fit a logistic regression in a few passes. The linear predictor is the log-odds."""
    return _fit("binomial", df, features, categories, label)


def evaluate_auc(
    scored: DataFrame, label: str, total_col: str, positives_col: str
) -> DataFrame:
    """Return the row count, positive count and area under the ROC curve (``auc``)."""
    predictions = scored.selectExpr(
        "score AS rawPrediction", f"double({label}) AS label"
    )
    auc = BinaryClassificationEvaluator().evaluate(predictions)
    counts = scored.agg(
        count("*").alias(total_col), count_if(label).alias(positives_col)
    )
    return counts.withColumn(
        "auc", when(expr(f"{positives_col} BETWEEN 1 AND {total_col} - 1"), auc)
    )


def _fit(
    family: str,
    df: DataFrame,
    features: Sequence[str],
    categories: Sequence[str],
    label: Column,
) -> LinearModel:
    label = label.cast("double").alias("label")
    train_df = materialize(df.select(*categories, _feature_array(features), label))
    label_mean = train_df.agg(avg("label")).first()[0]
    encoding = F.sum(col("label") - lit(label_mean)) / (count("*") + PRIOR_ROWS)
    encoded_cols = {category: f"{category}_level" for category in categories}
    encodings = {
        c: materialize(train_df.groupBy(c).agg(encoding.alias(name)))
        for c, name in encoded_cols.items()
    }
    if label_mean is None:
        return LinearModel(0.0, {}, encodings)
    vector = array_to_vector(
        concat("inputs", _feature_array(list(encoded_cols.values())))
    ).alias("features")
    estimator = GeneralizedLinearRegression(family=family, regParam=RIDGE, tol=1e-3)
    model = estimator.fit(_with_levels(train_df, encodings).select(vector, "label"))
    weights = dict(
        zip([*features, *encoded_cols.values()], model.coefficients.toArray().tolist())
    )
    return LinearModel(model.intercept, weights, encodings)


def _with_levels(df: DataFrame, encodings: Mapping[str, DataFrame]) -> DataFrame:
    for category, encoding_df in encodings.items():
        df = stored_lookup_join(df, encoding_df, [category], "left")
    return df


def _feature_array(features: Sequence[str]) -> Column:
    return expr(f"array({', '.join(map(_finite_or_zero_sql, features))})").alias(
        "inputs"
    )


def _finite_or_zero_sql(feature: str) -> str:
    return f"IF(abs(double({feature})) < 1e300, double({feature}), 0D)"
