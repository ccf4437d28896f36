"""Predict the probability of a binary outcome from a few categorical features using logistic regression.

Rows are pre-aggregated by combination of values and MLlib uses the counts as weights, so the table is
scanned once regardless of the number of iterations. Feature hashing avoids the need for a vocabulary,
bounds the model size and lets a saved model handle unseen values.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, expr, from_json, greatest, least, lit

from blotter.sources.files import Journal

_HASH_BUCKETS = 1 << 13
_SHRINKAGE = 0.1
_MAX_LOG_ODDS = 20


def _hash_features(feature_cols: Sequence[str]) -> list[str]:
    """Return a SQL hash expression for each feature column. Null is treated as a separate category."""
    return [f"xxhash64({index}, {name})" for index, name in enumerate(feature_cols)]


@dataclass(frozen=True)
class RateModel:
    """Logistic regression model with an intercept and one weight per hash bucket."""

    intercept: float
    weights: list[float]

    @classmethod
    def fit(
        cls, counts_df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> RateModel:
        """Fit the model to pre-aggregated rows of features, a boolean label and a row ``count``."""
        # A pseudocount of 0.5 per class keeps the fit finite when the input is empty or has only one class.
        prior = counts_df.sparkSession.range(2, numPartitions=1).selectExpr(
            "array()", "id", "0.5d"
        )
        terms = f"array({', '.join(_hash_features(feature_cols))}) AS terms"
        train_df = counts_df.selectExpr(
            terms, f"int({label_col}) AS label", "count"
        ).union(prior)
        [positive_rate] = train_df.selectExpr("sum(label * count) / sum(count)").first()
        hashed_df = HashingTF(
            numFeatures=_HASH_BUCKETS, inputCol="terms", outputCol="features"
        ).transform(train_df)
        reg_param = _SHRINKAGE * positive_rate * (1 - positive_rate)
        model = LogisticRegression(weightCol="count", regParam=reg_param, tol=1e-3).fit(
            hashed_df
        )
        return cls(model.intercept, model.coefficients.toArray().tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RateModel:
        return cls(**Journal(spark, path).latest)

    def save(self, spark: SparkSession, path: str) -> None:
        Journal(spark, path).append(asdict(self))

    def probability(self, feature_cols: Sequence[str]) -> Column:
        """Return the probability in (0, 1) as a native expression. Features must be in the order used by ``fit``."""
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        # For numeric input, SQL's hash() matches the Murmur3 hash that HashingTF uses to assign buckets.
        buckets = (
            expr(f"pmod(hash({term}), {len(self.weights)})")
            for term in _hash_features(feature_cols)
        )
        log_odds = sum((weights[bucket] for bucket in buckets), lit(self.intercept))
        return 1 / (
            1 + exp(-least(greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS)))
        )


def log_loss(label_col: str, probability_col: str) -> Column:
    """Return an aggregate expression for the mean log loss, weighted by the ``count`` column."""
    return expr(
        f"-sum(count * ln(if({label_col}, {probability_col}, 1 - {probability_col}))) / sum(count)"
    )
