"""Linear models: fitted in one aggregation, saved as readable JSON, and applied as plain column expressions."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.sources import files
from pricefeed.workspace import materialize_with_metric

log = logging.getLogger(__name__)

# Weights are rounded to this many decimals so that they do not depend on floating-point summation order.
SAVED_DECIMALS = 8

# Ridge penalty as a fraction of each feature's sum of squares. Stabilizes the weights of collinear features.
RIDGE = 1e-3

# Price errors are capped at this many euros so that a single typo cannot dominate a model comparison.
ERROR_CAP = 0.10


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: dict[str, float]

    @classmethod
    def least_squares(
        cls, df: DataFrame, features: Sequence[str], target: Column
    ) -> "LinearModel":
        """Fit a ridge regression. Spark computes the Gram matrix, and only that is collected to the driver.

        If there are no training rows, all weights are 0.
        """
        columns = [
            F.lit(1.0),
            *(F.col(name).cast("double") for name in features),
            target.cast("double"),
        ]
        sums = df.agg(
            *(
                F.sum(left * right)
                for left, right in combinations_with_replacement(columns, 2)
            )
        ).first()
        gram = np.zeros((len(columns), len(columns)))
        upper_indices = np.triu_indices(len(columns))
        gram[upper_indices] = gram.T[upper_indices] = [total or 0.0 for total in sums]

        penalty = np.diag([0, *RIDGE * gram.diagonal()[1:-1]])
        solution = np.linalg.lstsq(gram[:-1, :-1] + penalty, gram[:-1, -1], rcond=None)[
            0
        ]
        intercept, *weights = solution.round(SAVED_DECIMALS).tolist()
        return cls(intercept, dict(zip(features, weights)))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        return cls(**files.read_json(spark, f"{model_dir}/model.json"))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to `model_dir`, which must not already contain one."""
        files.write_new_json(spark, f"{model_dir}/model.json", asdict(self))

    def score(self) -> Column:
        terms = (
            weight * F.col(name).cast("double") for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))


def clamp(value: Column, limit: float) -> Column:
    """Clamp `value` to [-limit, limit], treating null as 0."""
    return F.greatest(
        F.lit(-limit), F.least(F.lit(limit), F.coalesce(value, F.lit(0.0)))
    )


def capped_price_error(estimate: Column) -> Column:
    return F.least(F.abs(estimate - F.col("actual_price")), F.lit(ERROR_CAP))


def evaluate_predictions(
    predictions: DataFrame,
    loss: Callable[[Column], Column],
    prediction_col: str,
    baseline_col: str,
    model_dir: str,
) -> DataFrame:
    """Materialize `predictions` and write the mean model and baseline losses to `errors.json` in `model_dir`."""
    metrics = F.struct(
        F.count("*").alias("rows"),
        F.avg(loss(F.col(prediction_col))).alias("model_error"),
        F.avg(loss(F.col(baseline_col))).alias("baseline_error"),
    )
    materialized, metrics_json = materialize_with_metric(
        predictions, F.to_json(metrics), "predictions"
    )
    files.write_new_json(
        predictions.sparkSession, f"{model_dir}/errors.json", json.loads(metrics_json)
    )
    log.info("Held-out errors of %s: %s", model_dir, metrics_json)
    return materialized
