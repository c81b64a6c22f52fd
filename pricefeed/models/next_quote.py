"""Estimate a station's current price from its price history and subsequent market movements.

The estimate starts from the latest market level plus the station's typical premium. The model learns
how much of a recent deviation from that premium and of the market trend persists. It has no
station- or fuel-specific parameters, so it generalizes to stations and fuels unseen in training.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.models.linear import (
    LinearModel,
    clamp,
    capped_price_error,
    evaluate_predictions,
)
from pricefeed.models.premiums import (
    closing_prices,
    market_levels,
    station_days,
    with_recent_medians,
)
from pricefeed.operators.means import DAY_KEY
from pricefeed.operators.observations import SERIES_KEY
from pricefeed.operators.sizing import prepare_lookup_table
from pricefeed.workspace import materialize

FEATURES = (
    "last_departure",
    "recent_departure",
    "last_price",
    "trend_3_days",
    "trend_10_days",
)
MAX_CORRECTION = 0.03


def _market_history(closes: DataFrame) -> DataFrame:
    """Return each day's market level, with the level and trends as of the previous day."""
    daily_window = Window.partitionBy("fuel_type").orderBy("date")
    previous_level = F.lag("market").over(daily_window)

    def trend(days: int) -> Column:
        return clamp(
            previous_level - F.avg("market").over(daily_window.rowsBetween(-days, -1)),
            MAX_CORRECTION,
        )

    history = market_levels(closes).withColumns(
        {
            "known_market": previous_level,
            "trend_3_days": trend(3),
            "trend_10_days": trend(10),
        }
    )
    return prepare_lookup_table(history, "market-levels")


def examples(observations: DataFrame) -> DataFrame:
    """Build one row per station, fuel and day, excluding its first. `level` and the features use only prior days."""
    closes = closing_prices(observations)
    premium = F.col("premium")
    usual_premium = F.col("usual_premium")
    level = F.col("level")
    corrections = {
        "last_departure": F.col("last_premium") - usual_premium,
        "recent_departure": F.col("recent_premium") - usual_premium,
        "last_price": F.log("baseline_price") - level,
        "correction": F.log("price") - level,
    }
    daily_premiums = closes.join(_market_history(closes), list(DAY_KEY)).withColumn(
        "premium", F.log("price") - F.col("market")
    )
    return (
        with_recent_medians(
            daily_premiums,
            premium,
            {"last_premium": 1, "recent_premium": 3, "usual_premium": 9},
        )
        .withColumn("baseline_price", F.lag("price").over(station_days()))
        .filter(F.col("baseline_price").isNotNull())
        .withColumn("level", F.col("known_market") + usual_premium)
        .withColumns(
            {name: clamp(value, MAX_CORRECTION) for name, value in corrections.items()}
        )
        .withColumnRenamed("price", "actual_price")
        .select(
            *SERIES_KEY,
            "date",
            "actual_price",
            "baseline_price",
            "level",
            "correction",
            *FEATURES
        )
    )


def train(examples_df: DataFrame) -> LinearModel:
    return LinearModel.least_squares(examples_df, FEATURES, F.col("correction"))


def predict(examples_df: DataFrame, model: LinearModel) -> DataFrame:
    predicted = F.exp(F.col("level") + clamp(model.score(), MAX_CORRECTION))
    return examples_df.select(
        *SERIES_KEY,
        "date",
        "actual_price",
        "baseline_price",
        predicted.alias("predicted_price")
    )


def backtest(observations: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Train on the days before `cutoff`, save the model, and reload it to predict the held-out days."""
    spark = observations.sparkSession
    examples_df = materialize(examples(observations), "examples")
    train(examples_df.filter(F.col("date") < cutoff)).save(spark, model_dir)
    predictions = predict(
        examples_df.filter(F.col("date") >= cutoff), LinearModel.load(spark, model_dir)
    )
    return evaluate_predictions(
        predictions, capped_price_error, "predicted_price", "baseline_price", model_dir
    )
