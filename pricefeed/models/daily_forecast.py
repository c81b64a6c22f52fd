"""Forecast each fuel's median price one day ahead.

The daily median fluctuates with the mix of reporting stations, which has strong weekly seasonality.
The forecast therefore starts from the recent level and learns corrections from the latest day, the
trend and the day-of-week effect. Prices are modelled in log space, which lets all fuels share one
model and keeps every forecast positive.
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
from pricefeed.operators.means import DAY_KEY
from pricefeed.operators.observations import quotes
from pricefeed.operators.quantiles import medians
from pricefeed.workspace import materialize

FEATURES = (
    "latest_day",
    "last_3_days",
    "last_7_days",
    "last_14_days",
    "usual_weekday",
    "recent_weekday",
)
MAX_CORRECTION = 0.06


def daily_medians(all_quotes: DataFrame) -> DataFrame:
    """Compute the `median_price` of quotes per fuel and day."""
    medians_df = medians(all_quotes, DAY_KEY, F.col("price"), "median_price")
    return medians_df.select(*DAY_KEY, F.col("median_price").cast("double"))


def examples(observations: DataFrame) -> DataFrame:
    """Build one row per fuel and day, excluding its first day. `level` and the features use only prior days."""
    daily_window = Window.partitionBy("fuel_type").orderBy("day_number")
    weekday_window = Window.partitionBy("fuel_type", "weekday").orderBy("day_number")
    log_price = F.log("actual_price")
    level = F.col("level")

    def trailing_aggregate(days: int, aggregate: Column) -> Column:
        return aggregate.over(daily_window.rangeBetween(-days, -1))

    def weekday_effect(weeks: int, aggregate: Column) -> Column:
        lookback_window = weekday_window.rangeBetween(-7 * weeks, -1)
        sample_count = F.count("*").over(lookback_window)
        return aggregate.over(lookback_window) * sample_count / (sample_count + 2)

    features = {
        "latest_day": F.log("baseline_price") - level,
        **{
            f"last_{days}_days": trailing_aggregate(days, F.avg(log_price)) - level
            for days in (3, 7, 14)
        },
        "usual_weekday": weekday_effect(52, F.avg("correction")),
        "recent_weekday": weekday_effect(8, F.percentile("correction", 0.5)),
    }
    return (
        daily_medians(quotes(observations))
        .withColumnRenamed("median_price", "actual_price")
        .withColumns({"day_number": F.unix_date("date"), "weekday": F.weekday("date")})
        .withColumn("baseline_price", F.lag("actual_price").over(daily_window))
        .withColumn(
            "level",
            F.coalesce(
                trailing_aggregate(7, F.percentile(log_price, 0.5)),
                F.log("baseline_price"),
            ),
        )
        .withColumn("correction", clamp(log_price - level, MAX_CORRECTION))
        .withColumns(
            {name: clamp(feature, MAX_CORRECTION) for name, feature in features.items()}
        )
        .filter(F.col("baseline_price").isNotNull())
    )


def train(examples_df: DataFrame) -> LinearModel:
    return LinearModel.least_squares(examples_df, FEATURES, F.col("correction"))


def predict(examples_df: DataFrame, model: LinearModel) -> DataFrame:
    predicted = F.exp(F.col("level") + clamp(model.score(), MAX_CORRECTION))
    return examples_df.select(
        *DAY_KEY, "actual_price", "baseline_price", predicted.alias("predicted_price")
    )


def backtest(observations: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Train on the days before `cutoff`, save the model, and reload it to forecast the held-out days."""
    spark = observations.sparkSession
    examples_df = materialize(examples(observations), "examples")
    train(examples_df.filter(F.col("date") < cutoff)).save(spark, model_dir)
    forecasts = predict(
        examples_df.filter(F.col("date") >= cutoff), LinearModel.load(spark, model_dir)
    )
    return evaluate_predictions(
        forecasts, capped_price_error, "predicted_price", "baseline_price", model_dir
    )
