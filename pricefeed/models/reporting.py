"""Predict whether a station will report on a given day, to distinguish unusual reporting gaps from normal ones.

The probability is a linear combination of the station's all-time, day-of-week and recent reporting rates.
The model is both trained and evaluated on squared error (the Brier score).
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefeed.functions.times import date_sequence
from pricefeed.models.linear import LinearModel, clamp, evaluate_predictions
from pricefeed.operators.observations import filter_valid_quotes
from pricefeed.workspace import (
    materialize,
    materialize_with_metric,
    repartition_by_row_count,
)

LOOKBACK_DAYS = (7, 28, 365)
FEATURES = (
    "habit",
    "weekday_habit",
    *(f"last_{lookback}_days" for lookback in LOOKBACK_DAYS),
    "fading_habit",
    "saturday_habit",
    "sunday_habit",
)

# Predicted probabilities are kept at least this far from 0 and 1.
MIN_PROBABILITY = 0.001


def _smoothed_rate(report_count: Column, day_count: Column) -> Column:
    return (report_count + 0.5) / (day_count + 2)


def _station_calendars(
    observations: DataFrame, cutoff: date, end_date: date
) -> DataFrame:
    """Build a date spine with a `reported` flag for each station seen before `cutoff`, starting at its first quote.

    The spine has many times more rows than there are quote dates, so partitions are sized by its row count.
    """
    station_window = Window.partitionBy("station_id").orderBy("quoted_on")
    quoted_on = F.col("quoted_on")
    quote_dates = filter_valid_quotes(observations).select(
        "station_id", F.col("date").alias("quoted_on")
    )
    quote_dates = materialize(
        quote_dates.filter(quoted_on <= end_date).distinct(), "quoted-days"
    )
    day_counts = quote_dates.groupBy("station_id").agg(
        (F.datediff(F.lit(end_date), F.min(quoted_on)) + 1).alias("days")
    )
    (total_days,) = day_counts.agg(F.zeroifnull(F.sum("days"))).first()
    return (
        repartition_by_row_count(quote_dates, ["station_id"], total_days)
        .withColumns(
            {
                "until": F.coalesce(
                    F.date_sub(F.lead(quoted_on).over(station_window), 1),
                    F.lit(end_date),
                ),
                "known_since": F.min(quoted_on).over(station_window),
            }
        )
        .filter(F.col("known_since") < cutoff)
        .select(
            "station_id",
            quoted_on,
            F.explode(date_sequence(quoted_on, F.col("until"))).alias("date"),
        )
        .withColumn("reported", F.col("date") == quoted_on)
    )


def examples(observations: DataFrame, cutoff: date, end_date: date) -> DataFrame:
    """Build one row per station and day after its first quote. The features use only prior days."""
    daily_window = Window.partitionBy("station_id").orderBy("date")
    weekday_window = Window.partitionBy("station_id", "weekday").orderBy("date")
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    current_report = F.col("reported").cast("int")
    prior_reports = F.col("reports_before")
    prior_days = F.col("days_before")

    def trailing_rate(lookback: int) -> Column:
        return _smoothed_rate(
            prior_reports - F.lag(prior_reports, lookback, 0).over(daily_window),
            F.least(prior_days, F.lit(lookback)),
        )

    history_columns = {
        "weekday": F.weekday("date"),
        "reports_before": F.count_if("reported").over(
            daily_window.rowsBetween(*cumulative_frame)
        )
        - current_report,
        "days_before": F.row_number().over(daily_window) - 1,
        "silent_days": F.datediff("date", F.lag("quoted_on").over(daily_window)),
    }
    # Use the trailing year: a single quote with a bad 1970 timestamp would dilute the all-time rate.
    base_rate = trailing_rate(max(LOOKBACK_DAYS))
    features = {
        "habit": _smoothed_rate(prior_reports, prior_days),
        **{
            f"last_{lookback}_days": trailing_rate(lookback)
            for lookback in LOOKBACK_DAYS
        },
        # The more expected reports a station has missed, the more likely it is to be inactive.
        "fading_habit": base_rate / (1 + (base_rate * F.col("silent_days") / 5) ** 2),
        "saturday_habit": F.when(F.col("weekday") == 5, base_rate).otherwise(0.0),
        "sunday_habit": F.when(F.col("weekday") == 6, base_rate).otherwise(0.0),
    }
    prior_weekday_reports = (
        F.count_if("reported").over(weekday_window.rowsBetween(*cumulative_frame))
        - current_report
    )
    return (
        _station_calendars(observations, cutoff, end_date)
        .withColumns(history_columns)
        .withColumns(features)
        .withColumn(
            "weekday_habit",
            _smoothed_rate(
                prior_weekday_reports, F.row_number().over(weekday_window) - 1
            ),
        )
        .filter(prior_days > 0)
        .select(
            "station_id",
            "date",
            "reported",
            *(F.col(name).cast("float") for name in FEATURES),
        )
    )


def train(examples_df: DataFrame) -> LinearModel:
    return LinearModel.least_squares(examples_df, FEATURES, F.col("reported"))


def predict(examples_df: DataFrame, model: LinearModel) -> DataFrame:
    probability = 0.5 + clamp(model.score() - 0.5, 0.5 - MIN_PROBABILITY)
    return examples_df.select(
        "station_id", "date", "reported", probability.alias("probability")
    )


def squared_error(probability: Column) -> Column:
    return (probability - F.col("reported").cast("double")) ** 2


def backtest(
    observations: DataFrame, cutoff: date, end_date: date, model_dir: str
) -> DataFrame:
    """Train on the days before `cutoff`, save the model, and reload it to predict through `end_date`.

    The baseline in the error report is the overall reporting rate in the training set.
    """
    spark = observations.sparkSession
    is_training = F.col("date") < cutoff
    training_rate = F.avg(F.when(is_training, F.col("reported").cast("double")))
    examples_df, baseline_rate = materialize_with_metric(
        examples(observations, cutoff, end_date), training_rate, "examples"
    )
    train(examples_df.filter(is_training)).save(spark, model_dir)
    predictions = predict(
        examples_df.filter(~is_training), LinearModel.load(spark, model_dir)
    )
    with_baseline = predictions.withColumn(
        "baseline", F.lit(baseline_rate).cast("double")
    )
    return evaluate_predictions(
        with_baseline, squared_error, "probability", "baseline", model_dir
    ).drop("baseline")
