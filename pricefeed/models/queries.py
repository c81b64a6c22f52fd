"""Entry points that run the models on the tables in a data directory.

Pass a new `model_dir` to keep a model and its error report; by default they go to a scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricefeed.models import (
    anomalies,
    daily_forecast,
    factors,
    next_quote,
    regimes,
    reporting,
    segments,
)
from pricefeed.sources.inputs import read_input, read_observations
from pricefeed.workspace import create_scratch_folder, materialize_result

TRAINING_CUTOFF = date(2022, 4, 1)


def forecast_daily_price(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each fuel's median price one day ahead over the held-out period."""
    model_dir = model_dir or create_scratch_folder(spark, "daily-forecast")
    return daily_forecast.backtest(
        read_observations(spark, data_dir), cutoff, model_dir
    )


def predict_next_quote(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each station's price from prior days, to impute stale or missing reports."""
    model_dir = model_dir or create_scratch_folder(spark, "next-quote")
    return next_quote.backtest(read_observations(spark, data_dir), cutoff, model_dir)


def reporting_probability(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    end_date: date = date(2022, 6, 30),
    model_dir: str | None = None,
) -> DataFrame:
    """Return each station's daily reporting probability alongside the actual outcome."""
    model_dir = model_dir or create_scratch_folder(spark, "reporting")
    return reporting.backtest(
        read_observations(spark, data_dir), cutoff, end_date, model_dir
    )


def station_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster stations into four segments by relative price, reporting frequency and share of night quotes."""
    model_dir = model_dir or create_scratch_folder(spark, "segments")
    return segments.segment_stations(read_observations(spark, data_dir), model_dir)


def station_price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's relative price per fuel, controlling for weekly market movements."""
    return factors.price_factors(read_input(spark, data_dir, "price_updates"))


def price_regime_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each fuel's daily median series into stable price regimes."""
    return regimes.detect_price_regimes(read_observations(spark, data_dir))


def learned_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    min_score: float = anomalies.REVIEW_THRESHOLD,
) -> DataFrame:
    """Return quotes flagged for manual review, ranked by deviation from the station's expected price."""
    model_dir = model_dir or create_scratch_folder(spark, "anomalies")
    inputs = read_observations(spark, data_dir), read_input(
        spark, data_dir, "station_snapshots"
    )

    def build_review_queue() -> DataFrame:
        return anomalies.review_queue(
            anomalies.score_quotes(*inputs, model_dir, min_score), min_score
        )

    return materialize_result(spark, "review-queue", build_review_queue)
