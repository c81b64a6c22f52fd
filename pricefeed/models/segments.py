"""Cluster stations by relative price, reporting frequency and share of night quotes."""

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.models.daily_forecast import daily_medians
from pricefeed.operators.means import DAY_KEY
from pricefeed.operators.observations import quotes
from pricefeed.operators.quantiles import medians
from pricefeed.operators.sizing import apply_by_group_size, prepare_lookup_table
from pricefeed.sources import files
from pricefeed.workspace import materialize

NIGHT_END_HOUR = 5
NUM_SEGMENTS = 4

# K-means can converge to a poor local optimum. Try up to this many seeds, stopping once the
# fraction of unexplained variance is at or below the threshold.
MAX_INITIALIZATIONS = 6
UNEXPLAINED_VARIANCE_THRESHOLD = 0.45


def _feature_columns() -> list[Column]:
    return [F.col("relative_price"), F.log("active_days"), F.col("night_share")]


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(_feature_columns(), means, stddevs)
    ]


def station_profiles(observations: DataFrame) -> DataFrame:
    """Compute each station's median ratio to the daily median price, active day count and share of night quotes."""
    all_quotes = materialize(quotes(observations), "quotes")
    market_medians = prepare_lookup_table(daily_medians(all_quotes), "daily-medians")

    def compute_relative_prices(quotes_df: DataFrame, small: bool) -> DataFrame:
        ratio = F.col("price") / F.col("median_price")
        return medians(
            quotes_df.join(market_medians, list(DAY_KEY)),
            ["station_id"],
            ratio,
            "relative_price",
            small=small,
        )

    relative_prices = apply_by_group_size(
        all_quotes, "station_id", compute_relative_prices
    )
    reporting_stats = all_quotes.groupBy("station_id").agg(
        F.count_distinct("date").alias("active_days"),
        (F.count_if(F.hour("updated_at") < NIGHT_END_HOUR) / F.count("*")).alias(
            "night_share"
        ),
    )
    return relative_prices.drop("total").join(reporting_stats, "station_id")


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for the three features, and standardized centroids in ascending order of relative price."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, profiles: DataFrame, num_segments: int = NUM_SEGMENTS
    ) -> "Segmentation":
        station_count, means, stddevs = profiles.agg(
            F.count("*"),
            F.array(*map(F.avg, _feature_columns())),
            F.array(*map(F.stddev_pop, _feature_columns())),
        ).first()
        total_variance = station_count * sum(map(bool, stddevs))
        if not total_variance:
            return cls(means, stddevs, [[0.0] * len(means)])

        feature_vectors = profiles.select(
            array_to_vector(F.array(*_standardize_features(means, stddevs))).alias(
                "features"
            )
        )
        candidates = []
        for seed in range(MAX_INITIALIZATIONS):
            model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-3).fit(
                feature_vectors
            )
            candidates.append(
                (
                    model.summary.trainingCost,
                    sorted(centre.tolist() for centre in model.clusterCenters()),
                )
            )
            if (
                model.summary.trainingCost
                <= UNEXPLAINED_VARIANCE_THRESHOLD * total_variance
            ):
                break
        return cls(means, stddevs, min(candidates)[1])

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Segmentation":
        return cls(**files.read_json(spark, f"{model_dir}/segments.json"))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        files.write_new_json(spark, f"{model_dir}/segments.json", asdict(self))

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add a `segment` column with the index of the nearest centroid."""
        features = _standardize_features(self.means, self.deviations)
        distances = F.array(
            *(
                sum((feature - coord) ** 2 for feature, coord in zip(features, centre))
                for centre in self.centres
            )
        )
        return profiles.withColumn(
            "segment",
            (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
        )


def segment_stations(observations: DataFrame, model_dir: str) -> DataFrame:
    """Fit and save a segmentation, and return each station's profile and segment."""
    spark = observations.sparkSession
    profiles = materialize(station_profiles(observations), "station-profiles")
    Segmentation.fit(profiles).save(spark, model_dir)
    return Segmentation.load(spark, model_dir).assign(profiles)
