"""Sandbox runs of the jobs against the tables in a data folder.

Each query runs the production entry points with a fixed clock against a new warehouse in the shared folder
and returns their output. The data folder is never modified.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date, datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.errors import LoadError
from pricefeed.functions.times import timestamp_ntz_literal
from pricefeed.jobs.facts import Overlap
from pricefeed.jobs.incremental import CurrentPrices, RestatedMeans
from pricefeed.jobs.loading import BadInput, LoadOptions, run_load
from pricefeed.jobs.rehearsals import create_seeded_warehouse, create_sandbox_warehouse
from pricefeed.ledger.runs import fixed_clock
from pricefeed.operators.means import DAY_KEY, same_day_means
from pricefeed.plans.worklists import CatchupPlan
from pricefeed.sources.inputs import read_input, read_observations
from pricefeed.sources.landing import daily_landing, yearly_landing
from pricefeed.sources.tables import empty_dataframe
from pricefeed.workspace import materialize, create_scratch_folder

DAILY_CLOCK = fixed_clock(datetime(2022, 1, 20, 6))
BACKFILL_CLOCK = fixed_clock(datetime(2022, 7, 1, 9))


def daily_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily archives, quarantining bad input, and return each mean with its audit totals."""
    warehouse = create_sandbox_warehouse(spark, "all_days")
    options = LoadOptions(on_bad_input=BadInput.QUARANTINE)
    load_result = run_load(
        daily_landing(spark, data_dir), warehouse, clock=BACKFILL_CLOCK, options=options
    )
    published_df = warehouse.facts.read().join(load_result.totals, list(DAY_KEY))
    return published_df.select(*DAY_KEY, "average_price", "observations", "archives")


def fact_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill fact table gaps from the yearly archives and return the inserted rows. Existing rows are unchanged."""
    warehouse = create_seeded_warehouse(spark, data_dir, "repaired")
    start_version = warehouse.facts.version()
    options = LoadOptions(Overlap.FILL, BadInput.QUARANTINE)
    run_load(
        yearly_landing(spark, data_dir),
        warehouse,
        clock=BACKFILL_CLOCK,
        options=options,
    )
    return warehouse.facts.written_since(start_version)


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fact table to the latest run's rows and return each with its previous number of `versions`."""
    facts = create_seeded_warehouse(spark, data_dir, "compacted").facts
    keys = ["source_id", *DAY_KEY]
    version_counts_df = facts.read().groupBy(*keys).agg(F.count("*").alias("versions"))
    facts.compact()
    return (
        facts.read()
        .join(version_counts_df, keys)
        .select(*facts.schema.names, "versions")
    )


def clean_observations(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Materialize the valid observations as a typed table with all prices in euros."""
    typed_df = read_observations(spark, data_dir).select(
        "station_id", "fuel_type", "updated_at", "date", F.col("price").cast("double")
    )
    return materialize(typed_df, "clean-observations", table_path)


def daily_mean_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily job's means over all flattened files. Each file contributes only to its own date."""
    return same_day_means(read_observations(spark, data_dir))


def late_update_restatement(
    spark: SparkSession,
    data_dir: str,
    first_published_at: datetime = datetime(2022, 3, 1),
) -> DataFrame:
    """Publish the means as of `first_published_at`, merge late-arriving observations, and return the changes."""
    observations_df = read_observations(spark, data_dir)
    is_before_cutoff = F.col("received_at") < timestamp_ntz_literal(first_published_at)
    means = RestatedMeans(spark, create_scratch_folder(spark, "restated-means"))
    means.merge(observations_df.filter(is_before_cutoff), load_number=1)
    means.merge(observations_df.filter(~is_before_cutoff), load_number=2)
    return means.latest_restatement()


def current_prices_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the observations one quarter at a time and return the current price per station and fuel type."""
    prices = CurrentPrices(spark, create_scratch_folder(spark, "current-prices"))
    prices.merge_by_quarter(read_observations(spark, data_dir))
    return prices.read()
