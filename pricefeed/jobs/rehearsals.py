"""Temporary sandbox warehouses in the shared folder, for test runs of the production jobs."""

from pyspark.sql import SparkSession

from pricefeed.jobs.warehouse import Warehouse
from pricefeed.sources.inputs import read_input
from pricefeed.workspace import create_scratch_folder

SANDBOX_SCHEMA = "pricefeed_rehearsals"


def create_sandbox_warehouse(spark: SparkSession, table_name: str) -> Warehouse:
    return Warehouse.at(
        spark,
        create_scratch_folder(spark, table_name),
        f"{SANDBOX_SCHEMA}.{table_name}",
    )


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, table_name: str
) -> Warehouse:
    """Create a sandbox warehouse and seed its fact table with `daily_prices` from `data_dir`."""
    warehouse = create_sandbox_warehouse(spark, table_name)
    warehouse.facts.append(read_input(spark, data_dir, "daily_prices"))
    return warehouse
