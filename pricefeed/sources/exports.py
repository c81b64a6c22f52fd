"""CSV exports for consumers outside Spark."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricefeed.sources import files


def export_by_year(daily_df: DataFrame, output_dir: str) -> str:
    """Export a table with one row per `date` to `<output_dir>/current/year=<yyyy>/*.csv`.

    Each year is one file sorted by date, with a header. The export is staged and published only once complete.
    It fully replaces the previous export, so no stale partitions remain. The previous export is moved under
    `<output_dir>/_replaced`. Returns the stable path `<output_dir>/current`.
    """
    spark = daily_df.sparkSession
    current_path = f"{output_dir}/current"
    export_id = uuid.uuid4().hex
    (
        daily_df.withColumn("year", F.year("date"))
        .repartition("year")
        .sortWithinPartitions("year", "date")
        .write.partitionBy("year")
        .csv(f"{output_dir}/_draft-{export_id}", header=True)
    )
    if files.exists(spark, current_path):
        files.make_folder(spark, f"{output_dir}/_replaced")
        files.rename(spark, current_path, f"{output_dir}/_replaced/{export_id}")
    files.rename(spark, f"{output_dir}/_draft-{export_id}", current_path)
    return current_path


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the export at `path`, failing on any header or value that does not match `schema`."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
