"""Landing folders whose archives are listed and read on the executors.

Spark's file sources collect the status of every file on the driver for each scan. If tasks can download into a
folder they can also list it, so the listing can stay a distributed DataFrame.
"""

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.sources import files
from pricefeed.sources.landing import Landing
from pricefeed.workspace import materialize_with_metric

# Target input size per task, counting a fixed overhead for each file.
BYTES_PER_TASK = 32 << 20
BYTES_PER_FILE = 4 << 10


class DistributedLanding(Landing):
    """A landing folder that every executor can access through `resolve_file_system`."""

    def _matching(self, names: Sequence[str] | None = None) -> DataFrame:
        if (
            names is None
            or self._is_table()
            or not files.exists(self.spark, self.location)
        ):
            return super()._matching(names)
        url = files.url_of(self.spark, self.location)
        return _with_content(_list_files_by_name(self.spark, url, names), url)


def with_distributed_listing(landing: Landing) -> Landing:
    return DistributedLanding(landing.spark, landing.location, landing.feed)


def resolve_file_system(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URL to an Arrow file system and path for use in a task, mapping `s3a` to Arrow's `s3` scheme."""
    return fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", url))


def _list_files_by_name(
    spark: SparkSession, url: str, names: Sequence[str]
) -> DataFrame:
    """List the relative `path` and `size` of files matching `names` in each sector folder, including empty files."""

    def list_sectors(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(url)
        entries = file_system.get_file_info(fs.FileSelector(root))
        folders = [
            entry.base_name for entry in entries if entry.type == fs.FileType.Directory
        ]
        yield pa.record_batch({"sector": pa.array(folders, pa.string())})

    def find_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(url)
        for batch in batches:
            paths = (
                f"{sector}/{name}"
                for sector in batch["sector"].to_pylist()
                for name in names
            )
            entries = (
                (path, file_system.get_file_info(f"{root}/{path}")) for path in paths
            )
            if sizes := {path: entry.size for path, entry in entries if entry.is_file}:
                yield pa.record_batch(
                    {"path": list(sizes), "size": list(sizes.values())}
                )

    sectors_df = spark.range(1, numPartitions=1).mapInArrow(
        list_sectors, "sector string"
    )
    repartitioned_df = sectors_df.repartition(
        spark.sparkContext.defaultParallelism, "sector"
    )
    return repartitioned_df.mapInArrow(find_files, "path string, size bigint")


def _with_content(listing_df: DataFrame, url: str) -> DataFrame:
    """Repartition the listing based on total file size and add a `content` column.

    Files are opened only if the query plan uses `content`.
    """

    @F.arrow_udf("binary")
    def read_content(paths: pa.Array) -> pa.Array:
        file_system, root = resolve_file_system(url)

        def read_file(path: str) -> bytes:
            with file_system.open_input_file(f"{root}/{path}") as file:
                return file.read()

        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    files_df, total_bytes = materialize_with_metric(
        listing_df, F.zeroifnull(F.sum(F.col("size") + BYTES_PER_FILE)), "listing"
    )
    num_tasks = max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / BYTES_PER_TASK),
    )
    # The alias hides the materialized listing's file metadata, which does not reflect the size of the archives.
    repartitioned_df = files_df.repartition(num_tasks, "path").alias("landed")
    landed_at = F.lit(None).cast("timestamp_ntz").alias("landed_at")
    return repartitioned_df.select(
        "path", landed_at, "size", read_content("path").alias("content")
    )
