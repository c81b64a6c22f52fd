"""Landing zones for feed files: a folder of zip archives, or a Parquet table with one row per file."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pricefeed.errors import MissingArchiveError
from pricefeed.schemas import LANDED_FILES
from pricefeed.sources import files
from pricefeed.sources.feeds import DAILY, YEARLY, Feed
from pricefeed.sources.inputs import file_stream_reader, input_path
from pricefeed.sources.tables import empty_dataframe

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LISTED_FILES_SCHEMA = (
    "path string, landed_at timestamp_ntz, size bigint, content binary"
)

# Parquet evaluates chained OR predicates recursively, so long lists are filtered after the scan.
MAX_PUSHDOWN_NAMES = 64


@dataclass(frozen=True)
class Landing:
    """The landing zone of one feed. A `location` ending in `.parquet` is read as a table of files."""

    spark: SparkSession
    location: str
    feed: Feed

    def files(self) -> DataFrame:
        """Return all landed files: `feed`, `period` (null if unrecognized), relative `path`, `size` and `content`."""
        return self._labelled(self._matching()).drop("landed_at")

    def archives(self, periods: Sequence[str] | None = None) -> DataFrame:
        """Return the archives for `periods` (default: all) without opening other files in the folder."""
        if periods is None:
            return self.files().filter(F.col("period").isNotNull())
        names = [f"{self.feed.prefix}{period}.zip" for period in periods]
        files_df = (
            self._matching(names)
            if names
            else empty_dataframe(self.spark, LISTED_FILES_SCHEMA)
        )
        if 0 < len(names) <= MAX_PUSHDOWN_NAMES:
            files_df = files_df.filter(
                reduce(or_, (F.col("path").endswith(name) for name in names))
            )
        return (
            self._labelled(files_df)
            .filter(F.col("period").isin(list(periods)))
            .drop("landed_at")
        )

    def deliveries(self) -> DataFrame:
        """Return all archives with their `landed_at` timestamp.

        For a folder, this is the file's modification time in the session time zone.
        """
        return self._labelled(self._matching()).filter(F.col("period").isNotNull())

    def arrivals(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream each file (`path`, `size`, `content`) once. A folder's `empty_files` are never emitted."""
        return self._load(file_stream_reader(self.spark, max_files_per_batch)).drop(
            "landed_at"
        )

    def _is_table(self) -> bool:
        return self.location.rstrip("/").endswith(".parquet")

    def _labelled(self, files_df: DataFrame) -> DataFrame:
        period = self.feed.period_of(F.col("path")).alias("period")
        return files_df.select(F.lit(self.feed.name).alias("feed"), period, "*")

    def _load(
        self, reader: DataFrameReader | DataStreamReader, pattern: str = ""
    ) -> DataFrame:
        if self._is_table():
            files_df = reader.schema(LANDED_FILES).parquet(self.location)
            return files_df.select(
                "path",
                "landed_at",
                F.length("content").cast("bigint").alias("size"),
                "content",
            )
        relative_path = F.substr(
            "path", F.lit(len(files.qualify_path(self.spark, self.location)) + 2)
        )
        files_df = (
            reader.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .load(f"{self.location}/{pattern}")
        )
        landed_at = F.col("modificationTime").cast("timestamp_ntz").alias("landed_at")
        return files_df.select(
            relative_path.alias("path"),
            landed_at,
            F.col("length").alias("size"),
            "content",
        )

    def _matching(self, names: Sequence[str] | None = None) -> DataFrame:
        """Load all files, or only those matching `names` in each sector folder. Tables are always read in full."""
        reader = self.spark.read.option("recursiveFileLookup", True)
        if self._is_table():
            return self._load(reader)
        if not files.exists(self.spark, self.location):
            raise MissingArchiveError(f"There is no landing folder at {self.location}.")

        pattern = "*/*" if names is None else f"*/{{{','.join(names)}}}"
        try:
            files_df = self._load(reader, "" if names is None else pattern)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return empty_dataframe(self.spark, LISTED_FILES_SCHEMA)
        return files_df.unionByName(self.empty_files(pattern))

    def empty_files(self, pattern: str = "*/*") -> DataFrame:
        """Return a folder's zero-byte files. Spark's file scans skip them, which would hide a failed delivery."""
        root = files.qualify_path(self.spark, self.location)
        empty_df = empty_dataframe(self.spark, LISTED_FILES_SCHEMA)
        if self._is_table() or not (
            paths := files.empty_files(self.spark, f"{root}/{pattern}")
        ):
            return empty_df
        return self.spark.createDataFrame(
            [(path[len(root) + 1 :], None, 0, b"") for path in paths], empty_df.schema
        )


def daily_landing(spark: SparkSession, data_dir: str) -> Landing:
    return Landing(spark, input_path(data_dir, "daily_archives"), DAILY)


def yearly_landing(spark: SparkSession, data_dir: str) -> Landing:
    return Landing(spark, input_path(data_dir, "yearly_archives"), YEARLY)


def all_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        daily_landing(spark, data_dir)
        .files()
        .unionByName(yearly_landing(spark, data_dir).files())
    )


def all_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_landed_files(spark, data_dir).filter(F.col("period").isNotNull())
