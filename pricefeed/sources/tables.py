"""A versioned Parquet table with atomic commits.

Spark's plain Parquet writes move files one by one, cannot run concurrently in one folder and cannot
overwrite their own input. Each change is therefore written to a new folder under `data/`, then
committed by atomically renaming a numbered manifest of the folders that make up the table.
A job that fails before the rename leaves the table unchanged. Files are never modified or deleted.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricefeed.errors import ConcurrentWriteError
from pricefeed.sources import files

PARTITION_COLUMN = "part"

# File systems with atomic folder renames. Object stores copy the files one by one instead.
ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "swebhdfs", "viewfs", "webhdfs")


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty and can prune."""
    return spark.createDataFrame([], schema).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` by name and cast them to its types."""
    return df.select(*(F.col(column.name).cast(column.dataType) for column in schema))


def partition_of(folder: str) -> str:
    """Return a data folder's partition value, or an empty string if the table is unpartitioned."""
    return folder.partition("=")[2]


class IdempotencyKey(NamedTuple):
    """Identifies a write that must be applied only once, such as batch `number` of the stream `name`."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """A committed table version: its data folders and the highest number applied per idempotency key name."""

    number: int = 0
    change_id: str = ""
    folders: list[str] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)

    def includes(self, step: IdempotencyKey | None) -> bool:
        return step is not None and self.steps.get(step.name, -1) >= step.number

    def folders_of(self, partitions: Collection[str] | None) -> list[str]:
        """Return the folders of the given partitions, or all folders if `partitions` is None."""
        return [
            name
            for name in self.folders
            if partitions is None or partition_of(name) in partitions
        ]


class Table:
    """A table at `path`, created on first write.

    `partition` is a low-cardinality expression, such as a year. A merge reads and rewrites only
    the affected partitions. Write methods return the number of rows written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition = partition

    def version(self, number: int | None = None) -> Version:
        """Return the committed version with this number (default: latest). Version 0 is the empty table."""
        if number is None:
            number = self._latest_number()
        if number == 0:
            return Version()
        return Version(
            **files.read_json(self.spark, f"{self.path}/versions/{number}/version.json")
        )

    def includes(self, step: IdempotencyKey) -> bool:
        return self.version().includes(step)

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of the table. Later commits do not affect the returned DataFrame."""
        return self._scan(self.version(version).folders_of(partitions))

    def written_since(self, base_version: Version) -> DataFrame:
        """Read the rows in the current folders that were added after `base_version`."""
        return self._scan(
            sorted(set(self.version().folders).difference(base_version.folders))
        )

    def superseded_folders(self, versions_kept: int = 1) -> list[str]:
        """List folders referenced only by versions before the last `versions_kept`. The owner may delete them."""
        oldest_retained = self.version(
            max(self._latest_number() - max(versions_kept, 1) + 1, 0)
        )
        old_folders = {
            name
            for number in range(1, oldest_retained.number)
            for name in self.version(number).folders
        }
        return [
            f"{self.path}/data/{name}"
            for name in sorted(old_folders.difference(oldest_retained.folders))
        ]

    def partitions_of(self, df: DataFrame) -> set[str] | None:
        """Return the distinct partition values in `df`, or None (the whole table) if it is unpartitioned."""
        if self.partition is None:
            return None
        return set(df.agg(F.collect_set(self.partition.cast("string"))).first()[0])

    def append(self, df: DataFrame, step: IdempotencyKey | None = None) -> int:
        """Append rows. Safe for any number of concurrent jobs."""
        return self.rewrite(lambda _: df, partitions=(), step=step)

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        step: IdempotencyKey | None = None,
    ) -> int:
        """Overwrite the partitions affected by `updates_df` with `combine` applied to their existing rows."""
        return self.rewrite(combine, self.partitions_of(updates_df), step)

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        step: IdempotencyKey | None = None,
    ) -> int:
        """Insert `updates_df`, replacing all existing rows with matching keys. Keys must determine the partition."""
        updates_df = updates_df.select(*self.schema.names)
        return self.merge(
            updates_df,
            lambda df: df.join(updates_df, list(keys), "left_anti").unionByName(
                updates_df
            ),
            step,
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        step: IdempotencyKey | None = None,
    ) -> int:
        """Overwrite `partitions` (default: all) with `transform` applied to their existing rows."""
        if self.path.partition(":")[0] not in ATOMIC_RENAME_SCHEMES:
            raise ValueError(
                f"{self.path} cannot be published safely, as its file system has no atomic rename. "
                "Keep the facts there in a catalog table of a format such as delta, and the ledger in a database."
            )
        base_version = self.version()
        if base_version.includes(step):
            return 0
        change_id = uuid.uuid4().hex
        replaced_folders = base_version.folders_of(partitions)
        added_folders, row_count = self._write(
            transform(self._scan(replaced_folders)), change_id
        )

        while base_version.change_id != change_id:
            if base_version.includes(step):
                return 0
            if base_version.folders_of(partitions) != replaced_folders:
                raise ConcurrentWriteError(
                    f"{self.path} changed while it was being rewritten; run again."
                )
            folders = sorted(
                {*base_version.folders, *added_folders}.difference(replaced_folders)
            )
            steps = (
                {**base_version.steps, step.name: step.number}
                if step
                else base_version.steps
            )
            base_version = self._propose(
                Version(base_version.number + 1, change_id, folders, steps)
            )
        return row_count

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search. Numbers are contiguous, so no listing is needed."""
        number, stride = 0, 1
        while stride:
            if files.exists(self.spark, f"{self.path}/versions/{number + stride}"):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return number

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/data/{name}" for name in folders)
        )

    def _write(self, df: DataFrame, change_id: str) -> tuple[list[str], int]:
        output_path = f"{self.path}/data/{change_id}"
        df = conform_to_schema(df, self.schema)
        metrics = Observation()
        if self.partition is None:
            df.observe(metrics, F.count("*").alias("rows")).write.parquet(output_path)
            return [change_id] if metrics.get["rows"] else [], metrics.get["rows"]

        # Rebalancing gives small partitions one file each and splits large ones across many tasks.
        df = df.withColumn(PARTITION_COLUMN, self.partition).hint(
            "rebalance", PARTITION_COLUMN
        )
        df.observe(metrics, F.count("*").alias("rows")).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(output_path)
        folders = [
            name
            for name in files.list_folder(self.spark, output_path)
            if name.startswith(PARTITION_COLUMN)
        ]
        return [f"{change_id}/{name}" for name in folders], metrics.get["rows"]

    def _propose(self, version: Version) -> Version:
        """Try to commit `version`, and return the version actually committed under its number.

        Renaming a folder onto an existing one moves it inside that folder, so the first writer wins.
        """
        staging_path = f"{self.path}/versions/draft-{uuid.uuid4().hex}"
        files.write_new_json(
            self.spark, f"{staging_path}/version.json", asdict(version)
        )
        files.rename(self.spark, staging_path, f"{self.path}/versions/{version.number}")
        return self.version(version.number)
