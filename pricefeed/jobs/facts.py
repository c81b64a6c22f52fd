"""The fact table: one mean price per fuel and day, with the lineage of the run that wrote it."""

import logging
from collections.abc import Callable, Collection
from enum import Enum

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricefeed.functions.times import timestamp_ntz_literal
from pricefeed.ledger.runs import Run
from pricefeed.operators.means import DAY_KEY
from pricefeed.schemas import FACTS
from pricefeed.sources import files
from pricefeed.sources.tables import (
    IdempotencyKey,
    Table,
    Version,
    conform_to_schema,
    empty_dataframe,
)

log = logging.getLogger(__name__)

VIEW_COMMENT = "The published rows of a pricefeed fact table"


class Overlap(str, Enum):
    """How a load handles dates that already exist in the table."""

    APPEND = "append"
    """Keep the existing rows and append the new ones."""
    REPLACE = "replace"
    """Replace all existing rows for the loaded dates."""
    UPSERT = "upsert"
    """Replace existing rows that match a new row on fuel and date."""
    FILL = "fill"
    """Insert only the fuel and date pairs missing between the table's first and last date."""


def with_lineage(means: DataFrame, run: Run) -> DataFrame:
    """Project daily means to the fact table schema, adding the run's source ID and timestamps."""
    return means.select(
        *DAY_KEY,
        "average_price",
        F.lit(run.source_id).cast("bigint").alias("source_id"),
        timestamp_ntz_literal(run.triggered_at).alias("trigger_date_time"),
        timestamp_ntz_literal(run.started_at).alias("execution_date_time"),
    )


def latest_versions(facts: DataFrame) -> DataFrame:
    """Deduplicate to the latest run's row per source, fuel and date, with the original row count in `versions`."""
    latest = F.max(
        F.struct("execution_date_time", "trigger_date_time", "average_price")
    )
    return (
        facts.groupBy("source_id", *DAY_KEY)
        .agg(latest.alias("latest"), F.count("*").alias("versions"))
        .select("*", "latest.*")
        .select(*facts.columns, "versions")
    )


def _find_gap_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `incoming` rows within the date range of `existing` that have no match on fuel and date."""
    min_date, max_date = existing.agg(F.min("date"), F.max("date")).first()
    return incoming.filter(F.col("date").between(min_date, max_date)).join(
        existing, list(DAY_KEY), "left_anti"
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _name_parts(name: str) -> list[str]:
    if "." not in name:
        raise ValueError(f"Name the fact table as schema.table, not as {name!r}.")
    return [_quote_identifier(part) for part in name.split(".")]


def _ensure_schema(
    spark: SparkSession, name_parts: list[str], schema_path: str
) -> None:
    location = schema_path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {'.'.join(name_parts[:-1])} LOCATION '{location}'"
    )


class FactTable(Table):
    """Fact table stored at `path` and partitioned by year.

    It is registered in the catalog as `name` (`schema.table`), a view over the committed folders,
    so SQL users never see partial writes or replaced rows. A name collision with another table or view
    is rejected before any row is written, and errors after the commit do not fail the write.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        super().__init__(spark, path, FACTS, partition=F.year("date"))
        self.name = name
        self._name_parts = _name_parts(name)

    def publish(
        self,
        df: DataFrame,
        overlap: Overlap = Overlap.APPEND,
        step: IdempotencyKey | None = None,
    ) -> int:
        """Write a run's rows in a single commit and return the number of rows written."""
        if step and self.includes(step):
            return 0
        if overlap == Overlap.APPEND:
            return self.append(df, step)
        if overlap == Overlap.FILL:
            return self.append(_find_gap_rows(self.read(), df), step)
        row_count = df.count()
        self.upsert(
            df, {Overlap.REPLACE: ["date"], Overlap.UPSERT: DAY_KEY}[overlap], step
        )
        return row_count

    def compact(self) -> int:
        """Drop rows superseded by later runs and return the remaining row count."""
        return self.rewrite(latest_versions)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        step: IdempotencyKey | None = None,
    ) -> int:
        self._claim_name()
        row_count = super().rewrite(transform, partitions, step)
        try:
            self._update_view()
        except Exception:
            log.exception(
                "The rows are published, but %s shows them only after the next change.",
                self.name,
            )
        return row_count

    def register(self) -> None:
        """Point the catalog view at the latest version. Every commit also does this automatically."""
        self._claim_name()
        self._update_view()

    def _claim_name(self) -> None:
        view = ".".join(self._name_parts)
        if not self.spark.catalog.tableExists(view):
            _ensure_schema(self.spark, self._name_parts, f"{self.path}/catalog")
            try:
                self.spark.sql(
                    f"CREATE VIEW {view} COMMENT '{VIEW_COMMENT}' AS {self._select(self.version())}"
                )
            except AnalysisException as error:
                if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                    raise
        if self.spark.catalog.getTable(view).description != VIEW_COMMENT:
            raise ValueError(
                f"{self.name} is taken by another table or view. Choose another name, or give its format."
            )

    def _update_view(self) -> None:
        """Alter the view in place so it stays available to readers. Repeat if another job commits concurrently."""
        view_version = None
        while (latest := self.version()) != view_version:
            self.spark.sql(
                f"ALTER VIEW {'.'.join(self._name_parts)} AS {self._select(latest)}"
            )
            view_version = latest

    def _select(self, version: Version) -> str:
        if not version.folders:
            null_columns = (
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in self.schema
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        path_glob = f"{self.path}/data/{{{','.join(version.folders)}}}"
        return f"SELECT {', '.join(self.schema.names)} FROM parquet.{_quote_identifier(path_glob)}"


class CatalogFactTable:
    """Fact table stored as an external catalog table, in a format such as "delta" or "parquet".

    Use this for an existing table or one shared with other tools; `path` only applies to a new table.
    Writes are append-only, and their atomicity depends on the table format.
    """

    def __init__(self, spark: SparkSession, path: str, name: str, table_format: str):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.name = name
        self.table_format = table_format
        self.schema = StructType.fromDDL(FACTS)
        self._name_parts = _name_parts(name)

    def read(self) -> DataFrame:
        """Read the table and cast it to the library's schema, regardless of the stored column types."""
        return conform_to_schema(self._stored(), self.schema)

    def publish(
        self,
        df: DataFrame,
        overlap: Overlap = Overlap.APPEND,
        step: IdempotencyKey | None = None,
    ) -> int:
        """Append a run's rows, creating the schema and table if needed, and return the number of rows written."""
        if step or overlap not in (Overlap.APPEND, Overlap.FILL):
            raise ValueError(
                f"{self.name} only takes appends; it cannot replace rows or resume a load."
            )
        if overlap == Overlap.FILL:
            df = _find_gap_rows(self.read(), df)
        name = ".".join(self._name_parts)
        write_metrics = Observation()
        df = (
            conform_to_schema(df, self._stored().schema)
            .hint("rebalance")
            .observe(write_metrics, F.count("*").alias("rows"))
        )
        write_options = (
            {} if self.spark.catalog.tableExists(name) else {"path": self.path}
        )
        df.write.saveAsTable(name, self.table_format, "append", **write_options)
        return write_metrics.get["rows"]

    def _stored(self) -> DataFrame:
        name = ".".join(self._name_parts)
        if not self.spark.catalog.tableExists(name):
            _ensure_schema(self.spark, self._name_parts, f"{self.path}-catalog")
            if not files.exists(self.spark, self.path):
                return empty_dataframe(self.spark, self.schema)
            # An in-memory catalog does not persist across sessions, so re-register the table.
            self.spark.catalog.createTable(name, self.path, self.table_format)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)
