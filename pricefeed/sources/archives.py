"""Parse archives (`path`, `content`) into rows of observations, stations or zip members.

Normally, each archive is read by one task without a shuffle. An archive large enough to cause a
straggler is decompressed by one task, which is cheap, and its document is split into pieces that are
parsed across the cluster. Rows are returned from Python in Arrow batches of bounded size, with their
archive's `path` and any pass-through columns in `carried`. Archive sizes come from file metadata when
the scan provides it, and otherwise from the `size` column.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pricefeed.functions.places import parse_degrees
from pricefeed.operators.observations import RAW_COLUMNS
from pricefeed.operators.sizing import prepare_lookup_table
from pricefeed.sources import unzip
from pricefeed.workspace import materialize, materialize_with_metric

TEXT_ROWS_PER_BATCH = 8192
CHUNKS_PER_BATCH = 16

# An archive of this compressed size takes one task only a few seconds, so it is never worth splitting.
SMALL_ARCHIVE_BYTES = 4 << 20
COMPRESSED_BYTES_PER_TASK = 64 << 20

# Repartition the archives if a scan partition exceeds this multiple of the average bytes per core.
MAX_SKEW_FACTOR = 1.5

Reader = Callable[[str, bytes], Iterator[tuple]]

PRICE_ELEMENT_SCHEMA = "fault string, ordinal bigint, station string"
STATION_ELEMENT_SCHEMA = (
    "fault string, ordinal bigint, attributes map<string,string>, observations bigint, "
    "details array<struct<tags:string,text:string>>"
)
MEMBER_CHUNK_SCHEMA = "member_no int, member_name string, size_bytes bigint, sha256 string, chunk_no int, bytes binary"


def _flat_map_archives(
    archives: DataFrame,
    reader: Reader,
    row_schema: str,
    batch_size: int = TEXT_ROWS_PER_BATCH,
) -> DataFrame:
    """Replace the `content` of each archive with the rows that `reader(path, content)` yields."""
    carried_schema = archives.drop("content").schema
    added_schema = StructType.fromDDL(row_schema)
    row_type = to_arrow_type(added_schema)
    carried_names = carried_schema.names
    output_names = carried_schema.names + added_schema.names

    def build_output_batch(
        batch: pa.RecordBatch, rows: list[tuple], row_counts: np.ndarray
    ) -> pa.RecordBatch:
        carried_batch = batch.select(carried_names).take(
            np.repeat(np.arange(len(row_counts)), row_counts)
        )
        return pa.RecordBatch.from_arrays(
            [*carried_batch.columns, *pa.array(rows, row_type).flatten()], output_names
        )

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            row_counts = np.zeros(batch.num_rows, dtype=np.int64)
            for index, (path, content) in enumerate(
                zip(batch["path"], batch["content"])
            ):
                row_iter = reader(path.as_py(), content.as_py())
                while new_rows := list(islice(row_iter, batch_size - len(rows))):
                    rows += new_rows
                    row_counts[index] += len(new_rows)
                    if len(rows) == batch_size:
                        yield build_output_batch(batch, rows, row_counts)
                        rows, row_counts = [], np.zeros_like(row_counts)
            if rows:
                yield build_output_batch(batch, rows, row_counts)

    return archives.mapInArrow(
        flat_map_batches, StructType(carried_schema.fields + added_schema.fields)
    )


def _split_size_info(archives: DataFrame) -> Column:
    """Return the size of each archive's file split (`bytes`) and an upper bound on the archive's size (`most`).

    For rows read directly from a file scan, both come from file metadata, which avoids reading `content`.
    """
    try:
        metadata = archives.metadataColumn("_metadata")
        fields = (
            metadata["file_path"],
            metadata["file_block_start"],
            metadata["file_block_length"],
            metadata["file_size"],
        )
    except AnalysisException:
        fields = F.col("path"), F.lit(0), F.col("size"), F.col("size")
    return F.struct(
        *(
            field.alias(name)
            for field, name in zip(fields, ("file", "start", "bytes", "most"))
        )
    )


def _collect_size_stats(archives: DataFrame, size_info: Column) -> tuple[int, int, int]:
    """Return the total size, the largest scan partition's size and an upper bound on archive size, in bytes."""
    partition_sizes = (
        archives.select(
            F.spark_partition_id().alias("split"), size_info.alias("extent")
        )
        .groupBy("split")
        .agg(
            F.collect_set("extent").alias("extents"), F.max("extent.most").alias("most")
        )
        .withColumn(
            "bytes",
            F.aggregate(
                "extents.bytes", F.lit(0).cast("bigint"), lambda acc, x: acc + x
            ),
        )
    )
    return (
        partition_sizes.agg(F.sum("bytes"), F.max("bytes"), F.max("most"))
        .fillna(0)
        .first()
    )


def _largest_read_whole(bytes_per_core: int) -> int:
    return max(SMALL_ARCHIVE_BYTES, bytes_per_core)


def _read_documents(
    archives: DataFrame, carried: Sequence[str], reader: Reader, row_schema: str
) -> DataFrame:
    """Parse each archive's document with `reader`, whose rows must start with `fault` and `ordinal`."""
    if "size" not in archives.columns:
        archives = archives.withColumn("size", F.length("content"))
    size_info = _split_size_info(archives)
    total_bytes, max_partition_bytes, max_archive_bytes = _collect_size_stats(
        archives, size_info
    )
    num_cores = archives.sparkSession.sparkContext.defaultParallelism
    split_threshold = _largest_read_whole(total_bytes // num_cores)

    # The first predicate prunes whole files, so only files above the average bytes per core are scanned.
    is_large = (size_info["most"] > split_threshold) & (F.col("size") > split_threshold)
    small_df, large_df = (
        archives.where(cond).select("path", *carried, "content")
        for cond in (~is_large, is_large)
    )
    if max_partition_bytes > MAX_SKEW_FACTOR * total_bytes / num_cores:
        small_df = small_df.repartition(num_cores, "path")
    parsed_df = _flat_map_archives(small_df, reader, row_schema)
    if max_archive_bytes <= split_threshold or large_df.isEmpty():
        return parsed_df
    return parsed_df.unionByName(
        _read_in_splits(
            large_df,
            reader,
            row_schema,
            max(num_cores, total_bytes // COMPRESSED_BYTES_PER_TASK),
        )
    )


def _read_in_splits(
    archives: DataFrame, reader: Reader, row_schema: str, num_partitions: int
) -> DataFrame:
    """Split each document, parse the pieces in parallel and renumber the rows sequentially per document.

    An archive with an unreadable piece or no rows is re-read unsplit to get the authoritative result.
    """
    pieces = _flat_map_archives(
        archives, unzip.document_pieces, "piece int, content binary", CHUNKS_PER_BATCH
    )
    parsed_df = materialize(
        _flat_map_archives(
            pieces.repartition(num_partitions, "path", "piece"), reader, row_schema
        ),
        "piece-rows",
    )

    archive_window = Window.partitionBy("path")
    offsets = (
        parsed_df.groupBy("path", "piece")
        .agg(
            F.count("ordinal").alias("rows"),
            F.count_if(F.col("fault").isin(*unzip.UNREADABLE)).alias("faults"),
        )
        .withColumn(
            "is_sound",
            (F.sum("faults").over(archive_window) == 0)
            & (F.sum("rows").over(archive_window) > 0),
        )
        .withColumn(
            "rows_before",
            F.sum("rows").over(archive_window.orderBy("piece")) - F.col("rows"),
        )
    )
    is_failure = ~F.col("is_sound") & (F.col("piece") == 0)
    offsets, failure_count = materialize_with_metric(
        offsets, F.count_if(is_failure), "piece-offsets"
    )
    renumbered_df = (
        parsed_df.where(F.col("ordinal").isNotNull())
        .join(
            offsets.where("is_sound").select("path", "piece", "rows_before"),
            ["path", "piece"],
        )
        .withColumn("ordinal", F.col("rows_before") + F.col("ordinal"))
        .drop("piece", "rows_before")
    )
    if not failure_count:
        return renumbered_df
    failed_paths = prepare_lookup_table(offsets.where(is_failure).select("path"))
    return renumbered_df.unionByName(
        _flat_map_archives(
            archives.join(failed_paths, "path", "left_semi"), reader, row_schema
        )
    )


def _filter_readable(df: DataFrame) -> DataFrame:
    return df.where(F.col("fault").isNull()).drop("fault")


def scan_archives(archives: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return one row per raw observation, plus a row with a `fault` for each archive that yields none.

    An observation is a `prix` element directly inside a child of the root. `ordinal` is its position in
    the document and `station` is its parent's id.
    """
    attribute_fields = ",".join(f"{name}:string" for name in RAW_COLUMNS)
    parsed_df = _read_documents(
        archives,
        carried,
        unzip.price_rows,
        f"{PRICE_ELEMENT_SCHEMA}, attributes struct<{attribute_fields}>",
    )
    return parsed_df.select("*", "attributes.*").drop("attributes")


def raw_observations(archives: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return the raw observations from readable archives, including incomplete observations."""
    return _filter_readable(scan_archives(archives, carried))


def price_attributes(archives: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Like `raw_observations`, but with a map of all `attributes`, including unexpected ones."""
    row_schema = f"{PRICE_ELEMENT_SCHEMA}, attributes map<string,string>"
    return _filter_readable(
        _read_documents(archives, carried, unzip.price_rows, row_schema)
    )


def station_descriptions(archives: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return one row per station element in the readable archives, with its address and services."""

    def get_texts(tag_path: str) -> Column:
        return F.filter("details", lambda detail: detail["tags"] == tag_path)["text"]

    def get_first_text(tag: str) -> Column:
        return F.nullif(F.get(get_texts(tag), 0), F.lit("")).alias(tag)

    attributes = F.col("attributes")
    return _filter_readable(
        _read_documents(archives, carried, unzip.station_rows, STATION_ELEMENT_SCHEMA)
    ).select(
        "path",
        *carried,
        "ordinal",
        attributes["id"].alias("station"),
        parse_degrees(attributes["latitude"]).alias("latitude"),
        parse_degrees(attributes["longitude"]).alias("longitude"),
        attributes["cp"].alias("cp"),
        attributes["pop"].alias("pop"),
        get_first_text("adresse"),
        get_first_text("ville"),
        F.array_remove(get_texts("services/service"), "").alias("services"),
        "observations",
    )


def unpack_members(archives: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return the decompressed `bytes` of every member of the valid zips, in numbered chunks of at most 1 MiB.

    Chunking keeps rows small regardless of member size. Concatenating the chunks in order restores the member exactly.
    """
    return _flat_map_archives(
        archives.select("path", *carried, "content"),
        unzip.member_rows,
        MEMBER_CHUNK_SCHEMA,
        CHUNKS_PER_BATCH,
    )


def list_members(chunks: DataFrame) -> DataFrame:
    """Return one row per member in the output of `unpack_members`, flagging each archive's XML document."""
    document_name = F.regexp_replace(
        F.substring_index("path", "/", -1), r"\.zip\z", ".xml"
    )
    is_document = (F.col("member_name") == document_name).alias("is_document")
    return chunks.where(F.col("chunk_no") == 0).select(
        "feed", "path", "member_name", "size_bytes", "sha256", is_document
    )
