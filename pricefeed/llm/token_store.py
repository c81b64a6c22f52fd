"""Write and read a corpus as token IDs stored in compressed byte planes.

A store is a directory with two tables. Spark writes both, so any file system works and task retries are safe.

- `chunks`: each row holds the `doc_ids`, `lengths` and `frames` of consecutive complete documents. Token IDs are
  little-endian 32-bit integers, split into blocks of `block_ids` tokens. Each block is transposed into four byte
  planes, and each plane is one Zstandard frame. The high bytes vary little or not at all, so they compress well.
- `index`: one row per `chunk`, with its `start` token offset in the corpus, `n_ids`, and first and last document ID.

Edge cases: null or empty text is stored as just the EOS token. Documents are sorted by `doc_id`, nulls last, with
ties broken by text prefix and then by hash. Duplicate rows are all stored. A long text spans as many blocks as it
needs. Other columns are ignored, and empty input produces an empty store.
"""

import zlib
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.llm.arrays import (
    list_array,
    lengths_to_offsets,
    runs,
    slice_by_text_bytes,
)
from pricefeed.llm.frames import with_prefix_sums
from pricefeed.llm.memory import release_memory_and_return, releasing
from pricefeed.llm.tokenizing import Encoder
from pricefeed.operators.sizing import prepare_lookup_table

CHUNK_SCHEMA = "chunk long, doc_ids array<long>, lengths array<long>, block_ids long, frames array<binary>"
NUM_BYTE_PLANES = 4
IDS_PER_BLOCK = 1 << 16
BLOCKS_PER_CHUNK = 8
TEXT_BYTES_PER_BATCH = 8 << 20

# Frames are already compressed, and small row groups let readers skip the chunks they don't need.
CHUNK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def pack_planes(ids: np.ndarray, block_ids: int) -> list[bytes]:
    """Compress `ids` into one frame per byte plane, in block order with the least significant plane first."""
    compressor = zstandard.ZstdCompressor()
    id_bytes = ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, NUM_BYTE_PLANES)
    blocks = (
        id_bytes[start : start + block_ids]
        for start in range(0, len(id_bytes), block_ids)
    )
    return [
        compressor.compress(plane.tobytes()) for block in blocks for plane in block.T
    ]


def unpack_planes(frames: Sequence[bytes]) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    planes = [
        np.frombuffer(decompressor.decompress(frame), np.uint8) for frame in frames
    ]
    blocks = [
        np.stack(planes[start : start + NUM_BYTE_PLANES], axis=1)
        for start in range(0, len(planes), NUM_BYTE_PLANES)
    ]
    return np.concatenate(blocks).view("<u4").ravel()


def sort_for_storage(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, globally sorted across partitions.

    The order of identical rows doesn't matter, so the source partition ID is the final tiebreaker. This lets a
    range boundary fall between them, so a heavily skewed ID doesn't have to fit into one task.
    """
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts = documents.select(F.col("doc_id").cast("long"), text.alias("text"))
    tiebreakers = {
        "opening": F.substring("text", 1, 32),
        "text_hash": F.xxhash64("text"),
        "origin": F.spark_partition_id(),
    }
    sort_keys = [F.col("doc_id").asc_nulls_last(), *tiebreakers]
    return (
        texts.withColumns(tiebreakers)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(*tiebreakers)
    )


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Write a new store at `path`, appending `end_id` to each document. Only the driver reads `tokenizer_file`."""
    spark = documents.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    @releasing
    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in batches:
            for rows in slice_by_text_bytes(batch, TEXT_BYTES_PER_BATCH):
                ids, lengths = release_memory_and_return(
                    tokenizer_broadcast.value["encoder"].encode(rows["text"])
                )
                yield from _build_chunks(
                    rows,
                    np.insert(ids, np.cumsum(lengths), end_id),
                    lengths + 1,
                    block_ids,
                )

    sorted_documents = sort_for_storage(documents).withColumn(
        "place", F.monotonically_increasing_id()
    )
    chunks = sorted_documents.mapInArrow(encode_chunks, CHUNK_SCHEMA)
    chunks.write.options(**CHUNK_FILE_OPTIONS).parquet(f"{path}/chunks")
    tokenizer_broadcast.unpersist()

    index_entries = _read_chunks(spark, path).select(
        "chunk",
        F.aggregate(
            "lengths", F.lit(0).cast("long"), lambda acc, length: acc + length
        ).alias("n_ids"),
        F.array_min("doc_ids").alias("first_doc_id"),
        F.array_max("doc_ids").alias("last_doc_id"),
    )
    with_prefix_sums(index_entries, ["chunk"], {"start": F.col("n_ids")}).write.parquet(
        f"{path}/index"
    )


def _build_chunks(
    rows: pa.RecordBatch, ids: np.ndarray, lengths: np.ndarray, block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Group documents into compressed chunks, each keyed by the row ID (`place`) of its first document."""
    offsets = lengths_to_offsets(lengths)
    for start, stop in runs(offsets[:-1] // (BLOCKS_PER_CHUNK * block_ids)):
        n_docs = np.array([stop - start])
        yield pa.record_batch(
            {
                "chunk": rows["place"][start : start + 1],
                "doc_ids": list_array(rows["doc_id"][start:stop], n_docs),
                "lengths": list_array(lengths[start:stop], n_docs),
                "block_ids": [block_ids],
                "frames": [pack_planes(ids[offsets[start] : offsets[stop]], block_ids)],
            }
        )


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode a store into one row per document: `doc_id`, `start`, `n_tokens`, `ids_crc32` and optionally `ids`."""

    @releasing
    def decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, frames in zip(*batch.columns, strict=True):
                ids, counts = unpack_planes(frames.as_py()), lengths.values.to_numpy()
                offsets = lengths_to_offsets(counts)
                columns = {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": counts,
                    "ids_crc32": [
                        zlib.crc32(doc_tokens)
                        for doc_tokens in np.split(ids, offsets[1:-1])
                    ],
                }
                yield pa.record_batch(
                    columns
                    | (
                        {"ids": list_array(ids.astype(np.int64), counts)}
                        if with_ids
                        else {}
                    )
                )

    chunk_starts = prepare_lookup_table(
        spark.read.parquet(f"{path}/index").select("chunk", "start"), "chunk-starts"
    )
    chunks = (
        _read_chunks(spark, path)
        .join(chunk_starts, "chunk")
        .select("start", "doc_ids", "lengths", "frames")
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<long>" if with_ids else ""
    )
    return chunks.mapInArrow(decode_chunks, schema)


def read_id_range(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Read the token IDs at offsets [start, stop), such as a training sequence, decompressing only their blocks."""
    overlaps = (
        (F.col("start") < stop)
        & (F.col("start") + F.col("n_ids") > start)
        & F.lit(start < stop)
    )
    chunk_starts = dict(
        spark.read.parquet(f"{path}/index")
        .filter(overlaps)
        .select("chunk", "start")
        .collect()
    )
    parts = [np.zeros(0, "<u4")]
    for chunk in sorted(
        _read_chunks(spark, path)
        .filter(F.col("chunk").isin(list(chunk_starts)))
        .collect()
    ):
        first = max(start - chunk_starts[chunk.chunk], 0)
        last = stop - 1 - chunk_starts[chunk.chunk]
        frames = chunk.frames[
            first
            // chunk.block_ids
            * NUM_BYTE_PLANES : (last // chunk.block_ids + 1)
            * NUM_BYTE_PLANES
        ]
        parts.append(
            unpack_planes(frames)[first % chunk.block_ids :][: last + 1 - first]
        )
    return np.concatenate(parts)
