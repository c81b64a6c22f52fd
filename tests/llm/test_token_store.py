import os
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricefeed.llm import queries, tokenizing
from pricefeed.llm.token_store import (
    sort_for_storage,
    pack_planes,
    read_id_range,
    read_tokens,
    unpack_planes,
    write_tokens,
)
from tests.llm.support import documents, read_table_rows

EDGE_CASE_FRAGMENTS = [
    *tokenizing.TRAILING_PUNCTUATION,
    "ÉTÉß",
    "<|ENDOFTEXT|>",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "\u0301",
    "e",
    "Σ",
    "'s",
    "İ",
    "J\u030c",
    "<|endoftext|>",
    "7",
    ".",
    "😀",
]


def vocabulary_path(filename: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(vocabulary_path(request.param))
    encoder = tokenizing.Encoder(tokenizer.to_str())
    assert encoder.by_word == (request.param == queries.TOKENIZER_FILE)
    return tokenizer, encoder


@settings(deadline=None, max_examples=300)
@given(
    strategies.lists(
        strategies.lists(
            strategies.sampled_from(EDGE_CASE_FRAGMENTS) | strategies.text()
        ).map("".join)
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "MOST_REMEMBERED_WORDS", 20)
        token_ids, lengths = encoder.encode(
            pa.array(["skipped", *texts], pa.string())[1:]
        )
    assert (token_ids.tolist(), lengths.tolist()) == (
        list(chain(*expected)),
        list(map(len, expected)),
    )


@given(
    strategies.lists(strategies.integers(0, 2**32 - 1), min_size=1),
    strategies.integers(1, 9),
)
def test_pack_and_unpack_planes_round_trip(token_ids, block_size):
    assert (
        unpack_planes(pack_planes(np.array(token_ids, np.uint32), block_size)).tolist()
        == token_ids
    )


def test_store_round_trips_documents_and_supports_range_reads(
    spark, small_dir, tmp_path
):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    rows += [
        (900, None),
        (901, ""),
        (902, "a"),
        (902, "a"),
        (902, "b"),
        (903, "long text " * 30_000),
        (None, "no id"),
    ]
    write_tokens(
        documents(spark, rows[::-1]),
        str(tmp_path),
        vocabulary_path(),
        end_id=2,
        block_ids=100,
    )
    tokenizer = Tokenizer.from_file(vocabulary_path())
    expected, token_stream = [], []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (
                doc_id,
                len(token_stream),
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
                token_ids,
            )
        )
        token_stream += token_ids
    assert (
        sorted(read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start)
        == expected
    )
    for start, stop in [
        (0, 1),
        (1234, 5678),
        (len(token_stream) - 5, len(token_stream) + 5),
    ]:
        assert (
            read_id_range(spark, str(tmp_path), start, stop).tolist()
            == token_stream[start:stop]
        )


def test_skewed_duplicates_are_spread_across_partitions_and_all_stored(spark):
    corpus_df = spark.range(0, 4000, 1, 8).select(
        F.lit(7).alias("doc_id"), F.lit("again").alias("text")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_counts = (
            sort_for_storage(corpus_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        stored_rows = queries.stored_token_digests(corpus_df).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(row["count"] for row in partition_counts) <= 1000
    assert sorted(row.start for row in stored_rows) == list(range(0, 8000, 2))


def test_empty_input_produces_empty_store(spark):
    assert queries.stored_token_digests(documents(spark, [])).collect() == []
