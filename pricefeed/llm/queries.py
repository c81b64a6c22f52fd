"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefeed.llm import mixing
from pricefeed.llm.decontamination import flag_contaminated
from pricefeed.llm.embeddings import embedding_classes
from pricefeed.llm.html_text import extract_main_text
from pricefeed.llm.jaccard import jaccard_classes
from pricefeed.llm.lines import remove_repeated_lines
from pricefeed.llm.memory import small_buffers
from pricefeed.llm.substrings import remove_repeated_strings
from pricefeed.llm.token_store import read_tokens, write_tokens
from pricefeed.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
    with_toxicity,
)
from pricefeed.sources.inputs import input_path
from pricefeed.workspace import materialize, create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

HELD_OUT_FOLDS = 5

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def mix_targets(documents: DataFrame) -> DataFrame:
    """Compute per-source targets for the production mix, assigning `SOURCE_WEIGHTS` round-robin by source name."""
    weighted_sources = mixing.with_round_robin_weights(
        mixing.compute_source_sizes(documents), SOURCE_WEIGHTS
    )
    return mixing.compute_source_targets(weighted_sources, BUDGET_SHARE, MAX_EPOCHS)


def is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0


def toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels outside the held-out fold."""
    return train_toxicity_model(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def stored_token_digests(
    documents: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store (to a scratch folder by default) and read back each document's metadata."""
    spark = documents.sparkSession
    path = path or create_scratch_folder(spark, "tokens")
    write_tokens(
        documents,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return read_tokens(spark, path, with_ids=False)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and the number of words and copies sampled."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    # A unique row ID keeps duplicate rows in separate groups when their copies are counted.
    sampled = mixing.sample_document_copies(
        documents.withColumn("place", F.monotonically_increasing_id()),
        mix_targets(documents),
    )
    sampled_words = F.zeroifnull(
        F.sum(F.when(F.col("copy").isNotNull(), F.col("size")))
    )
    per_document = sampled.groupBy(
        "document.place", "document.doc_id", "size", "source_size", "target"
    )
    return per_document.agg(
        sampled_words.alias("taken"), F.count("copy").alias("copies")
    ).drop("place")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different values, and identify the item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its cluster, and whether it is retained."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    documents = read_table(spark, data_dir, "documents")
    scored = with_toxicity(documents, toxicity_model(documents, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    predictions = scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
    with small_buffers(spark):
        return materialize(predictions, "toxicity-scores")


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count at a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard_classes(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and return each document's start offset, token count and checksum."""
    return stored_token_digests(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and runs of lines, keeping first occurrences, and report each document's removed lines."""
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_lines=1
    )
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("long"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is in duplicate 200-byte substrings, and a digest of the remaining bytes."""
    deduplicated = remove_repeated_strings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=200
    )
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return deduplicated.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
