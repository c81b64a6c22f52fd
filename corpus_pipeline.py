"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the full output of the previous one, and all but the last preserve the `documents` schema.
See the operators in `pricefeed.llm` for how each stage handles nulls, empty and long texts, duplicate rows and
empty tables. Extra columns of any name pass through to the last stage, which ignores them.
"""

from pyspark.sql import DataFrame, SparkSession

from pricefeed.llm import queries
from pricefeed.llm.decontamination import drop_contaminated
from pricefeed.llm.jaccard import drop_near_duplicates
from pricefeed.llm.mixing import mix_corpus
from pricefeed.llm.toxicity import drop_toxic
from pricefeed.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on `docs` and the labels in `sf_dir`."""
    return drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Copies keep the original document ID."""
    return mix_corpus(docs, queries.mix_targets(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including copies, to a token store and return digests of the tokens read back."""
    return queries.stored_token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared folder."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
