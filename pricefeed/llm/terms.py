"""Term counting and feature selection for binary text classification.

A term is a lowercase word such as `idiot`, or a prefix such as `idio*`, which matches inflected forms.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_boundaries,
    slice_by_text_bytes,
)
from pricefeed.llm.memory import releasing
from pricefeed.workspace import materialize_with_metric

STEM_LENGTHS = (3, 4, 5, 6, 7)
TEXT_BYTES_PER_BATCH = 1 << 20

# Cap the term frequency per document, because further repetitions add no signal.
MAX_TERM_COUNT = 3
MIN_DOC_FREQUENCY = 2.5
MIN_PRECISION = 0.5


class TermCounts(NamedTuple):
    """A sparse document-term count matrix in COO format, sorted by row and term, plus each row's word count."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray


class _TokenizedTexts:
    """A batch of tokenized texts. Terms are generated once per distinct whitespace-delimited token.

    If a `vocabulary` is given, words whose prefix matches none of its terms are skipped.
    """

    def __init__(
        self, texts: pa.Array, vocabulary: Sequence[str] | None = None
    ) -> None:
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        self._n_words = tokens.value_lengths().to_numpy().astype(np.int64)
        self._strings = encoded.indices.to_numpy()
        self._n_distinct = len(encoded.dictionary)
        words, source_indices = _tokenize_words(encoded.dictionary)
        if vocabulary is not None:
            prefixes = pa.array(
                {term[: STEM_LENGTHS[0]] for term in vocabulary}, words.type
            )
            may_match = pc.is_in(
                pc.utf8_slice_codeunits(words, 0, STEM_LENGTHS[0]), prefixes
            )
            words, source_indices = (
                words.filter(may_match),
                source_indices[may_match.to_numpy(zero_copy_only=False)],
            )
        lengths = pc.utf8_length(words).to_numpy()
        stems = (
            pc.utf8_replace_slice(words.filter(lengths >= size), size, 2**31, "*")
            for size in STEM_LENGTHS
        )
        self.terms = pa.concat_arrays([words.filter(lengths > 0), *stems])
        self._sources = np.concatenate(
            [source_indices[lengths >= size] for size in (1, *STEM_LENGTHS)]
        )

    def count(self, term_ids: np.ndarray) -> TermCounts:
        """Count terms by ID. `term_ids` has one ID per entry in `terms`; terms with ID -1 are skipped."""
        source_indices = self._sources[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0][np.argsort(source_indices, kind="stable")]
        terms_per_token = np.bincount(source_indices, minlength=self._n_distinct)
        match_positions = np.flatnonzero((terms_per_token > 0)[self._strings])
        token_ids = self._strings[match_positions]
        rows = lengths_to_parent_indices(self._n_words)[match_positions]
        matched_term_ids = term_ids[
            concat_ranges(
                (np.cumsum(terms_per_token) - terms_per_token)[token_ids],
                terms_per_token[token_ids],
            )
        ]
        row_term_keys = np.sort(
            np.repeat(rows, terms_per_token[token_ids]) << 32 | matched_term_ids
        )
        bounds = find_run_boundaries(row_term_keys)
        return TermCounts(
            *np.divmod(row_term_keys[bounds[:-1]], 1 << 32),
            np.diff(bounds),
            self._n_words
        )


def _tokenize_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased runs of letters, combining marks and digits in `tokens`, and each run's source index.

    Most tokens are a single word with optional surrounding punctuation, so they skip the slow regex.
    """
    trimmed = pc.ascii_trim(pc.utf8_lower(tokens), string.punctuation)
    is_word = pc.utf8_is_alpha(trimmed).to_numpy(zero_copy_only=False)
    split_words = pc.ascii_split_whitespace(
        pc.replace_substring_regex(trimmed.filter(~is_word), r"[^\pL\pM\pN]+", " ")
    )
    source_indices = (
        np.flatnonzero(is_word),
        np.flatnonzero(~is_word)[split_words.value_parent_indices().to_numpy()],
    )
    return pa.concat_arrays(
        [trimmed.filter(is_word), split_words.flatten()]
    ), np.concatenate(source_indices)


def count_terms(texts: pa.Array, terms: Sequence[str]) -> TermCounts:
    tokenized = _TokenizedTexts(texts, terms)
    return tokenized.count(
        pc.index_in(tokenized.terms, pa.array(terms, tokenized.terms.type))
        .fill_null(-1)
        .to_numpy()
    )


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        rows
        for batch in batches
        for rows in slice_by_text_bytes(batch, TEXT_BYTES_PER_BATCH)
    )


def select_predictive_terms(examples: DataFrame) -> list[str]:
    """Return all terms in `examples` (`text`, `target` from 0 to 1) that predict a high target, ranked by a G-test."""

    @releasing
    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            tokenized = _TokenizedTexts(rows["text"])
            encoded = tokenized.terms.dictionary_encode()
            term_counts = tokenized.count(encoded.indices.to_numpy())
            # Multiples of 1/1024 sum exactly, so task completion order cannot change which terms are selected.
            targets = (np.round(rows["target"].to_numpy() * 1024) / 1024)[
                term_counts.rows
            ]
            capped_counts = np.minimum(term_counts.counts, MAX_TERM_COUNT)
            metrics = {
                "texts": targets,
                "hits": capped_counts * targets,
                "uses": capped_counts,
            }
            sums = {
                name: np.bincount(term_counts.terms, weights).astype(float)
                for name, weights in metrics.items()
            }
            yield pa.record_batch({"term": encoded.dictionary} | sums)

    partial_stats = examples.mapInArrow(
        compute_partial_stats, "term string, texts double, hits double, uses double"
    )
    totals = partial_stats.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("texts", "hits", "uses"))
    )
    totals, base_rate = materialize_with_metric(
        totals, F.zeroifnull(F.try_divide(F.sum("hits"), F.sum("uses"))), "terms"
    )

    def g_test_component(observed: Column, expected_rate: float) -> Column:
        return F.zeroifnull(
            observed * F.log(F.try_divide(observed, F.col("uses") * expected_rate))
        )

    g_score = g_test_component(F.col("hits"), base_rate) + g_test_component(
        F.col("uses") - F.col("hits"), 1 - base_rate
    )
    is_predictive = (F.col("texts") >= MIN_DOC_FREQUENCY) & (
        F.col("hits") > max(MIN_PRECISION, base_rate) * F.col("uses")
    )
    predictive_terms = (
        totals.filter(is_predictive).select("term", g_score.alias("strength")).toArrow()
    )
    return predictive_terms.sort_by(
        [("strength", "descending"), ("term", "ascending")]
    )["term"].to_pylist()


def collect_counts(
    examples: DataFrame, terms: Sequence[str]
) -> tuple[TermCounts, np.ndarray]:
    """Collect term counts and targets to the driver in a deterministic order. `examples` must be a bounded sample."""

    @releasing
    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            term_counts = count_terms(rows["text"], terms)
            terms_per_row = np.bincount(term_counts.rows, minlength=len(rows))
            list_columns = {
                "terms": list_array(term_counts.terms, terms_per_row),
                "counts": list_array(term_counts.counts, terms_per_row),
            }
            yield pa.record_batch(
                {
                    "order": rows["order"],
                    "target": rows["target"],
                    "n_words": term_counts.n_words,
                }
                | list_columns
            )

    schema = (
        "order long, target double, n_words long, terms array<long>, counts array<long>"
    )
    vectorized = examples.withColumn("order", F.xxhash64("text", "target")).mapInArrow(
        vectorize_batches, schema
    )
    table = vectorized.toArrow().sort_by("order")
    term_ids, terms_per_row = flatten_lists(table["terms"])
    term_counts = TermCounts(
        lengths_to_parent_indices(terms_per_row),
        term_ids,
        flatten_lists(table["counts"])[0],
        table["n_words"].to_numpy(),
    )
    return term_counts, table["target"].to_numpy()
