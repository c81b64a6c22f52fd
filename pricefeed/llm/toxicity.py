"""Score texts for toxicity with a linear classifier trained by weak supervision.

1. Labeling functions: hand-written lexicons and regexes, plus lexicons mined from any available labelled rows.
2. The labeling functions are applied to every document, and a generative label model learns their accuracies and
   correlations from the vote pattern counts.
3. Its posteriors are the soft labels for a sparse logistic regression on words and word prefixes, which also
   learns terms that no labeling function covers. A score depends only on the text.

Lexicon mining and the classifier use all predictive terms and all seed lexicon terms. For term statistics and
classifier training, exact and near duplicates of a text count as one example, regardless of their ids.

Edge cases: a null or empty text scores the same as one with no predictive terms, and long texts are not truncated.
Null labels, labels for unknown documents and labels for an id shared by different texts are ignored; if an id has
several labels, the maximum is used. Duplicate rows all contribute votes and get the same score, but count as one
example. Ids may be null or non-unique. Without labels, only the seed labeling functions are used. Other columns
pass through, except that `score` is overwritten. An empty table produces a model that rejects nothing.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.copies import deduplicate_examples
from pricefeed.llm.frames import collapse_duplicate_texts, row_key, uniform
from pricefeed.llm.label_model import LabelModel, fit_label_model, sigmoid
from pricefeed.llm.memory import release_memory_and_return, releasing, small_buffers
from pricefeed.llm.terms import (
    TermCounts,
    collect_counts,
    count_terms,
    select_predictive_terms,
    text_slices,
)
from pricefeed.llm.voters import (
    MAX_WORDS_PER_OCCURRENCE,
    SEED_LABELING_FUNCTIONS,
    LabelingFunction,
    apply_labeling_functions,
    mine_labeling_functions,
)
from pricefeed.operators.sizing import find_skewed_keys
from pricefeed.workspace import materialize, scratch_scope

TOXICITY_THRESHOLD = 0.5

# Vote pattern counts are collected to the driver, so this limit bounds driver memory usage.
MAX_SEED_VOTERS = 10

GRADIENT_DESCENT_STEPS = 400
STEP_SIZE = 1.0
# L1 penalty per unit of weight, on the scale of a single example's log loss.
SPARSITY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier with presence and density weights per term, plus its labeling functions and label model."""

    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float
    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is toxic."""
        terms = self.terms
        weights = self.weights
        bias = self.bias

        @F.arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            batch_counts = (
                count_terms(batch["text"], terms)
                for batch in text_slices([pa.record_batch({"text": texts})])
            )
            probabilities = [
                _predict_probabilities(counts, _term_features(counts), weights, bias)
                for counts in batch_counts
            ]
            return release_memory_and_return(pa.array(np.concatenate(probabilities)))

        return score_udf(F.make_valid_utf8(text))


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    return documents.withColumn("score", model.score(F.col("text")))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    return documents.filter(model.score(F.col("text")) < TOXICITY_THRESHOLD)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    seed_labeling_functions: Sequence[LabelingFunction] = SEED_LABELING_FUNCTIONS,
    max_examples: int = 40_000,
) -> ToxicityModel:
    """Train a model on `documents` and `labels` (`doc_id`, `toxic`), which may be partial or empty.

    Lexicons are mined from at most `max_examples` labelled rows, and the classifier is fitted on at most as many
    rows with posterior labels, both sampled by hash. Labeling functions are applied to every document.
    """
    if not 0 < len(seed_labeling_functions) <= MAX_SEED_VOTERS:
        raise ValueError(f"Give from 1 to {MAX_SEED_VOTERS} seed voters.")
    distinct_docs = collapse_duplicate_texts(documents, most_equal=1)
    texts = distinct_docs.select(
        row_key(), "doc_id", "count", F.make_valid_utf8("text").alias("text")
    )
    known_labels = (
        labels.groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).cast("double").alias("target"))
        .dropna()
    )

    def sample_examples(targets: DataFrame, key: str) -> DataFrame:
        """Sample training examples and materialize them so that repeated reads do not rescan the corpus."""
        sampled = texts.join(
            F.broadcast(_sample_by_hash(targets, key, max_examples)), key
        )
        return materialize(
            sampled.select(
                "text", "target", F.monotonically_increasing_id().alias("place")
            ),
            "examples",
        )

    with scratch_scope(documents.sparkSession), small_buffers(documents.sparkSession):
        # Each join key must map to a single text, or the join could fan out beyond the sample size.
        known_labels = materialize(
            known_labels.join(
                find_skewed_keys(distinct_docs, ["doc_id"], 1), "doc_id", "left_anti"
            ),
            "labels",
        )
        labelled = sample_examples(known_labels, "doc_id")
        candidates = _build_vocabulary(
            deduplicate_examples(labelled), seed_labeling_functions
        )
        labeling_functions = (
            *seed_labeling_functions,
            *mine_labeling_functions(candidates, *collect_counts(labelled, candidates)),
        )

        votes = materialize(
            _compute_votes(texts, labeling_functions).join(
                known_labels, "doc_id", "left"
            ),
            "votes",
        )
        pattern_counts = votes.groupBy("votes", "target").agg(
            F.sum("count").alias("count")
        )
        patterns = pattern_counts.orderBy("votes", "target").toArrow()
        label_model = fit_label_model(
            *(patterns[name].to_numpy() for name in ("votes", "count", "target")),
            len(labeling_functions),
        )

        @F.arrow_udf("double")
        def posterior_udf(vote_masks: pa.Array) -> pa.Array:
            return pa.array(label_model.posterior(vote_masks.to_numpy()))

        soft_labels = votes.withColumn(
            "target", F.coalesce("target", posterior_udf("votes"))
        )
        weakly_labelled = deduplicate_examples(sample_examples(soft_labels, "row"))
        terms = _build_vocabulary(weakly_labelled, labeling_functions)
        weights, bias = _fit_classifier(
            *collect_counts(weakly_labelled, terms), len(terms)
        )
    return ToxicityModel(tuple(terms), weights, bias, labeling_functions, label_model)


def _build_vocabulary(
    examples: DataFrame, labeling_functions: Sequence[LabelingFunction]
) -> list[str]:
    """Return the predictive terms in `examples`, followed by any other terms used by `labeling_functions`."""
    return list(
        dict.fromkeys(
            [
                *select_predictive_terms(examples),
                *(term for lf in labeling_functions for term in lf.terms),
            ]
        )
    )


def _sample_by_hash(targets: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample the `max_rows` keys with the smallest hashes. Prefiltering keeps the final sort small."""
    key_hash = uniform(F.col(key))
    candidates = (
        targets.filter(key_hash < 2 * max_rows / max(targets.count(), 1))
        .select(key, "target")
        .distinct()
    )
    return materialize(candidates.orderBy(key_hash).limit(max_rows), "sample")


def _compute_votes(
    texts: DataFrame, labeling_functions: Sequence[LabelingFunction]
) -> DataFrame:
    @releasing
    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.drop_columns("text").append_column(
                "votes",
                pa.array(apply_labeling_functions(batch["text"], labeling_functions)),
            )

    return texts.mapInArrow(
        label_batches,
        texts.drop("text").withColumn("votes", F.lit(None).cast("long")).schema,
    )


def _term_features(term_counts: TermCounts) -> np.ndarray:
    """Return a presence indicator and a density feature in [0, 1) for each counted term."""
    return np.stack(
        [
            np.ones(len(term_counts.rows)),
            term_counts.counts
            / (
                term_counts.counts
                + term_counts.n_words[term_counts.rows] / MAX_WORDS_PER_OCCURRENCE
            ),
        ]
    )


def _predict_probabilities(
    term_counts: TermCounts, features: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    return sigmoid(
        bias
        + np.bincount(
            term_counts.rows,
            (features * weights[:, term_counts.terms]).sum(axis=0),
            len(term_counts.n_words),
        )
    )


def _fit_classifier(
    term_counts: TermCounts, targets: np.ndarray, n_terms: int
) -> tuple[np.ndarray, float]:
    """Minimise log loss on soft `targets` with AdaGrad. Weights are non-negative, so padding cannot hide abuse."""
    features = _term_features(term_counts)
    weights = np.zeros((2, n_terms))
    bias = np.log((targets.sum() + 0.5) / ((1 - targets).sum() + 1.5))
    grad_sq_sum = np.ones_like(weights)
    bias_grad_sq_sum = 1.0
    for _ in range(GRADIENT_DESCENT_STEPS):
        errors = _predict_probabilities(term_counts, features, weights, bias) - targets
        gradients = SPARSITY + np.stack(
            [
                np.bincount(
                    term_counts.terms, feature * errors[term_counts.rows], n_terms
                )
                for feature in features
            ]
        )
        grad_sq_sum = grad_sq_sum + gradients**2
        bias_grad_sq_sum = bias_grad_sq_sum + errors.sum() ** 2
        weights = np.maximum(weights - STEP_SIZE * gradients / np.sqrt(grad_sq_sum), 0)
        bias -= STEP_SIZE * errors.sum() / np.sqrt(bias_grad_sq_sum)
    return weights, float(bias)
