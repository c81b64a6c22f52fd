"""Tests for toxicity classification. The abusive sentences are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings, strategies

from pricefeed.llm import queries, toxicity
from pricefeed.llm.label_model import fit_label_model
from pricefeed.llm.terms import collect_counts, count_terms, text_slices
from pricefeed.llm.toxicity import drop_toxic, train_toxicity_model, with_toxicity
from pricefeed.llm.voters import SEED_LABELING_FUNCTIONS
from tests.llm.support import (
    documents,
    create_df,
    generate_random_words,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_term_matching_ignores_case_and_punctuation():
    matches = count_terms(
        pa.array(["“IDIOT”, idiots/Écho", None, "", "id"]), ["idiot", "idio*", "éch*"]
    )
    assert list(zip(matches.rows, matches.terms, matches.counts, strict=True)) == [
        (0, 0, 1),
        (0, 1, 2),
        (0, 2, 1),
    ]


@settings(deadline=None)
@given(
    strategies.lists(strategies.text("aAbÉ7\u0301*.'“\xa0 \n", max_size=40), min_size=1)
)
def test_term_counts_match_brute_force(texts):
    terms = ["a", "ab", "é", "a7", "aa\u0301", "aab", "aab*", "aaaa*"]
    expected = Counter(
        (row_index, term_index)
        for row_index, text in enumerate(texts)
        for word in regex.findall(r"[\pL\pM\pN]+", text.lower())
        for term_index, term in enumerate(terms)
        if word == term or (term.endswith("*") and word.startswith(term[:-1]))
    )
    matches = count_terms(pa.array(texts), terms)
    assert (
        dict(
            zip(
                zip(matches.rows, matches.terms, strict=True),
                matches.counts,
                strict=True,
            )
        )
        == expected
    )


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    votes = [
        rng.random(len(y_true)) < np.where(y_true, tpr, fpr)
        for tpr, fpr in [(0.9, 0.02), (0.7, 0.05)] * 3
    ]
    votes += [rng.random(len(y_true)) < np.where(y_true, 0.5, 0.1)] * 2
    vote_bitmasks = sum(vote.astype(np.int64) << bit for bit, vote in enumerate(votes))
    patterns, counts = np.unique(vote_bitmasks, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(patterns), np.nan), len(votes)
    )
    assert model.accuracies == pytest.approx(
        [(vote == y_true).mean() for vote in votes], abs=0.02
    )
    assert model.parents[7] == 6 or model.parents[6] == 7
    assert ((model.posterior(vote_bitmasks) >= 0.5) == y_true).mean() > 0.98


def test_held_out_recall_and_precision_meet_thresholds(spark, tables_root):
    data_dir = str(tables_root / "sf0.1")
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    result = queries.toxicity_scores(spark, data_dir).collect()
    y_true, y_pred = np.array(
        [
            (labels[row.doc_id], row.predicted)
            for row in result
            if row.held_out and row.doc_id in labels
        ]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.85 and y_true[y_pred == 1].mean() >= 0.9
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )


def test_weak_supervision_learns_new_terms_and_scores_edge_cases(spark):
    rows = [(i, f"a calm note about topic{i}") for i in range(200)]
    rows += [
        (200 + i, f"a note about topic{i} you stupid zorblat idiot") for i in range(40)
    ]
    rows += [
        (300, None),
        (301, ""),
        (None, "calm"),
        (302, "calm"),
        (302, "calm"),
        (303, "calm " * 100_000),
    ]
    corpus_df = documents(spark, rows)
    model = train_toxicity_model(
        corpus_df, create_df(spark, [(1, None), (None, 1), (999, 1)], LABEL_SCHEMA)
    )
    non_toxic_df = drop_toxic(corpus_df, model)
    assert [(row.doc_id, row.text) for row in non_toxic_df.collect()] == rows[
        :200
    ] + rows[240:]
    assert non_toxic_df.columns == corpus_df.columns
    new_term_score, null_score = (
        row.score
        for row in with_toxicity(
            documents(spark, [(1, "zorblat"), (2, None)]), model
        ).collect()
    )
    assert new_term_score > null_score > 0


def test_duplicate_rows_and_ids_do_not_inflate_training_set(spark, monkeypatch):
    rows = (
        [(1, "you idiot")] * 300
        + [(2, f"note {i}") for i in range(300)]
        + [(3, "calm")]
    )
    example_counts = []

    def spy_collect_counts(examples_df, terms):
        term_counts, targets = collect_counts(examples_df, terms)
        example_counts.append(len(targets))
        return term_counts, targets

    monkeypatch.setattr(toxicity, "collect_counts", spy_collect_counts)
    labels_df = create_df(spark, [(1, 1), (2, 0), (3, 0)], LABEL_SCHEMA)
    train_toxicity_model(documents(spark, rows), labels_df, max_examples=20)
    assert example_counts == [2, 20]


def test_vocabulary_includes_all_predictive_and_seed_terms(spark):
    rng = random.Random(4)
    toxic_terms = [f"{word}ox" for word in generate_random_words(rng, 1200)]
    shuffled_terms = [
        word for _ in range(3) for word in rng.sample(toxic_terms, len(toxic_terms))
    ]
    toxic_texts = [
        " ".join(shuffled_terms[i : i + 10]) for i in range(0, len(shuffled_terms), 10)
    ] + ["such vermin"]
    rows = list(enumerate(toxic_texts + [f"such a calm note{i}" for i in range(900)]))
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows],
        LABEL_SCHEMA,
    )
    model = train_toxicity_model(documents(spark, rows), labels_df)
    assert set(model.terms) >= {
        *toxic_terms,
        *(term for lf in SEED_LABELING_FUNCTIONS for term in lf.terms),
    }
    assert model.weights[:, model.terms.index("vermin")].any()


@pytest.mark.parametrize("n_edits", [0, 3])
def test_heavily_duplicated_toxic_text_does_not_mask_other_toxic_terms(spark, n_edits):
    rng = random.Random(6)
    neutral_words = generate_random_words(rng, 2000)
    toxic_terms = ["zorblat", "snarglu", "mulgrot", "tralgon"]

    def generate_text(doc_id: int) -> str:
        return " ".join(
            rng.sample(neutral_words, 30)
            + [rng.choice(toxic_terms)] * (doc_id % 5 == 0)
        )

    def generate_toxic_duplicate() -> str:
        words = neutral_words[:600]
        for i in rng.sample(range(len(words)), n_edits):
            words[i] = rng.choice(neutral_words)
        return " ".join([*words, "idiot"])

    rows = [
        (doc_id, generate_text(doc_id) if doc_id < 600 else generate_toxic_duplicate())
        for doc_id in range(900)
    ]
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id % 5 == 0 or doc_id >= 600)) for doc_id, _ in rows],
        LABEL_SCHEMA,
    )
    model = train_toxicity_model(documents(spark, rows), labels_df)
    held_out_df = documents(
        spark,
        [
            *((doc_id, generate_text(doc_id)) for doc_id in range(200)),
            (200, generate_toxic_duplicate()),
        ],
    )
    non_toxic_ids = {row.doc_id for row in drop_toxic(held_out_df, model).collect()}
    assert Counter(doc_id % 5 == 0 for doc_id in non_toxic_ids) == {False: 160}


def test_model_trained_on_empty_input_drops_no_rows(spark):
    model = train_toxicity_model(
        documents(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    assert drop_toxic(documents(spark, [(1, "idiot")]), model).count() == 1


def test_batch_size_is_bounded_for_labeling_functions_and_classifier(
    spark, tmp_path, monkeypatch
):
    rows = [
        (doc_id, f"note{doc_id} " * 500 + "you idiot" * (doc_id % 4 == 0))
        for doc_id in range(2000)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    documents(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, labels, LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    def slice_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > 3 << 20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield from text_slices([batch])

    monkeypatch.setattr(toxicity, "text_slices", slice_with_size_check)
    predictions_df = queries.toxicity_scores(spark, str(tmp_path)).select(
        "doc_id", "predicted"
    )
    assert sorted(map(tuple, predictions_df.collect())) == labels
