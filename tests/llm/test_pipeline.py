"""Tests for the corpus pipeline. The corpus, including its abusive text, is synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import create_df, generate_random_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus_dir(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [" ".join(generate_random_words(rng, 80)) for _ in range(80)]
    benchmark_text = " ".join(generate_random_words(rng, 20))
    texts = clean_texts[:60] + [
        f"{text} you stupid idiot" for text in clean_texts[60:79]
    ]
    texts += [
        clean_texts[0],
        clean_texts[1] + " again",
        f"{clean_texts[79]} {benchmark_text}",
        None,
        "",
    ]
    rows = [
        (doc_id, text, None, "web", None)
        for doc_id, text in [*enumerate(texts), (2, clean_texts[2]), (None, "no id")]
    ]
    create_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, int(60 <= doc_id < 79)) for doc_id in range(0, 80, 2)]
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_df(spark, [(0, benchmark_text)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_receives_previous_stage_output(spark, corpus_dir, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        return name, lambda session, df, data_dir: stage(
            session, stage_inputs.setdefault(name, df), data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, corpus_dir).collect()
    raw, non_toxic, deduped, decontaminated, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_inputs.values()
    )
    assert raw - non_toxic == Counter(range(60, 79))
    assert non_toxic - deduped == Counter([2, 79, 80])
    assert deduped - decontaminated == Counter([81])
    assert set(mixed) == set(decontaminated) and set(mixed.values()) == {1, 2}
    assert Counter(row.doc_id for row in encoded) == mixed
    assert len({tuple(df.dtypes) for df in stage_inputs.values()}) == 1


def test_every_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, create_df(spark, [], SCHEMA), corpus_dir).collect() == []
