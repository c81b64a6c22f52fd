from collections import Counter

import pytest

from pricefeed.llm import mixing, queries
from tests.llm.support import create_df, uses_python_udf, read_table_rows

SCHEMA = "doc_id long, source string, text string"


def expected_mixing_targets(
    source_sizes: dict, budget_ratio: float = 1.5, max_epochs: float = 2
) -> dict:
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = budget_ratio * sum(source_sizes.values()) - sum(
            targets.values()
        )
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > max_epochs * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = max_epochs * source_sizes[source]
            del weights[source]


def test_targets_match_reference_and_copies_follow_sampling_rate(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "source", "text")
    source_sizes = Counter()
    for _, source, text in rows:
        source_sizes[source] += len(text.encode().split())
    targets = expected_mixing_targets(source_sizes)
    result = {row.doc_id: row for row in queries.source_mix(spark, small_dir).collect()}
    assert len(result) == len(rows)
    for doc_id, source, text in rows:
        row = result[doc_id]
        assert (row.size, row.source_size) == (
            len(text.encode().split()),
            source_sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            and row.taken == row.copies * row.size
        )


def test_mix_approximates_targets_and_is_deterministic_with_edge_cases(spark):
    rows = [
        (doc_id, ("Z", "a", "é", None)[doc_id % 4], "one two two\x0bthree")
        for doc_id in range(8000)
    ]
    rows += [
        (9000, "empty", None),
        (9001, "empty", " "),
        (None, "a", "w " * 50),
        (9002, "Z", "x"),
        (9002, "Z", "x"),
    ]
    corpus_df = create_df(spark, rows, SCHEMA)
    targets_df = queries.mix_targets(corpus_df)
    mixed_df = mixing.mix_corpus(corpus_df, targets_df)
    sampled_rows = mixed_df.collect()
    sampled_sizes = Counter()
    for row in sampled_rows:
        sampled_sizes[row.source] += len(row.text.encode().split())
    expected = expected_mixing_targets(
        {"Z": 6002, "a": 6050, "empty": 0, "é": 6000, None: 6000}
    )
    assert {source: sampled_sizes[source] for source in expected} == pytest.approx(
        expected, rel=0.04
    )
    assert mixed_df.columns == corpus_df.columns and not uses_python_udf(mixed_df)
    assert Counter(
        mixing.mix_corpus(corpus_df.repartition(3), targets_df).collect()
    ) == Counter(sampled_rows)


def test_excess_budget_caps_every_weighted_source_at_max_epochs(spark):
    sources = [("a", 10, 1.0), ("b", 30, 9.0), ("c", 5, 0.0), ("d", 5, None)]
    targets_df = mixing.compute_source_targets(
        create_df(spark, sources, "source string, source_size long, weight double"),
        9,
        2,
    )
    assert {row.source: row.target for row in targets_df.collect()} == {
        "a": 20,
        "b": 60,
        "c": 0,
        "d": 0,
    }


def test_empty_input_returns_no_rows(spark):
    corpus_df = create_df(spark, [], SCHEMA)
    assert mixing.mix_corpus(corpus_df, queries.mix_targets(corpus_df)).collect() == []


def test_duplicate_rows_are_reported_individually_and_capped_at_max_epochs(
    spark, tmp_path
):
    rows = (
        [(1, "a", "one two")] * 3
        + [(None, "a", "one two")] * 2
        + [(2, "b", "word " * 100)]
    )
    create_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = (
        queries.source_mix(spark, str(tmp_path))
        .filter("source_size = 10")
        .select("doc_id", "size", "taken")
    )
    assert Counter(map(tuple, result_df.collect())) == {(1, 2, 4): 3, (None, 2, 4): 2}
