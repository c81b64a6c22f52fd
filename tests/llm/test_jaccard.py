import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Row

from pricefeed.llm import jaccard, queries
from tests.llm.support import (
    documents,
    generate_random_words,
    connected_components,
    read_table_rows,
)


def brute_force(rows: list[tuple], shingle_words: int, threshold: float) -> Counter:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, 1))
            if words
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    min_similarity = Fraction(str(threshold))
    candidates = [
        (i, shingles)
        for i, (doc_id, shingles) in enumerate(shingle_sets)
        if doc_id is not None
    ]
    links = [
        (a, b)
        for (a, left), (b, right) in combinations(candidates, 2)
        if left & right and len(left & right) >= min_similarity * len(left | right)
    ]
    components = connected_components(
        {rows[i][0] for i, _ in candidates},
        [(rows[a][0], rows[b][0]) for a, b in links],
    )
    link_counts = Counter(i for link in links for i in link)
    return Counter(
        (doc_id, len(shingles), components.get(doc_id), link_counts[i])
        for i, (doc_id, shingles) in enumerate(shingle_sets)
    )


def generate_near_duplicates() -> list[tuple]:
    """Generate clusters in which each text is an edit of an earlier one, so many pairs fall near any threshold."""
    rng, texts = random.Random(5), []
    shared_line = generate_random_words(rng, 12)
    for length in (1, 3, 6, 12, 25, 40, 70, 150):
        cluster = [generate_random_words(rng, length) + shared_line * (length > 20)]
        for _ in range(40):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 1 + length // 40)):
                position = rng.choice([len(words), rng.randrange(len(words) + 1)])
                words[position : position + rng.randint(0, 1)] = generate_random_words(
                    rng, rng.randint(0, 2)
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    long_text = " ".join(generate_random_words(rng, 20_000))
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "É",
        "é",
        "a b",
        long_text,
        long_text + " more",
    ]
    return [
        *enumerate(texts + edge_cases),
        (None, "a b"),
        (7, texts[7]),
        *[(9, texts[9]), (None, texts[9]), (998, "only ever repeated as a whole row")]
        * 50,
        (8, "same id other text"),
        (999, "same id other text"),
    ]


@pytest.mark.parametrize(
    "shingle_words, threshold, boundary", [(4, 0.85, None), (5, 0.8, 0), (2, 0.6, 45)]
)
def test_classes_match_brute_force_for_any_size_boundary(
    spark, shingle_words, threshold, boundary
):
    rows = generate_near_duplicates()
    classes_df = jaccard.jaccard_classes(
        documents(spark, rows),
        shingle_words,
        threshold,
        boundary,
        stripe_shingles=20_000,
    )
    assert Counter(map(tuple, classes_df.collect())) == brute_force(
        rows, shingle_words, threshold
    )


@pytest.mark.parametrize(
    "shingle_words, threshold, boundary", [(4, 0.85, None), (5, 0.8, 0), (2, 0.6, 45)]
)
def test_classes_match_brute_force_without_link_counts(
    spark, shingle_words, threshold, boundary
):
    rows = generate_near_duplicates()
    classes_df = jaccard.jaccard_classes(
        documents(spark, rows),
        shingle_words,
        threshold,
        boundary,
        stripe_shingles=20_000,
        count_links=False,
    )
    expected = brute_force(rows, shingle_words, threshold).elements()
    assert Counter(map(tuple, classes_df.collect())) == Counter(
        row[:3] for row in expected
    )


def test_shingle_duplicates_query_matches_brute_force(spark, sample_dir):
    expected = brute_force(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 4, 0.85
    )
    assert (
        Counter(map(tuple, queries.shingle_duplicates(spark, sample_dir).collect()))
        == expected
    )


def test_large_cluster_deduplicates_to_one_row_with_linear_link_count(
    spark, monkeypatch
):
    base_text = " ".join(generate_random_words(random.Random(1), 60))
    rows = [(doc_id, f"{base_text} ending{doc_id}") for doc_id in range(1, 2001)] + [
        (0, None),
        (0, None),
        (None, base_text),
    ]
    rows += [(5000, "b"), (5000, "a")] * 30
    link_counts = []
    original_fn = jaccard.connected_components
    monkeypatch.setattr(
        jaccard,
        "connected_components",
        lambda links_df: link_counts.append(links_df.count()) or original_fn(links_df),
    )
    corpus_df = documents(spark, rows)
    deduped_df = jaccard.drop_near_duplicates(corpus_df)
    expected = [(0, None), rows[0], (5000, "a"), (None, base_text)]
    assert (
        Counter(row[:2] for row in deduped_df.collect()) == Counter(expected)
        and deduped_df.columns == corpus_df.columns
    )
    assert link_counts[0] <= 2 * len(rows)


def test_size_boundary_grows_only_while_subsets_are_cheaper_than_scans():
    SizeStats = Row("largest", "shingles", "postings", "subsets", "scan_steps")
    small = SizeStats(8, 800, 300, 300, 9_000)
    medium = SizeStats(40, 4000, 800, 2800, 2_000)
    large = SizeStats(900, 900, 137, 9316, 1e9)
    assert jaccard.choose_size_boundary([small, medium, large]) == 8
    assert (
        jaccard.choose_size_boundary(
            [small, SizeStats(40, 4000, 800, 2800, 1e6), large]
        )
        == 40
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).collect() == []
