"""Tests for example deduplication. All texts are synthetic."""

import random
from collections import Counter

from pricefeed.llm.copies import deduplicate_examples
from tests.llm.support import create_df, generate_random_words


def test_removes_exact_and_near_duplicates_unless_targets_differ(spark):
    text_a, text_b = (
        " ".join(generate_random_words(random.Random(seed), 80)) for seed in (1, 2)
    )
    rows = [(text_a, 0.0)] * 50 + [
        (f"{text_a} ending{number}", 0.0) for number in range(50)
    ]
    rows += [
        (f"{text_a} idiot", 1.0),
        (text_b, 0.0),
        (None, 0.0),
        (None, 0.0),
        ("short", 0.0),
    ]
    indexed_rows = [(*row, index) for index, row in enumerate(rows)]
    actual = deduplicate_examples(
        create_df(
            spark,
            indexed_rows,
            "text string, target double, place long",
            clashing=False,
        )
    ).collect()
    expected = [
        (text_a[:50], 0.0),
        (text_a[:50], 1.0),
        (text_b[:50], 0.0),
        (None, 0.0),
        ("short", 0.0),
    ]
    assert Counter(
        (row.text and row.text[:50], row.target) for row in actual
    ) == Counter(expected)
