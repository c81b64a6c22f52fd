import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from pricefeed.llm import prefix_free, queries
from pricefeed.llm.arrays import flatten_text_bytes
from pricefeed.llm.substrings import remove_repeated_strings
from tests.llm.support import documents, generate_random_words, read_table_rows

BYTE_FRAGMENTS = [
    b"\0",
    b"\0" * 9,
    b"a",
    b"ab" * 9,
    *(random.Random(seed).randbytes(25) for seed in range(4)),
]


def brute_force(texts: list[str | None], width: int) -> list[tuple[tuple, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + width] for data in encoded for i in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                mask[i : i + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, mask, strict=True)
                    if not is_repeated
                ),
            )
        )
    return results


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(BYTE_FRAGMENTS)).map(b"".join)
    ),
    strategies.integers(1, 99),
)
def test_prefix_free_parsing_sorts_suffixes(strings, depth):
    data, offsets = flatten_text_bytes(pa.array(strings, pa.binary()))
    suffixes = [string[i : i + depth] for string in strings for i in range(len(string))]
    order = prefix_free.sort_suffixes(data, offsets, np.arange(len(data)), depth)
    assert [suffixes[i] for i in order] == sorted(suffixes)


@pytest.mark.parametrize("width, shard_bytes", [(200, 1 << 19), (37, 100)])
def test_edge_cases_match_brute_force_even_if_anchors_are_split(
    spark, width, shard_bytes
):
    rng = random.Random(width)

    def generate_text(n_words: int) -> str:
        return " ".join(generate_random_words(rng, n_words))

    passage = generate_text(200).replace("é", "e")
    repeated_text = generate_text(50)
    texts = [
        f"{generate_text(9)}<{passage[start:][: width + delta]}>"
        for start, delta in ((0, -1), (300, 0), (600, 1))
    ] + [passage]
    texts += [
        generate_text(rng.randint(0, 30))
        + passage[rng.randint(900, 1000) :][:300]
        + generate_text(5)
        for _ in range(40)
    ]
    texts += [
        None,
        "",
        "a" * width,
        "b" * (width + 1),
        "\0" * 9000,
        "héhé " * 2000,
        repeated_text + generate_text(3) + repeated_text,
    ]
    texts += [
        "é" + "q" * (width - 1),
        "©" + "q" * (width - 1),
        generate_text(20_000) + repeated_text,
        passage[:20],
        passage[20:width],
    ]
    rows = [
        *enumerate(texts),
        *[(500, generate_text(60))] * 2,
        *[(502, generate_text(60)), (503, "short")] * 50,
        (502, generate_text(60)),
        (501, generate_text(60)),
        (501, repeated_text),
        (None, repeated_text),
        (None, generate_text(60)),
    ]
    corpus_df = documents(spark, rows)
    result_df = remove_repeated_strings(corpus_df, width, shard_bytes)
    actual = Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.removed_spans)), bytes(row.kept))
        for row in result_df.collect()
    )
    assert actual == Counter(
        row + expected
        for row, expected in zip(
            rows, brute_force([row[1] for row in rows], width), strict=True
        )
    )
    assert result_df.columns == [*corpus_df.columns, "removed_spans", "kept"]


def test_repeated_strings_query_matches_brute_force(spark, small_dir):
    doc_ids, texts = zip(
        *read_table_rows(small_dir, "documents", "doc_id", "text"), strict=True
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, text, (spans, remaining) in zip(
            doc_ids, texts, brute_force(texts, 200), strict=True
        )
    ]
    assert sorted(queries.repeated_strings(spark, small_dir).collect()) == sorted(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []
