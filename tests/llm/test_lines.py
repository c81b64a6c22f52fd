import os
import random
from collections import Counter

import pytest

from pricefeed.llm import queries
from pricefeed.llm.lines import (
    remove_repeated_lines,
    build_suffix_array,
    with_common_prefixes,
)
from tests.llm.support import documents, create_df, uses_python_udf, read_table_rows


def brute_force(rows: list[tuple], min_lines: int) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: -1 if row[0] is None else row[0]
    ):
        lines = (text or "").split("\n")
        non_blank_lines = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        removed = set()
        for i in range(len(non_blank_lines) - min_lines + 1):
            line_numbers, window = zip(*non_blank_lines[i : i + min_lines], strict=True)
            removed |= set(line_numbers if window in seen else ())
            seen.add(window)
        deduped_text = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = doc_id, deduped_text, tuple(sorted(removed))
    return Counter(results[row] for row in rows)


def test_suffix_array_is_sorted_with_correct_common_prefix_lengths(spark):
    rng, rows, suffixes = random.Random(2), [], []
    for segment in [
        [1] * 8,
        [1] * 7 + [2],
        *(rng.choices([1, 2], k=rng.randint(1, 8)) for _ in range(40)),
    ]:
        end = len(rows) + len(segment)
        rows += [
            (end - len(segment) + i, end, len(segment), symbol)
            for i, symbol in enumerate(segment)
        ]
        suffixes += [segment[i:] for i in range(len(segment))]
    lines_df = create_df(
        spark, rows, "place long, end long, length long, name long", clashing=False
    )
    entries = sorted(with_common_prefixes(build_suffix_array(lines_df, 8), 8).collect())
    expected = sorted(suffixes)
    assert [suffixes[entry.place] for entry in entries] == expected
    assert [entry.common for entry in entries] == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *expected], expected)
    ]


@pytest.mark.parametrize("options, min_lines", [({}, 1), ({"min_lines": 2}, 2)])
def test_remove_repeated_lines_matches_brute_force(
    spark, small_dir, options, min_lines
):
    rng = random.Random(3)
    texts = [
        "\n".join(rng.choices(["a", "b", "c ", "c", "d\r", "", "e"], k=9))
        for _ in range(20)
    ]
    texts += [
        None,
        "",
        "\n\n",
        "same\n" * 5,
        "x\n" + "long " * 50_000,
        "x\n" + "long " * 50_000 + "\nnew",
    ]
    rows = read_table_rows(small_dir, "documents", "doc_id", "text") + list(
        enumerate(texts, 1000)
    )
    rows += [
        (None, "e\ne"),
        (2000, "one\ntwo"),
        (2000, "one\ntwo"),
        (2001, "one\ntwo"),
        (2001, "one\ntwo"),
    ]
    corpus_df = documents(spark, rows)
    result_df = remove_repeated_lines(corpus_df, **options)
    expected = brute_force(rows, min_lines)
    assert (
        Counter(
            (row.doc_id, row.text, tuple(row.removed_lines))
            for row in result_df.collect()
        )
        == expected
    )
    assert result_df.columns == [
        *corpus_df.columns,
        "removed_lines",
    ] and not uses_python_udf(result_df)


def test_repeated_lines_query_keeps_only_first_occurrences(spark, sample_dir):
    expected = brute_force(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 1
    )
    result = queries.repeated_lines(spark, sample_dir).collect()
    assert (
        Counter((row.doc_id, row.text, tuple(row.removed_lines)) for row in result)
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
