"""Tests for benchmark decontamination. The inline questions and documents are synthetic."""

from pricefeed.llm import queries
from pricefeed.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.support import documents, create_df, uses_python_udf, read_table_rows

QUESTION_TEMPLATE = (
    "{0} buys {2} {4} of flour for the village fair and gives {3} {4} to {1}. "
    "How much flour does {0} still have after {1} has gone home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Maria", 12, 5, "kg")
ITEMS = [
    (2, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (3, "name the longest river here"),
    (4, None),
    (5, "yes"),
    (6, "1 2 3 4 5 6 7 8 9"),
]
ITEM_SCHEMA = "item_id long, text string"

# (document text, expected benchmark item ID, expected number of changed slots)
CASES = [
    (f"Homework follows. {ORIGINAL_QUESTION} Good luck.", 1, 0),
    (QUESTION_TEMPLATE.format("Priya", "Olaf", "1,250.5", "seven", "pounds"), 1, 8),
    (ORIGINAL_QUESTION.lower().replace(" ", " |\n"), 1, 0),
    (ORIGINAL_QUESTION.upper(), 1, 0),
    ("filler " * 100_000 + ORIGINAL_QUESTION, 1, 0),
    (" ".join(ORIGINAL_QUESTION.split()[:14]), 1, 0),
    ("now name the longest river here, please", 3, 0),
    (ORIGINAL_QUESTION.replace("Tom", "Ann", 1).replace("Maria", "Lee", 1), None, None),
    ("Tom buys flour for the village fair, and Maria has gone home.", None, None),
    ("9 8 7 6 5 4 3 2 1 0 11 12 13 14 15", None, None),
    ("yes", None, None),
    ("", None, None),
    (None, None, None),
]


def test_flags_question_variants_without_false_positives(spark):
    rows = (
        [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)]
        + [(None, ORIGINAL_QUESTION)] * 2
        + [(0, "clean")]
    )
    flagged_df = flag_contaminated(
        documents(spark, rows), create_df(spark, ITEMS, ITEM_SCHEMA)
    )
    expected = [
        (doc_id, item_id is not None, item_id, changed_slots)
        for doc_id, (_, item_id, changed_slots) in enumerate(CASES)
    ]
    expected += [(None, True, 1, 0)] * 2 + [(0, False, None, None)]
    assert sorted(map(tuple, flagged_df.drop("coverage").collect()), key=str) == sorted(
        expected, key=str
    )
    assert not uses_python_udf(flagged_df)


def test_flags_only_documents_with_benchmark_ngram_overlap(spark, sample_dir):
    tokenized_items = [
        text.split() for (text,) in read_table_rows(sample_dir, "benchmark", "text")
    ]
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    ngrams = {
        " ".join(words[start : start + 13])
        for words in tokenized_items
        for start in range(len(words) - 12)
    }
    expected_ids = {
        doc_id
        for doc_id, text in rows
        if any(map(" ".join(text.split()).__contains__, ngrams))
    }
    result = queries.benchmark_leaks(spark, sample_dir).collect()
    assert len(result) == len(rows) and expected_ids
    assert {row.doc_id for row in result if row.contaminated} == expected_ids


def test_handles_empty_benchmark_or_corpus(spark):
    corpus_df = documents(spark, [(1, ORIGINAL_QUESTION)])
    assert (
        drop_contaminated(corpus_df, create_df(spark, [], ITEM_SCHEMA)).collect()
        == corpus_df.collect()
    )
    assert (
        drop_contaminated(
            documents(spark, []), create_df(spark, ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )
