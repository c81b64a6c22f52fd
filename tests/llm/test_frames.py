from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from pricefeed.llm.frames import (
    collapse_duplicate_texts,
    with_row_index,
    with_prefix_sums,
    explode_by_count,
)
from pricefeed.sources import files
from pricefeed.workspace import (
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    get_shared_folder,
    materialize_result,
)
from tests.llm.support import documents


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_index_and_prefix_sums_continue_across_partitions(spark, many_partitions):
    df = spark.range(200).select((F.col("id") * 37 % 200).alias("value"))
    assert sorted(with_row_index(df, [F.desc("value")], "place").collect()) == [
        (value, 199 - value) for value in range(200)
    ]
    prefix_sums_df = with_prefix_sums(df, ["value"], {"before": F.col("value")})
    assert sorted(prefix_sums_df.collect()) == list(
        enumerate(accumulate(range(199), initial=0))
    )


def test_collapses_only_skewed_ids_and_explode_restores_all_rows(spark):
    row_counts = Counter(
        {(1, "a"): 2, (2, "a"): 40, (2, "b"): 1, (None, "a"): 21, (None, None): 7}
    )
    collapsed_df = collapse_duplicate_texts(
        documents(spark, list(row_counts.elements())), most_equal=2
    )
    expected = [
        (1, "a", 1),
        (1, "a", 1),
        (2, "a", 40),
        (2, "b", 1),
        (None, "a", 21),
        (None, None, 7),
    ]
    assert Counter(map(tuple, collapsed_df.collect())) == Counter(expected)
    assert (
        Counter(map(tuple, explode_by_count(collapsed_df, rows_at_once=7).collect()))
        == row_counts
    )


def test_materialize_result_removes_intermediate_tables_and_restores_config(spark):
    original_entries = files.list_folder(spark, get_shared_folder(spark))
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    result_df = materialize_result(
        spark, "result", lambda: materialize(spark.range(3), "intermediate")
    )
    (new_entry,) = set(files.list_folder(spark, get_shared_folder(spark))) - set(
        original_entries
    )
    assert new_entry.startswith("result-") and result_df.count() == 3
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_conf
