"""Tests that every query handles empty input tables and has no unscalable operators in its plan."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from pricefeed.catalog import discover_queries
from pricefeed.errors import EmptyFactTableError
from pricefeed.schemas import INPUT_TABLES
from tests.awkward import write_table
from tests.support import get_query_plan, to_tuples

QUERIES = discover_queries()

# Matches joins without a join key, row-at-a-time Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|windowspecdefinition\((specified|[^,]* NULLS)"


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        write_table(tables_dir, name, [])
    return str(tables_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {"catchup_dates"}))
def test_empty_input_returns_no_rows_with_scalable_plan(
    spark, empty_dir, monkeypatch, name
):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = QUERIES[name](spark, empty_dir)
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN, "\n".join([*plans, get_query_plan(result_df)])
    )
    assert to_tuples(result_df) == []


def test_catchup_dates_raises_when_fact_table_is_empty_or_missing(
    spark, empty_dir, tmp_path
):
    for input_dir in (empty_dir, str(tmp_path)):
        with pytest.raises(EmptyFactTableError):
            QUERIES["catchup_dates"](spark, input_dir)
