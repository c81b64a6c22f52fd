"""Tests for limiting buffer sizes and releasing memory after tasks finish."""

from unittest.mock import Mock

import pyarrow as pa
import pytest

from pricefeed.llm.memory import release_memory_and_return, releasing, small_buffers


def test_both_pools_release_unused_memory_on_completion(monkeypatch):
    pools = {name: Mock() for name in ("default_memory_pool", "system_memory_pool")}
    batches = [pa.record_batch({"number": [i]}) for i in range(2)]
    for name, pool in pools.items():
        monkeypatch.setattr(pa, name, Mock(return_value=pool))

    def get_release_counts():
        return [pool.release_unused.call_count for pool in pools.values()]

    output = releasing(iter)(batches)
    assert next(output) is batches[0] and get_release_counts() == [0, 0]
    assert list(output) == batches[1:] and get_release_counts() == [1, 1]
    assert release_memory_and_return(batches) is batches and get_release_counts() == [
        2,
        2,
    ]


def test_small_buffers_restores_config_after_exception(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "1000")
    original_conf = session.conf.getAll
    with pytest.raises(RuntimeError), small_buffers(session):
        assert session.conf.getAll != original_conf
        raise RuntimeError
    assert session.conf.getAll == original_conf
