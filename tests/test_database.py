"""Tests for the JDBC-backed run ledger. The database is embedded in the test process."""

from datetime import datetime

import pytest
from pyspark.sql.types import StructType
from pricefeed.ledger.runs import fixed_clock
from pricefeed.schemas import RUN_EVENTS
from pricefeed.sources.jdbc import Database

CLOCK = fixed_clock(datetime(2022, 7, 1, 6))


def test_sql_server_ddl_preserves_microseconds_and_long_strings():
    ddl = Database("jdbc:sqlserver://ledger.invalid").table_definition(
        "runs", StructType.fromDDL(RUN_EVENTS)
    )
    assert (
        '"end_date_time" DATETIME2(6)' in ddl and '"error_message" NVARCHAR(MAX)' in ddl
    )
    assert ddl.count("DATETIME") == ddl.count("DATETIME2(6)") == 3


def test_connection_is_read_from_spark_conf_and_repr_hides_password(spark):
    # The URL and password are dummy values.
    settings = {
        "spark.pricefeed.ledger.url": "jdbc:example://ledger.invalid",
        "spark.pricefeed.ledger.password": "xyz",
    }
    assert Database.from_settings(spark) is None
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        database = Database.from_settings(spark)
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert database == Database("jdbc:example://ledger.invalid", {"password": "xyz"})
    assert "xyz" not in repr(database)
