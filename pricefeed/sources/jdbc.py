"""JDBC database access: bulk reads and appends on the executors, and single statements on the driver."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricefeed.workspace import is_local_mode

SETTINGS_PREFIX = "spark.pricefeed.ledger."

# Column types that preserve arbitrary text and microsecond precision. Spark's defaults do not in every dialect.
STANDARD_TYPES = {
    "string": "CLOB",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "timestamp_ntz": "TIMESTAMP(6)",
}
DIALECT_TYPES = {
    "derby": {"timestamp_ntz": "TIMESTAMP"},
    "postgresql": {"string": "TEXT"},
    "sqlserver": {"string": "NVARCHAR(MAX)", "timestamp_ntz": "DATETIME2(6)"},
}

SqlValue = str | int | datetime


class Transaction:
    """Runs prepared statements, binding the given parameters to their `?` placeholders."""

    def __init__(self, spark: SparkSession, connection: JavaObject):
        self._timestamp = spark._jvm.java.sql.Timestamp
        self._connection = connection

    def execute(self, sql: str, *params: SqlValue) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._prepared(sql, params) as statement:
            return statement.executeUpdate()

    def first_row(self, query: str, *params: SqlValue) -> list[str | None]:
        """Return the first result row as strings. The query must return at least one row."""
        with self._prepared(query, params) as statement:
            result = statement.executeQuery()
            result.next()
            return [
                result.getString(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]

    @contextmanager
    def _prepared(self, sql: str, params: Sequence[SqlValue]) -> Iterator[JavaObject]:
        with closing(self._connection.prepareStatement(sql)) as statement:
            for index, value in enumerate(params, start=1):
                statement.setObject(
                    index,
                    (
                        self._timestamp.valueOf(str(value))
                        if isinstance(value, datetime)
                        else value
                    ),
                )
            yield statement


@dataclass(frozen=True)
class Database:
    """A JDBC database. Put credentials in `properties`, which is excluded from the repr."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database that `spark.pricefeed.ledger.url` names; its sibling settings are properties."""
        settings = {
            name.removeprefix(SETTINGS_PREFIX): spark.conf.get(name)
            for name in spark.conf.getAll
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(settings.pop("url"), settings) if "url" in settings else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database for trial runs in local mode. It does not open a port."""
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {SETTINGS_PREFIX}url to a database that every executor can reach."
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:ledger_{uuid.uuid4().hex};create=true")

    def table_definition(
        self,
        table: str,
        schema: StructType,
        type_overrides: Mapping[str, str] | None = None,
    ) -> str:
        """Build the CREATE TABLE statement in this database's dialect, applying per-column `type_overrides`."""
        types = STANDARD_TYPES | DIALECT_TYPES.get(self.url.split(":")[1], {})
        columns = {
            column.name: types[column.dataType.simpleString()] for column in schema
        } | dict(type_overrides or {})
        return (
            f"CREATE TABLE {table} ("
            + ", ".join(f'"{name}" {sql_type}' for name, sql_type in columns.items())
            + ")"
        )

    def has_table(self, spark: SparkSession, table: str) -> bool:
        with closing(self._connect(spark)) as connection:
            try:
                Transaction(spark, connection).first_row(
                    f"SELECT COUNT(*) FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False
        return True

    def read(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read a table, with one partition per predicate."""
        # Disable predicate pushdown: a database may compare long text columns inexactly, or not support it at all.
        properties = {
            **self.properties,
            "preferTimestampNTZ": "true",
            "pushDownPredicate": "false",
        }
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def append(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(
            self.url,
            table,
            "append",
            {**self.properties, "numPartitions": str(self.connections)},
        )

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        with closing(self._connect(spark)) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(spark, connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _connect(self, spark: SparkSession) -> JavaObject:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
