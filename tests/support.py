"""Helpers for building small test inputs and comparing results."""

import io
import math
import uuid
import warnings
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import quoteattr

import duckdb
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricefeed.catalog import load_duckdb_statements
from pricefeed.operators.observations import accepted_observations
from pricefeed.schemas import INPUT_TABLES, PRICE_UPDATES


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def update(
    station_id: int | None,
    fuel: str,
    event_time: datetime,
    price: str,
    received_at: datetime | None = None,
) -> tuple[int | None, str, str, str, str, date, datetime]:
    """Build a `price_updates` row listed on its event date and, by default, received one day later."""
    return (
        station_id,
        fuel,
        "1",
        event_time.isoformat(),
        price,
        event_time.date(),
        received_at or event_time + timedelta(days=1),
    )


def create_observations_df(
    spark: SparkSession, updates: Iterable[Sequence]
) -> DataFrame:
    return accepted_observations(create_df(spark, updates, PRICE_UPDATES))


def document(
    observations: Iterable[Sequence[str | None]], encoding: str = "ISO-8859-1"
) -> bytes:
    """Build a single-station XML feed document from (nom, id, maj, valeur) tuples."""
    elements = []
    for observation in observations:
        fields = zip(("nom", "id", "maj", "valeur"), observation, strict=True)
        attributes = " ".join(
            f"{name}={quoteattr(value)}" for name, value in fields if value is not None
        )
        elements.append(f"<prix {attributes}/>")
    body = f'<?xml version="1.0" encoding="{encoding}"?><liste><pdv id="7">{"".join(elements)}</pdv></liste>'
    return body.encode(encoding, "xmlcharrefreplace")


def build_zip(
    members: Iterable[tuple[str, bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def build_xml_archive(path: str, xml: bytes) -> bytes:
    return build_zip([(Path(path).with_suffix(".xml").name, xml)])


def daily_path(sector: str, day: date) -> str:
    return f"{sector}/Releves_quotidien_{day:%Y%m%d}.zip"


def yearly_path(sector: str, year: int) -> str:
    return f"{sector}/Releves_annuel_{year}.zip"


def write_files(base_dir: Path, contents: Mapping[str, bytes]) -> str:
    base_dir.mkdir(parents=True, exist_ok=True)
    for path, content in contents.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(content)
    return str(base_dir)


def to_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[JavaObject]:
    """Run `action` and return the metrics for each stage of the Spark jobs it triggers."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records its Spark jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows its Spark jobs read from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def max_avg_rows_per_task(spark: SparkSession, action: Callable[[], object]) -> float:
    """Run `action` and return the highest per-stage average of shuffle records read per task."""
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1)
        for stage in collect_stage_metrics(spark, action)
    )


def run_duckdb_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the named query's DuckDB statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return pa.table(connection.sql(load_duckdb_statements()[query_name]))


def get_duckdb_rows(data_dir: str, query_name: str) -> list[tuple]:
    return to_tuples(run_duckdb_query(data_dir, query_name))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 0.0,
) -> None:
    """Assert that rows match in any order, including duplicates. Floats may differ by a relative `tolerance`."""
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
