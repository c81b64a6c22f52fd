"""Synthetic corpora and reference implementations for testing the corpus operators."""

import random
from collections.abc import Hashable, Iterable, Sequence
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "size",
    "copy",
    "block",
    "place",
    "key",
    "target",
    "part",
    "count",
    "a.b",
)


def create_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str, clashing: bool = True
) -> DataFrame:
    """Create a DataFrame from `rows`, by default adding `CONFLICTING_COLUMNS` to expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("bcdfhjkpqvwxyzé", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def expected_digests(rows: list[tuple]) -> dict:
    """Return each conversation's turn count and digest, and the length and digest of its assistant text."""
    normalized_rows = sorted(
        ((conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows),
        key=lambda row: (str(row[0]), row[1] is None, row[1] or 0, row[2:]),
    )
    digests = {}
    for conv_id, group in groupby(normalized_rows, lambda row: row[0]):
        turns = [row[2:] for row in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests[conv_id] = (
            len(turns),
            sha256(full_text.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )
    return digests


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
