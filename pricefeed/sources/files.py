"""Helpers for directory listings, renames and small JSON files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import takewhile
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path` without a trailing slash, as Spark's file sources report it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def url_of(spark: SparkSession, path: str) -> str:
    return quote(qualify_path(spark, path), safe=":/@")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the zero-byte files matching a glob. Sorting in the JVM avoids pulling the full listing into Python."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    if not (listing := fs.globStatus(hadoop_path)):
        return []
    java = spark._jvm.java
    statuses = spark.sparkContext._gateway.new_array(java.lang.Object, len(listing))
    java.lang.System.arraycopy(listing, 0, statuses, 0, len(listing))
    length_method = statuses[0].getClass().getMethod("getLen", None)
    sort_key = getattr(
        spark._jvm, "org.apache.commons.lang3.function.MethodInvokers"
    ).asFunction(length_method)
    java.util.Arrays.sort(statuses, java.util.Comparator.comparing(sort_key))
    empty_statuses = takewhile(lambda status: status.getLen() == 0, statuses)
    return [status.getPath().toString() for status in empty_statuses if status.isFile()]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}.")


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def write_new_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(json.dumps(content, indent=1).encode()))


def make_unique_folder(spark: SparkSession, parent: str, label: str) -> str:
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    return folder


def make_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted when the application exits."""
    folder = make_unique_folder(spark, parent, label)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under `parent` that is deleted when the context exits."""
    folder = make_unique_folder(spark, parent, "scope")
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
