"""Finds the ready-made queries, and the plain DuckDB statements that say what some of them return."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date, datetime
from importlib import import_module, resources
from typing import Any, get_args

from pyspark.sql import DataFrame

PACKAGES = (
    "jobs",
    "plans",
    "sources",
    "quality",
    "ledger",
    "market",
    "stations",
    "streaming",
    "models",
)

PARAMETER_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Every public function of a `queries` module, by name. Each takes a session and a data folder."""
    modules = (import_module(f"pricefeed.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_parameters(query: Query, assignments: Iterable[str]) -> dict[str, Any]:
    """Read texts such as "day=2022-05-31" as values for a query's optional parameters."""
    readers = {
        parameter.name: PARAMETER_PARSERS[kind]
        for parameter in inspect.signature(query).parameters.values()
        for kind in get_args(parameter.annotation) or [parameter.annotation]
        if parameter.default is not parameter.empty and kind in PARAMETER_PARSERS
    }
    texts = {
        name: text
        for name, _, text in (assignment.partition("=") for assignment in assignments)
    }
    if unknown := sorted(texts.keys() - readers.keys()):
        raise ValueError(
            f"{query.__name__} does not take {unknown}; it takes {list(readers)}."
        )
    return {name: readers[name](text) for name, text in texts.items()}


def load_duckdb_statements() -> dict[str, str]:
    """By query name, the statement in its package's `sql` folder, over views named like the input tables.

    The statements are written for plainness rather than scale, and the tests hold the queries to them.
    """
    root = resources.files("pricefeed")
    terms = root.joinpath("terms.sql").read_text(encoding="utf-8")
    folders = (root.joinpath(package, "sql") for package in PACKAGES)
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{terms}SELECT * FROM (\n{file.read_text(encoding='utf-8')})"
        for folder in folders
        if folder.is_dir()
        for file in sorted(folder.iterdir(), key=lambda file: file.name)
    }
