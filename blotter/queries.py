"""Registry of built-in queries and the independent DuckDB reference SQL for their expected results."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from blotter import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (plans, streaming)
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def find_queries() -> dict[str, Query]:
    """Discover all public job functions whose first two parameters are ``spark, data_dir``."""
    queries = {}
    for package in _PACKAGES:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_query_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_query_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    queries[name] = function
    return queries


def expected_sql() -> dict[str, str]:
    """Return the ``sql_statements`` that define the full expected result of a query."""
    queries = find_queries()
    return {name: sql for name, sql in sql_statements().items() if name in queries}


def sql_statements() -> dict[str, str]:
    """Load each job package's ``sql/<name>.sql`` files, recursively expanding ``{{name}}`` includes."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE.sub(lambda match: expand_includes(match[1]), templates[name])

    return {name: expand_includes(name) for name in templates}
