"""Entry points for all jobs and reports. Each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` contains raw tables; reports also accept a lake root. It is read-only: jobs that write
data run against an empty lake in the shared scratch directory, which gives a full dry run of what
:mod:`farehouse.plans` and :mod:`farehouse.streaming` do to a real lake.

Each deterministic query has a reference SQL file of the same name next to it that defines the
expected result. These files are used by the tests and are not installed with the package.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL used to test ``query``, or None if it has no equivalent."""
    sql_file = (
        resources.files(import_module(query.__module__).__package__)
        / f"{query.__name__}.sql"
    )
    return with_shared_sql(sql_file.read_text()) if sql_file.is_file() else None


def with_shared_sql(statement: str) -> str:
    """Prepend the shared SQL definitions, such as ``silver``, to ``statement``."""
    shared_file = resources.files(__name__) / "shared.sql"
    return f"{shared_file.read_text()}SELECT * FROM (\n{statement})"
