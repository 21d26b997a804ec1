"""Quote and escape values, identifiers and paths for SQL and glob patterns."""

import re
from collections.abc import Mapping


def quote_string(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def options_sql(options: Mapping[str, str]) -> str:
    """Format data source options as a parenthesized SQL list."""
    pairs = (
        f"{quote_string(key)} = {quote_string(value)}" for key, value in options.items()
    )
    return f"({', '.join(pairs)})"


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def parquet_sql(path: str, **options: str) -> str:
    """Build a table reference to the Parquet files at ``path``. Every query re-lists the files."""
    table = f"parquet.{quote_identifier(path)}"
    return f"{table} WITH {options_sql(options)}" if options else table


def alias_expressions(columns: Mapping[str, str]) -> list[str]:
    """Build a select list from a mapping of aliases to SQL expressions."""
    return [f"{sql} AS {name}" for name, sql in columns.items()]
