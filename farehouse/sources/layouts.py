"""Read trip files whose schema has evolved over time.

Older files lack columns or store codes as doubles, and a single Parquet scan can't mix such files.
Files are grouped by footer schema, and each group is converted to the current schema on read.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, LongType, StructField, StructType

from farehouse.errors import SPARK_ERRORS, CheckFailed
from farehouse.functions.quoting import (
    alias_expressions,
    literal_glob,
    quote_identifier,
)
from farehouse.operators.frames import create_local_df, union_all
from farehouse.schemas import TRIP, TRIP_COLUMNS, TRIP_RECORDS, TRIP_REISSUES
from farehouse.storage import Location

DATA_SUFFIX = ".parquet"
DATA_FILE_GLOB = f"*{DATA_SUFFIX}"
RECURSIVE_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": DATA_FILE_GLOB,
}

_WIDENED_TYPES = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "float": "double",
}

# Per-type sentinels that never occur in trip data, used as defaults for columns a file lacks.
_SENTINEL_VALUES = {
    "byte": "-127",
    "short": "-32767",
    **dict.fromkeys(("integer", "long", "float", "double", "string"), "-1987654321"),
    **dict.fromkeys(
        ("timestamp", "timestamp_ntz", "date"), "'1654-03-21 09:08:07.654'"
    ),
}


@dataclass(frozen=True)
class Layout:
    """A group of files that can be read in a single scan, with their merged schema.

    ``schema`` is None for files whose footers can't be read.
    """

    schema: StructType | None
    patterns: list[str]

    def stored(self, column: str) -> StructField | None:
        """Return the stored field for ``column``, ignoring the case of the stored name."""
        self._require_readable()
        return next(
            (field for field in self.schema if field.name.lower() == column), None
        )

    def stored_type(self, column: str) -> str | None:
        field = self.stored(column)
        return field.dataType.simpleString() if field else None

    @property
    def is_current(self) -> bool:
        return all(
            self.stored_type(field.name) == field.dataType.simpleString()
            for field in TRIP
        )

    @property
    def needs_conversion(self) -> bool:
        """False if Spark's reader can fill in missing columns and widen types without a cast."""
        type_pairs = (
            (self.stored_type(field.name), field.dataType.simpleString())
            for field in TRIP
        )
        return any(
            stored and _WIDENED_TYPES.get(stored, stored) != target
            for stored, target in type_pairs
        )

    def columns_sql(self) -> dict[str, str]:
        """Return SQL expressions that map the stored columns to the current schema.

        Missing columns become null. If the layout needs conversion, NaN becomes null and codes are
        truncated to integers. ``source_file`` falls back to the file's own name.
        """
        columns = {field.name: self.column_sql(field) for field in TRIP_RECORDS}
        return columns | {
            "source_file": f"coalesce({columns['source_file']}, _metadata.file_name)"
        }

    def read(self, spark: SparkSession, **overrides: str) -> DataFrame:
        """Read these files into the current schema, applying any per-column SQL ``overrides``."""
        return self._scan(spark, self.schema).selectExpr(
            *alias_expressions(self.columns_sql() | overrides)
        )

    def count_lacking(self, spark: SparkSession) -> DataFrame:
        """Count rows from files missing each stored trip column, per ``source_file``.

        The sentinel filter is pushed down, so the scan skips complete files based on their footers.
        """
        fields = []
        predicates = dict.fromkeys(TRIP_COLUMNS, "false")
        for field in self.schema:
            sentinel = _SENTINEL_VALUES.get(field.dataType.typeName())
            metadata = {}
            if sentinel and field.name.lower() in predicates:
                sentinel_sql = f"CAST({sentinel} AS {field.dataType.simpleString()})"
                predicates[field.name.lower()] = (
                    f"{quote_identifier(field.name)} = {sentinel_sql}"
                )
                metadata = {"EXISTS_DEFAULT": sentinel_sql}
            fields.append(StructField(field.name, field.dataType, metadata=metadata))
        return (
            self._scan(spark, StructType(fields))
            .filter(" OR ".join(predicates.values()))
            .groupBy(expr(self.columns_sql()["source_file"]).alias("source_file"))
            .agg(
                *(
                    expr(f"sum(int({predicate}))").alias(name)
                    for name, predicate in predicates.items()
                )
            )
        )

    def _scan(self, spark: SparkSession, schema: StructType | None) -> DataFrame:
        self._require_readable()
        return (
            spark.read.schema(schema)
            .options(**RECURSIVE_READ_OPTIONS)
            .parquet(*self.patterns)
        )

    def _require_readable(self) -> None:
        if self.schema is None:
            raise CheckFailed(f"not readable as Parquet: {', '.join(self.patterns)}")

    def column_sql(self, target_field: StructField) -> str:
        field = self.stored(target_field.name)
        value_sql = quote_identifier(field.name) if field else "NULL"
        if (
            field
            and isinstance(field.dataType, DoubleType | FloatType)
            and self.needs_conversion
        ):
            # The cast would clamp 2^63, the first double above the bigint range, to the max bigint.
            is_bigint = isinstance(target_field.dataType, LongType)
            is_valid_sql = (
                f"{value_sql} < pow(2, 63)" if is_bigint else f"NOT isnan({value_sql})"
            )
            value_sql = f"IF({is_valid_sql}, {value_sql}, NULL)"
        return f"try_cast({value_sql} AS {target_field.dataType.simpleString()})"


def read_any_layout(
    spark: SparkSession, paths: Sequence[str], **overrides: str
) -> DataFrame:
    """Read the trip files under ``paths`` into one DataFrame with the current schema."""
    dfs = [layout.read(spark, **overrides) for layout in find_layouts(spark, paths)]
    return union_all(dfs or [create_local_df(spark, [], TRIP_RECORDS)])


def list_files(
    spark: SparkSession, paths: Sequence[str], names: str = DATA_FILE_GLOB
) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of the files under ``paths``."""
    return (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup="true", pathGlobFilter=names)
        .load(list(paths))
        .drop("content")
        .coalesce(spark.sparkContext.defaultParallelism)
    )


def find_layouts(spark: SparkSession, paths: Sequence[str]) -> list[Layout]:
    """Group the Parquet files under ``paths`` by compatible schema.

    Spark tasks read and merge the footers using the session's file systems. If all schemas are
    compatible, this takes one job. Otherwise the paths are bisected until each group merges, so the
    job count scales with schema changes rather than file count. A directory whose files are all
    compatible is listed as a single path.
    """
    patterns = defaultdict(list)
    for schema, compatible_paths in _split_by_compatible_schema(spark, sorted(paths)):
        patterns[schema] += map(literal_glob, compatible_paths)
    return [
        Layout(schema and _select_trip_fields(schema), globs)
        for schema, globs in patterns.items()
    ]


def _split_by_compatible_schema(
    spark: SparkSession, paths: list[str]
) -> Iterator[tuple[StructType | None, list[str]]]:
    if not paths:
        return
    schema = _merged_schema(spark, paths)
    first_path = Location(spark, paths[0])
    if schema is not None:
        yield schema, paths
    elif len(paths) > 1:
        for half in (paths[: len(paths) // 2], paths[len(paths) // 2 :]):
            yield from _split_by_compatible_schema(spark, half)
    elif first_path.is_folder():
        visible_names = (
            name
            for name in sorted(first_path.children())
            if not name.startswith(("_", "."))
        )
        yield from _split_by_compatible_schema(
            spark, [f"{first_path}/{name}" for name in visible_names]
        )
    elif paths[0].endswith(DATA_SUFFIX):
        yield None, paths


def _merged_schema(spark: SparkSession, paths: Sequence[str]) -> StructType | None:
    """Return the merged schema, or None if types conflict, a file is unreadable, or none exist."""
    try:
        reader = spark.read.options(mergeSchema="true", **RECURSIVE_READ_OPTIONS)
        merged = reader.parquet(*map(literal_glob, paths)).schema
    except SPARK_ERRORS:
        return None
    return StructType([StructField(field.name, field.dataType) for field in merged])


def _select_trip_fields(stored_schema: StructType) -> StructType:
    by_name = {field.name.lower(): field for field in stored_schema}
    return StructType(
        [by_name[name] for name in TRIP_REISSUES.names if name in by_name]
    )
