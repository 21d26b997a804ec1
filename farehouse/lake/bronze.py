"""The bronze layer: unmodified monthly files, partitioned as ``year=YYYY/month=MM``."""

import io
import threading
from collections.abc import Collection, Sequence
from dataclasses import replace
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    lit,
    substr,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.errors import SPARK_ERRORS, format_error
from farehouse.functions.aggregates import row_count
from farehouse.functions.months import (
    FILE_MONTH_COLUMNS,
    FILE_PREFIX,
    FILE_SUFFIX,
    Month,
)
from farehouse.functions.quoting import (
    alias_expressions,
    quote_identifier,
    parquet_sql,
    quote_string,
)
from farehouse.lake.views import Views
from farehouse.lake.writing import write_partitioned
from farehouse.operators.frames import create_local_df, union_all
from farehouse.schemas import (
    BIGINT,
    LAKE_FILES,
    STRING,
    TRIP_COLUMNS,
    TRIP_RECORDS,
    TRIP_REISSUES,
    TIMESTAMP_NTZ,
    schema,
)
from farehouse.sources.arrivals import read_path_stream
from farehouse.sources.layouts import (
    RECURSIVE_READ_OPTIONS,
    DATA_FILE_GLOB,
    Layout,
    find_layouts,
    list_files,
)
from farehouse.storage import Location

# Fallback partition for rows whose file name has no month. It sorts before every real month.
NO_MONTH = Month("-", "-")

MANIFEST_SCHEMA = schema(
    file_year=STRING,
    file_month=STRING,
    row_count=BIGINT,
    files_written=BIGINT,
    bytes_written=BIGINT,
)
_LINEAGE_SCHEMA = schema(source_file=STRING, published_at=TIMESTAMP_NTZ)
_PARTITION_GLOB = "year=*/month=*"
_PARTITION_VALUES_SQL = {
    f"file_{part}": f"substring_index(substring_index(_metadata.file_path, '/{part}=', -1), '/', 1)"
    for part in ("year", "month")
}

# With concurrent writes, the thread that lists the files last must also publish the view last.
_republish_lock = threading.Lock()


class Bronze:
    """Raw trips stored under ``root``. Files keep their source column names and types.

    A row's month and ``source_file`` are derived solely from its partition path, regardless of
    the physical file name. Only :meth:`land`, :meth:`add` and :meth:`create` write data.
    """

    def __init__(self, root: Location):
        self.spark = root.spark
        self.root = root
        self._declaration = (
            root / f"year={NO_MONTH.year}/month={NO_MONTH.month}/0-layout.parquet"
        )

    def create(self) -> None:
        """Write a schema-only Parquet file if it does not already exist.

        Spark infers a path's schema from the first file. This empty file makes it infer the current
        schema, with year and month as strings, even when bronze has no data.
        """
        if not self._declaration.exists():
            buffer = io.BytesIO()
            pq.write_table(to_arrow_schema(TRIP_RECORDS).empty_table(), buffer)
            self._declaration.create(buffer.getvalue())

    def land(self, rows: DataFrame) -> None:
        """Overwrite only the partitions given by ``file_year`` and ``file_month`` in ``rows``.

        There is no shuffle, so a large month is written with the same parallelism as it is read.
        """
        self._write(rows, "overwrite", partitionOverwriteMode="dynamic")
        self._after_writing(rows.schema)

    def add(self, rows: DataFrame) -> None:
        """Append rows to their month partitions, for example when importing an archive."""
        self._write(rows, "append")
        self._after_writing(rows.schema)

    def _after_writing(self, written_schema: StructType) -> None:
        """Republish views as needed, since they hard-code the months needing schema conversion."""
        with _republish_lock:
            self.create()
            for view_manager in Views.over(self.root):
                is_unfiltered = view_manager.bronze_sql() == self._select_current_sql(
                    leaving_out=()
                )
                if Layout(written_schema, []).needs_conversion or not is_unfiltered:
                    view_manager.publish_bronze(self.select_sql())

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        partition_cols = {
            "year": coalesce("file_year", lit(NO_MONTH.year)),
            "month": coalesce("file_month", lit(NO_MONTH.month)),
        }
        output_df = rows.withColumns(partition_cols).drop(*FILE_MONTH_COLUMNS)
        write_partitioned(
            output_df, str(self.root), list(partition_cols), mode, **options
        )

    def folders(self, months: Collection[Month] | None = None) -> list[str]:
        """List the existing partition directories for ``months`` (default: all months)."""
        partition_paths = self.root.matches(_PARTITION_GLOB)
        return [
            path
            for path in partition_paths
            if months is None or self._month_of(path) in months
        ]

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read ``months`` in the current schema, plus ``published_at`` and the file month columns.

        ``published_at`` is null unless a month was reissued. No other month's files are listed.
        """
        layouts = find_layouts(self.spark, self.folders(months))
        if not layouts:
            return self._scan(TRIP_REISSUES, [])
        return union_all(map(self._read_layout, layouts))

    def _read_layout(self, layout: Layout) -> DataFrame:
        version_column = {
            "published_at": layout.column_sql(_LINEAGE_SCHEMA["published_at"])
        }
        columns = alias_expressions(
            _with_partition_source_file(layout.columns_sql(), *FILE_MONTH_COLUMNS)
            | version_column
        )
        return self._scan(layout.schema, layout.patterns).selectExpr(
            *columns, *FILE_MONTH_COLUMNS
        )

    def manifest(self, months: Collection[Month] | None = None) -> DataFrame:
        """Return row, data file and byte counts per ingested month, without decoding any column."""
        partition_paths = self.folders(months)
        if not partition_paths:
            return create_local_df(self.spark, [], MANIFEST_SCHEMA)
        return (
            self._scan(_LINEAGE_SCHEMA, partition_paths)
            .groupBy(*FILE_MONTH_COLUMNS, "_metadata.file_path", "_metadata.file_size")
            .count()
            .groupBy(*FILE_MONTH_COLUMNS)
            .agg(
                F.sum("count").alias("row_count"),
                row_count("files_written"),
                F.sum("file_size").alias("bytes_written"),
            )
        )

    def lineage(self, months: Collection[Month] | None = None) -> DataFrame:
        """Return each row's month, ``source_file`` and ``published_at`` (null unless reissued)."""
        columns = _with_partition_source_file(
            {name: name for name in _LINEAGE_SCHEMA.names}, *FILE_MONTH_COLUMNS
        )
        return self._scan(_LINEAGE_SCHEMA, self.folders(months)).selectExpr(
            *alias_expressions(columns), *FILE_MONTH_COLUMNS
        )

    def stamps(self, months: Collection[Month] | None = None) -> dict[Month, int]:
        """Return a fingerprint per ingested month that changes whenever any of its files change."""
        partition_paths = self.folders(months)
        if not partition_paths:
            return {}
        relative_path = substr("path", lit(len(str(self.root)) + 1))
        fingerprint_expr = bit_xor(
            xxhash64(relative_path, "length", "modificationTime")
        )
        fingerprints = (
            list_files(self.spark, partition_paths)
            .groupBy(self._month_folder())
            .agg(fingerprint_expr)
            .collect()
        )
        return {self._month_of(path): fingerprint for path, fingerprint in fingerprints}

    def arrivals(self, **options: str) -> DataFrame:
        """Stream the ``path`` of every arriving file, regardless of its name or schema."""
        return read_path_stream(self.spark, f"{self.root}/{_PARTITION_GLOB}", options)

    def months_of(self, files_df: DataFrame) -> list[Month]:
        """Return the distinct partition months of the files in the ``path`` column."""
        partitions = files_df.select(self._month_folder()).distinct().collect()
        return [self._month_of(path) for (path,) in partitions]

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read trips from the given bronze files, conformed to the current schema."""
        dfs = [
            layout.read(
                self.spark,
                **_with_partition_source_file(
                    layout.columns_sql(), *_PARTITION_VALUES_SQL.values()
                ),
            )
            for layout in find_layouts(self.spark, paths)
        ]
        return union_all(dfs or [create_local_df(self.spark, [], TRIP_RECORDS)])

    def listing(self, shown_as: str) -> DataFrame:
        """List files with size and modification time, replacing the root path with ``shown_as``."""
        if not self.root.exists():
            return create_local_df(self.spark, [], LAKE_FILES)
        return list_files(self.spark, [str(self.root)], names="*").selectExpr(
            f"{quote_string(shown_as)} || substr(path, {len(str(self.root)) + 1}) AS file_path",
            "length AS size_bytes",
            "convert_timezone('UTC', modificationTime) AS modified_at",
        )

    def select_sql(self) -> str:
        """Build a query over all of bronze that also picks up months ingested later.

        Months that need schema conversion are hard-coded, so ingesting one republishes the view.
        """
        partition_paths = self.folders()
        layouts = find_layouts(self.spark, partition_paths)
        if (
            not self._declaration.exists()
            or self._scan_partitions(_LINEAGE_SCHEMA, partition_paths) is None
        ):
            return self._select_undeclared_sql(layouts)
        months_to_convert = {
            self._month_of(pattern)
            for layout in layouts
            if layout.needs_conversion
            for pattern in layout.patterns
        }
        selects = [self._select_current_sql(leaving_out=months_to_convert)]
        for layout in layouts:
            patterns = [
                path
                for path in layout.patterns
                if self._month_of(path) in months_to_convert
            ]
            if patterns:
                selects.append(
                    self._select_layout_sql(replace(layout, patterns=patterns))
                )
        return " UNION ALL ".join(selects)

    def _select_undeclared_sql(self, layouts: list[Layout]) -> str:
        """Build the query for a bronze layer that is externally managed or still empty."""
        if len(layouts) == 1:
            return self._select_layout_sql(
                replace(layouts[0], patterns=[_PARTITION_GLOB])
            )
        if layouts:
            return " UNION ALL ".join(map(self._select_layout_sql, layouts))
        output_schema = schema(*TRIP_RECORDS, file_year=STRING, file_month=STRING)
        null_columns = {
            field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
            for field in output_schema
        }
        return f"SELECT {', '.join(alias_expressions(null_columns))} FROM range(0) AS {quote_identifier(str(self.root))}"

    def _select_current_sql(self, leaving_out: Collection[Month]) -> str:
        table_sql = parquet_sql(
            str(self.root),
            pathGlobFilter=DATA_FILE_GLOB,
            ignoreInvalidPartitionPaths="true",
        )
        predicates = [
            f"NOT (year = {quote_string(year)} AND month = {quote_string(month)})"
            for year, month in sorted(leaving_out)
        ]
        fallback_source_file = {
            "source_file": "coalesce(source_file, _metadata.file_name)"
        }
        source_file_exprs = alias_expressions(
            _with_partition_source_file(fallback_source_file, "year", "month")
        )
        columns = [
            *TRIP_COLUMNS,
            *source_file_exprs,
            "year AS file_year",
            "month AS file_month",
        ]
        return f"SELECT {', '.join(columns)} FROM {table_sql} WHERE {' AND '.join(predicates) or 'true'}"

    def _select_layout_sql(self, layout: Layout) -> str:
        relative_globs = ",".join(map(self._below_root, layout.patterns))
        table_sql = parquet_sql(
            f"{self.root}/{{{relative_globs}}}",
            mergeSchema="true",
            **RECURSIVE_READ_OPTIONS,
        )
        columns = (
            _with_partition_source_file(
                layout.columns_sql(), *_PARTITION_VALUES_SQL.values()
            )
            | _PARTITION_VALUES_SQL
        )
        return f"SELECT {', '.join(alias_expressions(columns))} FROM {table_sql}"

    def _scan(self, file_schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(
                self.spark,
                [],
                schema(*file_schema, file_year=STRING, file_month=STRING),
            )
        partitioned_df = self._scan_partitions(file_schema, paths)
        if partitioned_df is not None:
            return partitioned_df.withColumnsRenamed(
                {"year": "file_year", "month": "file_month"}
            )
        df = (
            self.spark.read.schema(file_schema)
            .options(**RECURSIVE_READ_OPTIONS)
            .parquet(*paths)
        )
        return df.selectExpr("*", *alias_expressions(_PARTITION_VALUES_SQL))

    def _scan_partitions(
        self, file_schema: StructType, paths: list[str]
    ) -> DataFrame | None:
        """Read with year/month partition discovery; None if subdirectories (``day=05``) conflict."""
        # Declare the partition columns as strings to preserve leading zeros.
        read_schema = schema(*file_schema, year=STRING, month=STRING)
        reader = self.spark.read.options(
            basePath=str(self.root), pathGlobFilter=DATA_FILE_GLOB
        )
        try:
            df = reader.schema(read_schema).parquet(*paths)
        except SPARK_ERRORS as error:
            if "[CONFLICTING_" in format_error(error):
                return None
            raise
        return df if df.columns == read_schema.names else None

    def _month_folder(self) -> Column:
        return substring_index(substr("path", lit(len(str(self.root)) + 2)), "/", 2)

    def _below_root(self, path: str) -> str:
        return path.removeprefix(f"{self.root}/")

    def _month_of(self, path: str) -> Month:
        year, month = self._below_root(path).split("/")[:2]
        return Month(
            unquote(year.removeprefix("year=")), unquote(month.removeprefix("month="))
        )


def _with_partition_source_file(
    columns: dict[str, str], year: str, month: str
) -> dict[str, str]:
    """Return ``columns`` with ``source_file`` derived from the partition, unless ``NO_MONTH``."""
    monthly_file_sql = f"concat('{FILE_PREFIX}', {year}, '-', {month}, '{FILE_SUFFIX}')"
    source_file_sql = (
        f"IF({year} = '{NO_MONTH.year}', {columns['source_file']}, {monthly_file_sql})"
    )
    return columns | {"source_file": source_file_sql}
