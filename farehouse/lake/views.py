"""SQL views over the lake layers. Views copy no data and reflect new months immediately.

=============================  =================================================================
``bronze.trips``               raw rows; the only view that references the trip file paths
``bronze.definition``          the query behind that view, used to match views to their lake
``bronze.zones``               the zone file
``silver.vw_trips``            all trips, typed and flagged
``gold.vw_clean_trips``        trips suitable for analysis
``gold.dim_*``                 vendor, payment_type, rate_code and location
``gold.vw_labelled_trips``     clean trips joined with the labels of all dimensions
=============================  =================================================================

Trip views also expose ``file_year`` and ``file_month``; filtering on them prunes partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.months import FILE_MONTH_COLUMNS
from farehouse.functions.quoting import (
    alias_expressions,
    quote_identifier,
    options_sql,
    quote_string,
)
from farehouse.operators.cleaning import silver_sql
from farehouse.operators.dimensions import (
    STATIC_DIMENSIONS,
    EXPECTED_MEMBER_COUNTS,
    LOCATION,
    Dimensions,
)
from farehouse.operators.frames import union_all
from farehouse.operators.rules import (
    INVALID,
    OUTLIER,
    RULES,
    Rule,
    meets_none_sql,
    filter_by_effect,
)
from farehouse.operators.star import DIMENSION_LINKS
from farehouse.schemas import ZONE_LOOKUP
from farehouse.sources.zones import READ_OPTIONS
from farehouse.storage import Location

BRONZE_TRIPS = "bronze.trips"
BRONZE_DEFINITION = "bronze.definition"
BRONZE_ZONES = "bronze.zones"
SILVER_TRIPS = "silver.vw_trips"
CLEAN_TRIPS = "gold.vw_clean_trips"
LABELLED_TRIPS = "gold.vw_labelled_trips"
DIMENSION_VIEWS = {name: f"gold.dim_{name}" for name in EXPECTED_MEMBER_COUNTS}


class Views:
    """Publishes and reads the views. Publishing again replaces them.

    ``persistent`` views are created in the catalog, with one schema per layer. Otherwise they are
    session-scoped temporary views prefixed with the layer name, as in ``silver_vw_trips``.
    """

    def __init__(self, spark: SparkSession, persistent: bool = False):
        self.spark = spark
        self._persistent = persistent

    @classmethod
    def over(cls, bronze_root: Location) -> list[Views]:
        """Return managers for any temporary or persistent views that read from ``bronze_root``."""
        quoted_root = quote_identifier(str(bronze_root))
        managers = (cls(bronze_root.spark, persistent) for persistent in (False, True))
        queries = ((manager, manager.bronze_sql()) for manager in managers)
        return [
            manager
            for manager, sql in queries
            if quoted_root in sql or f"{quoted_root[:-1]}/" in sql
        ]

    def bronze_sql(self) -> str:
        """Return the query behind ``bronze.trips``, or an empty string if it is not published."""
        is_published = self.spark.catalog.tableExists(self.name(BRONZE_DEFINITION))
        return self.read(BRONZE_DEFINITION).first()[0] if is_published else ""

    def name(self, view: str) -> str:
        """Return the SQL identifier for ``view``."""
        return view if self._persistent else view.replace(".", "_")

    def read(self, view: str) -> DataFrame:
        return self.spark.table(self.name(view))

    def dimensions(self) -> Dimensions:
        return {name: self.read(view) for name, view in DIMENSION_VIEWS.items()}

    def count_rows(self, views: Sequence[str]) -> dict[str, int]:
        counts = union_all(
            self.read(view).selectExpr(f"'{view}' AS view", "count(1) AS row_count")
            for view in views
        )
        return dict(counts.collect())

    def publish_silver(self, bronze_sql: str, rules: Sequence[Rule] = RULES) -> None:
        """Create the bronze view from ``bronze_sql`` and the silver view on top of it."""
        self.publish_bronze(bronze_sql)
        self._define(SILVER_TRIPS, self._silver_select(rules))

    def publish_bronze(self, bronze_sql: str) -> None:
        """Create or replace ``bronze.trips``. Downstream views pick up the change automatically."""
        self._define(BRONZE_TRIPS, bronze_sql)
        self._define(
            BRONZE_DEFINITION,
            f"SELECT * FROM VALUES ({quote_string(bronze_sql)}) AS t(sql)",
        )

    def republish_rules(self, rules: Sequence[Rule]) -> None:
        """Apply new ``rules`` to the silver view and, if published, the gold trip views."""
        self._define(SILVER_TRIPS, self._silver_select(rules))
        if self.spark.catalog.tableExists(self.name(CLEAN_TRIPS)):
            self._define_clean_trips(rules)

    def publish_dimensions(self, zone_file: str) -> None:
        """Create the four dimension views, reading zones from a CSV file."""
        self._define_zone_file(zone_file)
        for dimension in STATIC_DIMENSIONS:
            self._define(DIMENSION_VIEWS[dimension.name], dimension.select_sql)
        key_expr = "try_cast(locationid AS SMALLINT) AS location_id"
        zones_sql = f"SELECT {key_expr}, borough, zone_name, service_zone FROM {self.name(BRONZE_ZONES)}"
        self._define(DIMENSION_VIEWS[LOCATION], zones_sql)

    def publish_gold_trips(self, rules: Sequence[Rule] = RULES) -> None:
        """Create the clean and labelled trip views. Requires the silver and dimension views."""
        self._define_clean_trips(rules)
        joins = (
            f"LEFT JOIN (SELECT {', '.join(link.columns_sql)} "
            f"FROM {self.name(DIMENSION_VIEWS[link.dimension])}) USING ({link.key})"
            for link in DIMENSION_LINKS
        )
        self._define(
            LABELLED_TRIPS, f"SELECT * FROM {self.name(CLEAN_TRIPS)} {' '.join(joins)}"
        )

    def _define_clean_trips(self, rules: Sequence[Rule]) -> None:
        # Filter on the raw columns rather than the silver flags to allow predicate pushdown.
        predicate = meets_none_sql(filter_by_effect(rules, INVALID, OUTLIER))
        self._define(CLEAN_TRIPS, f"{self._silver_select(rules)} WHERE {predicate}")

    def _silver_select(self, rules: Sequence[Rule]) -> str:
        columns = ", ".join(
            [*alias_expressions(silver_sql(rules)), *FILE_MONTH_COLUMNS]
        )
        return f"SELECT {columns} FROM {self.name(BRONZE_TRIPS)}"

    def _define(self, view: str, query: str) -> None:
        self._create_schema(view)
        view_type = "VIEW" if self._persistent else "TEMPORARY VIEW"
        self.spark.sql(f"CREATE OR REPLACE {view_type} {self.name(view)} AS {query}")

    def _define_zone_file(self, path: str) -> None:
        self._create_schema(BRONZE_ZONES)
        name = self.name(BRONZE_ZONES)
        options = options_sql(READ_OPTIONS | {"path": path})
        definition = f"{name} ({ZONE_LOOKUP.toDDL()}) USING csv OPTIONS {options}"
        if self._persistent:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {definition}")
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_string(path)}")
        else:
            self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {definition}")

    def _create_schema(self, view: str) -> None:
        if self._persistent:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {view.partition('.')[0]}")
