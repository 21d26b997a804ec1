"""Dry runs of multi-layer updates, each against a lake built from the raw tables."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from farehouse.functions.aggregates import row_count
from farehouse.functions.months import FILE_MONTH_COLUMNS, Month
from farehouse.lake import Lake
from farehouse.lake.tables import open_raw_source, open_raw_tables
from farehouse.lake.views import SILVER_TRIPS, Views
from farehouse.operators.editions import EDITION_KEY
from farehouse.operators.filing import list_file_months, filter_by_file_months
from farehouse.operators.frames import cache_eagerly
from farehouse.operators.joins import filter_by_keys
from farehouse.operators.rules import Limits
from farehouse.plans.fact_table import FACT_TRIPS
from farehouse.plans.layers import (
    CLEAN_TRIPS,
    SILVER,
    check_layers,
    rebuild_lake,
    refresh_layers,
)
from farehouse.plans.reissues import propagate_reissues


def _iter_editions_newest_first(reissues: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows of each file's newest edition, then those of its second newest, and so on."""
    recency_rank = row_number().over(
        Window.partitionBy("source_file").orderBy(desc("published_at"))
    )
    editions = cache_eagerly(
        reissues.select(*EDITION_KEY).distinct().withColumn("age", recency_rank),
        "editions",
    )
    for rank in range(1, (editions.agg(F.max("age")).first()[0] or 0) + 1):
        yield filter_by_keys(
            reissues, editions.filter(col("age") == rank).select(*EDITION_KEY)
        )
