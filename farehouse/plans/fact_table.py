"""The trip fact table of the star schema."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from farehouse.errors import require
from farehouse.lake import Lake
from farehouse.operators.cleaning import clean_trips, with_pickup_calendar
from farehouse.operators.dimensions import Dimensions, all_dimensions
from farehouse.operators.star import (
    FACT_COLUMNS,
    find_unmatched_keys,
    resolve_dimension_keys,
)

FACT_TRIPS = "fact_trips"


def build_fact_table(lake: Lake, raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Write one row per clean trip, partitioned by source file, and return the table as read back.

    The table is replaced atomically, and only after the new foreign keys have been validated. No
    shuffle is needed, since each task reads only one or a few monthly files.
    """
    validate_keys = partial(check_keys, dimensions=all_dimensions(zones))
    stored_facts = lake.gold(FACT_TRIPS).write(
        _build_fact_rows(raw, zones), ["source_file"], validate_keys
    )
    return stored_facts.select(*FACT_COLUMNS)


def replace_facts(
    lake: Lake, raw: DataFrame, zones: DataFrame, source_files: Collection[str]
) -> None:
    """Overwrite only the partitions for ``source_files`` with the clean trips in ``raw``."""
    validate_keys = partial(check_keys, dimensions=all_dimensions(zones))
    lake.gold(FACT_TRIPS).replace_partitions(
        _build_fact_rows(raw, zones), "source_file", source_files, validate_keys
    )


def _build_fact_rows(raw: DataFrame, zones: DataFrame) -> DataFrame:
    trips = with_pickup_calendar(clean_trips(raw, keep=["source_file"]))
    return resolve_dimension_keys(trips, zones).select(*FACT_COLUMNS, "source_file")


def check_keys(facts: DataFrame, dimensions: Dimensions) -> None:
    """Fail if a non-null foreign key has no matching member in its dimension."""
    orphan_key = (
        find_unmatched_keys(facts, dimensions).filter("key_value IS NOT NULL").first()
    )
    require(
        orphan_key is None, f"the fact table has a key without a member: {orphan_key}"
    )
