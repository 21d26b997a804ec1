"""Streaming updates to the materialized silver table.

A reloaded month arrives as new files, and appending them would duplicate its rows. Each micro-batch
therefore only identifies the changed source files, which are cleaned in full and overwritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.errors import require
from farehouse.lake import Lake
from farehouse.operators.editions import (
    EDITION_KEY,
    get_latest_editions,
    find_newer_editions,
)
from farehouse.operators.joins import filter_by_keys
from farehouse.operators.runs import IS_FAILED
from farehouse.plans.copying import RETRY, RetryPolicy
from farehouse.plans.layers import SILVER
from farehouse.plans.reissues import propagate_reissues
from farehouse.sources.tables import Tables
from farehouse.streaming.batches import start_stream


def start_silver_stream(
    lake: Lake, bronze: Tables, every: str | None = None, **options: str
) -> StreamingQuery:
    """Clean the files that land in ``bronze``. Other months are neither read nor written."""
    changes = bronze.changed_files(**options)

    def clean_batch(batch_df: DataFrame, _: int) -> None:
        with lake.lock(SILVER):
            lake.silver.replace_files(changes.trips_of(batch_df))

    return start_stream(lake, SILVER, changes.arrivals, clean_batch, every)


def start_reissue_stream(
    lake: Lake,
    tables: Tables,
    every: str | None = None,
    retry_policy: RetryPolicy = RETRY,
    **options: str
) -> StreamingQuery:
    """Replace each source file with its incoming edition, unless the lake has a newer one.

    Editions propagate through bronze to silver and all other materialized layers, so that no layer
    can revert to an older one. Files with no month in their name skip bronze and go straight to silver.
    """

    def apply_reissues(batch_df: DataFrame, _: int) -> None:
        incoming_editions = get_latest_editions(batch_df)
        reissues = tables.read("trip_reissues")
        reloads = propagate_reissues(
            lake,
            filter_by_keys(reissues, incoming_editions),
            retry_policy,
            also=[SILVER],
        )
        require(
            reloads.filter(IS_FAILED).isEmpty(),
            "an edition was not landed; see the run log",
        )
        with lake.lock(SILVER):
            pending_editions = find_newer_editions(
                incoming_editions, lake.silver.read()
            )
            if not pending_editions.isEmpty():
                lake.silver.replace_files(
                    lake.under_rules(filter_by_keys(reissues, pending_editions))
                )

    edition_stream = tables.stream("trip_reissues", **options).select(*EDITION_KEY)
    return start_stream(lake, "silver_reissues", edition_stream, apply_reissues, every)
