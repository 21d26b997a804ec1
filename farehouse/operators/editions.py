"""File versioning. An edition is all rows that share ``source_file`` and ``published_at``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from farehouse.operators.frames import cache_eagerly
from farehouse.operators.joins import filter_by_keys

EDITION_KEY = ["source_file", "published_at"]


def as_first_edition(df: DataFrame) -> DataFrame:
    """Mark rows as never republished with a null ``published_at``, which is treated as oldest."""
    return df.withColumn("published_at", expr("CAST(NULL AS TIMESTAMP_NTZ)"))


def with_edition(df: DataFrame) -> DataFrame:
    """Add a null (first edition) ``published_at`` column if ``df`` does not have one."""
    return df if "published_at" in df.columns else as_first_edition(df)


def get_latest_editions(df: DataFrame) -> DataFrame:
    """Return the latest ``published_at`` for each ``source_file``, eagerly cached."""
    return cache_eagerly(_max_published_at(df, "published_at"), "editions")


def find_newer_editions(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the incoming editions that are missing from ``existing_df`` or supersede one in it.

    ``incoming_df`` comes from :func:`get_latest_editions`. Only existing rows for its files are read.
    """
    current_df = _max_published_at(
        filter_by_keys(existing_df, incoming_df.select("source_file")), "held_since"
    )
    newer_df = incoming_df.join(current_df, "source_file", "left").filter(
        "held_since IS NULL OR held_since < published_at"
    )
    return cache_eagerly(newer_df.select(*EDITION_KEY), "editions")


def _max_published_at(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("source_file").agg(F.max("published_at").alias(name))
