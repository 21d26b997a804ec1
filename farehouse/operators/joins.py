"""Unique-key lookup joins that tolerate skew, such as one key holding a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, greatest

from farehouse.operators.frames import collect_if_small

MAX_IN_LIST_KEYS = 1_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has one row per join key. Null keys never match.

    Adaptive query execution broadcasts the lookup if it is small at runtime, and otherwise splits
    skewed partitions across tasks. Skew handling requires both join sides to come directly from a
    shuffle, which is not true of a lookup just grouped by the join key. Wrapping its keys in a
    no-op expression forces a separate shuffle for the lookup.
    """
    rekeyed = lookup.withColumns({key: greatest(key, key) for key in on})
    joined = df.join(rekeyed, list(on), how)
    return joined.select(*dict.fromkeys([*df.columns, *joined.columns]))


def filter_by_keys(
    df: DataFrame, keys: DataFrame, max_in_list_keys: int = MAX_IN_LIST_KEYS
) -> DataFrame:
    """Return the rows of ``df`` that match one of the distinct ``keys`` on all key columns.

    A small key set is broadcast, and its first column, which must be a string, is pushed down to
    the scan as an IN filter, so ``df`` is pruned without a shuffle. Larger key sets fall back to a
    semi join. Keys containing a null never match.
    """
    collected_keys = collect_if_small(keys, max_in_list_keys)
    if collected_keys is None:
        return join_lookup(df, keys, keys.columns, "left_semi")
    pruned = df.filter(
        col(keys.columns[0]).isin(collected_keys.column(0).unique().to_pylist())
    )
    if len(keys.columns) == 1:
        return pruned
    local_keys = keys.sparkSession.createDataFrame(collected_keys, keys.schema)
    return pruned.join(broadcast(local_keys), keys.columns, "left_semi").select(
        *df.columns
    )
