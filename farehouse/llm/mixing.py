"""Mix sources to target weights using pivotal sampling (dependent rounding).

If a source's target is 1.4 times its size, each document gets one copy and a 40% chance of a
second. With independent sampling, the deviation from the target would grow with the size of the
source and its documents. The pivotal method (Deville and Tillé, 1998) randomly transfers expected
word count between two fractional documents until one is rounded up or down. This preserves each
document's inclusion probability and keeps the source within one document of its target.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from farehouse.functions.aggregates import row_count
from farehouse.llm.arrays import uniform
from farehouse.llm.rows import pack_rows, unpack_rows
from farehouse.llm.shipping import ship_library
from farehouse.operators.cumulative import with_row_number
from farehouse.operators.frames import (
    broadcast_if_small,
    materialize,
    cache_eagerly,
    union_all,
)

FAN_IN = 2048


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^ \t-\r]+")), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select(isnull("source").alias("is_null"), "source").distinct()
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    weight = get(lit([float(value) for value in weights]), weight_index)
    numbered = with_row_number(sources, "number", ["is_null", "source"])
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``scale`` times the corpus word count is allocated to sources by ``weight``. Each
    source is capped at ``max_copies`` times its size, and any excess is redistributed. Returns
    ``doc_id``, ``source``, ``text_hash``, ``size`` in words, ``source_size``, the source's
    ``target``, ``copies`` and ``rows``. The result is deterministic for a given ``seed`` and input,
    regardless of row order or partitioning.

    Null sources and ids are treated as regular values. Sources without a positive weight and null
    or blank texts get zero copies. Rows with the same id, source and text are grouped and counted
    in ``rows``; they are sampled as one unit and each gets ``copies``. Other columns are ignored.
    """
    if fan_in < 2 or max_copies < 1 or scale < 0:
        raise ValueError(
            "fan_in must be at least 2, max_copies at least 1 and scale at least 0"
        )
    ship_library(docs.sparkSession)
    doc_stats = docs.select(
        "doc_id",
        "source",
        xxhash64("text").alias("text_hash"),
        word_count("text").alias("size"),
    )
    units = materialize(
        doc_stats.groupBy(*doc_stats.columns).agg(row_count("rows")), "units"
    )
    words = col("size") * col("rows")
    sizes = units.groupBy("source").agg(
        F.sum(words).alias("source_size"), row_count("units")
    )
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    weighted = _join_by_source(
        sizes, valid_weights.groupBy("source").agg(F.max("weight").alias("weight"))
    )
    sources = _with_targets(
        cache_eagerly(weighted.fillna({"weight": 0}), "sources"), scale, max_copies
    )

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    sampling_hash = xxhash64(lit(seed), "doc_id", "text_hash")
    allocations = _join_by_source(units, broadcast_if_small(sources)).withColumns(
        {
            "copies": floor(rate),
            "words": words,
            "mass": (rate - floor(rate)) * words,
            "ticket": sampling_hash,
            "node": pmod(sampling_hash, ceil(col("units") / fan_in)),
        }
    )
    max_source_units = sources.agg(F.max("units")).first()[0] or 0
    rounded = _hierarchical_round(
        allocations.drop("units", "weight"), max_source_units, fan_in
    )
    return rounded.select(*doc_stats.columns, "source_size", "target", "copies", "rows")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its ``copies`` in ``plan``."""
    rows = pack_rows(
        docs, key=struct("doc_id", "source", xxhash64("text").alias("text_hash"))
    )
    join_key = struct("doc_id", "source", "text_hash").alias("key")
    sampled = rows.join(plan.filter("copies > 0").select(join_key, "copies"), "key")
    return unpack_rows(sampled.select("row", explode(sequence(lit(1), "copies"))))


def _join_by_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
    renamed_lookup = lookup.withColumnRenamed("source", "its_source")
    join_condition = col("source").eqNullSafe(col("its_source"))
    return df.join(renamed_lookup, join_condition, "left").drop("its_source")


def _with_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Add ``target`` word counts by water-filling: uncapped sources share the remaining budget."""
    limit = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = limit <= words_per_weight * col("weight")
        total, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        updated = (
            (scale * total - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if updated <= words_per_weight:
            return sources.withColumn(
                "target", least(limit, words_per_weight * col("weight"))
            )
        words_per_weight = updated


def _hierarchical_round(
    allocations: DataFrame, max_source_units: int, fan_in: int
) -> DataFrame:
    """Round each row's ``mass`` (expected extra word count) to zero or one extra copy.

    Each tree ``node`` resolves all but one row, which carries the residual mass to the next level.
    """
    resolved = [allocations.filter("mass = 0")]
    pending = allocations.filter("mass > 0")
    level = 0
    while fan_in**level < max_source_units:
        level += 1
        rounded = materialize(_pivotal_round_by_node(pending, level), "duels")
        resolved.append(rounded.filter("mass = 0"))
        pending = rounded.filter("mass > 0").withColumn(
            "node", expr(f"node div {fan_in}")
        )
    draw = shiftrightunsigned(xxhash64("ticket"), 11) / 2.0**53
    extra_copies = (draw * col("words") < col("mass")).cast("long")
    return union_all(
        [*resolved, pending.withColumn("copies", col("copies") + extra_copies)]
    )


def _pivotal_round_by_node(pending: DataFrame, level: int) -> DataFrame:
    def round_node(node: pa.Table) -> pa.Table:
        # Process long documents first so that the unresolved one tends to be short.
        rows = node.sort_by([("words", "descending"), ("ticket", "ascending")])
        draws = uniform(rows["ticket"].to_numpy() + level).tolist()
        extra_copies, residuals = pivotal_round(
            rows["words"].to_pylist(), rows["mass"].to_pylist(), draws
        )
        updates = {
            "copies": rows["copies"].to_numpy() + extra_copies,
            "mass": residuals,
        }
        return pa.table(
            {name: updates.get(name, rows[name]) for name in rows.column_names}
        )

    return pending.groupBy("source", "node").applyInArrow(round_node, pending.schema)


def pivotal_round(
    sizes: list[int], masses: list[float], draws: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Round all but one mass to zero or full size, preserving the total and each expected value.

    Returns a 0/1 indicator of the items rounded up, and the residual masses (at most one non-zero).
    """
    rounded_up = np.zeros(len(sizes), np.int64)
    residuals = np.zeros(len(sizes))
    pivot, pivot_mass = 0, masses[0]
    for i in range(1, len(sizes)):
        total = pivot_mass + masses[i]
        lower = max(0.0, total - sizes[i])
        upper = min(total, sizes[pivot])
        pivot_gains = draws[i] * (upper - lower) < pivot_mass - lower
        receiver, donor = (pivot, i) if pivot_gains else (i, pivot)
        if total >= sizes[receiver]:
            rounded_up[receiver] = 1
            pivot, pivot_mass = donor, total - sizes[receiver]
        else:
            pivot, pivot_mass = receiver, total
    residuals[pivot] = pivot_mass
    return rounded_up, residuals
