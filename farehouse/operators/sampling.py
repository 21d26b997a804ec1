"""Reproducible, exact-size stratified sampling for strata of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from farehouse.functions.aggregates import row_count
from farehouse.operators.bloom import BloomFilter
from farehouse.operators.cumulative import cumulative_aggregate
from farehouse.operators.frames import broadcast_if_small, materialize

ROWS_PER_TASK = 1 << 20
MARGIN = 8.0


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    downsample_factor: int,
    seed: int,
    margin: float = MARGIN,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Sample ceil(n / ``downsample_factor``) of each stratum's n rows, and add their ``weight``.

    Each row's content is hashed to a sample key (``ticket``) between 0 and n, and the lowest keys
    are selected, so the sample doesn't depend on row order or partitioning. Only keys below the
    quota plus ``margin`` standard deviations are ranked (Meng, "Scalable Simple Random Sampling and
    Stratified Sampling", 2013). If a stratum has too few candidates, the margin is widened, so the
    result always matches that of a full sort. The columns in ``strata`` must not be null.

    Duplicate rows each need their own sample key, so content hashes are counted first. Full rows
    are only shuffled if their key is below the threshold or their hash may be a duplicate.
    """
    quota = expr(
        f"(count(1) + {downsample_factor - 1}) DIV {downsample_factor} AS quota"
    )
    quotas = broadcast_if_small(rows.groupBy(*strata).agg(row_count("size"), quota))
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, isnull({name})" for name in rows.columns)
    hashed = rows.withColumn("content", expr(f"xxhash64({seed}L, {hash_inputs})"))
    hash_counts = hashed.groupBy("content").count()
    duplicate_hashes = BloomFilter.of(
        materialize(hash_counts.filter("count > 1").select("content"), "repeats")
    )

    while True:
        threshold = f"quota + {margin}D * (sqrt(quota) + {margin}D)"
        groups = (
            hashed.join(quotas, list(strata))
            .filter(
                expr(f"{_sample_key_sql('0L')} < {threshold}")
                | duplicate_hashes.might_contain("content")
            )
            .groupBy(*hashed.columns, "size", "quota")
            .agg(row_count("copies"))
        )
        candidates = materialize(
            _sample_candidates(groups, threshold, rows_per_task), "shortlist"
        )
        filled_strata = (
            candidates.groupBy(*strata, "quota").count().filter("count >= quota")
        )
        if quotas.join(filled_strata, list(strata), "left_anti").isEmpty():
            break
        margin = 2 * margin + 1

    ranked = cumulative_aggregate(
        candidates.withColumn("place", expr("1L")),
        "place",
        F.sum,
        keys=strata,
        order=["ticket", *rows.columns],
        section=floor(col("ticket") / rows_per_task),
    )
    return ranked.filter("place <= quota").selectExpr(
        *rows.columns, "size / quota AS weight"
    )


def _sample_key_sql(duplicate_index: str) -> str:
    return f"shiftrightunsigned(xxhash64(content, {duplicate_index}), 11) / pow(2, 53) * size"


def _sample_candidates(
    groups: DataFrame, threshold: str, rows_per_task: int
) -> DataFrame:
    """Assign each row in a duplicate group its own sample key, and keep those below ``threshold``.

    Unique rows are filtered before the shuffle. Large groups are split into chunks, which are
    repartitioned across the cluster before being exploded into individual rows.
    """
    last_index = f"least(copies, first_copy + {rows_per_task}) - 1"
    return (
        groups.selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {rows_per_task}L)) AS first_copy"
        )
        .filter(f"copies > 1 OR {_sample_key_sql('first_copy')} < {threshold}")
        .repartition(
            groups.sparkSession.sparkContext.defaultParallelism, "content", "first_copy"
        )
        .withColumn("copy", expr(f"explode(sequence(first_copy, {last_index}))"))
        .selectExpr(*groups.columns, f"{_sample_key_sql('copy')} AS ticket")
        .filter(f"ticket < {threshold}")
    )
