"""Near-duplicate clustering with MinHash LSH, verified against the full shingle sets.

1. Documents with identical shingle sets collapse into one *node*, identified by their minimum id.
2. Each band of a node's signature assigns it to a bucket.
3. Each bucket forms a star graph of candidate edges around its minimum node. A bucket of n nodes
   therefore needs n - 1 comparisons, and usually resolves to one connected component.
4. A star misses edges between members that are both dissimilar to its centre. If a bucket still has
   multiple components, each member outside the largest becomes the centre of an additional star.
   Members with too many unique shingles to reach the threshold are pruned first, which eliminates
   the large buckets caused by shared boilerplate.

Stars are never materialized as pairs. Centres and members are compared in tiles of bounded size,
and each tile returns only the edges that merge two components.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from farehouse.llm.arrays import rebatch_texts
from farehouse.llm.components import connected_components
from farehouse.llm.minhash import (
    OverlapIndex,
    SimilarityConfig,
    compute_lsh_buckets,
    build_shingle_sets,
)
from farehouse.llm.rows import pack_rows, unpack_rows
from farehouse.llm.shipping import ship_library
from farehouse.operators.bloom import BloomFilter
from farehouse.operators.frames import materialize
from farehouse.operators.joins import join_lookup

TILE_SHINGLES = 400_000

# Fixed per-node overhead added to the shingle count, so tiles of very short texts stay bounded.
NODE_WEIGHT = 100


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the minimum id in the connected component, and ``kept`` flags the document
    with that id. Texts are compared without truncation. Null or blank texts never match. Rows with
    the same id belong to the same component. Rows with a null id never match and are always kept.
    Other columns are ignored.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = valid_sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"),
        F.max("n_shingles").alias("size"),
        any_value("buckets").alias("buckets"),
    )
    doc_nodes = join_lookup(
        valid_sketches, nodes.select("fingerprint", "node"), ["fingerprint"]
    )
    exact_edges = doc_nodes.select("doc_id", "node")

    entries = materialize(_find_shared_buckets(nodes), "buckets")
    node_texts = _get_node_texts(texts, entries.select("node"))
    comparator = _TiledComparator(node_texts, similarity, tile_shingles)
    initial_components = connected_components(
        comparator.confirm(_build_bucket_stars(entries))
    )
    split = _find_multi_component_buckets(entries, initial_components)
    extra_edges = comparator.confirm(_further_stars(split, node_texts, similarity))
    components = connected_components(
        initial_components.union(extra_edges).union(exact_edges)
    )

    component = coalesce("component", "doc_id")
    return sketches.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, preserving all columns.

    Rows that share a kept id are deduplicated, using the text hash as a tiebreaker.
    """
    duplicate_ids = materialize(
        find_near_duplicates(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
        .filter("count > 1 OR NOT kept"),
        "doubtful",
    )
    rows = pack_rows(docs, doc_id=col("doc_id"))
    deduplicated = rows.join(duplicate_ids, "doc_id", "left_anti")
    repeated_kept_ids = duplicate_ids.filter("kept")
    if not repeated_kept_ids.isEmpty():
        min_hash_row = min_by("row", xxhash64("row.text")).alias("row")
        canonical_rows = (
            rows.join(repeated_kept_ids, "doc_id", "left_semi")
            .groupBy("row.doc_id")
            .agg(min_hash_row)
        )
        deduplicated = deduplicated.unionByName(canonical_rows)
    return unpack_rows(deduplicated)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit set ``fingerprint`` and LSH ``buckets``."""

    @arrow_udf("n_shingles long, fingerprint binary, buckets array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_texts(batches):
            sets = build_shingle_sets(batch, similarity.shingle_words)
            digests = [
                xxhash.xxh3_128_digest(sets.hashes[a:b])
                for a, b in pairwise(sets.offsets)
            ]
            buckets = pa.array(
                list(compute_lsh_buckets(sets, similarity).view(np.int64))
            )
            fields = {
                "n_shingles": sets.sizes,
                "fingerprint": digests,
                "buckets": buckets,
            }
            yield pa.record_batch(fields).to_struct_array()

    return texts.select("doc_id", sketch("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return a row per ``node`` in each multi-node ``bucket``, with the bucket's ``centre``."""
    entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.min("node").alias("centre"), count("*").alias("members"))
        .filter("members > 1")
        .drop("members"),
        "centres",
    )
    prefiltered = entries.filter(
        BloomFilter.of(shared_buckets.select("bucket")).might_contain("bucket")
    )
    return prefiltered.join(shared_buckets, "bucket")


def _get_node_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    node_ids = nodes.distinct()
    prefiltered = texts.filter(BloomFilter.of(node_ids).might_contain("doc_id")).toDF(
        "node", "text"
    )
    return materialize(
        join_lookup(prefiltered, node_ids, ["node"], "left_semi").distinct(), "texts"
    )


def _build_bucket_stars(entries: DataFrame) -> DataFrame:
    """Build one star graph per bucket, centred on its minimum node id."""
    return entries.selectExpr(
        "node",
        "size",
        "bucket",
        "node AS component",
        "centre AS leader",
        "node = centre AS is_centre",
        "node <> centre AS is_member",
    )


def _find_multi_component_buckets(
    entries: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of multi-component buckets, with the largest component as ``leader``."""
    members = materialize(
        entries.filter("node <> centre")
        .join(components, "node", "left")
        .select(
            "node", "size", "bucket", coalesce("component", "node").alias("component")
        ),
        "members",
    )
    largest = max_by("component", struct("count", bitwise_not("component")))
    split_buckets = (
        members.groupBy("bucket", "component")
        .agg(count("*").alias("count"), F.min("size").alias("least"))
        .groupBy("bucket")
        .agg(
            largest.alias("leader"),
            F.min("least").alias("least"),
            count("*").alias("parts"),
        )
        .filter("parts > 1")
    )
    return materialize(
        join_lookup(members, split_buckets.drop("parts"), ["bucket"], "inner"), "split"
    )


def _further_stars(
    split: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a star graph around each candidate node outside its bucket's largest component.

    Nodes are pruned by an upper bound on Jaccard similarity, so no edge is lost: an intersection
    cannot include a node's unshared shingles, and no member is smaller than the bucket's ``least``.
    """
    unshared_counts = _count_unshared_shingles(
        texts.join(split, "node", "left_semi"), similarity
    )
    max_overlap = col("size") - coalesce("unshared", lit(0))
    min_union = col("size") + greatest("least", max_overlap) - max_overlap
    can_match = 100 * max_overlap >= similarity.percent * min_union
    candidates = split.join(unshared_counts, "node", "left").filter(can_match)
    roles = {"is_centre": col("component") != col("leader"), "is_member": lit(True)}
    return materialize(candidates, "stars").withColumns(roles)


def _count_unshared_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count the shingles unique to each ``node``, skipping nodes with multiple texts."""

    @arrow_udf("array<long>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_texts(batches):
            hashes, offsets = build_shingle_sets(batch, similarity.shingle_words)
            yield pa.ListArray.from_arrays(
                offsets.astype(np.int32), hashes.view(np.int64)
            )

    return (
        texts.select("node", explode_outer(shingles("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
        .join(texts.groupBy("node").count().filter("count > 1"), "node", "left_anti")
    )


class _TiledComparator:
    """Compares star centres with their members in tiles, bounding the amount of text per task."""

    def __init__(
        self, texts: DataFrame, similarity: SimilarityConfig, tile_shingles: int
    ):
        self.texts = texts
        self.similarity = similarity
        self.tile_shingles = tile_shingles

    def confirm(self, stars: DataFrame) -> DataFrame:
        """Return pairs of components connected by a verified edge.

        LSH banding produces many overlapping stars per duplicate cluster. Centres whose buckets
        have the same minimum ``leader`` are grouped into a *block*, so a member's text is shuffled
        once per block instead of once per edge. Large blocks and their member sets are partitioned.
        """
        node_cols = ["node", "size", "component"]
        centre_buckets = collect_list(when(col("is_centre"), col("bucket")))
        centres = (
            stars.groupBy(*node_cols)
            .agg(F.min("leader").alias("home"), centre_buckets.alias("buckets"))
            .filter(size("buckets") > 0)
        )
        salt = pmod(xxhash64("node"), "parts")
        centres = materialize(
            join_lookup(centres, self._parts(centres, "home"), ["home"]).select(
                *node_cols, "buckets", xxhash64("home", salt).alias("block")
            ),
            "blocks",
        )
        blocks = centres.select(explode("buckets").alias("bucket"), "block").distinct()
        members = (
            stars.filter("is_member")
            .join(blocks, "bucket")
            .select(*node_cols, "block")
            .distinct()
        )
        block_nodes = centres.drop("buckets").withColumn("is_centre", lit(True))
        block_nodes = block_nodes.unionByName(
            members.withColumn("is_centre", lit(False))
        )

        similarity = self.similarity
        all_salts = sequence(lit(0), col("parts") - 1)
        salts = when(col("is_centre"), all_salts).otherwise(array(salt))
        return (
            join_lookup(block_nodes, self._parts(members, "block"), ["block"], "inner")
            .join(self.texts, "node")
            .select(
                "block", explode(salts).alias("part"), "component", "is_centre", "text"
            )
            .groupBy("block", "part")
            .applyInArrow(
                lambda tile: _find_tile_edges(tile, similarity), "a long, b long"
            )
        )

    def _parts(self, rows: DataFrame, key: str) -> DataFrame:
        total_weight = F.sum(col("size") + NODE_WEIGHT)
        return rows.groupBy(key).agg(
            ceil(total_weight / self.tile_shingles).alias("parts")
        )


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the verified edges between a tile's centres and members."""
    sets = build_shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)
    index = OverlapIndex(sets)
    is_centre = tile["is_centre"].to_numpy()
    component = tile["component"].to_numpy().copy()
    edges = []
    for centre in np.flatnonzero(is_centre):
        overlap = index.intersections(centre)
        is_match = 100 * overlap >= similarity.percent * (
            index.sizes[centre] + index.sizes - overlap
        )
        neighbours = np.unique(
            component[is_match & ~is_centre & (component != component[centre])]
        )
        if len(neighbours):
            edges += [(component[centre], neighbour) for neighbour in neighbours]
            merged = np.append(neighbours, component[centre])
            component[np.isin(component, merged)] = merged.min()
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": src, "b": dst})
