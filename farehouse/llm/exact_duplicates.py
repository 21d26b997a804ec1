"""Exact deduplication of a document stream against its full history.

Streaming state is stored in RocksDB and never expires. For each digest it holds the id and
*locator* (file path and row index) of the first occurrence, but not the text. When a digest
repeats, both texts are fetched by locator and compared byte for byte.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    expr,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farehouse.llm.rows import prevent_broadcast
from farehouse.operators.bloom import BloomFilter
from farehouse.operators.frames import create_local_df, materialize, union_all
from farehouse.operators.joins import join_lookup, filter_by_keys
from farehouse.session import setting
from farehouse.sources.arrivals import read_file_stream
from farehouse.storage import Location, scratch_folder, scratch_scope

DOCUMENTS_SCHEMA = "doc_id long, text string"
LOCATOR_TYPE = "struct<file: string, row: long>"
DECISIONS_SCHEMA = (
    f"doc_id long, digest string, locator {LOCATOR_TYPE}, "
    f"first_id long, first_locator {LOCATOR_TYPE}, outcome string"
)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_STORE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Nulls are treated as empty."""
    whitespace_except_single_space = r"[\t-\r][ \t-\r]*| [ \t-\r]+"
    return regexp_replace(coalesce(text, lit("")), whitespace_except_single_space, " ")


def sha256(text: Column) -> Column:
    return sha2(text, 256)


class ExactDeduplicator:
    """Streams Parquet files from ``source`` and stores dedup state and decisions in ``folder``.

    ``source`` is a directory or glob pattern. Its files must be immutable, because later documents
    are compared against them. Only ``doc_id`` and ``text`` are read; other columns are ignored.
    Texts are compared in full, regardless of length, after :func:`normalise_whitespace`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str | Location,
        hash_fn: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = source
        self.digest = hash_fn
        self.folder = Location(spark, folder)

    def start(self, every: str | None = None, **options: str) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if there is one.

        ``every`` is the trigger interval; without it, the query processes all available data and
        stops. ``options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger``.
        """
        documents = read_file_stream(
            self.spark, self.source, StructType.fromDDL(DOCUMENTS_SCHEMA), options
        )
        new_docs = documents.select("doc_id", "text", _row_locator().alias("locator"))
        # current_timestamp() is the micro-batch timestamp, so min() keeps the earliest batch's row.
        first_seen = F.min(struct("seen_at", *_dedup_sort_keys())).alias("first")
        state = (
            new_docs.withColumn("digest", self.digest(normalise_whitespace("text")))
            .select("digest", "doc_id", "locator", current_timestamp().alias("seen_at"))
            .groupBy("digest")
            .agg(first_seen, count("*").alias("seen"))
        )
        writer = (
            union_all([new_docs.drop("text"), state])
            .writeStream.outputMode("update")
            .option("checkpointLocation", str(self.folder / "state"))
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._record)
        )
        with ExitStack() as stack:
            for key, value in (STATE_STORE_CONFIG | self._state_partitions()).items():
                stack.enter_context(setting(self.spark, key, value))
            return writer.start()

    def decisions(self) -> DataFrame:
        """Return each processed document with its digest's first occurrence and an ``outcome``.

        The outcome is 'first' for the first occurrence itself, 'copy' for an exact duplicate, and
        'collision' if the digests match but the texts differ. Decisions are immutable.
        """
        decisions_dir = self.folder / "decisions"
        if not decisions_dir.exists():
            return create_local_df(self.spark, [], DECISIONS_SCHEMA)
        return (
            self.spark.read.schema(DECISIONS_SCHEMA)
            .parquet(str(decisions_dir))
            .drop("batch")
        )

    def groups(self) -> DataFrame:
        """Return each processed document with its duplicate group.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. Each group
        keeps the row with the lowest id, regardless of arrival order. Null ids sort last, and ties
        are broken by file path and row index.
        """
        decisions = self.decisions().withColumnRenamed("first_locator", "group")
        collisions = decisions.filter("outcome = 'collision'")
        if not collisions.isEmpty():
            texts = self._fetch(collisions.select("locator"))
            group_keys = texts.groupBy("text").agg(F.min("locator").alias("group"))
            regrouped = collisions.drop("group").join(
                join_lookup(texts, group_keys, ["text"]), "locator"
            )
            non_collisions = decisions.filter("outcome <> 'collision'")
            decisions = non_collisions.unionByName(regrouped.drop("text"))
        canonical_docs = decisions.groupBy("group").agg(
            F.min(struct(*_dedup_sort_keys())).alias("keeper"),
            count("*").alias("group_size"),
        )
        return join_lookup(decisions, canonical_docs, ["group"], "inner").select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("keeper.locator") == col("locator")).alias("kept"),
            "digest",
        )

    def _state_partitions(self) -> dict[str, str]:
        """Return a config override that caps the number of state store partitions.

        Each partition opens a RocksDB instance, and digests need far fewer partitions than texts.
        """
        key = "spark.sql.shuffle.partitions"
        max_partitions = max(200, 4 * self.spark.sparkContext.defaultParallelism)
        return {key: str(min(int(self.spark.conf.get(key)), max_partitions))}

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's decisions idempotently, partitioned by batch id."""
        with scratch_scope():
            # Stateful streams disable adaptive query execution (AQE). Read the batch back in the
            # caller's session so that AQE can split joins skewed by heavily duplicated texts.
            scratch_path = str(scratch_folder(self.spark, "batch") / "rows")
            batch_df.write.parquet(scratch_path)
            target_dir = self.folder / "decisions" / f"batch={batch_id}"
            if not target_dir.exists():
                staging_dir = (self.folder / "decisions").new_child("_draft")
                reloaded_df = self.spark.read.schema(batch_df.schema).parquet(
                    scratch_path
                )
                self._decide(reloaded_df).write.parquet(str(staging_dir))
                staging_dir.publish_as(target_dir)

    def _decide(self, batch_df: DataFrame) -> DataFrame:
        """Assign an outcome to each document in a micro-batch.

        ``batch_df`` contains both the new documents and the state rows they inserted or updated.
        """
        state = batch_df.filter("first IS NOT NULL").selectExpr(
            "digest",
            "first.doc_id AS first_id",
            "first.locator AS first_locator",
            "seen",
        )
        new_docs = batch_df.filter("first IS NULL").select("doc_id", "locator")
        joined = new_docs.join(
            prevent_broadcast(state), expr("locator = first_locator"), "left"
        )
        matched = materialize(joined.drop("seen"), "matched")
        originals = matched.filter("first_locator IS NOT NULL").withColumn(
            "outcome", lit("first")
        )
        candidates = matched.filter("first_locator IS NULL").select("doc_id", "locator")
        return originals.unionByName(
            self._compare(candidates, state.filter("seen > 1").drop("seen"))
        )

    def _compare(self, candidates: DataFrame, state: DataFrame) -> DataFrame:
        texts = prevent_broadcast(
            self._fetch(
                candidates.select("locator").union(state.select("first_locator"))
            )
        )
        originals = state.join(
            texts.toDF("first_locator", "first_text"), "first_locator"
        )
        error_message = concat(
            lit("a file is gone that is needed to check "), "locator.file"
        )
        outcome = (
            when(col("text") == col("first_text"), "copy")
            .when(col("text") != col("first_text"), "collision")
            .otherwise(raise_error(error_message))
        )
        return (
            candidates.join(texts, "locator", "left")
            .withColumn("digest", self.digest(col("text")))
            .join(prevent_broadcast(originals), "digest", "left")
            .withColumn("outcome", outcome)
            .drop("text", "first_text")
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Read the normalised ``text`` for each distinct ``locator``.

        A Bloom filter drops most non-matching rows during the scan.
        """
        lookup_keys = materialize(locators, "locators")
        source_df = (
            self.spark.read.schema(DOCUMENTS_SCHEMA)
            .parquet(self.source)
            .select(
                col("_metadata.file_path").alias("file"),
                _row_locator().alias("locator"),
                "text",
            )
            .filter(BloomFilter.of(lookup_keys).might_contain("locator"))
        )
        pruned = filter_by_keys(
            source_df, lookup_keys.select("locator.file").distinct()
        )
        matched = pruned.join(prevent_broadcast(lookup_keys), "locator", "left_semi")
        return materialize(
            matched.select("locator", normalise_whitespace("text").alias("text")),
            "texts",
        )


def _row_locator() -> Column:
    return expr("struct(_metadata.file_path AS file, _metadata.row_index AS row)")


def _dedup_sort_keys() -> list[Column | str]:
    return [isnull("doc_id").alias("no_id"), "doc_id", "locator"]
