"""Test streaming deduplication against a group-by across batches, restarts and hash collisions."""

import re
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from farehouse.llm.exact_duplicates import ExactDeduplicator, sha256
from farehouse.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from farehouse.storage import ManagedLocation
from tests.building import values
from tests.comparing import assert_tables_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, run_corpus_sql

GROUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def source(tmp_path) -> Path:
    (tmp_path / "my source").mkdir()
    return tmp_path / "my source"


def write_source_batch(source: Path, rows: list[tuple]) -> None:
    ids, texts = zip(*rows, strict=True)
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    colliding_columns = {
        name: ["mine"] * len(rows) for name in ("digest", "locator", "first")
    }
    pq.write_table(
        pa.table(columns | colliding_columns),
        source / f"{len(list(source.iterdir()))}.parquet",
    )


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return sorted(
        (n, min(ids), len(ids), n == min(ids)) for ids in groups.values() for n in ids
    )


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda text: (length(text) % 2).cast("string")],
    ids=["sha256", "colliding"],
)
def test_groups_span_batches_and_restarts(spark, source, tmp_path, digest):
    batches = [
        [*enumerate(EDGE_CASE_TEXTS, 100), (50, "a b"), (51, "A b")],
        [*enumerate(EDGE_CASE_TEXTS), (52, "a \t\nb"), (53, " a b"), (54, "A b")],
    ]
    deduplicator = ExactDeduplicator(
        spark, str(source), str(tmp_path / "state"), digest
    )
    for rows in batches:
        write_source_batch(source, rows)
        deduplicator.start().awaitTermination()
    assert values(
        deduplicator.groups(), *GROUP_COLUMNS
    ) == brute_force_duplicate_groups(batches[0] + batches[1])
    assert deduplicator.decisions().filter("outcome = 'collision'").isEmpty() == (
        digest is sha256
    )


def test_state_store_uses_rocksdb_and_keeps_first_seen_record(spark, source, tmp_path):
    deduplicator = ExactDeduplicator(spark, str(source), str(tmp_path / "state"))
    for rows in ([(9, "same")], [(1, "same"), (1, "same"), (None, "same")]):
        write_source_batch(source, rows)
        stream = deduplicator.start()
        stream.awaitTermination()
    assert (
        "rocksdbGetCount" in stream.lastProgress["stateOperators"][0]["customMetrics"]
    )
    outcomes = values(deduplicator.decisions(), "first_id", "outcome")
    assert outcomes == [(9, "copy")] * 3 + [(9, "first")]
    assert values(deduplicator.groups(), *GROUP_COLUMNS) == [
        (None, 1, 4, False),
        (1, 1, 4, False),
        (1, 1, 4, True),
        (9, 1, 4, False),
    ]


def test_batch_replay_after_failure_is_idempotent(spark, source, tmp_path, monkeypatch):
    def publish_then_fail(staging, target):
        original_publish(staging, target)
        raise RuntimeError("a stop made up for this test")

    original_publish = ManagedLocation.publish_as
    rows = [(1, "a"), (2, "a")]
    write_source_batch(source, rows)
    deduplicator = ExactDeduplicator(spark, str(source), str(tmp_path / "state"))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(ManagedLocation, "publish_as", publish_then_fail)
        deduplicator.start().awaitTermination()
    deduplicator.start().awaitTermination()
    assert values(
        deduplicator.groups(), *GROUP_COLUMNS
    ) == brute_force_duplicate_groups(rows)


def test_empty_source_returns_no_groups(spark, source, tmp_path):
    deduplicator = ExactDeduplicator(spark, str(source), str(tmp_path / "state"))
    assert deduplicator.groups().collect() == []
    spark.createDataFrame([], "doc_id long, text string").write.parquet(
        str(source), mode="append"
    )
    deduplicator.start().awaitTermination()
    assert deduplicator.groups().collect() == []


def test_sample_documents_match_reference_sql(spark, sample_folder):
    expected = run_corpus_sql(EXACT_DUPLICATE_GROUPS_SQL, sample_folder)
    assert_tables_equal(exact_duplicate_groups(spark, sample_folder), expected)
