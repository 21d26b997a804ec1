"""End-to-end corpus pipeline tests: stage outputs, edge-case inputs and lost shuffle output."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

import corpus_pipeline
from farehouse.llm.pieces import decode_pieces
from farehouse.llm.queries import read_table
from farehouse.operators.frames import create_local_df, materialize
from tests.building import values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_colliding_columns
from tests.test_lost_executors import losing_shuffle_output


@pytest.fixture(scope="module")
def steps(spark, sample_folder) -> list[DataFrame]:
    """Return the sample documents, followed by the output of each stage."""
    tables = [read_table(spark, sample_folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], sample_folder), name))
    return tables


def test_intermediate_stages_preserve_document_schema(steps):
    for docs in steps[1:-1]:
        assert docs.dtypes == steps[0].dtypes
        assert docs.filter("n_chars <> length(text)").isEmpty()


def test_filter_keeps_high_quality_and_drops_low_quality_documents(
    spark, sample_folder, steps
):
    labels = read_table(spark, sample_folder, "labels")
    by_label = labels.join(steps[1], "doc_id", "left").groupBy("quality")
    retention_rates = dict(by_label.agg(count("text") / count("*")).collect())
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.99


def test_each_downstream_stage_transforms_its_input(steps):
    _, filtered, line_deduped, deduped, mixed, encoded = steps
    assert sum(values(line_deduped, "n_chars")) < sum(values(filtered, "n_chars"))
    assert len(set(values(deduped, "text"))) == deduped.count() < line_deduped.count()
    assert mixed.subtract(deduped).isEmpty() and mixed.count() > 1.3 * deduped.count()
    assert values(decode_pieces(encoded), "doc_id", "text") == values(
        mixed, "doc_id", "text"
    )


def test_produces_same_tokens_after_shuffle_output_loss(spark, sample_folder, steps):
    with losing_shuffle_output(spark.sparkContext):
        result = corpus_pipeline.run(spark, sample_folder)
    assert values(result, "doc_id", "piece_ids") == values(
        steps[-1], "doc_id", "piece_ids"
    )


@pytest.mark.parametrize(
    ("rows", "ids"),
    [
        ([], set()),
        (
            [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id", None, None)],
            {None, *range(3, 8)},
        ),
    ],
    ids=["empty", "odd"],
)
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows, ids):
    with_colliding_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    empty_labels = create_local_df(spark, [], "doc_id long, quality int")
    empty_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert set(values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")) == ids
