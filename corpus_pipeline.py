"""Pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the output of the previous stage. Every stage but the last preserves its input columns.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from farehouse.llm.line_chunks import deduplicate_chunks
from farehouse.llm.mixing import apply_mix
from farehouse.llm.near_duplicates import drop_near_duplicates
from farehouse.llm.quality import filter_by_quality
from farehouse.llm.queries import (
    SCORE_THRESHOLD,
    encode_with_round_trip_check,
    build_default_mix_plan,
    fit_quality_model,
    read_table,
)
from farehouse.session import build_session
from farehouse.storage import scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return filter_by_quality(docs, fit_quality_model(docs, sf_dir), SCORE_THRESHOLD)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and drop any documents left empty."""
    return deduplicate_chunks(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep their ``doc_id``."""
    return apply_mix(docs, build_default_mix_plan(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as sampled SentencePiece IDs and verify that they decode to the original."""
    return encode_with_round_trip_check(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to shared storage, then its intermediate tables are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = str(scratch_folder(spark, name) / "rows")
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def main() -> None:
    parser = ArgumentParser(description="From raw documents to training tokens.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder to write the tokens to, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
