"""A quality classifier that learns attention weights over passages from document-level labels."""

from pyspark.sql import DataFrame

from farehouse.llm.attention import GatedAttention
from farehouse.llm.training import SampleLimit, fit_on_sample, score_column


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, bound: SampleLimit = SampleLimit()
) -> GatedAttention:
    """Fit the classifier on a sample of labelled ``docs`` capped by ``bound`` (label 1 is good).

    Null text is treated as empty, texts are deduplicated, and null labels and ids are ignored.
    With no labelled documents, the model scores every text 0.5.
    """
    return fit_on_sample(docs, labels, GatedAttention.fit, bound)


def score_quality(
    docs: DataFrame, model: GatedAttention, output: str = "score"
) -> DataFrame:
    """Add an ``output`` column with the probability that ``text`` is high quality.

    Long texts are not truncated, and null or empty text is scored as a single empty passage. Rows
    are scored independently. An existing ``output`` column is overwritten.
    """
    return docs.withColumn(output, score_column(docs.sparkSession, model))


def filter_by_quality(
    docs: DataFrame, model: GatedAttention, threshold: float
) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``threshold``, adding no columns."""
    return docs.filter(score_column(docs.sparkSession, model) >= threshold)
