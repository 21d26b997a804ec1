"""A toxicity classifier, with a decision threshold calibrated for each language.

The score depends only on the text. Languages with few training examples tend to score lower, and
the per-language thresholds compensate for that.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    struct,
)

from farehouse.llm.convolution import Convolution
from farehouse.llm.rows import pack_rows, unpack_rows
from farehouse.llm.training import (
    SampleLimit,
    fit_on_sample,
    score_column,
    clean_labels,
)
from farehouse.operators.frames import broadcast_if_small

THRESHOLD_STEPS = 100


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, bound: SampleLimit = SampleLimit()
) -> Convolution:
    """Fit the classifier on a sample of labelled ``docs`` capped by ``bound`` (label 1 is toxic).

    Null text is treated as empty, texts are deduplicated, and null labels and ids are ignored.
    With no labelled documents, the model scores every text about 0.05.
    """
    return fit_on_sample(docs, labels, Convolution.fit, bound)


def score_toxicity(
    docs: DataFrame, model: Convolution, output: str = "score"
) -> DataFrame:
    """Add an ``output`` column with the probability that ``text`` is toxic.

    Long texts are not truncated, and null or empty text scores like a text with no active features.
    Rows are scored independently. An existing ``output`` column is overwritten.
    """
    return docs.withColumn(output, score_column(docs.sparkSession, model))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, default: float, min_positives: int = 5
) -> DataFrame:
    """Return the ``threshold`` on ``score`` that maximises F1 over the labelled rows of each ``lang``.

    ``labels`` should be held out from training. Thresholds are multiples of 0.01, and ties go to the
    one closest to ``default``. Languages with fewer than ``min_positives`` toxic rows are omitted.
    A null ``lang`` is treated as its own language.
    """
    score_bin = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    histogram = (
        scored.select("doc_id", "lang", "score")
        .filter("score IS NOT NULL")
        .join(clean_labels(labels), "doc_id")
        .groupBy("lang", score_bin.alias("step"))
        .agg(count("*").alias("rows"), F.sum("label").alias("toxic"))
    )
    lang_window = Window.partitionBy("lang")
    running_window = lang_window.orderBy(desc("step"))
    positives = F.sum("toxic").over(lang_window)
    f1 = (
        2
        * F.sum("toxic").over(running_window)
        / (F.sum("rows").over(running_window) + positives)
    )
    # Any threshold down to just above the next non-empty bin flags the same rows.
    min_threshold = (lead("step", default=0).over(running_window) + 1) / THRESHOLD_STEPS
    threshold = least(
        greatest(lit(default), min_threshold), col("step") / THRESHOLD_STEPS
    )
    candidates = histogram.select(
        "lang", positives.alias("toxic"), f1.alias("f1"), threshold.alias("threshold")
    )
    sort_key = struct("f1", -F.abs(col("threshold") - default), "threshold")
    return (
        candidates.filter(col("toxic") >= min_positives)
        .groupBy("lang")
        .agg(max_by("threshold", sort_key).alias("threshold"))
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame, default: float) -> DataFrame:
    """Add each row's per-language ``threshold``, and ``flagged`` for ``score >= threshold``.

    Languages without a threshold use ``default``. Existing columns with those names are overwritten.
    """
    lookup_df = broadcast_if_small(thresholds.select("lang", "threshold"))
    threshold = coalesce("threshold", lit(default))
    joined = pack_rows(scored).join(
        lookup_df, col("row.lang").eqNullSafe(col("lang")), "left"
    )
    return unpack_rows(
        joined, threshold=threshold, flagged=col("row.score") >= threshold
    )
