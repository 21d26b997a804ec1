"""The corpus operators with their production settings, as functions of ``(spark, folder)``.

``folder`` contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
Functions that can be expressed in SQL are followed by a DuckDB reference query used by the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from farehouse.llm import chat, mixing, quality, toxicity
from farehouse.llm.attention import GatedAttention
from farehouse.llm.exact_duplicates import ExactDeduplicator
from farehouse.llm.html_examples import generate_labelled_pages
from farehouse.llm.html_text import extract_main_text, fit_block_tree
from farehouse.llm.line_chunks import remove_repeated_chunks
from farehouse.llm.minhash import SimilarityConfig
from farehouse.llm.near_duplicates import find_near_duplicates
from farehouse.llm.pieces import encode_pieces
from farehouse.llm.pivot_search import PivotIndex, quantised
from farehouse.operators.frames import materialize
from farehouse.storage import scratch_folder

SCORE_THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as sampled SentencePiece ids, with a round-trip check."""
    return encode_with_round_trip_check(read_table(spark, folder, "documents"))


def encode_with_round_trip_check(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with piece ids, and record in ``round_trip`` whether they decode back to it."""
    encoded = encode_pieces(docs, confirmed="round_trip").drop("text")
    return encoded.withColumn("n_pieces", array_size("piece_ids").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text with boilerplate removed, and its length in code points."""
    tree = fit_block_tree(generate_labelled_pages(spark))
    extracted = extract_main_text(read_table(spark, folder, "pages"), tree)
    return extracted.select("page_id", "url", "text", _length("text").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantised inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantised("embedding", 256).alias("vector"))
    return PivotIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    config = SimilarityConfig(shingle_words=3, percent=85)
    return find_near_duplicates(read_table(spark, folder, "documents"), config)


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and apply both the global and per-language thresholds.

    A quarter of the labels is held out. An eighth of the rest is excluded from training and used to
    calibrate the per-language thresholds.
    """
    docs = read_table(spark, folder, "documents")
    is_holdout = _fold_id(4) == 2
    labels = _read_labels(spark, folder, "toxic").filter(~is_holdout)
    is_calibration = pmod(F.hash("doc_id"), lit(8)) == 0
    model = toxicity.fit_toxicity_model(docs, labels.filter(~is_calibration))
    scores = toxicity.score_toxicity(docs, model).select("doc_id", "lang", "score")
    scored = materialize(scores, "scores")
    thresholds = toxicity.calibrate_thresholds(
        scored, labels.filter(is_calibration), SCORE_THRESHOLD
    )
    return toxicity.flag_toxic(scored, thresholds, SCORE_THRESHOLD).select(
        *_prediction_columns(is_holdout),
        "lang",
        col("threshold").alias("lang_threshold"),
        "flagged",
    )


def fit_quality_model(docs: DataFrame, folder: str) -> GatedAttention:
    """Fit the quality classifier on ``docs``, holding out a fifth of the labels."""
    labels = _read_labels(docs.sparkSession, folder, "quality")
    return quality.fit_quality_model(docs, labels.filter(~_is_quality_holdout()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with the probability that it is high quality."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score_quality(docs, fit_quality_model(docs, folder))
    return scored.select(*_prediction_columns(_is_quality_holdout()))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates by streaming the documents through a deduplicator with empty state."""
    # A streaming source needs a directory or a glob, and the table may be a single file.
    source = f"{folder}/{{documents.parquet}}"
    deduplicator = ExactDeduplicator(
        spark, source, scratch_folder(spark, "exact-duplicates")
    )
    deduplicator.start().awaitTermination()
    return deduplicator.groups().withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(plain) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[ \t-\r]+', ' ', 'g') AS plain FROM documents
)
WINDOW equal AS (PARTITION BY plain)
"""


def build_default_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a data mix 1.5 times the corpus size, with at most two copies of each document."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, scale=1.5, max_copies=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = build_default_mix_plan(read_table(spark, folder, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "rows",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the line chunks that already appeared earlier in the corpus."""
    deduplicated = remove_repeated_chunks(read_table(spark, folder, "documents"))
    return deduplicated.withColumn("n_chars", _length("text"))


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and target text parsed back from the output.

    Comparing the digests with those of the input verifies that formatting neither dropped nor
    injected content. ``formatted_chars`` is the total length of a conversation's examples.
    """
    return chat.expand_conversations(
        conversations, keep_unanswered=True, then=_parse_and_digest
    )


def _parse_and_digest(examples: DataFrame) -> DataFrame:
    template = chat.ChatTemplate()
    reply = struct("n_turns", chat.extract_target_text(template).alias("text"))
    parsed = examples.groupBy("conv_id").agg(
        template.read_turns(F.max(when(col("is_last"), col("text")))).alias("turns"),
        array_join(sort_array(collect_list(reply))["text"], "").alias("trained"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        _length("trained").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _length(text_col: str) -> Column:
    return length(text_col).cast("long")


def _read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    return read_table(spark, folder, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _is_quality_holdout() -> Column:
    return _fold_id(5) == 0


def _prediction_columns(is_holdout: Column) -> list[Column | str]:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
    return [
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
