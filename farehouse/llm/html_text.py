"""Extract the main text of web pages by classifying text blocks with a decision tree.

Articles are sequences of long blocks with few links, while boilerplate is short or link-heavy. The
features therefore include the word count and link density of each block and its two neighbours
(Kohlschütter et al., 2010). These can't distinguish a one-line paragraph from a one-line ad,
so markup features are included too. Python is used only to parse pages into blocks; the tree is
trained with MLlib and applied as a column expression, so pages are never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    contains,
    get,
    inline,
    lit,
    make_valid_utf8,
    regexp_replace,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from farehouse.llm.arrays import rebatch_texts
from farehouse.llm.html_blocks import Block, extract_blocks
from farehouse.llm.shipping import ship_library
from farehouse.operators.frames import materialize

_ARROW_TYPES = {str: pa.string(), int: pa.int64(), float: pa.float64()}
BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {name: _ARROW_TYPES[py_type] for name, py_type in Block.__annotations__.items()}
    )
)

# Each feature is a (field, offset) pair for the current (0), previous (-1) or next (1) block.
FEATURES = [
    *((field, 0) for field in Block._fields[1:]),
    *((field, offset) for offset in (-1, 1) for field in ("words", "link_density")),
]


class Split(NamedTuple):
    """A decision tree node. Each branch is another split or a boolean leaf (True for main text)."""

    feature: tuple[str, int]
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def fit_block_tree(
    labelled_df: DataFrame, max_depth: int = 10, max_blocks: int = 200_000
) -> Split | bool:
    """Train the block classifier on a small DataFrame with ``html`` and ``main_text`` columns.

    A block is labelled positive if its words appear contiguously in ``main_text``, and longer
    blocks get higher weights. Pages with a null ``main_text`` are ignored; with no labelled blocks,
    the tree keeps everything. Larger inputs are randomly downsampled to ``max_blocks`` blocks.
    """

    def build_example(block: Column, index: Column) -> Column:
        features = array(
            *(_feature_column(col("blocks"), index, feature) for feature in FEATURES)
        )
        is_main = contains("main_text", concat(lit(" "), block["text"], lit(" ")))
        return struct(
            features.alias("features"),
            is_main.cast("double").alias("label"),
            sqrt(block["words"]).alias("weight"),
            xxhash64(block, index).alias("ticket"),
        )

    padded_text = regexp_replace(
        concat(lit(" "), "main_text", lit(" ")), r"(?U)\s+", " "
    )
    pages = labelled_df.where("main_text IS NOT NULL").select(
        _parse_blocks(labelled_df, "html").alias("blocks"),
        padded_text.alias("main_text"),
    )
    examples = materialize(
        pages.select(inline(transform("blocks", build_example))), "blocks"
    )
    if examples.isEmpty():
        return True
    classifier = DecisionTreeClassifier(
        weightCol="weight",
        impurity="entropy",
        maxDepth=max_depth,
        maxBins=64,
        minInstancesPerNode=10,
        seed=0,
    )
    # Deterministic ordering also makes MLlib's split thresholds independent of partitioning.
    sample = examples.orderBy("ticket").limit(max_blocks)
    model = classifier.fit(sample.withColumn("features", array_to_vector("features")))
    return _convert_jvm_node(model._java_obj.rootNode())


def extract_main_text(
    pages: DataFrame,
    tree: Split | bool,
    html_col: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Add ``output_col`` with the blocks of ``html_col`` that ``tree`` classifies as main text.

    Blocks are joined with spaces in document order. Character references are decoded and whitespace
    within a block is collapsed. Null or empty pages, and pages without main text, produce an empty
    string. Pages are parsed in full regardless of length, and malformed HTML is tolerated. Rows are
    processed independently, and an existing ``output_col`` is overwritten.
    """

    def concat_main_blocks(blocks: Column) -> Column:
        main_blocks = F.filter(
            blocks, lambda _, index: _tree_to_predicate(tree, blocks, index)
        )
        return array_join(main_blocks["text"], " ")

    return pages.withColumn(
        output_col,
        transform(array(_parse_blocks(pages, html_col)), concat_main_blocks)[0],
    )


def _parse_blocks(pages: DataFrame, html_col: str) -> Column:
    ship_library(pages.sparkSession)

    @arrow_udf(from_arrow_type(BLOCKS_ARROW_TYPE))
    def parse_html_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_texts(batches):
            yield pa.array(
                [extract_blocks(page) for page in batch.to_pylist()], BLOCKS_ARROW_TYPE
            )

    return parse_html_blocks(make_valid_utf8(html_col))


def _feature_column(blocks: Column, index: Column, feature: tuple[str, int]) -> Column:
    """Return a feature of the block at ``index``, or zero if its offset is out of bounds."""
    field, offset = feature
    return coalesce(get(blocks, index + offset)[field].cast("double"), lit(0.0))


def _tree_to_predicate(tree: Split | bool, blocks: Column, index: Column) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    condition = _feature_column(blocks, index, tree.feature) <= tree.threshold
    left, right = (
        _tree_to_predicate(branch, blocks, index)
        for branch in (tree.at_most, tree.above)
    )
    return when(condition, left).otherwise(right)


def _convert_jvm_node(node: JavaObject) -> Split | bool:
    """Convert a fitted tree node to a ``Split`` or leaf. MLlib only exposes nodes in the JVM."""
    if not node.numDescendants():
        return node.prediction() == 1
    split = node.split()
    branches = _convert_jvm_node(node.leftChild()), _convert_jvm_node(node.rightChild())
    return Split(FEATURES[split.featureIndex()], split.threshold(), *branches)
