"""Small corpora for tests. All texts here are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farehouse.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two WORDS\x00 here\n",
    "▁ </s> <unk> 😀 漢字 é \U0010ffff",
    "x" * 300_000 + "─" * 3_000,
    " ".join(f"w{n}" for n in range(150_000)),
]

# Column names that the operators use internally, plus two that need quoting.
COLLIDING_COLUMN_NAMES = "row node chunk cuts document key copies size digest component count words a.b a`b".split()


def generate_random_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("aeinorst", k=rng.randint(2, 6))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples of ID and text, optionally followed by language and source."""
    return create_local_df(
        spark, ((*row, *("en", "web")[len(row) - 2 :]) for row in rows), DOCUMENT_SCHEMA
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in COLLIDING_COLUMN_NAMES})


def assert_columns_preserved(df: DataFrame) -> None:
    table = df.toArrow()
    assert all(
        set(table[name].to_pylist()) == {"mine"} for name in COLLIDING_COLUMN_NAMES
    )


def run_corpus_sql(statement: str, folder: str) -> pa.Table:
    """Run ``statement`` in DuckDB against the corpus tables in ``folder``."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(statement).to_arrow_table()
