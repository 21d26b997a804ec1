"""Test every query on empty tables and on tables with nulls, duplicates and colliding columns."""

import pytest
from pyspark.sql.functions import lit

from farehouse.llm import queries
from farehouse.operators.frames import create_local_df
from tests.llm.corpus import DOCUMENT_SCHEMA, with_colliding_columns

# Each table's schema and one synthetic row.
TABLES = {
    "documents": (
        f"{DOCUMENT_SCHEMA}, n_chars long",
        (1, "two\nlines", "en", "web", 9),
    ),
    "labels": ("doc_id long, quality int, toxic int", (1, 1, 0)),
    "pages": ("page_id long, url string, html string", (1, "/", "<p>text")),
    "embeddings": ("vec_id long, embedding array<float>", (50, [0.5, 1.0])),
}
RESULT_COLUMNS = (
    "score predicted held_out kept target taken piece_ids rank vector threshold".split()
)

# Expected row count of each query on the edge-case ("odd") tables.
EXPECTED_ROW_COUNTS = {
    queries.sampled_pieces: 7,
    queries.page_texts: 5,
    queries.nearest_embeddings: 0,
    queries.near_duplicate_groups: 7,
    queries.toxicity_scores: 7,
    queries.quality_scores: 7,
    queries.exact_duplicate_groups: 7,
    queries.source_mix: 4,
    queries.deduplicated_lines: 7,
}


def make_duplicate_and_null_rows(row: tuple) -> list[tuple]:
    """Return two copies of ``row``, plus one copy per column with that column set to null."""
    return [row, row, *((*row[:n], None, *row[n + 1 :]) for n in range(len(row)))]


@pytest.fixture(scope="module", params=["empty", "odd"])
def tables(request, spark, tmp_path_factory) -> tuple[str, bool]:
    folder = tmp_path_factory.mktemp(request.param)
    is_empty = request.param == "empty"
    for name, (schema, row) in TABLES.items():
        df = with_colliding_columns(
            create_local_df(
                spark, [] if is_empty else make_duplicate_and_null_rows(row), schema
            )
        )
        df = df.withColumns(dict.fromkeys(RESULT_COLUMNS, lit("mine")))
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder), is_empty


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS, ids=lambda query: query.__name__)
def test_query_returns_expected_row_count(spark, tables, query):
    folder, is_empty = tables
    assert len(query(spark, folder).collect()) == (
        0 if is_empty else EXPECTED_ROW_COUNTS[query]
    )
