"""Test chunk boundary invariants, and chunk deduplication against a brute-force reference."""

from random import Random

import pytest
from pyspark.sql.functions import length, xxhash64

from farehouse.llm.line_chunks import (
    split_into_chunks,
    remove_repeated_chunks,
    deduplicate_chunks,
)
from farehouse.llm.queries import deduplicated_lines, read_table
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_random_text,
    with_colliding_columns,
)

PASSAGE = "\n".join(generate_random_text(n, 8) for n in range(40))


def make_unique_lines(doc_id: int, count: int) -> list[str]:
    return [f"line {n} of document {doc_id}" for n in range(count)]


def collect_chunks(docs) -> list[tuple[int, list[str] | None]]:
    return values(
        docs.withColumn("chunks", split_into_chunks("text")), "doc_id", "chunks"
    )


def is_passage(lines: list[str]) -> bool:
    return (
        sum(bool(line.strip()) for line in lines) >= 2
        or len(" ".join(lines).split()) > 50
    )


def brute_force_line_deduplication(docs) -> list[tuple]:
    """Deduplicate by comparing all chunks and all line spans that start and end non-blank."""
    seen_chunks, span_trie, results = set(), {}, []
    for doc_id, chunks in collect_chunks(docs):
        lines, line_to_chunk, removed_indices = [], [], set()
        for chunk_index, chunk in enumerate(chunks or ()):
            chunk_lines = chunk.split("\n")
            if chunk in seen_chunks and is_passage(chunk_lines):
                removed_indices.update(range(len(lines), len(lines) + len(chunk_lines)))
            seen_chunks.add(chunk)
            lines += chunk_lines
            line_to_chunk += [chunk_index] * len(chunk_lines)
        for start in (n for n, line in enumerate(lines) if line.strip()):
            node = span_trie
            for end, line in enumerate(lines[start:], start + 1):
                first_end, node = node.setdefault(line, ((doc_id, end), {}))
                if (
                    line.strip()
                    and first_end <= (doc_id, start)
                    and is_passage(lines[start:end])
                ):
                    removed_indices.update(range(start, end))
        cleaned_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        results.append(
            (
                doc_id,
                chunks and cleaned_text,
                len({line_to_chunk[n] for n in removed_indices}),
            )
        )
    return results


def test_chunks_are_multiline_and_reconstruct_the_text(spark):
    rng = Random(0)
    texts = ["".join(rng.choices("ab#-\n\n\r", k=n)) for n in range(200)]
    texts += [*EDGE_CASE_TEXTS[1:], "\n".join(map(str, range(200_000)))]
    for (_, chunks), text in zip(
        collect_chunks(documents(spark, enumerate(texts))), texts, strict=True
    ):
        assert "\n".join(chunks) == text
        assert "\n" not in text or all("\n" in chunk for chunk in chunks)


def test_removes_duplicate_passage_at_any_offset_and_keeps_unique_lines(spark):
    texts = [
        "\n".join([*make_unique_lines(n, n), PASSAGE, *make_unique_lines(-n, 3)])
        for n in range(1, 9)
    ]
    docs = documents(spark, enumerate(texts, 1))
    cleaned_rows = values(remove_repeated_chunks(docs), "doc_id", "text")
    assert cleaned_rows[0][1] == texts[0]
    for doc_id, text in cleaned_rows[1:]:
        lines = set(text.split("\n"))
        assert lines >= {
            *make_unique_lines(doc_id, doc_id),
            *make_unique_lines(-doc_id, 3),
        }
        assert not lines & set(PASSAGE.split("\n")[8:-8])


@pytest.mark.parametrize("gap", ["\n", "\n\n \n"], ids=["adjacent", "spaced"])
def test_fully_removes_short_duplicate_passages_at_any_offset(spark, gap):
    # Each synthetic passage has 2 to 6 lines and 60 words in total.
    texts, expected = [], []
    for line_count in range(2, 7):
        passage = gap.join(
            generate_random_text(10 * line_count + n, 60 // line_count)
            for n in range(line_count)
        )
        for copy_index in range(16):
            unique_lines = make_unique_lines(
                len(texts), copy_index // 4 + copy_index % 4
            )
            offset = copy_index // 4
            texts.append(
                "\n".join([*unique_lines[:offset], passage, *unique_lines[offset:]])
            )
            expected.append("\n".join(unique_lines) if copy_index else passage)
    cleaned_df = remove_repeated_chunks(documents(spark, enumerate(texts)))
    assert values(cleaned_df, "doc_id", "text") == list(enumerate(expected))


def test_removes_single_duplicate_line_only_if_over_fifty_words(spark):
    # The lines are synthetic test data.
    texts, expected = [], []
    for word_count in (3, 50, 51, 700):
        repeated_line = generate_random_text(word_count, word_count)
        for copy_index, layout in enumerate(
            [".x.", "x", "x.", ".x", "...x...", ".x.x."]
        ):
            unique_lines = make_unique_lines(len(texts), len(layout))
            lines = [
                repeated_line if marker == "x" else unique_lines[n]
                for n, marker in enumerate(layout)
            ]
            texts.append("\n".join(lines))
            should_remove = copy_index > 0 and word_count > 50
            expected.append(
                "\n".join(
                    line for line in lines if line != repeated_line or not should_remove
                )
            )
    docs = documents(spark, enumerate(texts))
    assert values(remove_repeated_chunks(docs), "doc_id", "text") == list(
        enumerate(expected)
    )
    non_empty_rows = [(doc_id, text) for doc_id, text in enumerate(expected) if text]
    assert values(deduplicate_chunks(docs), "doc_id", "text") == non_empty_rows


def test_duplicate_spans_must_be_contiguous_and_not_overlap_first_occurrence(spark):
    texts = ["a\nb\nc", "c\na", "a\nown\nb", "d\ne\nf\nd\ne", "g\ng\ng\ng\ng"]
    cleaned_df = remove_repeated_chunks(documents(spark, enumerate(texts)))
    assert values(cleaned_df, "doc_id", "text") == list(
        enumerate([*texts[:3], "d\ne\nf", "g\ng"])
    )


@pytest.mark.parametrize("digest", [xxhash64, length], ids=["xxhash", "colliding"])
def test_removes_only_byte_identical_chunks(spark, digest):
    rng = Random(1)
    texts = [
        "\n".join(rng.choices(["aa", "ab", "AA", "", " "], k=n % 30))
        for n in range(300)
    ]
    docs = documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]))
    cleaned_df = remove_repeated_chunks(docs, digest)
    assert values(
        cleaned_df, "doc_id", "text", "removed_chunks"
    ) == brute_force_line_deduplication(docs)


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [*((doc_id, PASSAGE) for doc_id in (None, 1, 1, 2, 2)), (3, None), (4, "")]
    docs = with_colliding_columns(documents(spark, rows))
    cleaned_df = remove_repeated_chunks(docs)
    assert values(cleaned_df.filter("removed_lines = 40 AND text = ''"), "doc_id") == [
        None,
        2,
        2,
    ]
    assert_columns_preserved(cleaned_df)
    deduplicated_df = deduplicate_chunks(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (1, PASSAGE),
        (1, PASSAGE),
        (3, None),
        (4, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, sample_folder):
    cleaned_df = deduplicated_lines(spark, sample_folder)
    expected = brute_force_line_deduplication(
        read_table(spark, sample_folder, "documents")
    )
    assert values(cleaned_df, "doc_id", "text", "removed_chunks") == expected
    assert any(removed for *_, removed in expected)
    assert cleaned_df.filter("n_chars <> length(text)").isEmpty()
