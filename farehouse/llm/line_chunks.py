"""Corpus-wide passage deduplication using content-defined chunking of lines.

Splitting every n lines would chunk the same passage differently depending on its offset. With
content-defined boundaries, a passage produces the same chunks in every document, except for a few
lines at either end. A sliding window of two non-blank lines extends matches to those lines and
catches passages too short to contain a chunk. An isolated duplicate line is removed only if it is
paragraph-length; short lines such as headings are kept.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    isnull,
    least,
    lit,
    posexplode,
    regexp_count,
    replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from farehouse.llm.rows import prevent_broadcast, pack_rows, unpack_rows
from farehouse.operators.bloom import BloomFilter
from farehouse.operators.frames import materialize
from farehouse.operators.joins import join_lookup

WORD_PATTERN = r"\S+"
MAX_SHORT_LINE_WORDS = 50


def split_into_chunks(text: Column | str) -> Column:
    """Split ``text`` into chunks of whole lines. Joining them with newlines restores the text.

    A rolling hash covers each line and the previous one, and a chunk ends at each strict local
    minimum of that hash. Chunks average three lines and have at least two, unless the text is a
    single line. An edit only affects boundaries within two lines of it.
    """

    def chunk_lines(lines: Column) -> Column:
        rolling_hashes = _let(
            transform(lines, lambda line: xxhash64(line)), _rolling_hashes
        )
        return _let(rolling_hashes, lambda hashes: _split_at_minima(lines, hashes))

    return _let(split(text, "\n"), chunk_lines)


def remove_repeated_chunks(
    docs: DataFrame, hash_fn: Callable[[str], Column] = xxhash64
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping the first occurrence.

    A passage is two or more non-blank lines, or one line of over ``MAX_SHORT_LINE_WORDS`` words.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position. ``hash_fn`` only selects
    candidates; lines are compared byte for byte before removal. Blank lines around a passage are
    removed only as part of a duplicate chunk. Adds the counts ``removed_chunks`` (fully or partly
    removed) and ``removed_lines``, overwriting any existing columns with those names.

    All rows and other columns are preserved. Null text stays null, text that loses every chunk
    becomes empty, and long texts are never truncated. Rows with the same id and text are treated
    as one document and get the same result.
    """
    removals = col("cuts")
    removed_chunks = array_size(array_distinct(removals["chunk"]))
    return unpack_rows(
        _with_lines_to_remove(docs, hash_fn),
        text=_remove_marked_lines(),
        removed_chunks=coalesce(removed_chunks, lit(0)).cast("long"),
        removed_lines=coalesce(array_size(removals), lit(0)).cast("long"),
    )


def deduplicate_chunks(docs: DataFrame) -> DataFrame:
    """Like :func:`remove_repeated_chunks`, but add no columns and drop rows that become blank."""
    cleaned = _with_lines_to_remove(docs, xxhash64).withColumn(
        "text", _remove_marked_lines()
    )
    retained_docs = cleaned.filter(col("cuts").isNull() | col("text").rlike(r"\S"))
    return unpack_rows(retained_docs, text=col("text"))


def _with_lines_to_remove(
    docs: DataFrame, hash_fn: Callable[[str], Column]
) -> DataFrame:
    """Pack the rows and add ``cuts``, the ``position`` and ``chunk`` of each line to remove.

    Chunks and windows overlap, so they are compared by their lines' first-occurrence locations.
    This is equivalent to comparing bytes and avoids shuffling a line's text once per span.
    """
    doc_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    )
    line = struct("place.position", "chunk", "chunk_size", "words", "original")
    span = col("span")
    spans = materialize(
        _find_repeated_lines(docs.select(doc_key.alias("document"), "text"), hash_fn)
        .groupBy("place.document")
        .agg(sort_array(collect_set(line)).alias("lines"))
        .select("document", explode(_candidate_spans(col("lines"))).alias("span"))
        .filter(_is_passage(span))
        .select(
            struct("document", span[0]["position"].alias("position")).alias("place"),
            span["original"].alias("content"),
            span["chunk"].alias("chunks"),
        ),
        "spans",
    )

    first_occurrences = spans.groupBy("content").agg(F.min("place").alias("first"))
    is_after_first = col("place.position") >= col("first.position") + F.size("content")
    removal = struct((col("place.position") + col("offset")).alias("position"), "chunk")
    removals = (
        join_lookup(spans, first_occurrences, ["content"], "inner")
        .filter((col("place.document") != col("first.document")) | is_after_first)
        .select("place", posexplode("chunks").alias("offset", "chunk"))
        .groupBy("place.document")
        .agg(collect_set(removal).alias("cuts"))
    )
    materialized = materialize(removals, "cuts")
    return pack_rows(docs, document=doc_key).join(
        prevent_broadcast(materialized), "document", "left"
    )


def _find_repeated_lines(
    texts: DataFrame, hash_fn: Callable[[str], Column]
) -> DataFrame:
    """Return lines with a repeated hash. ``original`` locates the first byte-identical line.

    Only hashes are shuffled to find candidates; line text is shuffled just for those candidates.
    """
    all_lines = texts.select(explode(split("text", "\n")).alias("line"))
    counts = all_lines.groupBy(hash_fn("line").alias("digest")).count()
    repeated_hashes = materialize(
        counts.filter("count > 1").select("digest"), "repeats"
    )
    prefiltered = (
        texts.select(
            "document",
            posexplode(_assign_lines_to_chunks("text")).alias("position", "entry"),
        )
        .select(struct("document", "position").alias("place"), "entry.*")
        .withColumn("digest", hash_fn("line"))
        .filter(BloomFilter.of(repeated_hashes).might_contain("digest"))
    )
    matched_lines = prefiltered.join(
        prevent_broadcast(repeated_hashes), "digest", "left_semi"
    )
    candidates = materialize(matched_lines.drop("digest"), "suspects")
    first_occurrences = (
        candidates.groupBy("line")
        .agg(F.min("place").alias("original"))
        .withColumn("words", regexp_count("line", lit(WORD_PATTERN)))
    )
    return join_lookup(candidates, first_occurrences, ["line"], "inner").drop("line")


def _assign_lines_to_chunks(text: Column | str) -> Column:
    """Tag each ``line`` with its ``chunk`` index. Only a chunk's first line has ``chunk_size``."""

    def build_entries(lines: Column, chunk_index: Column) -> Column:
        def build_entry(line: Column, offset: Column) -> Column:
            size = when(offset == 0, F.size(lines))
            return struct(
                line.alias("line"), chunk_index.alias("chunk"), size.alias("chunk_size")
            )

        return transform(lines, build_entry)

    chunks = transform(split_into_chunks(text), lambda chunk: split(chunk, "\n"))
    return flatten(transform(chunks, build_entries))


def _candidate_spans(lines: Column) -> Column:
    """Return the chunks, windows and long lines fully contained in a document's repeated ``lines``.

    A window runs from one non-blank line to the next, so windows cover every repeated multi-line
    passage. Each long line also forms its own span, regardless of its chunk.
    """

    def contiguous_span(start: Column, end: Column) -> Column:
        is_contiguous = (
            get(lines, end)["position"] - lines[start]["position"] == end - start
        )
        return when(is_contiguous, F.slice(lines, start + 1, end - start + 1))

    def sliding_windows(indices: Column) -> Column:
        return transform(
            indices, lambda start, i: contiguous_span(start, get(indices, i + 1))
        )

    chunks = transform(
        lines, lambda line, i: contiguous_span(i, i + line["chunk_size"] - 1)
    )
    non_blank = array_compact(
        transform(lines, lambda line, i: when(line["words"] > 0, i))
    )
    long_lines = transform(F.filter(lines, _is_long), lambda line: array(line))
    return array_compact(concat(chunks, _let(non_blank, sliding_windows), long_lines))


def _is_long(line: Column) -> Column:
    return line["words"] > MAX_SHORT_LINE_WORDS


def _is_passage(span: Column) -> Column:
    return (F.size(array_remove(span["words"], 0)) >= 2) | exists(span, _is_long)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def _rolling_hashes(hashes: Column) -> Column:
    """Compute a cyclic polynomial hash (Buzhash) over a two-line sliding window."""

    def hash_window(current: Column, line: Column) -> Column:
        previous = coalesce(get(hashes, line - 1), lit(0))
        rotated = shiftleft(previous, 1).bitwiseOR(shiftrightunsigned(previous, 63))
        return rotated.bitwiseXOR(current)

    return transform(hashes, hash_window)


def _split_at_minima(lines: Column, hashes: Column) -> Column:
    """Split at local hash minima in linear time by marking each newline as a boundary or not."""

    def append_delimiter(content: Column, line: Column) -> Column:
        is_local_min = hashes[line] < least(
            get(hashes, line - 1), get(hashes, line + 1)
        )
        ends_chunk = line.between(1, F.size(lines) - 3) & is_local_min
        delimiter = (
            when(ends_chunk, "\n#").when(line < F.size(lines) - 1, "\n-").otherwise("")
        )
        return concat(content, delimiter)

    marked_chunks = split(array_join(transform(lines, append_delimiter), ""), "\n#")
    return transform(marked_chunks, lambda chunk: replace(chunk, lit("\n-"), lit("\n")))


def _remove_marked_lines() -> Column:
    def rebuild_text(lines: Column) -> Column:
        keep_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), "cuts.position"
        )
        return array_join(transform(sort_array(keep_indices), lambda i: lines[i]), "\n")

    text = col("row.text")
    return when(col("cuts").isNull(), text).otherwise(
        _let(split(text, "\n"), rebuild_text)
    )
