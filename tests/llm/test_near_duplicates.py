"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm import near_duplicates
from farehouse.llm.components import connected_components
from farehouse.llm.minhash import (
    OverlapIndex,
    SimilarityConfig,
    build_shingle_sets,
    compute_signatures,
)
from farehouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from farehouse.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from farehouse.operators.frames import create_local_df
from tests.building import values
from tests.comparing import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    run_corpus_sql,
    documents,
    generate_random_text,
    with_colliding_columns,
)


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_near_duplicate_groups(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple]:
    shingles = [get_shingles(text, similarity.shingle_words) for text in texts]
    component = np.arange(len(texts))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            component[component == component[[a, b]].max()] = component[[a, b]].min()
    return [
        (n, len(shingles[n]), min_id, n == min_id)
        for n, min_id in enumerate(component.tolist())
    ]


def apply_random_edits(text: str, edit_count: int, rng: Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Repeatedly copy and edit earlier texts so many pairs fall near the similarity threshold."""
    rng = Random(seed)
    texts = [generate_random_text(seed, 150)]
    while len(texts) < count:
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(0, 6), rng))
    return texts


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(3, 85)], ids=str
)
def test_groups_match_brute_force_with_small_tiles(spark, similarity):
    texts = [
        *generate_near_duplicates(1, 250),
        *generate_near_duplicates(2, 30),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
    ]
    Random(0).shuffle(texts)
    docs = documents(spark, enumerate(texts))
    groups_df = find_near_duplicates(docs, similarity, tile_shingles=8_000)
    assert values(groups_df, *groups_df.columns) == brute_force_near_duplicate_groups(
        texts, similarity
    )


def test_compares_bucket_members_that_do_not_match_the_centre(spark):
    """Document 0, a prefix of all others, is their LSH bucket centre but is too short to match."""
    prefix = generate_random_text(0, 400)
    pairs = [
        f"{prefix} {generate_random_text(n // 2, 10)} end{n}" for n in range(2, 42)
    ]
    similarity = SimilarityConfig(shingle_words=3, percent=99)
    groups_df = find_near_duplicates(
        documents(spark, enumerate([prefix, *pairs])), similarity
    )
    assert values(groups_df.filter("kept"), "doc_id") == [0, *range(1, 41, 2)]


def test_shared_passage_alone_creates_no_additional_star_groups(spark, monkeypatch):
    def spy_further_stars(*args):
        results.append(original_further_stars(*args))
        return results[-1]

    results = []
    original_further_stars = near_duplicates._further_stars
    monkeypatch.setattr(near_duplicates, "_further_stars", spy_further_stars)
    texts = [
        f"{generate_random_text(0, 100)} {generate_random_text(n, 30)}"
        for n in range(1, 500)
    ]
    assert (
        find_near_duplicates(documents(spark, enumerate(texts)))
        .filter("NOT kept")
        .isEmpty()
    )
    assert results[0].isEmpty()


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_random_text(0, 300)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (None, text),
        (3, None),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(documents(spark, rows))
    )
    assert values(deduplicated_df, "doc_id") == [None, 1, 3, 4]
    assert_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("words", [3, 30, 3_000])
def test_minhash_estimates_jaccard_similarity_regardless_of_empty_bins(words):
    def make_text(pair_id: int, start: int) -> str:
        return " ".join(f"{pair_id}-{n}" for n in range(start, start + words))

    texts = [
        make_text(pair_id, start) for pair_id in range(200) for start in (0, words // 3)
    ]
    signatures = compute_signatures(build_shingle_sets(pa.array(texts), 1), 128)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.015)


def test_overlap_index_returns_exact_intersection_sizes():
    texts = [*generate_near_duplicates(3, 20), generate_random_text(4, 50), ""]
    index = OverlapIndex(build_shingle_sets(pa.array(texts), 3))
    shingle_sets = [get_shingles(t, 3) for t in texts]
    for row, shingles in enumerate(shingle_sets):
        assert index.intersections(row).tolist() == [
            len(shingles & other) for other in shingle_sets
        ]


def test_connected_components_of_long_path_and_large_star(spark):
    path = Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((5_000, n) for n in range(1_000, 3_000)),
        (7_000, 7_000),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long")
    )
    expected_star = [(n, 1_000) for n in (*range(1_001, 3_000), 5_000)]
    assert (
        values(components_df, "node", "component")
        == [(n, 0) for n in range(1, 60)] + expected_star
    )


def test_sample_documents_match_reference_sql(spark, sample_folder):
    expected = run_corpus_sql(NEAR_DUPLICATE_GROUPS_SQL, sample_folder)
    assert_tables_equal(near_duplicate_groups(spark, sample_folder), expected)
