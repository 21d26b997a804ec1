"""Test main text extraction on synthetic page layouts the decision tree was not trained on."""

import html
import re

import pytest
from hypothesis import given, settings, strategies

from farehouse.llm.html_blocks import extract_blocks
from farehouse.llm.html_examples import generate_labelled_pages
from farehouse.llm.html_text import Split, extract_main_text, fit_block_tree
from farehouse.llm.queries import page_texts, read_table
from farehouse.operators.frames import create_local_df
from tests.building import values
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_random_text,
    with_colliding_columns,
)

FIRST = generate_random_text(1, 70)
SECOND = generate_random_text(2, 55)
OTHER = generate_random_text(3, 30)
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
ARTICLE_HTML = f"<h1>Head line</h1><p>{FIRST}<p>Short one.<p>{SECOND}"
MAIN_TEXT = f"Head line {FIRST} Short one. {SECOND}"

LAYOUTS = {
    "semantic": f"""<header>Daily Owl</header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}
        <aside>{OTHER}</aside><section id="comments"><article><p>{OTHER}</article></section>
        <form>Sign up <button>Go</button></form></article></main><footer>{OTHER}</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookieBanner">{OTHER}</div>
        <div id="content"><div class="entry-content category-social">{ARTICLE_HTML}
        <div class="ad-slot">{OTHER}</div></div><div class="widget">{OTHER}</div></div>""",
    "bare": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>All rights kept.</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href='/'>Home</a></table>",
    "paragraphs in divs": f"""<div>{MENU_HTML}</div><div><h1>Head line</h1><div>{FIRST}</div>
        <div>Short one.</div><div>{SECOND}</div></div><div>{f"<div>{OTHER}</div>" * 3}</div>""",
    "inside a form": f"<form><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><p>{OTHER}</form>",
    "wrapper named after its sidebar": f"""<nav>{MENU_HTML}</nav><div class="layout sidebar-left">
        <article>{ARTICLE_HTML}</article><div class="sidebar">{OTHER}</div></div>""",
    "article that is open to comments": f"""<div class="masthead"><h1>Daily Owl</h1></div>
        <article class="comments-open">{ARTICLE_HTML}<div id="comments">{OTHER}</div></article>""",
    "bare inside a form": f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><footer>{OTHER}</form>",
    "header without an end": f"<header>{MENU_HTML}<div>{ARTICLE_HTML}</div><footer>{OTHER}</footer>",
    "long comments": f"<article>{ARTICLE_HTML}</article><div>{f'<div><p>{OTHER}</div>' * 12}</div>",
    "teasers": f"""<div>{ARTICLE_HTML}</div>
        <div><article><h3><a href="/">Next</a></h3>Read on</article></div>""",
    "hidden": f"""<article>{ARTICLE_HTML}<div hidden>{OTHER}</div><p style="display: none">no</p>
        <script>document.write("<p>no</p>")</script><style>p {{}}</style>
        <!-- <p>no --></article>""",
}


@pytest.fixture(scope="module")
def tree(spark) -> Split:
    return fit_block_tree(generate_labelled_pages(spark))


def extract(spark, tree, pages: list[str | None]) -> list[str]:
    pages_df = create_local_df(spark, enumerate(pages), "page_id long, html string")
    return [
        text for _, text in values(extract_main_text(pages_df, tree), "page_id", "text")
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(spark, tree, layout):
    assert extract(spark, tree, [LAYOUTS[layout]]) == [MAIN_TEXT]


def test_handles_html_entities_whitespace_and_edge_cases(spark, tree):
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav><footer>{OTHER}</footer>": "",
        f"<header><h1>Daily Owl</h1><p>{OTHER}</header><nav>{MENU_HTML}</nav>": "",
        f"<header><h1>Daily Owl</h1><p>{FIRST}</header><article>Brief</article>": "Brief",
        "<article><p> a&amp;amp;b\n\t&#x1F600;&nbsp;c<b>d</b>e<br>f": "a&amp;b 😀 cde f",
        "<article>&lt;p&gt;": "<p>",
        f"<article>&#{'9' * 5_000}; <![odd]> 1 < 2": "\N{REPLACEMENT CHARACTER} 1 < 2",
        "<article>" + "<div>" * 5_000 + "deep": "deep",
        "<article>" + "<p>again" * 30_000: " ".join(["again"] * 30_000),
    }
    assert extract(spark, tree, [*expected, *expected]) == 2 * list(expected.values())


def test_tree_uses_neighbour_features_and_generalises_to_unseen_pages(spark, tree):
    def get_block_offsets(node: Split | bool) -> set[int]:
        if isinstance(node, bool):
            return set()
        return (
            {node.feature[1]}
            | get_block_offsets(node.at_most)
            | get_block_offsets(node.above)
        )

    assert get_block_offsets(tree) == {-1, 0, 1}
    holdout_rows = extract_main_text(
        generate_labelled_pages(spark, seed=1), tree
    ).collect()
    pairs = [
        (set(row.text.split()), set(row.main_text.split())) for row in holdout_rows
    ]
    assert sum(len(a & b) for a, b in pairs) >= 0.97 * sum(len(a | b) for a, b in pairs)


def test_preserves_other_columns_and_handles_empty_input(spark, tree):
    pages_df = with_colliding_columns(
        create_local_df(spark, [("<p>a", "old")], "html string, text string")
    )
    assert_columns_preserved(extract_main_text(pages_df, tree))
    assert extract_main_text(pages_df.limit(0), tree).collect() == []
    untrained_tree = fit_block_tree(generate_labelled_pages(spark).limit(0))
    assert values(extract_main_text(pages_df, untrained_tree), "text") == ["a"]


_FRAGMENTS = (
    "< > </ <! <![ <!-- --> <? & &# ; = ' p a div li script svg main br href x".split()
)


@settings(deadline=None, database=None, max_examples=500)
@given(strategies.lists(strategies.sampled_from([*_FRAGMENTS, " "]), max_size=40))
def test_extract_blocks_handles_arbitrary_markup(fragments):
    assert all(
        0 <= block.link_density <= 1 for block in extract_blocks("".join(fragments))
    )


def test_sample_page_text_matches_article_element(spark, data_root):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    folder = str(data_root / "sf0.1")
    pages = values(read_table(spark, folder, "pages"), "page_id", "html")
    expected = [
        (page_id, extract_article_text(page), len(extract_article_text(page)))
        for page_id, page in pages
    ]
    assert values(page_texts(spark, folder), "page_id", "text", "n_chars") == expected
