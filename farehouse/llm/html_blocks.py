"""Parse a web page into a flat list of text blocks with features for boilerplate detection."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# In order: elements that end a text block, contain no readable text, have no end tag, and are
# implicitly closed by the next element of the same type.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

CONTAINER_TAGS = frozenset(
    "article aside body div footer form main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Keywords in tags, roles, classes and ids that identify boilerplate, the article itself, and the
# content area that contains the article.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog foot footer form
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
CONTENT_AREA_KEYWORDS = frozenset("content main".split())

# Levels of ``content_mark`` and ``furniture_mark`` (boilerplate). An article's header has its own
# level because it contains the headline.
UNMARKED, IN_AREA, IN_ARTICLE = 0, 1, 2
IN_ARTICLE_HEADER, IN_FURNITURE = 1, 2

# Set above the word count of a site name and tagline.
MIN_WRAPPED_WORDS = 50

_STATE_CLASS = re.compile(
    r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*|\S*[-_]with[-_]\S*"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """A text block and its classification features.

    Each share is a fraction of the page's unlinked, non-boilerplate words. ``container_share``
    covers the block and its siblings, ``better_marked_share`` covers blocks with a higher
    ``content_mark``, and ``headline_share`` covers blocks flagged ``with_headline``: those in the
    same container as the page's top heading, or in the following container.
    """

    text: str
    words: int
    link_density: float
    heading: int
    content_mark: int
    furniture_mark: int
    container_share: float
    better_marked_share: float
    with_headline: int
    headline_share: float


class _Element(NamedTuple):
    """An open HTML element, including the state inherited from its ancestors."""

    tag: str = ""
    block_tag: str = ""
    container: int = 0
    outer_container: int = 0
    content_mark: int = UNMARKED
    furniture_mark: int = UNMARKED
    marked_by: int = 0
    only_in_form: bool = False
    in_link: bool = False
    silent: bool = False


class _TextRun(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def unlinked_words(self) -> float:
        return self.words * (1 - self.link_density)

    @property
    def furniture(self) -> int | None:
        """The id of the innermost element that marks this run as boilerplate, or None."""
        return (
            self.element.marked_by
            if self.element.furniture_mark == IN_FURNITURE
            else None
        )

    @property
    def weight(self) -> float:
        return 0 if self.furniture else self.unlinked_words


def extract_blocks(html: str | None) -> list[Block]:
    """Return the visible text blocks in document order. Malformed HTML is parsed best-effort."""
    parser = _read(html or "")
    if wrapper_id := _find_misclassified_boilerplate(parser.runs):
        parser = _read(html, wrapper_id)

    runs = parser.runs
    containers = _resolve_containers(parser.runs)
    headline_flags = _flag_headline_runs(runs, containers, parser.runs_at_end)
    total_weight = sum(run.weight for run in runs) or 1
    container_shares = Counter()
    mark_shares = Counter()
    headline_shares = Counter()
    for run, container, with_headline in zip(
        runs, containers, headline_flags, strict=True
    ):
        container_shares[container] += run.weight / total_weight
        mark_shares[run.element.content_mark] += run.weight / total_weight
        headline_shares[with_headline] += run.weight / total_weight
    return [
        Block(
            *fields,
            heading=int(element.block_tag in HEADING_TAGS)
            + (element.block_tag == "h1"),
            content_mark=element.content_mark,
            furniture_mark=element.furniture_mark,
            container_share=container_shares[container],
            better_marked_share=sum(
                mark_shares[m] for m in mark_shares if m > element.content_mark
            ),
            with_headline=int(with_headline),
            headline_share=headline_shares[True],
        )
        for (*fields, element), container, with_headline in zip(
            runs, containers, headline_flags, strict=True
        )
    ]


def _read(html: str, wrapper_id: int | None = None) -> "_BlockReader":
    parser = _BlockReader(wrapper_id)
    parser.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    return parser


def _find_misclassified_boilerplate(runs: list[_TextRun]) -> int | None:
    """Return the id of a boilerplate element containing the headline and most of the text, if any.

    Some pages wrap the article in classes such as ``sidebar-left`` or ``comments-open``, or leave
    their header unclosed. This only applies when the page has no other article candidate.
    """
    candidate_ids = {
        run.furniture
        for run in runs
        if run.element.block_tag == "h1" and run.unlinked_words
    }
    if None in candidate_ids or any(
        run.weight and run.element.content_mark for run in runs
    ):
        return None
    word_counts = Counter()
    for run in runs:
        word_counts[run.furniture] += run.unlinked_words
    threshold = max(MIN_WRAPPED_WORDS, word_counts.total() / 2)
    return next(
        (
            element_id
            for element_id in candidate_ids
            if word_counts[element_id] > threshold
        ),
        None,
    )


def _resolve_containers(runs: list[_TextRun]) -> list[int]:
    """Return each run's container id, treating single-run containers as paragraphs."""
    elements = [run.element for run in runs]
    sizes = Counter(e.container for e in elements)
    sizes.update(e.outer_container for e in elements)
    return [
        e.container if sizes[e.container] > 1 else e.outer_container for e in elements
    ]


def _flag_headline_runs(
    runs: list[_TextRun], containers: list[int], end_offsets: dict[int, int]
) -> list[bool]:
    tags = ((run.element.block_tag, i) for i, run in enumerate(runs) if run.weight)
    tag, headline_idx = min(
        (pair for pair in tags if pair[0] in HEADING_TAGS), default=("", None)
    )
    if headline_idx is None:
        return [False] * len(runs)
    # A lower-level heading (h2-h6) may appear in the middle of the article.
    start = headline_idx if tag == "h1" else 0
    end = end_offsets.get(runs[headline_idx].element.container, len(runs))
    following = containers[headline_idx + 1 : headline_idx + 2]
    return [
        headline_idx <= i < end or i >= start and c in following
        for i, c in enumerate(containers)
    ]


class _BlockReader(HTMLParser):
    """HTML parser that collects text runs and assigns sequential element ids, starting at 1.

    The element identified by ``wrapper_id`` is never classified as boilerplate.
    """

    def __init__(self, wrapper_id: int | None) -> None:
        super().__init__(convert_charrefs=True)
        self.wrapper = wrapper_id
        self.runs: list[_TextRun] = []
        self.runs_at_end: dict[int, int] = {}
        self.stack = [_Element()]
        self.numbers = count(1)
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._close("p")
        if (
            tag == "a"
            or tag in IMPLICITLY_CLOSED_TAGS
            and tag == self.stack[-1].block_tag
        ):
            self._close(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            element_id = next(self.numbers)
            element = _open_element(self.stack[-1], tag, dict(attrs), element_id)
            if element_id == self.wrapper:
                element = element._replace(furniture_mark=UNMARKED, only_in_form=False)
            self.stack.append(element)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        # An unmatched inline end tag must not close the enclosing block.
        if (
            tag in BLOCK_TAGS
            or tag in NON_TEXT_TAGS
            or self.stack[-1].tag not in BLOCK_TAGS
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self.stack[-1]
        if not element.silent:
            self.pieces.append(data)
            if element.in_link:
                self.linked_chars += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the base class rejects unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if words := "".join(self.pieces).split():
            text = " ".join(words)
            link_density = self.linked_chars / (len(text) - len(words) + 1)
            self.runs.append(_TextRun(text, len(words), link_density, self.stack[-1]))
        self.pieces, self.linked_chars = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        closed_tag = None if self.open_tags[tag] else tag
        while closed_tag != tag:
            element = self.stack.pop()
            closed_tag = element.tag
            if closed_tag in CONTAINER_TAGS:
                self.runs_at_end[element.container] = len(self.runs)
            self.open_tags[closed_tag] -= 1


def _open_element(parent: _Element, tag: str, attrs: dict, element_id: int) -> _Element:
    hidden = (
        tag in NON_TEXT_TAGS
        or "hidden" in attrs
        or _INVISIBLE.search(attrs.get("style") or "")
    )
    element = parent._replace(
        tag=tag,
        block_tag=tag if tag in BLOCK_TAGS else parent.block_tag,
        container=element_id if tag in CONTAINER_TAGS else parent.container,
        outer_container=(
            parent.container if tag in CONTAINER_TAGS else parent.outer_container
        ),
        in_link=parent.in_link or tag == "a" and "href" in attrs,
        silent=parent.silent or bool(hidden),
    )
    if tag not in BLOCK_TAGS or tag in ("html", "body"):
        return element
    return _classify_element(
        element, {tag} | _extract_name_tokens(tag, attrs), element_id
    )


def _extract_name_tokens(tag: str, attrs: dict) -> set[str]:
    # A heading's id attribute is usually a slug of its text, so it doesn't indicate its role.
    keys = ["class", "role", "itemprop"] + ([] if tag in HEADING_TAGS else ["id"])
    names = _STATE_CLASS.sub("", " ".join(attrs.get(key) or "" for key in keys))
    return {token.lower() for token in _NAME_PART.findall(names)}


def _classify_element(element: _Element, tokens: set[str], element_id: int) -> _Element:
    """Mark an element as content or boilerplate based on its tag and attribute tokens.

    Descendants inherit the boilerplate mark. It is cleared for ``<main>``, and for articles marked
    only by an enclosing form, because some sites wrap the whole page in a form.
    """
    if element.tag == "main":
        mark = max(element.content_mark, IN_AREA)
        return element._replace(
            content_mark=mark, furniture_mark=UNMARKED, only_in_form=False
        )
    if tokens & BOILERPLATE_KEYWORDS:
        only_in_form = element.tag == "form" and element.furniture_mark == UNMARKED
        return element._replace(
            furniture_mark=IN_FURNITURE, marked_by=element_id, only_in_form=only_in_form
        )
    if "header" in tokens:
        if element.content_mark or tokens & ARTICLE_KEYWORDS:
            return element._replace(
                furniture_mark=max(element.furniture_mark, IN_ARTICLE_HEADER)
            )
        return element._replace(furniture_mark=IN_FURNITURE, marked_by=element_id)
    if tokens & ARTICLE_KEYWORDS:
        boilerplate_mark = UNMARKED if element.only_in_form else element.furniture_mark
        return element._replace(
            content_mark=IN_ARTICLE, furniture_mark=boilerplate_mark
        )
    if tokens & CONTENT_AREA_KEYWORDS:
        return element._replace(content_mark=max(element.content_mark, IN_AREA))
    return element
