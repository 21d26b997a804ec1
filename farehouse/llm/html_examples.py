"""Synthetic labelled pages for training the block classifier when no labelled data is available.

Each page combines typical news or blog components in varying sizes, with varying amounts of
semantic markup. The classifier uses no lexical features, so the text consists of numbered
placeholder tokens.
"""

from itertools import count, product
from random import Random

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.frames import create_local_df

PAGES_PER_LAYOUT = 80

# Article wrapper templates, ordered from most to least semantic.
ARTICLE_WRAPPERS = (
    "<article>{}</article>",
    '<div class="post-body">{}</div>',
    "<main>{}</main>",
    "<div>{}</div>",
    "<section>{}</section>",
    "<table><tr><td>{}</td></tr></table>",
)
SEMANTIC_WRAPPERS = ARTICLE_WRAPPERS[:3]


def generate_labelled_pages(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate about 1,000 synthetic pages with ``html`` and ``main_text`` columns."""
    random = Random(seed)
    layouts = product(ARTICLE_WRAPPERS, (True, False), range(PAGES_PER_LAYOUT))
    pages = [_PageGenerator(random, *layout).row() for *layout, _ in layouts]
    return create_local_df(spark, pages, "html string, main_text string")


class _PageGenerator:
    def __init__(self, random: Random, wrapper: str, use_boilerplate_classes: bool):
        self.random = random
        self.wrapper = wrapper
        self.names_furniture = use_boilerplate_classes
        self.marks_article = wrapper in SEMANTIC_WRAPPERS
        self.clutter = random.uniform(0.2, 0.9)
        self.numbers = count()
        self.main_blocks: list[str] = []

    def row(self) -> tuple[str, str]:
        top = self._some(
            self._furniture("header", f"<p>{self._words(1, 8)}</p>"),
            f"<header><h1>{self._words(1, 4)}</h1></header>",
            self._furniture("nav", self._links(3, 8)),
            self._furniture("notice", f"<p>{self._words(8, 40)} {self._link(2)}</p>"),
            self._furniture("ad", self._words(2, 25)),
        )
        comments = "".join(self._comment() for _ in range(self.random.randint(1, 6)))
        bottom = self._some(
            self._furniture(
                "related", f"<h3>{self._words(1, 3)}</h3>{self._links(2, 5, words=9)}"
            ),
            self._furniture("comments", f"<h3>{self._words(1, 2)}</h3>{comments}"),
            self._furniture(
                "sidebar", f"<p>{self._words(8, 40)}</p>{self._links(2, 4)}"
            ),
            self._furniture("ad", self._words(2, 30)),
            self._furniture("related", self._teaser() + self._teaser()),
            f"<form><label>{self._words(2, 14)}</label><input></form>",
            self._furniture(
                "footer", f"{self._words(3, 25)} {self._some(self._link(1))}"
            ),
        )
        article = self._article()
        return f"<html><body>{top}{article}{bottom}</body></html>", " ".join(
            self.main_blocks
        )

    def _article(self) -> str:
        """Generate the article HTML.

        It may be very short or contain boilerplate, and its headline may be missing or placed
        above the wrapper.
        """
        tag = self.random.choices(["h1", "h2", "p"], weights=[8, 1, 1])[0]
        headline = self._main(tag, self._words(1, 14))
        headline_above = tag != "p" and self.random.random() < 0.2
        if (
            self.marks_article
            and tag == "h1"
            and not headline_above
            and self.random.random() < 0.3
        ):
            summary = self._main("p", self._words(15, 40))
            headline = f"<header>{headline}{summary}<p>{self._words(2, 8)}</p></header>"
        builders = [self._paragraph] * 5
        builders += [self._short_line, self._subheading, self._list, self._quote]
        if self.marks_article:
            builders += [
                self._short_line,
                self._lone_link,
                self._inset,
                self._advert,
                self._menu,
            ]
        else:
            builders += [self._menu, self._way_back]
        sampled_builders = self.random.choices(
            builders, k=self.random.choice([1, 2, 5, 9, 14])
        )
        if tag == "p":
            sampled_builders += [self._paragraph] * 2
        section_template = "<div>{}</div>" if self.random.random() < 0.3 else "{}"
        body = "".join(section_template.format(build()) for build in sampled_builders)
        if headline_above:
            return f"<div>{headline}</div>{self.wrapper.format(body)}"
        return self.wrapper.format(headline + body)

    def _paragraph(self) -> str:
        text = self._words(4, self.random.choice([12, 60, 200]))
        link_text = self._words(1, 6)
        self.main_blocks.append(f"{text} {link_text}")
        suffix = (
            f'<a href="/">{link_text}</a>' if self.random.random() < 0.3 else link_text
        )
        return f"<p>{text} {suffix}</p>"

    def _short_line(self) -> str:
        return self._main("p", self._words(1, 12))

    def _subheading(self) -> str:
        return self._main("h2", self._words(1, 8)) + self._paragraph()

    def _list(self) -> str:
        return f"<ul>{''.join(self._main('li', self._words(1, 15)) for _ in range(3))}</ul>"

    def _quote(self) -> str:
        return self._main(
            "div" if self.marks_article else "blockquote", self._words(2, 60)
        )

    def _lone_link(self) -> str:
        intro = self._short_line()
        link_html = self._main("b", self._words(1, 8))
        return f'{intro}<p><a href="/">{link_html}</a></p>{self._quote()}'

    def _inset(self) -> str:
        return f"<aside><h3>{self._words(1, 4)}</h3><p>{self._words(2, 90)}</p></aside>"

    def _advert(self) -> str:
        return f'<p class="ad">{self._words(1, 40)}</p>'

    def _menu(self) -> str:
        return self._links(3, 5, words=self.random.choice([2, 9]))

    def _way_back(self) -> str:
        return f"<p>{self._link(4)}</p>"

    def _comment(self) -> str:
        author = f"{self._link(2)} {self._words(1, 4)}"
        return f"<div>{self._some(author)}<p>{self._words(3, 70)}</p></div>"

    def _teaser(self) -> str:
        return f"<article><h3>{self._link(9)}</h3><p>{self._words(2, 20)}</p></article>"

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _furniture(self, css_class: str, inner_html: str) -> str:
        return f'<div class="{css_class if self.names_furniture else "box"}">{inner_html}</div>'

    def _links(self, min_links: int, max_links: int, words: int = 2) -> str:
        items = (
            f"<li>{self._link(words)}</li>"
            for _ in range(self.random.randint(min_links, max_links))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _link(self, words: int) -> str:
        return f'<a href="/">{self._words(1, words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self.numbers)}"
            for _ in range(self.random.randint(min_words, max_words))
        )

    def _some(self, *parts: str) -> str:
        return "".join(part for part in parts if self.random.random() < self.clutter)
