"""Synthetic labelled pages for training an extractor when no hand-labelled data is available.

Each page combines common site components at random and fills them with generated words, so its main
text is known. Markup quality varies by site: some use semantic tags, some only descriptive class
names, and some neither.
"""

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.pages.extraction import BLOCK_SEPARATOR
from tallyhouse.llm.pages.features import PURPOSE_KEYWORDS

_SEMANTIC_TAGS = {
    "article": "article",
    "footer": "footer",
    "form": "form",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
}


def generate_labelled_pages(
    spark: SparkSession, num_pages: int = 800, seed: int = 0
) -> DataFrame:
    """Generate `(html, text)` rows in the format expected by `extraction.train`."""
    rng = Random(seed)
    pages = [_SyntheticSite(rng).page() for _ in range(num_pages)]
    return spark.createDataFrame(pages, "html string, text string")


class _SyntheticSite:
    def __init__(self, rng: Random):
        self._random = rng
        self._tag_rate = rng.choice([0, 0, 0.7, 1])
        self._name_rate = rng.choice([0, 0.6, 1, 1])
        self._main_text: list[str] = []
        self._words = [
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(200)
        ]

    def page(self) -> tuple[str, str]:
        top = self._some(self._notice, self._header, self._menu, self._advert)
        bottom = self._some(self._form, self._advert, self._footer, self._notice)
        if self._chance(0.06):
            return f"<html><body>{top}{bottom}</body></html>", ""
        if self._chance(0.06):
            fragment = (
                self._headline() + self._body()
                if self._chance(0.8)
                else self._kept(1, 60)
            )
            return self._random.choice(["", "<body>"]) + fragment, self._text()
        main_column = self._article() + self._some(
            self._share, self._teasers, self._comments
        )
        if self._chance(0.5):
            is_semantic = self._chance(self._tag_rate)
            main_column = (
                self._tag("main", main_column)
                if is_semantic
                else self._div(main_column)
            )
        columns = [main_column, self._some(self._sidebar)]
        self._random.shuffle(columns)
        middle = self._random.choice(
            [
                "".join(columns),
                self._div("".join(columns)),
                f"<div class='layout with-sidebar'>{''.join(columns)}</div>",
                f"<table><tr><td>{'<td>'.join(columns)}</table>",
            ]
        )
        wrapper = self._random.choice(["", "", "", "<div>", "<div id=page>", "<form>"])
        return f"<html><body>{wrapper}{top}{middle}{bottom}</body></html>", self._text()

    def _article(self) -> str:
        headline = self._headline()
        if self._chance(0.3):
            headline += f"<p class=byline>{self._phrase(2, 6)}</p>"
        if self._chance(0.3 * self._tag_rate):
            headline = self._tag("header", headline)
        body = self._body()
        if self._chance(0.4):
            body = self._part("article", body) if self._chance(0.5) else self._div(body)
        footer = self._some(self._share, self._comments) if self._chance(0.3) else ""
        return self._part("article", headline + body + footer)

    def _headline(self) -> str:
        tag = self._random.choice(["h1"] * 6 + ["h2", ""])
        return self._tag(tag, self._kept(1, 12)) if tag else ""

    def _body(self) -> str:
        tag = self._random.choice(["p"] * 5 + [f"p class={self._name()}", "div"])
        fragments = [self._tag(tag, self._kept(1, 90))]
        for _ in range(self._random.choice([0, 1, 2, 4, 8, 14])):
            fragments.append(
                self._tag(tag, self._kept(1, 90))
                if self._chance(0.7)
                else self._extra()
            )
        if self._chance(0.15):
            groups = (
                "".join(fragments[i : i + 3]) for i in range(0, len(fragments), 3)
            )
            fragments = [self._tag("section", group) for group in groups]
        return "".join(fragments)

    def _extra(self) -> str:
        """Generate a non-paragraph article element, which may be main text or boilerplate."""
        kind = self._random.choice(
            "h2 h3 pre blockquote figure ul ol dl table inset inset".split()
        )
        if kind == "inset":
            return self._random.choice(
                [self._advert, self._share, self._form, self._teasers]
            )()
        if kind == "table":
            rows = (
                "".join(self._tag("td", self._kept(1, 4)) for _ in range(2))
                for _ in range(2)
            )
            return self._tag(kind, "".join(self._tag("tr", row) for row in rows))
        child_tags = {
            "blockquote": "p",
            "figure": "figcaption",
            "ul": "li",
            "ol": "li",
            "dl": "dd",
        }
        if kind not in child_tags or self._chance(0.1):
            return self._tag(kind, self._kept(1, 15))
        num_items = (
            self._random.randint(1, 4) if child_tags[kind] in ("li", "dd") else 1
        )
        items = (
            self._tag(child_tags[kind], self._kept(1, 25)) for _ in range(num_items)
        )
        return self._tag(kind, "".join(items))

    def _header(self) -> str:
        site_name = self._link() if self._chance(0.7) else self._phrase(1, 3)
        logo = self._tag(self._random.choice(["h1", "div", "p"]), site_name)
        return self._part("header", logo + self._some(self._blurb, self._menu))

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _share(self) -> str:
        return self._part("meta", self._links(2))

    def _notice(self) -> str:
        button = self._tag("button", self._phrase(1, 2)) * self._chance(0.5)
        return self._part("notice", self._blurb() + button)

    def _advert(self) -> str:
        return self._part(
            "advert", self._blurb() if self._chance(0.6) else self._link(10)
        )

    def _form(self) -> str:
        fields = f"<label>{self._phrase(1, 4)}</label><input><button>{self._phrase(1, 2)}</button>"
        return self._part("form", self._some(self._blurb) + fields)

    def _teasers(self) -> str:
        tag = (
            "article"
            if self._chance(self._tag_rate / 2)
            else f"div class={self._name()}"
        )
        teasers = (
            self._tag(tag, self._tag("h3", self._link(8)) + self._blurb())
            for _ in range(2)
        )
        items_html = "".join(teasers) if self._chance(0.5) else self._links(9)
        return self._part("sidebar", self._some(self._title) + items_html)

    def _sidebar(self) -> str:
        content = self._some(
            self._title, self._blurb, self._blurb, self._teasers, self._advert
        )
        return self._part("sidebar", content)

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._tag_rate else "div"]
        )
        tag += (
            f" class={'comment' if self._chance(self._name_rate / 2) else self._name()}"
        )
        body_tag = self._random.choice(
            ["p", "p", "div class=content" if self._name_rate else "div"]
        )
        has_author = self._chance(0.7)
        comments = (
            self._tag("div", self._phrase(1, 3)) * has_author
            + self._tag(body_tag, self._phrase(3, 90))
            for _ in range(self._random.randint(1, 4))
        )
        items_html = "".join(self._tag(tag, comment) for comment in comments)
        return self._part("comments", self._some(self._title) + items_html)

    def _footer(self) -> str:
        notice = self._random.choice(["&copy; ", ""]) + self._phrase(2, 25)
        return self._part("footer", self._some(self._blurb, self._menu) + notice)

    def _title(self) -> str:
        return self._tag(self._random.choice(["h2", "h3", "h4"]), self._phrase(1, 4))

    def _blurb(self) -> str:
        text = self._phrase(4, 60)
        return self._tag("p", text) if self._chance(0.6) else text

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 5))]
        if self._chance(0.6):
            return self._tag("ul", "<li>".join(["", *links]))
        return " | ".join(links)

    def _link(self, max_words: int = 3) -> str:
        return self._tag("a href=/page", self._phrase(1, max_words))

    def _part(self, purpose: str, content: str) -> str:
        if purpose in _SEMANTIC_TAGS and self._chance(self._tag_rate):
            return self._tag(_SEMANTIC_TAGS[purpose], content)
        if self._chance(self._name_rate):
            tag = "section" if self._chance(self._tag_rate / 3) else "div"
            class_name = self._random.choice(PURPOSE_KEYWORDS[purpose].split())
            return self._tag(f"{tag} class={class_name}", content)
        return self._div(content)

    def _div(self, content: str) -> str:
        return self._tag(
            f"div class={self._name()}" if self._chance(0.8) else "div", content
        )

    def _kept(self, min_words: int, max_words: int) -> str:
        """Generate a phrase and record it as main text. The returned HTML may contain a link."""
        text = self._phrase(min_words, max_words)
        self._main_text.append(text)
        first, _, rest = text.partition(" ")
        return (
            f"<a href=/page>{first}</a> {rest}" if rest and self._chance(0.15) else text
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        num_words = round(
            min_words + (max_words - min_words) * self._random.random() ** 2
        )
        return " ".join(
            self._random.choices(self._words, k=num_words)
        ) + "." * self._chance(max_words / 100)

    def _name(self) -> str:
        return f"x{self._random.randrange(1000)}"

    def _some(self, *builders) -> str:
        return "".join(build() for build in builders if self._chance(0.55))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _text(self) -> str:
        return BLOCK_SEPARATOR.join(self._main_text)

    @staticmethod
    def _tag(start_tag: str, content: str) -> str:
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"
