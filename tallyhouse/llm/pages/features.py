"""Feature extraction from each block's ancestors, text and position on the page."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from tallyhouse.llm.pages.blocks import Block, Element

# Maps each element purpose to the tags and the class, id and role keywords that indicate it.
# Whether a purpose predicts main text or boilerplate is learned during training.
PURPOSE_KEYWORDS = {
    "advert": "ad ads adsense advert advertisement advertising banner promo sponsor sponsored",
    "article": "article content entry main post story",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "footer": "colophon contentinfo copyright foot footer legal",
    "form": "button fieldset form label login newsletter search signup subscribe",
    "header": "header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toolbar",
    "meta": "byline meta share sharing social tags",
    "notice": "alert consent cookie cookies dialog gdpr modal notice notification overlay popup",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
}
_PURPOSE_BY_KEYWORD = {
    word: purpose
    for purpose, words in PURPOSE_KEYWORDS.items()
    for word in words.split()
}

# Ancestor tags that are used directly as features.
ANCESTOR_TAGS = frozenset(
    "article aside blockquote dl figure footer form header main nav ol section table ul".split()
)

# Relation types between consecutive blocks: same parent, related via a grandparent, or more distant.
NUM_RELATIONS = 3

_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Long keywords also match as substrings of compound names, such as `commentbox`.
_LONG_KEYWORD = re.compile(
    "|".join(sorted((w for w in _PURPOSE_BY_KEYWORD if len(w) > 5), reverse=True))
)


class BlockFeatures(NamedTuple):
    features: list[list[str]]  # Feature names for each block.
    relations: list[int]  # Each block's relation to the previous block.


def extract_features(blocks: list[Block], elements: list[Element]) -> BlockFeatures:
    if not blocks:
        return BlockFeatures([], [])
    landmarks = _PageLandmarks(blocks, elements)
    containers = [_container(block.element) for block in blocks]
    return BlockFeatures(
        [
            [*_text_features(block), *landmarks.features(i, block)]
            for i, block in enumerate(blocks)
        ],
        [NUM_RELATIONS - 1, *map(_relation, containers, containers[1:])],
    )


def _text_features(block: Block) -> tuple[str, ...]:
    return (
        "block",
        f"length:{min(len(block.text).bit_length(), 9)}",
        f"links:{round(block.link_share * 3)}",
        f"sentence:{block.text[-1] in '.!?。'}",
        f"copyright:{'©' in block.text}",
    )


def _container(element: Element) -> Element:
    return element.parent or element


def _relation(first: Element, second: Element) -> int:
    if first is second:
        return 0
    return 1 if {first, _container(first)} & {second, _container(second)} else 2


@lru_cache(maxsize=4096)
def _infer_purposes(tag: str, names: str) -> frozenset[str]:
    """Infer purposes from keywords. Any other purpose overrides `article`, as in `post-comments`."""
    words = [
        tag,
        *map(str.lower, _NAME_PART.findall(names)),
        *_LONG_KEYWORD.findall(names.lower()),
    ]
    purposes = frozenset(
        _PURPOSE_BY_KEYWORD[word] for word in words if word in _PURPOSE_BY_KEYWORD
    )
    return (
        frozenset() if tag in ("html", "body") else purposes - {"article"} or purposes
    )


class _PageLandmarks:
    """Locates a page's headline and its core, the container with the most non-link text."""

    def __init__(self, blocks: list[Block], elements: list[Element]):
        self._marks = self._inherited_marks(blocks, elements)
        self._plain = {
            element
            for element, features in self._marks.items()
            if not any(
                feature.startswith("for:") and feature != "for:article"
                for feature in features
            )
        }
        content_blocks = [
            (i, block) for i, block in enumerate(blocks) if block.element in self._plain
        ]
        article_blocks = [
            item
            for item in content_blocks
            if "for:article" in self._marks[item[1].element]
        ]
        self._has_article = bool(article_blocks)
        headline_indices = [
            i
            for i, block in article_blocks or content_blocks
            if block.element.tag == "h1"
        ]
        self._headline = min(
            headline_indices, key=lambda i: blocks[i].link_share, default=None
        )
        self._story = self._subtree(self._story_root(blocks), elements)
        non_link_chars: Counter[tuple[Element, str]] = Counter()
        for _, block in article_blocks or content_blocks or enumerate(blocks):
            group_key = _container(block.element), block.element.tag
            non_link_chars[group_key] += len(block.text) * (1 - block.link_share)
        self._core, self._core_tag = max(non_link_chars, key=non_link_chars.__getitem__)
        self._in_core = self._subtree(self._core, elements)
        self._alike = Counter(
            (element.parent, element.tag, element.names) for element in elements
        )

    def features(self, index: int, block: Block) -> Iterator[str]:
        element = block.element
        container = _container(block.element)
        yield from self._marks[element]
        yield f"tag:{element.tag}"
        yield f"plain:{element in self._plain}"
        if self._has_article and "for:article" not in self._marks[element]:
            yield "beside the article"
        core = "child" if container is self._core else str(element in self._in_core)
        story = "none" if self._headline is None else str(element in self._story)
        yield f"core:{core}"
        yield f"story:{story}"
        yield f"core:{core} story:{story}"
        yield f"core:{core} usual tag:{element.tag == self._core_tag} named:{bool(element.names)}"
        if self._headline is not None:
            yield f"headline:{(index > self._headline) - (index < self._headline)}"
        is_repeated = self._alike[container.parent, container.tag, container.names] > 1
        yield f"container:{container.tag} repeats:{is_repeated}"

    @staticmethod
    def _inherited_marks(
        blocks: list[Block], elements: list[Element]
    ) -> dict[Element, frozenset]:
        """Return each element's tag and purpose features, including those inherited from ancestors.

        A purpose is prefixed `around:` instead of `for:` if the element contains an unlinked `h1`
        or a `main`, as with a `with-sidebar` wrapper or a form around the whole page. Articles and
        site headers always use `for:`.
        """
        text_elements = [block.element for block in blocks if block.link_share < 1]
        wrappers = {element for element in text_elements if element.tag == "h1"}
        wrappers.update(element for element in elements if element.tag == "main")
        for element in reversed(elements):
            if element in wrappers:
                wrappers.add(_container(element))
        features = {elements[0]: frozenset()}
        for element in elements[1:]:
            inherited = features[element.parent]
            purposes = _infer_purposes(element.tag, element.names)
            own_features = (
                {f"in:{element.tag}"} if element.tag in ANCESTOR_TAGS else set()
            )
            for purpose in purposes:
                is_site_header = purpose == "header" and "for:article" not in inherited
                is_wrapper = (
                    element in wrappers and purpose != "article" and not is_site_header
                )
                own_features.add(
                    f"around:{purpose}" if is_wrapper else f"for:{purpose}"
                )
            features[element] = (
                inherited if own_features <= inherited else inherited | own_features
            )
        return features

    def _story_root(self, blocks: list[Block]) -> Element | None:
        """Return the lowest common ancestor of the headline and the first body text after it."""
        if self._headline is None:
            return None
        ancestors = set()
        element = blocks[self._headline].element
        while element:
            ancestors.add(element)
            element = element.parent
        for block in blocks[self._headline + 1 :]:
            in_header = "around:header" in self._marks[block.element]
            if (
                block.element in self._plain
                and block.link_share < 0.5
                and not in_header
            ):
                element = block.element
                while element not in ancestors:
                    element = element.parent
                return element
        return blocks[self._headline].element

    @staticmethod
    def _subtree(root: Element | None, elements: list[Element]) -> set[Element]:
        subtree = {root} if root else set()
        for element in elements:
            if element.parent in subtree:
                subtree.add(element)
        return subtree
