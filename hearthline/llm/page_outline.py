"""Extract the structure of a single HTML page: its subtrees, main article and boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from xxhash import xxh64_intdigest

from hearthline.llm.html_tree import Block, Element, parse

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)

SUBTREE_TYPE = pa.struct(
    [
        ("hash", pa.int64()),
        ("is_prose", pa.bool_()),
        ("first", pa.int32()),
        ("last", pa.int32()),
    ]
)
OUTLINE_TYPE = pa.struct(
    [
        ("blocks", pa.list_(pa.string())),
        ("subtrees", pa.list_(SUBTREE_TYPE)),
        ("marked", pa.list_(pa.int32())),
        ("declares_article", pa.bool_()),
        ("content_hash", pa.int64()),
    ]
)


def outline(html: str) -> tuple:
    """Parse a page and return the fields of ``OUTLINE_TYPE``.

    ``marked`` holds the indices of blocks that the markup identifies as boilerplate. ``is_prose``
    is true for subtrees that contain article body text; these hash differently from identical
    subtrees elsewhere. Duplicates of an article have the same ``content_hash``.
    """
    elements, blocks = parse(html)
    boilerplate = _find_boilerplate(elements)
    declared_article = _find_article_by_markup(elements, blocks, boilerplate)
    article = declared_article or _find_densest_element(elements, blocks, boilerplate)
    article_range = range(article.first, article.stop)
    boilerplate_indices = [
        i
        for i, block in enumerate(blocks)
        if block.element in boilerplate
        or i not in article_range
        and (declared_article or block.is_link)
    ]

    body_indices = set(article_range).difference(boilerplate_indices)
    longest_idx = max(body_indices, key=lambda i: len(blocks[i].text), default=None)
    prose_tags = (
        PROSE_TAGS | {article.tag, blocks[longest_idx].element.tag}
        if body_indices
        else ()
    )
    is_prose = (
        i in body_indices and block.element.tag in prose_tags
        for i, block in enumerate(blocks)
    )
    prose_prefix_sums = list(accumulate(is_prose, initial=0))
    subtrees = []
    for element in elements:
        if element.first < element.stop:
            has_prose = (
                prose_prefix_sums[element.stop] > prose_prefix_sums[element.first]
            )
            subtree_hash = _hash(element.digest.digest(), has_prose)
            subtrees.append((subtree_hash, has_prose, element.first, element.stop - 1))

    texts = [block.text for block in blocks]
    content = [texts[i] for i in sorted(body_indices)] if declared_article else texts
    return (
        texts,
        subtrees,
        boilerplate_indices,
        bool(declared_article),
        _hash("\n".join(content).encode()),
    )


def _hash(data: bytes, seed: int = 0) -> int:
    return xxh64_intdigest(data, seed) - 2**63


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _find_boilerplate(elements: list[Element]) -> set[Element]:
    """Return the elements marked as boilerplate by tag, role, class or id, and their descendants.

    A form, or a class such as ``with-sidebar``, may wrap a whole page, so these weaker signals are
    ignored on elements that contain the headline, the main region or the page's first article.
    """
    articles = [element for element in elements if element.tag == "article"]
    landmarks = [e for e in elements if e.tag in ("body", "h1") or _is_main(e)]
    wrappers = _with_ancestors(landmarks + articles[:1])
    boilerplate, content_elements = set(), set()
    for element in elements:
        tag, attributes = element.tag, element.attributes
        if element.parent in content_elements or tag == "article" or _is_main(element):
            content_elements.add(element)
        if element.parent in boilerplate or tag in BOILERPLATE_TAGS:
            boilerplate.add(element)
        elif attributes or tag in ("form", "header"):
            class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
            is_wrapper = element in wrappers
            tokens = (
                class_and_id.split()
                if is_wrapper
                else re.findall("[a-z]+", class_and_id)
            )
            if (
                not BOILERPLATE_KEYWORDS.isdisjoint(tokens)
                or attributes.get("role") in BOILERPLATE_ROLES
                or ("header" in (tag, *tokens) and element not in content_elements)
                or (tag == "form" and not is_wrapper)
            ):
                boilerplate.add(element)
    return boilerplate


def _find_article_by_markup(
    elements: list[Element], blocks: list[Block], boilerplate: set[Element]
) -> Element | None:
    """Return the ``article`` with the headline, else the longest one, else the main region."""
    text_offsets = list(accumulate((len(block.text) for block in blocks), initial=0))
    headline_ancestors = _with_ancestors(
        element for element in elements if element.tag == "h1"
    )

    def rank_key(element: Element) -> tuple[bool, bool, int]:
        text_length = text_offsets[element.stop] - text_offsets[element.first]
        return element.tag == "article", element in headline_ancestors, text_length

    candidates = (e for e in elements if e.tag == "article" or _is_main(e))
    return max(
        (e for e in candidates if e not in boilerplate), key=rank_key, default=None
    )


def _find_densest_element(
    elements: list[Element], blocks: list[Block], boilerplate: set[Element]
) -> Element:
    """Infer the article as the element whose direct paragraphs contain the most text."""
    text_lengths = Counter()
    for text, element, is_link in blocks:
        if element not in boilerplate and not is_link:
            text_lengths[
                element.parent if element.tag in PROSE_TAGS else element
            ] += len(text)
    return max(text_lengths, key=text_lengths.get, default=elements[0])
