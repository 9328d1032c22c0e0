"""Split an HTML page into leaf text blocks and extract features for each block."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Inline elements. All other elements start and end a block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt"
    " ruby s samp small span strike strong sub sup time tt u var wbr".split()
)

# Elements whose content is not rendered as text.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script select style svg template textarea title"
    " video".split()
)

# Elements that contain a single paragraph, never a whole article.
_PARAGRAPH_TAGS = frozenset("dd dt h1 h2 h3 h4 h5 h6 li p".split())

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "head": {"body"},
}

# Tag names and keywords in class, id and role attributes that hint at an element's purpose.
_HINT_WORDS = {
    "content": "article articlebody content entry main post story",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar topbar",
    "header": "header masthead",
    "footer": "colophon contentinfo copyright foot footer",
    "side": "aside complementary popular rail recommended related share side sidebar social widget",
    "notice": "alert banner consent cookie cookies dialog gdpr modal newsletter notice popup",
    "advert": "ad ads advert advertisement adverts promo sponsor sponsored",
    "form": "button fieldset form label login search signup subscribe",
    "comment": "comment commentlist comments discussion feedback replies reply respond responses",
}
_HINT_BY_WORD = {
    word: hint for hint, words in _HINT_WORDS.items() for word in words.split()
}
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,}")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """A block-level element, with statistics aggregated over its subtree."""

    tag: str
    parent: Element | None
    hidden: bool = False
    hints: frozenset[str] = frozenset()
    inner_hints: frozenset[str] = frozenset()
    tags: frozenset[str] = frozenset()
    characters: int = 0
    link_characters: int = 0
    paragraph_characters: int = 0
    holds_headline: bool = False
    in_densest: bool = False


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    element: Element
    link_characters: int


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("root", None)]
        self.blocks = []
        self._current = self.elements[0]
        self._open = Counter()
        self._parts = []
        self._link_characters = 0
        self._in_link = False
        self._skipped_tag, self._skip_depth = None, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr_map = {name: value or "" for name, value in attrs}
        hidden = bool(attr_map) and tag not in ("html", "body") and _is_hidden(attr_map)
        if self._skip_depth:
            self._skip_depth += tag == self._skipped_tag
        elif tag in _VOID_TAGS:
            self._parts.append(" " * (tag in ("br", "hr")))
        elif tag in _NON_RENDERED_TAGS or (hidden and tag in _INLINE_TAGS):
            self._skipped_tag, self._skip_depth = tag, 1
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a"
        else:
            self.end_block()
            while self._current.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
                self._current.tag, ()
            ):
                self._close()
            hidden |= self._current.hidden
            self._current = Element(
                tag, self._current, hidden, _extract_hints(tag, attr_map)
            )
            self._open[tag] += 1
            self.elements.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        if self._skip_depth:
            self._skip_depth -= tag == self._skipped_tag
        elif tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self.end_block()
            self._in_link = False
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._skip_depth and not self._current.hidden:
            self._parts.append(data)
            self._link_characters += len(data.strip()) * self._in_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, self._current, min(self._link_characters, len(text)))
            )
        self._parts, self._link_characters = [], 0

    def _close(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open[tag] -= 1
        return tag


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )


def _extract_hints(tag: str, attrs: dict[str, str]) -> frozenset[str]:
    names = " ".join(attrs[name] for name in ("class", "id", "role") if name in attrs)
    words = (
        []
        if tag in ("html", "body")
        else [tag, *map(str.lower, _NAME_PART_PATTERN.findall(names))]
    )
    hints = frozenset(_HINT_BY_WORD[word] for word in words if word in _HINT_BY_WORD)
    return hints - {"content"} or hints


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return visible text blocks in document order, decoding entities and collapsing whitespace."""
    parser = _BlockParser()
    # HTMLParser can raise on an overlong numeric character reference or an unknown marked section.
    # Match browsers by treating them as a replacement character and a comment, respectively.
    parser.feed(
        _OVERLONG_CHAR_REF_PATTERN.sub("&#65533", html or "").replace("<![", "<! [")
    )
    parser.close()
    parser.end_block()
    _annotate_tree(parser.elements, parser.blocks)
    return parser.blocks


def _annotate_tree(elements: list[Element], blocks: list[Block]) -> None:
    """Aggregate text statistics bottom-up, then propagate tags and hints top-down."""
    for block in blocks:
        element, non_link_chars = block.element, len(block.text) - block.link_characters
        element.characters += len(block.text)
        element.link_characters += block.link_characters
        element.holds_headline |= element.tag == "h1"
        element.paragraph_characters += non_link_chars * (
            element.tag not in _PARAGRAPH_TAGS
        )
        (element.parent or element).paragraph_characters += non_link_chars
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.characters += element.characters
        parent.link_characters += element.link_characters
        parent.holds_headline |= element.holds_headline or element.tag == "main"
        parent.inner_hints |= element.inner_hints | element.hints
    for element in elements[1:]:
        parent = element.parent
        is_article_header = element.hints == {"header"} and "content" in parent.hints
        if is_article_header or _is_wrapper(element, elements[0]):
            element.hints &= {"content"}
        element.hints, element.tags = parent.hints | element.hints, parent.tags | {
            parent.tag
        }

    def text_density(element: Element) -> float:
        non_link_share = 1 - element.link_characters / (element.characters + 1)
        return (
            element.paragraph_characters
            * non_link_share**2
            * (1 + 2 * element.holds_headline)
        )

    densest = max(
        (el for el in reversed(elements) if el.hints <= {"content"}), key=text_density
    )
    densest.in_densest = True
    for element in elements[1:]:
        element.in_densest |= element.parent.in_densest


def _is_wrapper(element: Element, root: Element) -> bool:
    """Return whether an element wraps much of the page, so its hints describe only part of it."""
    has_multiple_sections = (
        len(element.inner_hints) > 1 and "comment" not in element.hints
    )
    return (
        element.tag not in ("aside", "footer", "header", "nav")
        and 3 * element.characters > root.characters
        and (element.holds_headline or has_multiple_sections)
    )


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the names of the active ancestor and text features for each block."""
    candidates = [
        block.element for block in blocks if block.element.hints <= {"content"}
    ]
    content_tagged = any(
        el.hints and (el.in_densest or el.tag == "h1") for el in candidates
    )
    headings = (el for el in candidates if el.tag in ("h1", "h2"))
    headline = max(
        headings, key=lambda el: (el.in_densest, el.tag == "h1"), default=None
    )
    container = headline
    while (
        container and container.parent and container.characters == headline.characters
    ):
        container = container.parent
    features, past_headline = [], headline is None
    for block in blocks:
        element, text_length = block.element, len(block.text)
        parent = element.parent or element
        past_headline |= element is headline
        zone = (
            f"{bool(element.hints)},{content_tagged}"
            if element.hints <= {"content"}
            else "other"
        )
        features.append(
            [
                f"zone={zone}",
                f"densest={element.in_densest},{zone}",
                f"beside_headline={container and container in (element, parent)},{zone}",
                f"past_headline={past_headline}",
                f"tag={element.tag}",
                *(f"ancestor={tag}" for tag in element.tags),
                *(f"hint={hint}" for hint in element.hints),
                f"length={min(text_length.bit_length() // 2, 4)}",
                f"links={-(-3 * block.link_characters // text_length)}",
                f"links_around={-(-4 * parent.link_characters // parent.characters)},{zone}",
                f"sentence={block.text[-1] in '.!?'}",
                f"copyright={'©' in block.text},{zone}",
            ]
        )
    return features


def get_edge_types(blocks: list[Block]) -> list[int]:
    """Return each block's relation to the previous one: 0 (other zone), 1 (sibling), 2 (neither)."""

    def get_edge_type(previous: Element, current: Element) -> int:
        if (previous.hints, previous.in_densest) != (current.hints, current.in_densest):
            return 0
        return 1 if {previous, previous.parent} & {current, current.parent} else 2

    elements = [block.element for block in blocks]
    return list(map(get_edge_type, elements[:1] + elements, elements))
