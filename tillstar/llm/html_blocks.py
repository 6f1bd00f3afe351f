"""Split an HTML page into leaf DOM blocks and extract features for each block."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by parsing and rendering behaviour.
_INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = set(
    "script style template title noscript svg iframe noembed noframes".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_PARAGRAPH_CLOSING_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote dd details div dl dt fieldset figure footer form header hr
    li main nav ol p pre section table td th tr ul""".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _PARAGRAPH_CLOSING_TAGS,
    "head": _PARAGRAPH_CLOSING_TAGS | {"body"},
    "li": {"li"},
    "option": {"option"},
    "tr": {"tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
}

# Keywords that indicate each page section, matched against tag names and class, id and role values.
SECTION_KEYWORDS = {
    "content": "article main content post entry story text body prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar",
    "header": "header masthead logo branding",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side widget rail complementary related recommended popular trending",
    "notice": "dialog notice cookie cookies consent gdpr alert modal popup overlay paywall",
    "advert": "ad ads advert adverts advertisement adsbygoogle banner promo sponsor sponsored",
    "form": "form button label select textarea search login signup subscribe newsletter",
    "comments": "comment comments reply replies respond responses discussion disqus",
    "extras": "share sharing social byline meta tags",
}
_SECTION_BY_KEYWORD = {
    word: section
    for section, words in SECTION_KEYWORDS.items()
    for word in words.split()
}
_BOILERPLATE_FEATURES = {
    f"part:{section}"
    for section in (*SECTION_KEYWORDS, "hidden")
    if section != "content"
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False)
class Element:
    tag: str
    parent: "Element | None"
    hints: frozenset[str] = frozenset()
    is_block: bool = True
    chars: int = 0
    prose: int = 0
    has_headline: bool = False
    features: frozenset[str] = frozenset()


@dataclass
class Block:
    """A span of text between block-level tags, with its enclosing ``element``."""

    text: str
    element: Element
    linked_chars: int


@dataclass(frozen=True)
class Page:
    """Each block's text, feature names and transition type from the previous block (``joined``)."""

    texts: list[str]
    features: list[list[str]]
    joined: list[int]


SIBLINGS, SAME_PART, NEW_PART = JOINS = range(3)


def parse_page(html: str | None) -> Page:
    """Parse ``html`` into renderable text blocks. Malformed markup is parsed best-effort."""
    parser = _BlockParser()
    parser.feed(_normalize_html(html or ""))
    parser.close()
    _add_element_features(parser.elements, parser.blocks)
    blocks = parser.blocks
    page_chars = parser.elements[0].chars
    page_features = frozenset().union(*{block.element.features for block in blocks})
    landmarks = page_features & {
        "in:article",
        "in:main",
        "part:content",
        "under_headline",
    }
    features, prose_position = [], "before_prose"
    for block in blocks:
        dom_features = block.element.features
        prose_position = "after_prose" if "in_prose" in dom_features else prose_position
        outside = [f"outside:{name}" for name in landmarks - dom_features]
        position = [] if "in_prose" in dom_features else [prose_position]
        features.append(
            [*dom_features, *outside, *position, *_text_features(block, page_chars)]
        )
    transitions = [
        _join(a.element, b.element) for a, b in zip(blocks[:1] + blocks, blocks)
    ]
    return Page([block.text for block in blocks], features, transitions)


def _normalize_html(html: str) -> str:
    """Rewrite marked sections and overlong numeric references, which ``HTMLParser`` rejects."""
    return _LONG_REFERENCE.sub(r"&#\1", html.replace("<![", "<!-["))


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("document", None)]
        self.blocks: list[Block] = []
        self._open = list(self.elements)
        self._open_blocks = list(self.elements)
        self._open_tags: Counter[str] = Counter()
        self._unshown = 0
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            return self.handle_data(" ")
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open_blocks[-1].tag, ()):
            self.handle_endtag(self._open_blocks[-1].tag)
        hints = _extract_section_hints(tag, dict(attrs))
        is_block = tag not in _INLINE_TAGS or not hints.isdisjoint(("advert", "hidden"))
        element = Element(
            tag,
            self._open_blocks[-1],
            hints,
            is_block and tag not in _NON_RENDERED_TAGS,
        )
        if element.is_block:
            self._end_block()
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1
            self._unshown += tag in _NON_RENDERED_TAGS
            if element.is_block:
                self.elements.append(element)
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.is_block:
                if tag in _INLINE_TAGS and element.tag != tag:
                    return
                self._end_block()
                self._open_blocks.pop()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            self._unshown -= element.tag in _NON_RENDERED_TAGS
            if element.tag == tag:
                return
        if tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._pieces.append(data)
            self._linked += len(data) if self._open_tags["a"] else 0

    def close(self) -> None:
        super().close()
        self._unshown = 0
        self._end_block()

    def _end_block(self) -> None:
        if self._pieces and not self._unshown:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._open_blocks[-1], min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0


def _extract_section_hints(tag: str, attrs: dict[str, str | None]) -> frozenset[str]:
    hints = (
        {_SECTION_BY_KEYWORD[tag]}
        if tag in _SECTION_BY_KEYWORD and tag not in ("body", "meta")
        else set()
    )
    if attrs and tag not in ("html", "body"):
        attr_text = " ".join(
            attrs.get(key) or "" for key in ("class", "id", "role", "itemprop")
        )
        words = map(str.lower, _NAME_WORD.findall(_STATE_CLASS.sub("", attr_text)))
        hints.update(
            _SECTION_BY_KEYWORD[word] for word in words if word in _SECTION_BY_KEYWORD
        )
        if "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style") or ""):
            hints.add("hidden")
    return frozenset(hints - {"content"} or hints)


def _add_element_features(elements: list[Element], blocks: list[Block]) -> None:
    """Set each element's own and inherited features in place. Parents must precede children."""
    for block in blocks:
        block.element.chars += len(block.text)
        block.element.has_headline |= block.element.tag == "h1"
        (block.element.parent or block.element).prose += (
            len(block.text) - block.linked_chars
        )
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.has_headline |= element.has_headline or element.tag == "main"
    root = elements[0]
    prose_container = max(elements, key=lambda element: element.prose)
    h1_parents = [element.parent for element in elements if element.tag == "h1"]
    headline_container = max(
        h1_parents, key=lambda element: element.chars, default=None
    )
    for element in elements:
        # An element with the headline and most of the text is a page wrapper, regardless of hints.
        is_wrapper = element.has_headline and 2 * element.chars > root.chars
        features = {
            f"part:{hint}"
            for hint in element.hints
            if hint == "content" or not is_wrapper
        }
        if element.tag in _PARAGRAPH_CLOSING_TAGS and not (
            is_wrapper and element.tag == "form"
        ):
            features.add(f"in:{element.tag}")
        if element is headline_container and element.tag not in ("body", "document"):
            features.add("under_headline")
        if element is prose_container:
            features.add("in_prose")
        inherited = element.parent.features if element.parent else frozenset()
        element.features = inherited if features <= inherited else inherited | features


def _text_features(block: Block, page_chars: int) -> list[str]:
    text, tag = block.text, block.element.tag
    flags = {
        "sentence": text[-1] in '.!?…。"”',
        "digits": not set(text[:80]).isdisjoint("0123456789"),
        "copyright": "©" in text,
        "separators": " | " in text or " · " in text or " » " in text,
    }
    features = [
        "any",
        f"tag:{tag}",
        f"length:{min(len(text).bit_length(), 10)}",
        f"share:{round(3 * len(text) / page_chars)}",
        f"links:{round(3 * block.linked_chars / len(text))}",
        *(name for name, present in flags.items() if present),
    ]
    # Prefix with the DOM context: text features matter little when markup identifies the section.
    dom_features = block.element.features
    context = "content" if "part:content" in dom_features else "elsewhere"
    context += "" if dom_features.isdisjoint(_BOILERPLATE_FEATURES) else "_aside"
    return [f"{context}:{feature}" for feature in features]


def _join(previous: Element, current: Element) -> int:
    if any(name.startswith("part:") for name in previous.features ^ current.features):
        return NEW_PART
    return SIBLINGS if previous.parent is current.parent else SAME_PART
