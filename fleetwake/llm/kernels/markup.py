"""Parse an HTML page into text blocks, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Elements whose content is not part of the page text.
_SKIPPED_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that do not break the flow of text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s"
    " samp small span strike strong sub sup time tt u var wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements implicitly closed by a sibling when their end tag is omitted.
_IMPLICITLY_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Elements that group blocks rather than form a single block.
_CONTAINER_TAGS = frozenset("article body div main section td".split())
# Tags and class, id or role keywords that mark main content and boilerplate.
_MAIN_TAGS = frozenset("article main".split())
_MAIN_KEYWORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form label menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog discussion footer masthead"
    " menu modal nav navbar navigation newsletter notice pager pagination popup promo related"
    " replies reply share side sidebar social sponsor sponsored subscribe widget".split()
)

# Text after the title is treated as the article above this page fraction or character count.
_FAIR_SHARE, _FAIR_CHARS = 0.2, 200
_BYLINE_BLOCKS = 1
# Weight of a single-block container's text in the score of the enclosing container.
_WRAPPED_WEIGHT = 0.75

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element with state inherited from its ancestors. Blocks are indexed in page order."""

    tag: str
    first_block: int
    end_block: int = 0
    in_link: bool = False
    in_heading: bool = False
    is_hidden: bool = False
    parent: "_Element | None" = None
    main: "_Element | None" = None
    furniture: "_Element | None" = None
    container: "_Element | None" = None

    @property
    def blocks(self) -> range:
        return range(self.first_block, self.end_block)


@dataclass(slots=True)
class _Block:
    place: _Element
    parts: list[str] = field(default_factory=list)
    n_link_chars: int = 0


class _BlockParser:
    def __init__(self):
        root = _Element("", 0)
        root.container = root
        self.open, self.n_open = [root], Counter()
        self.blocks = []
        self.is_in_block = False
        self.is_at_line_start = False
        self.title: _Element | None = None

    def read(self, page: str) -> None:
        position = 0
        while token := _TOKEN.search(page, position):
            self._text(page[position : token.start()])
            position = token.end()
            is_end_tag = token[1]
            tag = (token[2] or "").lower()
            attributes = token[3]
            if is_end_tag:
                self._end(tag)
            elif tag in _SKIPPED_TAGS and not attributes.endswith("/"):
                end_tag = re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE).search(
                    page, position
                )
                position = end_tag.end()
            elif tag and tag not in _SKIPPED_TAGS:
                self._start(tag, attributes)
        self._text(page[position:])
        for element in self.open:
            element.end_block = len(self.blocks)

    def _text(self, raw: str) -> None:
        element = self.open[-1]
        if not raw or element.is_hidden:
            return
        # No valid code point has this many digits, and thousands exceed Python's int parsing limit.
        text = html.unescape(re.sub(r"&#\d{20,};?", "�", raw)) if "&" in raw else raw
        if text.strip():
            self.is_at_line_start = False
        elif not self.is_in_block:
            return
        if not self.is_in_block:
            self.blocks.append(_Block(element))
            self.is_in_block = True
        self.blocks[-1].parts.append(text)
        if element.in_link:
            self.blocks[-1].n_link_chars += len("".join(text.split()))

    def _line_break(self) -> None:
        """Treat one line break as whitespace and two consecutive ones as the end of the block."""
        self.is_in_block &= not self.is_at_line_start
        self._text(" ")
        self.is_at_line_start = True

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end("p")
            while tag in _IMPLICITLY_CLOSED_BY.get(self.open[-1].tag, ()):
                self._end(self.open[-1].tag)
        if tag == "br":
            self._line_break()
        if tag in _VOID_TAGS:
            return
        parent = self.open[-1]
        element = _Element(tag, len(self.blocks), parent=parent)
        attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
        hints = (
            " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
            if attrs
            else ""
        )
        keywords = {word.lower() for word in _NAME_WORD.findall(hints)}
        is_header = (tag == "header" or "header" in keywords) and not parent.main
        is_boilerplate = (
            is_header
            or tag in _BOILERPLATE_TAGS
            or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
        )
        is_main = not is_boilerplate and (
            tag in _MAIN_TAGS or not keywords.isdisjoint(_MAIN_KEYWORDS)
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attrs)
        element.in_heading = parent.in_heading or tag in _HEADING_TAGS
        element.is_hidden = (
            parent.is_hidden
            or "hidden" in attrs
            or bool(_INVISIBLE.search(attrs.get("style", "")))
        )
        if tag not in ("html", "body"):
            element.main = element if is_main else parent.main
            element.furniture = element if is_boilerplate else parent.furniture
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        if tag == "h1" and (
            not self.title or (self.title.furniture and not element.furniture)
        ):
            self.title = element
        self.open.append(element)
        self.n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.is_in_block = False
        # An inline element's end tag never closes a block element that was opened inside it.
        while self.n_open[tag] and (
            tag not in _INLINE_TAGS or self.open[-1].tag in _INLINE_TAGS
        ):
            element = self.open.pop()
            element.end_block = len(self.blocks)
            self.n_open[element.tag] -= 1
            if element.tag == tag:
                break


def extract_text_blocks(page: str) -> list[dict]:
    """Return a page's visible blocks in order, each with its text and markup features."""
    parser = _BlockParser()
    parser.read(page)
    words = ["".join(block.parts).split() for block in parser.blocks]
    n_chars = [sum(map(len, block_words)) for block_words in words]
    non_link_chars = [
        total - block.n_link_chars for block, total in zip(parser.blocks, n_chars)
    ]

    # Some sites wrap the title and most of the page in a form or a class such as "with-sidebar".
    wrapper = parser.title.furniture if parser.title else None
    if wrapper and 2 * sum(
        non_link_chars[wrapper.first_block : wrapper.end_block]
    ) <= sum(non_link_chars):
        wrapper = None
    is_boilerplate = [
        block.place.furniture not in (None, wrapper) for block in parser.blocks
    ]
    densest = _find_densest_container(
        parser,
        [0 if skip else count for count, skip in zip(non_link_chars, is_boilerplate)],
    )
    densest_range = _block_range_with_title(densest, parser.title)
    main_range = _block_range_with_title(
        _find_main_ancestor(densest, parser.title), parser.title
    )
    return [
        {
            "text": " ".join(words[i]),
            "n_words": len(words[i]),
            "link_density": block.n_link_chars / n_chars[i],
            "is_heading": block.place.in_heading,
            "in_furniture": is_boilerplate[i],
            "in_main": i in main_range and not is_boilerplate[i],
            "in_densest": i in densest_range,
        }
        for i, block in enumerate(parser.blocks)
    ]


def _find_densest_container(
    parser: _BlockParser, char_counts: list[int]
) -> _Element | None:
    """Find the container with the most direct text, searching near the title when possible."""
    search_range = range(len(char_counts))
    title_container = None
    if title := parser.title:
        after_title = range(title.end_block, title.container.end_block)
        if sum(char_counts[i] for i in after_title) > min(
            _FAIR_SHARE * sum(char_counts), _FAIR_CHARS
        ):
            search_range = after_title
            title_container = (
                title.container
                if title.container.first_block == title.first_block
                else None
            )
        elif title.main and title.main.end_block > title.end_block:
            search_range = title.main.blocks
    scores = Counter()
    for i in search_range:
        ancestor = container = parser.blocks[i].place.container
        scores[container] += char_counts[i]
        while len(ancestor.blocks) == 1 and ancestor.parent:
            ancestor = ancestor.parent.container
        if ancestor is not container:
            scores[ancestor] += char_counts[i] * (
                1 if ancestor is title_container else _WRAPPED_WEIGHT
            )
    return max(
        +scores,
        key=lambda element: (scores[element], len(element.blocks)),
        default=None,
    )


def _find_main_ancestor(
    densest: _Element | None, title: _Element | None
) -> _Element | None:
    """Find the nearest main content element containing ``densest`` and, if possible, the title.

    Teasers and comments are often marked as articles too, and whole layouts as content.
    """
    closest = main = densest and densest.main
    while title and main and title.first_block not in main.blocks:
        main = main.parent.main
    return main or closest


def _block_range_with_title(element: _Element | None, title: _Element | None) -> range:
    """Return an element's block range, extended to include a title that closely precedes it."""
    if (
        element
        and title
        and 0 <= element.first_block - title.end_block <= _BYLINE_BLOCKS
    ):
        return range(title.first_block, element.end_block)
    return element.blocks if element else range(0)
