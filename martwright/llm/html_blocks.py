"""Parse possibly malformed HTML into text blocks linked to their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new text block. All others are treated as inline.
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Void elements and document-level wrappers.
UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Elements whose content is not readable page text.
SKIPPED_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the elements it implicitly closes and the containers that bound the search.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Boilerplate indicators: tags, and keywords in a role, class or id attribute.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# A keyword after one of these, as in "has-sidebar", is a modifier and does not mark boilerplate.
QUALIFIERS = frozenset("category has no tag with".split())

TAG_START = re.compile(r"<[A-Za-z/!]")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

DEFAULT_ATTR_FEATURES = [], False, False, False


@dataclass(eq=False)
class Element:
    """A block-level element, with statistics aggregated over the text blocks in its subtree."""

    parent: "Element | None"
    tag: str
    name: str = ""
    is_furniture: bool = False
    in_article: bool = False
    n_blocks: int = 0
    n_chars: int = 0
    has_headline: bool = False


@dataclass(frozen=True)
class Block:
    """Whitespace-normalized text between block-level tags, with its link character count."""

    element: Element
    text: str
    link_chars: int


@dataclass(frozen=True)
class _OpenTag:
    tag: str
    element: Element
    is_unread: bool
    is_link: bool


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's block-level elements in preorder (root first) and its text blocks."""
    if truncated_tag := TAG_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    parser = _BlockParser()
    # Some HTMLParser versions raise on marked sections, which browsers treat as comments.
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.n_blocks += element.n_blocks
        element.parent.n_chars += element.n_chars
        element.parent.has_headline |= element.has_headline
    return parser.elements, parser.blocks


def _extract_attr_features(
    attrs: list[tuple[str, str | None]],
) -> tuple[list[str], bool, bool, bool]:
    """Return an element's role, class and id words, plus its boilerplate, hidden and link flags."""
    attributes = {key: value or "" for key, value in attrs}
    labels = " ".join(attributes.get(key, "") for key in ("role", "class", "id"))
    words = [word.lower() for word in NAME_WORD.findall(labels)]
    unqualified = (
        word for prev, word in zip(["", *words], words) if prev not in QUALIFIERS
    )
    is_hidden = "hidden" in attributes or bool(
        INVISIBLE_STYLE.search(attributes.get("style", ""))
    )
    return (
        words,
        not BOILERPLATE_WORDS.isdisjoint(unqualified),
        is_hidden,
        "href" in attributes,
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element(None, "body")]
        self.blocks: list[Block] = []
        self._open = [_OpenTag("body", self.elements[0], False, False)]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNTRACKED_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        words, has_boilerplate_word, is_hidden, is_link = (
            _extract_attr_features(attrs) if attrs else DEFAULT_ATTR_FEATURES
        )
        if tag in BLOCK_TAGS:
            self.end_block()
            self._end_implied(tag)
        parent = self._open[-1]
        element = (
            self._new_element(tag, words, has_boilerplate_word)
            if tag in BLOCK_TAGS
            else parent.element
        )
        is_inline_boilerplate = has_boilerplate_word and tag not in BLOCK_TAGS
        is_skipped = (
            parent.is_unread
            or tag in SKIPPED_CONTENT_TAGS
            or is_hidden
            or is_inline_boilerplate
        )
        self._open.append(_OpenTag(tag, element, is_skipped, parent.is_link or is_link))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self.end_block()
        if not self._open_counts[tag]:
            return
        while True:
            if self._open[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].is_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1].element
            element.n_blocks += 1
            element.n_chars += len(text)
            self.blocks.append(Block(element, text, min(self._link_chars, len(text))))
        self._pieces, self._link_chars = [], 0

    def _new_element(
        self, tag: str, words: list[str], has_boilerplate_word: bool
    ) -> Element:
        parent = self._open[-1].element
        in_article = parent.in_article or tag == "article"
        is_header = tag == "header" or words in (["header"], ["site", "header"])
        is_boilerplate = (
            has_boilerplate_word
            or tag in BOILERPLATE_TAGS
            or (is_header and not in_article)
        )
        element = Element(parent, tag, " ".join(words), is_boilerplate, in_article)
        element.has_headline = tag in ("h1", "main")
        self.elements.append(element)
        return element

    def _end_implied(self, tag: str) -> None:
        if self._open_counts["p"] and not self._open[-1].is_unread:
            self.handle_endtag("p")
        tags_to_close, containers = IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_counts[other] for other in tags_to_close):
            nearest = next(
                o.tag
                for o in reversed(self._open)
                if o.tag in tags_to_close | containers
            )
            if nearest in tags_to_close:
                self.handle_endtag(nearest)
