"""Parse an HTML page into a list of text runs and an element tree, with a hash for each subtree.

The parser tolerates malformed HTML: missing end tags are inferred, unmatched end tags are ignored, and the page may
be truncated anywhere. Parsing takes linear time and uses no recursion, so nesting depth is unlimited.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

_TAG_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<unseen>script|style|textarea|title)[\s/>].*?(?:</(?P=unseen)\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)

# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_LINE_BREAK_TAGS = frozenset({"br", "hr"})
# Void and formatting-only elements, which are omitted from the tree.
_TRANSPARENT_TAGS = frozenset(
    "area b base big col em embed font i img input link meta param s small source strong sub sup track tt u wbr".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "head": BLOCK_TAGS,
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}


@dataclass(eq=False)
class Element:
    """An HTML element spanning the text runs from ``start`` to ``end``. Its statistics cover the whole subtree."""

    tag: str
    attributes: str
    parent: "Element | None"
    start: int
    end: int = 0
    digest: int = 0
    characters: int = 0
    link_characters: int = 0
    links: int = 0
    has_blocks: bool = False
    has_headline: bool = False
    has_main: bool = False
    # Text and subtree hashes of the direct children, buffered until the element is closed.
    content: list[str] = field(default_factory=list)

    def holds(self, other: "Element") -> bool:
        return self.start <= other.start and other.end <= self.end


def text_hash(text: str) -> int:
    """Return a hash of the text that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


class ParsedPage:
    """A parsed HTML page.

    ``runs`` holds the text runs in document order, with None between blocks. ``elements`` is in pre-order.
    A subtree's hash covers its tags and text. Attributes are excluded because they vary within a template.
    """

    def __init__(self, source: str):
        self.runs: list[str | None] = []
        self.root = self._current = Element("", "", None, 0)
        self.elements = [self.root]
        self._open_tags = Counter()
        self._open_blocks = [""]

        leading_text, *parts = _TAG_PATTERN.split(source.removeprefix("\ufeff"))
        self._add_text(leading_text)
        for is_end_tag, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if tag and (tag := tag.lower()) not in _TRANSPARENT_TAGS:
                if tag in _LINE_BREAK_TAGS:
                    self.runs.append(None)
                elif not is_end_tag:
                    self._open(tag, attributes)
                elif self._open_tags[tag]:
                    self._close_through(tag)
            if text:
                self._add_text(text)
        self._close_through("")

    def _add_text(self, raw_text: str) -> None:
        text = (
            html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self.runs.append(text)
        if text := text.strip():
            self._current.content.append(text)
            self._current.characters += len(text)

    def _open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open_blocks[-1], ()):
                self._close_through(self._open_blocks[-1])
            self.runs.append(None)
            self._open_blocks.append(tag)
        elif attributes.endswith("/") and tag != "a":
            return
        self._current = Element(tag, attributes, self._current, len(self.runs))
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def _close_through(self, tag: str) -> None:
        while self._close().tag != tag:
            pass

    def _close(self) -> Element:
        element = self._current
        parent = self._current.parent
        element.end = len(self.runs)
        element.digest = text_hash("\n".join([element.tag, *element.content]))
        element.content.clear()
        element.has_headline |= element.tag == "h1"
        element.has_main |= element.tag == "main"
        if element.tag == "a" and "href" in element.attributes.lower():
            element.links, element.link_characters = 1, element.characters
        if element.tag in BLOCK_TAGS:
            self.runs.append(None)
            self._open_blocks.pop()
        if parent and element.characters:
            parent.content.append(str(element.digest))
            parent.characters += element.characters
            parent.link_characters += element.link_characters
            parent.links += element.links
            parent.has_blocks |= element.has_blocks or element.tag in BLOCK_TAGS
            parent.has_headline |= element.has_headline
            parent.has_main |= element.has_main
        self._open_tags[element.tag] -= 1
        self._current = parent
        return element
