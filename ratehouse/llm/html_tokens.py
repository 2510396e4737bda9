"""Parse HTML into a well-nested tree of block elements and text, tolerating malformed markup."""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

TEXT_TAG = "#text"
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that start a new text block. All others, except custom elements, are treated as inline.
BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside audio blockquote button canvas caption center dd details dialog div dl "
    "dt fieldset figcaption figure footer form header hgroup hr label legend li main menu nav "
    "object ol p pre search section select summary table tbody td tfoot th thead tr ul "
    "video".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
# Elements nested beyond this depth become siblings of their parent, as in browsers.
MAX_DEPTH = 100

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])
      (?:[^>]*+(?<=/)>|.*?(?:</\1[^>]*+>|\Z))
    | <[!?][^>]*+>?
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Eight digits already exceed the Unicode range, and int() rejects inputs with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """A block element, or a text node if its tag is ``TEXT_TAG``."""

    tag: str
    label: str  # tag name plus the tokens from its class, id and role attributes
    children: list["Element"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0

    def walk(self) -> Iterator["Element"]:
        """Yield this element and its descendants in document order."""
        stack = [self]
        while stack:
            yield (element := stack.pop())
            stack += reversed(element.children)


def parse_page(page: str) -> Element:
    """Parse a page into a tree of non-empty blocks, omitting scripts, styles, comments and hidden text."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        builder.add_text(page[position : markup.start()])
        position = markup.end()
        if markup[3] and markup[2]:
            builder.end(markup[3].lower())
        elif markup[3]:
            builder.start(markup[3].lower(), markup[4])
    builder.add_text(page[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Element("html", "html")]
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_line_break = False
        self._hidden_inline: list[str] = []

    def add_text(self, raw: str) -> None:
        if raw and not self._hidden_inline:
            text = (
                html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            self._link_chars += self._in_link and len(text.strip())
            self._after_line_break &= raw.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or "-" in tag:
            self._end_block()
            implied_end_tags = IMPLIED_END_TAGS.get(tag, ())
            while (
                (open_tag := self._open[-1].tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in implied_end_tags
            ):
                self._close()
            if tag != "hr":
                element = Element(tag, _build_label(tag, attributes))
                if not _is_hidden(attributes):
                    self._parent().children.append(element)
                self._open.append(element)
        elif tag == "br" and self._after_line_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_line_break = True
        elif tag in self._hidden_inline or (
            tag in ("span", "a") and _is_hidden(attributes)
        ):
            self._hidden_inline.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or "-" in tag:
            self._end_block()
            open_tags = [element.tag for element in self._open[:-MAX_DEPTH:-1]]
            for _ in range(open_tags.index(tag) + 1 if tag in open_tags else 0):
                self._close()
            self._in_link &= tag in HEADING_TAGS
        elif tag in self._hidden_inline:
            self._hidden_inline.remove(tag)
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Element:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return self._open[0]

    def _parent(self) -> Element:
        return self._open[min(len(self._open) - 1, MAX_DEPTH)]

    def _close(self) -> None:
        element = self._open.pop()
        if not element.children and self._parent().children[-1:] == [element]:
            self._parent().children.pop()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._parent().children.append(
                Element(TEXT_TAG, TEXT_TAG, [], text, self._link_chars)
            )
        self._pieces, self._link_chars, self._hidden_inline = [], 0, []


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }


def _build_label(tag: str, raw_attrs: str) -> str:
    if not raw_attrs:
        return tag
    attributes = _parse_attributes(raw_attrs)
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    return ".".join(
        [tag, *sorted({part.lower() for part in _NAME_PART_PATTERN.findall(names)})]
    )


def _is_hidden(raw_attrs: str) -> bool:
    raw_attrs = raw_attrs.lower()
    if "hidden" not in raw_attrs and "none" not in raw_attrs:
        return False
    attributes = _parse_attributes(raw_attrs)
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
