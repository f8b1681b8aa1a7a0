"""HTML-to-line parsing using the standard library's event-based parser, without building a DOM."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset("article body center div main section td".split())
BLOCK_TAGS = (
    BOILERPLATE_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
        "hr li ol p pre summary table th tr ul".split()
    )
)
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block element spanning lines `start` (inclusive) to `stop` (exclusive)."""

    tag: str
    classes: str
    parent: "Element | None"
    is_furniture: bool
    start: int
    stop: int = 0


@dataclass(slots=True)
class Line:
    """A block's text, with the tag count since the previous line and the link character count."""

    text: str
    tags: int
    link_chars: int
    element: Element


class LineParser(HTMLParser):
    """Parses a page into `lines` and `elements`, tolerating unmatched and missing end tags."""

    def __init__(self, html: str):
        super().__init__()
        self.lines: list[Line] = []
        self.elements = [Element("body", "", None, False, 0)]
        self._block = self.elements[0]
        self._open: list[tuple[str, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._link_chars = self._hiding = 0
        self.feed(html)
        self.close()
        while self._open:
            self._pop()
        self._end_line()
        self._block.stop = len(self.lines)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._hiding:
            self._end_line()
            if tag != "br" and self._block.tag == "p":
                self._close("p")
        while self._open and self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        self._tags += 1
        if tag not in VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in BLOCK_TAGS and not self._hiding:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_html_declaration(self, i: int) -> int:
        """Skip `<![...>` sections as browsers do. The base class raises an error on most of them."""
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def _push(self, tag: str, attrs: dict[str, str]) -> None:
        is_boilerplate = tag in BOILERPLATE_TAGS or _has_boilerplate_name(tag, attrs)
        hides_text = (
            tag in IGNORED_TAGS
            or _is_hidden(attrs)
            or (is_boilerplate and tag not in BLOCK_TAGS)
        )
        self._open.append((tag, hides_text))
        self._open_tags[tag] += 1
        self._hiding += hides_text
        if tag in BLOCK_TAGS:
            classes = attrs.get("class", "")
            self._block = Element(
                tag, classes, self._block, is_boilerplate, len(self.lines)
            )
            self.elements.append(self._block)

    def _close(self, tag: str) -> None:
        while self._pop() != tag:
            pass

    def _pop(self) -> str:
        tag, hides_text = self._open.pop()
        if tag in BLOCK_TAGS:
            if not self._hiding:
                self._end_line()
            self._block.stop, self._block = len(self.lines), self._block.parent
        self._open_tags[tag] -= 1
        self._hiding -= hides_text
        return tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(Line(text, self._tags, self._link_chars, self._block))
            self._tags = 0
        self._pieces, self._link_chars = [], 0


def _has_boilerplate_name(tag: str, attrs: dict[str, str]) -> bool:
    if not attrs or tag in ("html", "body", "main"):
        return False
    # Only check container and list ids; heading and paragraph ids are often derived from their text.
    element_id = (
        attrs.get("id", "") if tag in CONTAINER_TAGS or tag in ("ul", "ol") else ""
    )
    names = f"{attrs.get('class', '')} {attrs.get('role', '')} {element_id}"
    return not BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, NAME_TOKEN_PATTERN.findall(names))
    )


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or (
        "style" in attrs and bool(HIDDEN_STYLE_PATTERN.search(attrs["style"]))
    )
