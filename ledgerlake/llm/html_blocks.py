"""Parse possibly malformed HTML into text blocks, each with its path of block-level tags."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that end a block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
# Tags whose content is not rendered as prose.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
# Tags treated as having no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
# Tags with optional end tags, mapped to the tags they implicitly close and the containers that limit that scope.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Words in tag names, classes, ids and roles that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer form header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class TagPath:
    """A distinct sequence of tags and their class, id and role words from the root. Sibling paragraphs share a path."""

    parent: "TagPath | None"
    tag: str
    is_furniture: bool = False
    in_article: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block-level tags, with the number of characters inside links."""

    path: TagPath
    text: str
    link_chars: int


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return the page's tag paths, parents before children, and its visible blocks in document order."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return [parser.root, *parser.paths.values()], parser.blocks


@dataclass(slots=True)
class _Element:
    tag: str
    path: TagPath
    is_silent: bool = False
    in_link: bool = False


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = TagPath(None, "")
        self.paths: dict[tuple, TagPath] = {}
        self.blocks: list[Block] = []
        self._open = [_Element("", self.root)]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
            self._end_block()
        elif tag == "a":
            self.handle_endtag("a")
        attributes = {name: value or "" for name, value in attrs}
        identifiers = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        words = frozenset(
            word.lower() for word in _NAME_WORD_PATTERN.findall(identifiers)
        )
        is_boilerplate = tag in _BOILERPLATE_WORDS or not words.isdisjoint(
            _BOILERPLATE_WORDS
        )
        parent = self._open[-1]
        is_ignored = parent.is_silent or tag in _IGNORED_TAGS or "hidden" in attributes
        is_ignored = is_ignored or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        path = parent.path
        if tag in _BLOCK_TAGS:
            in_article = path.in_article or not {
                tag,
                attributes.get("role"),
            }.isdisjoint(("article", "main"))
            path = self.paths.setdefault(
                (path, tag, words), TagPath(path, tag, is_boilerplate, in_article)
            )
        else:
            is_ignored = is_ignored or is_boilerplate
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(
            _Element(
                tag,
                path,
                is_ignored,
                parent.in_link or tag == "a" and "href" in attributes,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if depth := self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,)):
            self._close_from(depth, tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_silent:
            self._pieces.append(data)
            self._link_chars += len(" ".join(data.split())) if element.in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unrecognized marked sections."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing, discarding any unterminated tag or comment at the end of the input."""
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._close_from(1, "html")
        self._end_block()

    def _end_implied(self, tag: str) -> None:
        for tags_to_close, containers in (
            _IMPLIED_END_TAGS.get(tag, ((), ())),
            (("p",), _IGNORED_TAGS),
        ):
            if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
                containers
            ):
                self._close_from(depth, tag)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_from(self, depth: int, tag: str) -> None:
        """Close the open elements at ``depth`` and deeper. A misnested formatting end tag does not close blocks."""
        if depth >= len(self._open):
            return
        target = self._open[depth]
        innermost = self._open[-1]
        if target.path is not innermost.path and not (
            tag in _BLOCK_TAGS or tag == "a" or target.is_silent
        ):
            return
        while len(self._open) > depth:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if self._open[-1].is_silent:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._open[-1].path, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0
