"""Parse a web page into a list of text blocks, each with its tag path."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from coverlens.session import register_module_by_value

register_module_by_value(__name__)

# Element categories, based on the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style
    svg template textarea title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The ids of these elements are generated from their titles for use as link anchors.
_ANCHOR_TARGET_TAGS = HEADING_TAGS | {"p", "section"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Keywords in class, id and role attributes that indicate boilerplate around the article.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe widget""".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Names such as 'has-sidebar' describe what accompanies an element, not the element itself.
_QUALIFIER = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_UNFINISHED_MARKUP = re.compile("<[a-zA-Z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the blocks from ``first`` (inclusive) to ``end`` (exclusive).

    ``path`` is the id of its root-to-leaf tag path, where each step is a tag plus its class tokens.
    ``furniture`` flags boilerplate identified by tag (a menu, footer, etc.), and ``suspect`` flags
    boilerplate suggested by class, id or role. ``promising`` is set on elements with an
    article-like name and on their descendants.
    """

    tag: str = ""
    parent: "Element | None" = None
    path: int = 0
    depth: int = 0
    furniture: bool = False
    suspect: bool = False
    promising: bool = False
    unseen: bool = False
    first: int = 0
    end: int = 0


class TextBlock(NamedTuple):
    """A run of text between block-level tags, with the number of characters inside links."""

    text: str
    linked: int
    element: Element


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


def _tokenize_names(names: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(_QUALIFIER.sub("", names))]


class _BlockParser(HTMLParser):
    """Parser that tracks open elements and, like a browser, tolerates missing or stray end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._open = [Element()]
        self._open_tags = Counter()
        self._container = self._open[0]
        self._paths: dict[tuple, int] = {}
        self._text: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not (
            self._open[-1].unseen and self._open[-1].tag not in _BLOCK_TAGS
        ):
            self._end_block()
            while (
                self._container.tag == "p"
                or self._container.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self._container.tag)
        if tag == "br":
            self._text.append(" ")
        elif tag not in _VOID_TAGS and (
            tag != "a" or any(name == "href" for name, _ in attrs)
        ):
            self._begin(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._end().tag != tag:
                continue
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._text.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, because the base class fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            super().close()
        self._end_block()
        for element in self._open:
            element.end = len(self.blocks)

    def _begin(self, tag: str, attrs: dict[str, str]) -> None:
        is_hidden = self._open[-1].unseen or tag in _INVISIBLE_TAGS
        classes = []
        names = {tag}
        if attrs and tag not in ("html", "body"):
            classes = _tokenize_names(attrs.get("class", ""))
            id_tokens = set(_tokenize_names(attrs.get("id", "")))
            is_anchor = (
                tag in _ANCHOR_TARGET_TAGS and not id_tokens <= _BOILERPLATE_WORDS
            )
            names.update(
                classes,
                _tokenize_names(attrs.get("role", "")),
                () if is_anchor else id_tokens,
            )
            is_hidden |= "hidden" in attrs or bool(
                _HIDDEN_STYLE.search(attrs.get("style", ""))
            )
        if tag in _BLOCK_TAGS:
            parent = self._container
            is_page_header = tag == "header" and not parent.promising
            self._container = element = Element(
                tag,
                parent,
                path=self._paths.setdefault(
                    (parent.path, tag, *classes), len(self._paths) + 1
                ),
                depth=parent.depth + 1,
                furniture=tag in _BOILERPLATE_TAGS or is_page_header,
                suspect=bool((names - {tag}) & _BOILERPLATE_WORDS),
                promising=parent.promising or bool(names & _ARTICLE_WORDS),
                unseen=is_hidden,
                first=len(self.blocks),
            )
        else:
            element = Element(tag, unseen=is_hidden)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._container:
            if not element.unseen:
                self._end_block()
            element.end, self._container = len(self.blocks), element.parent
        return element

    def _end_block(self) -> None:
        if self._container.unseen:
            return
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(
                TextBlock(text, min(self._linked, len(text)), self._container)
            )
        self._text, self._linked = [], 0
