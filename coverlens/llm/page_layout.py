"""Derive priors for a page's blocks from its DOM structure, before their text is scored.

Class and id names are unreliable: 'content-sidebar-wrap' contains an article, and 'responses'
contains comments. Names therefore only adjust the prior slightly, and boilerplate names are
ignored on elements that wrap the article. Reader comments are detected by structure instead: a
series of similar sibling containers following the prose they reply to.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from coverlens.llm.page_blocks import HEADING_TAGS, TextBlock, Element
from coverlens.llm.ragged import lengths_to_offsets
from coverlens.session import register_module_by_value

register_module_by_value(__name__)

# Score multipliers for a path inside, respectively: a boilerplate tag (menu, footer, form); a
# reply; an element with a boilerplate name; an element with an article-like name; the headline's
# container; the page's main or article landmark.
_FURNITURE = 0.02
_REPLY = 0.1
_DOUBTED = 0.25
_PROMISING = 2.0
_HEADLINED = 3.0
_LANDMARK = 6.0

# Minimum number of characters for prose. A byline must be shorter than this.
_MIN_PROSE_LENGTH = 50
_MIN_REPLIES = 3
# An element with at least this fraction of its landmark's or page's text may be a wrapper.
_WRAPPER_THRESHOLD = 0.6

_CONTAINER_TAGS = frozenset("article div li section".split())
_SENTENCE_ENDS = tuple(".!?。！？")


class ElementContext(NamedTuple):
    """Structural context accumulated from an element and its ancestors.

    ``furniture`` counts the enclosing boilerplate elements, such as menus and footers. ``doubted``
    is the outermost element with a boilerplate name, and ``replies`` is the number of siblings in
    the enclosing group of replies.
    """

    furniture: int = 0
    doubted: Element | None = None
    replies: int = 0
    repeated: bool = False
    landmark: Element | None = None


class PageLayout:
    """The :class:`ElementContext` of every element on a page that contains a text block."""

    def __init__(self, blocks: Sequence[TextBlock]) -> None:
        self._blocks = blocks
        elements = _get_enclosing_elements(blocks)
        self._text = lengths_to_offsets(
            [len(block.text) - block.linked for block in blocks]
        )
        self._siblings: dict[tuple, list[Element]] = defaultdict(list)
        self._aside = {None: False}
        self._named = {None: False}
        for element in elements:
            self._siblings[self._kind(element)].append(element)
            is_aside = element.furniture and element.tag != "form"
            self._aside[element] = is_aside or self._aside[element.parent]
            self._named[element] = element.suspect or self._named[element.parent]
        self._prose = lengths_to_offsets(list(map(self._is_plain_prose, blocks)))
        headlines = (b.element for b in blocks if b.element.tag == "h1")
        self.headline = next((h1 for h1 in headlines if not self._aside[h1]), None)
        self.landmarks = self._landmarks(elements)
        self.standings = {elements[0]: ElementContext()}
        for element in elements[1:]:
            self.standings[element] = self._standing(
                element, self.standings[element.parent]
            )

    def prior(self, element: Element) -> float:
        """Return the score multiplier for an element's blocks."""
        boilerplate_depth, suspect, n_replies, _, landmark = self.standings[element]
        near_headline = self.headline and _contains(self.headline.parent, element)
        boost = max(1, _PROMISING * element.promising, _HEADLINED * bool(near_headline))
        # A path's score grows with the square root of its block count; cancel that for replies.
        reply_penalty = _REPLY / n_replies**0.5 if n_replies else 1
        boilerplate_penalty = _FURNITURE ** min(boilerplate_depth, 3) * (
            _DOUBTED if suspect else 1
        )
        return (_LANDMARK if landmark else boost) * reply_penalty * boilerplate_penalty

    def _kind(self, element: Element) -> tuple:
        """Return the key used to group structurally similar siblings."""
        return element.parent, element.path, self._is_signed(element)

    def _is_plain_prose(self, block: TextBlock) -> bool:
        text, link_chars, element = block
        is_excluded = (
            self._aside[element] or self._named[element] or element.tag in HEADING_TAGS
        )
        return len(text) - link_chars >= _MIN_PROSE_LENGTH and not is_excluded

    def _landmarks(self, elements: Sequence[Element]) -> list[Element]:
        """Return the page's ``<main>`` and primary ``<article>``, excluding teasers and replies."""
        candidates = [
            e for e in elements if e.tag in ("article", "main") and not self._aside[e]
        ]
        path_counts = Counter(element.path for element in candidates)
        articles = [element for element in candidates if element.tag == "article"]
        with_headline = [
            e for e in articles if self.headline and _contains(e, self.headline)
        ]
        standalone = [
            e
            for e in articles
            if path_counts[e.path] == 1
            and not (self._named[e] and self._prose[e.first])
        ]
        article = (
            with_headline[-1:] or sorted(standalone, key=self._length, reverse=True)[:1]
        )
        return [element for element in candidates if element.tag == "main"][
            :1
        ] + article

    def _standing(self, element: Element, parent_ctx: ElementContext) -> ElementContext:
        if element in self.landmarks:
            return ElementContext(landmark=element)
        siblings = self._siblings[self._kind(element)]
        is_repeated = element.tag in _CONTAINER_TAGS and len(siblings) >= _MIN_REPLIES
        is_boilerplate = (element.furniture or element.suspect) and not self._wraps(
            element, parent_ctx
        )
        suspect = parent_ctx.doubted or (
            element if is_boilerplate and element.suspect else None
        )
        is_reply = is_repeated and self._are_replies(
            siblings, parent_ctx, bool(suspect)
        )
        return ElementContext(
            parent_ctx.furniture + (is_boilerplate and element.furniture),
            suspect,
            parent_ctx.replies or len(siblings) * is_reply,
            parent_ctx.repeated or (is_repeated and self._named[element]),
            parent_ctx.landmark,
        )

    def _wraps(self, element: Element, parent_ctx: ElementContext) -> bool:
        """Return whether the element wraps the article, regardless of its class, id or role."""
        if self._aside[element]:
            return False
        if any(e and _contains(element, e) for e in (self.headline, *self.landmarks)):
            return True
        if self.landmarks and not parent_ctx.landmark:
            return False
        first, end = (
            (parent_ctx.landmark.first, parent_ctx.landmark.end)
            if parent_ctx.landmark
            else (0, -1)
        )
        has_most_text = self._length(element) >= _WRAPPER_THRESHOLD * (
            self._text[end] - self._text[first]
        )
        is_plausible = (
            self.headline or parent_ctx.landmark or element.end - element.first > 2
        )
        return bool(
            has_most_text
            and is_plausible
            and self._prose[element.first] == self._prose[first]
        )

    def _are_replies(
        self, siblings: Sequence[Element], parent_ctx: ElementContext, is_suspect: bool
    ) -> bool:
        """Return whether similar siblings follow prose and have bylines or are separate from it."""
        preceding_prose = self._prose[siblings[0].first]
        if parent_ctx.landmark and parent_ctx.landmark.tag == "article":
            return bool(preceding_prose and self._is_signed(siblings[0]))
        after_article = any(
            e.end <= siblings[0].first
            for e in (*self.landmarks, *self._headlined_box())
        )
        is_separate = after_article or (
            siblings[0].tag != "section" and self._prose[siblings[0].parent.first] > 1
        )
        has_reply_hint = is_suspect or self._is_signed(siblings[0])
        return bool(
            (preceding_prose or after_article)
            and (has_reply_hint or (is_separate and siblings[0].tag != "li"))
        )

    def _headlined_box(self) -> list[Element]:
        """Return the headline's parent in a list, if it has prose and is not a ``<header>``."""
        container = self.headline and self.headline.parent
        has_prose = (
            container and self._prose[container.end] > self._prose[container.first]
        )
        return [container] if has_prose and container.tag != "header" else []

    def _is_signed(self, container: Element) -> bool:
        """Return whether a container starts with a byline (e.g. name or date) and has more text."""
        text, _, element = self._blocks[container.first]
        is_byline = len(text) < _MIN_PROSE_LENGTH and not text.endswith(_SENTENCE_ENDS)
        return (
            container.end - container.first > 1
            and is_byline
            and element.tag not in HEADING_TAGS
        )

    def _length(self, element: Element) -> int:
        return self._text[element.end] - self._text[element.first]


def _contains(outer: Element, inner: Element) -> bool:
    return (
        outer.first <= inner.first
        and inner.end <= outer.end
        and outer.depth <= inner.depth
    )


def _get_enclosing_elements(blocks: Sequence[TextBlock]) -> list[Element]:
    """Return all elements that contain a block, with parents before their children."""
    seen: dict[Element, None] = {}
    for block in blocks:
        ancestors, element = [], block.element
        while element and element not in seen:
            ancestors.append(element)
            element = element.parent
        seen |= dict.fromkeys(reversed(ancestors))
    return list(seen)
