"""Main text extraction from web pages using tag-path ratios (based on Wu et al., 2013 and 2016).

Article blocks share a few tag paths and are long and rich in punctuation. Boilerplate blocks are
short, link-heavy, or scattered over many paths. For each page:

1. Aggregate text length and punctuation count by path, as totals and per-block averages.
2. Combine the four ratios into one score, penalised by link density and weighted by a layout prior.
3. Smooth the scores over neighbouring blocks, giving more weight to similar paths.
4. Classify paths above a threshold as content, along with the headings, lists and quotations
   inside the same article container.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverlens.llm.page_blocks import (
    HEADING_TAGS,
    TextBlock,
    Element,
    extract_text_blocks,
)
from coverlens.llm.page_layout import PageLayout
from coverlens.llm.ragged import lengths_to_offsets, apply_in_chunks
from coverlens.session import register_module_by_value

register_module_by_value(__name__)

_PUNCTUATION = ".,;:!?。，、；：！？"
# Gaussian weights of a block's first and second neighbours, relative to its own.
_NEIGHBOUR_WEIGHTS = 0.61, 0.14
# Minimum fraction of the text on content paths that the article container must cover.
_MIN_CONTENT_SHARE = 0.8
# Tags used for article content rather than page layout.
_STRUCTURED_TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li pre td th".split()
)
_CONTENT_TAGS = _STRUCTURED_TEXT_TAGS | set(
    "dl figure header hgroup ol p section table tbody thead tr ul".split()
)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace ``html`` with a ``text`` column containing the article's blocks, one per line.

    A path is content if its smoothed score is at least ``threshold`` times that of the best path.
    On a tie, the earlier path is chosen as the best and the other also counts as content.

    Null pages, empty pages and pages without an article produce an empty string. Malformed or
    truncated markup is parsed on a best-effort basis, and very long pages are parsed in full.
    Rows are processed independently, with no deduplication or shuffle. Other columns are passed
    through, but an existing ``text`` column is overwritten.
    """
    text = apply_in_chunks(
        partial(_extract_batch, threshold), "string", "make_valid_utf8(string(html))"
    )
    return pages.withColumn("text", text).drop("html")


def _extract_batch(threshold: float, pages: pa.Array) -> pa.Array:
    return pa.array(
        (extract_page_text(page.as_py() or "", threshold) for page in pages),
        pa.string(),
    )


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Extract the article text from a single page."""
    blocks = extract_text_blocks(html)
    if not blocks:
        return ""
    layout = PageLayout(blocks)
    contexts = [layout.standings[block.element] for block in blocks]
    key_to_id: dict[tuple, int] = {}
    keys = ((block.element.path, layout.prior(block.element)) for block in blocks)
    path_ids = np.array([key_to_id.setdefault(key, len(key_to_id)) for key in keys])
    scores = (_score_paths(blocks, path_ids) * [prior for _, prior in key_to_id])[
        path_ids
    ]
    smoothed = (
        np.bincount(path_ids, _smooth_scores(scores, blocks)) / np.bincount(path_ids)
    )[path_ids]
    best = contexts[scores.argmax()]
    has_article = layout.headline or layout.landmarks
    if not scores.any() or (
        (best.furniture or best.doubted or best.repeated) and not has_article
    ):
        return ""
    eligible = np.array(
        [
            context.furniture <= best.furniture and context.replies in (0, best.replies)
            for context in contexts
        ]
    )
    is_content = (
        eligible & (scores > 0) & (smoothed >= threshold * smoothed[scores.argmax()])
    )
    if best.landmark:
        is_content[: best.landmark.first] = is_content[best.landmark.end :] = False
    # Keep a suspected boilerplate element if any of its blocks scored as content.
    allowed = {None, *(contexts[i].doubted for i in np.flatnonzero(is_content))}
    eligible &= [context.doubted in allowed for context in contexts]
    selected = [i for i in _select_article_blocks(blocks, is_content) if eligible[i]]
    return "\n".join(blocks[i].text for i in _drop_orphan_headings(blocks, selected))


def _score_paths(blocks: Sequence[TextBlock], path_ids: np.ndarray) -> np.ndarray:
    """Score each path by the geometric mean of its four ratios, penalised by link density."""
    count = np.bincount(path_ids)
    length = np.bincount(path_ids, [len(block.text) for block in blocks])
    link_density = np.bincount(path_ids, [block.linked for block in blocks]) / length
    punctuation = 1 + np.bincount(
        path_ids, [sum(map(block.text.count, _PUNCTUATION)) for block in blocks]
    )
    ratios = length, length / count, punctuation, punctuation / count
    return np.prod(ratios, axis=0) ** (1 / len(ratios)) * (1 - link_density) ** 2


def _smooth_scores(scores: np.ndarray, blocks: Sequence[TextBlock]) -> np.ndarray:
    """Average each block's score with its neighbours', down-weighting them by path distance."""
    totals = scores.copy()
    weights = np.ones(len(scores))
    for offset, kernel_weight in enumerate(_NEIGHBOUR_WEIGHTS, 1):
        distances = [
            _path_distance(a.element, b.element)
            for a, b in zip(blocks, blocks[offset:])
        ]
        weight = kernel_weight / (1 + np.array(distances))
        for target, neighbour in (np.s_[offset:], np.s_[:-offset]), (
            np.s_[:-offset],
            np.s_[offset:],
        ):
            totals[target] += weight * scores[neighbour]
            weights[target] += weight
    return totals / weights


def _path_distance(left: Element, right: Element) -> int:
    """Count the tags that must be popped and pushed to turn one path into the other."""
    distance = 0
    while left.path != right.path:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _drop_orphan_headings(
    blocks: Sequence[TextBlock], selected: Sequence[int]
) -> Iterator[int]:
    """Drop subheadings whose entire section was filtered out, such as those above a link list."""
    selected_set = set(selected)
    for i in selected:
        text, link_length, element = blocks[i]
        if element.tag in HEADING_TAGS and element.tag != "h1":
            following = range(i + 1, element.parent.end)
            section = set(
                takewhile(
                    lambda j: blocks[j].element.tag not in HEADING_TAGS, following
                )
            )
            if not section & selected_set and (section or 2 * link_length > len(text)):
                continue
        yield i


def _select_article_blocks(
    blocks: Sequence[TextBlock], is_content: np.ndarray
) -> Iterator[int]:
    """Yield the indices of the article's content blocks and related blocks such as headings."""
    article = _find_article_element(blocks, is_content)
    content = (
        block
        for block, is_selected in zip(blocks, is_content, strict=True)
        if is_selected
    )
    containers = {
        _find_layout_container(article),
        *(_find_layout_container(block.element) for block in content),
    }
    if (
        article.first
        and article.tag != "article"
        and blocks[article.first - 1].element.tag == "h1"
    ):
        yield article.first - 1
    for i in range(article.first, article.end):
        text, link_length, element = blocks[i]
        is_related = (
            element.tag in _STRUCTURED_TEXT_TAGS
            or _find_layout_container(element) in containers
        )
        if (
            is_content[i]
            or element.tag in HEADING_TAGS
            or (is_related and 2 * link_length <= len(text))
        ):
            yield i


def _find_article_element(
    blocks: Sequence[TextBlock], is_content: np.ndarray
) -> Element:
    """Find the enclosing ``<article>``, or else the smallest element with most of the content."""
    offsets = lengths_to_offsets(is_content * [len(block.text) for block in blocks])
    ancestors = [blocks[offsets.searchsorted(offsets[-1] / 2) - 1].element]
    while ancestors[-1].parent and ancestors[-1].tag not in ("article", "main"):
        ancestors.append(ancestors[-1].parent)
    if ancestors[-1].tag == "article":
        return ancestors[-1]
    lengths = [offsets[element.end] - offsets[element.first] for element in ancestors]
    return next(
        element
        for element, length in zip(ancestors, lengths, strict=True)
        if length >= _MIN_CONTENT_SHARE * lengths[-1]
        and (element.tag == "td" or element.tag not in _CONTENT_TAGS)
    )


def _find_layout_container(element: Element) -> Element:
    """Find the nearest layout element enclosing a block."""
    while element.tag in _CONTENT_TAGS:
        element = element.parent
    return element
