import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverlens.llm import jobs
from coverlens.llm.page_blocks import extract_text_blocks
from coverlens.llm.tag_paths import extract_main_text, extract_page_text
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, rows

# All pages, adverts and reader comments in this module are synthetic test data.
FIRST_PARAGRAPH = "The river rose overnight, and by morning, the lower fields, the lane and the mill were wet."
SECOND_PARAGRAPH = "Nobody was hurt. The miller, who has seen it all before, moved his sacks upstairs in time."
THIRD_PARAGRAPH = "By noon, the water had gone down again, leaving mud, branches and one puzzled duck behind."
COMMENT_TEXT = "I was there, too, and I must say, in all my years, I never saw so much water. Never!"
ARTICLE_HTML = (
    f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
)
COMMENT_HTML = f"<div><p>{COMMENT_TEXT} {COMMENT_TEXT}</p></div>"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Sport")
)
MALFORMED_HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <nav> <article> <h1> <svg> </b> x, yes. < > <![ <!-- <? &#"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        pytest.param(
            f"<header><h1>The Daily Mill</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><main><article>"
            f"<h1>Flood</h1>{ARTICLE_HTML}<footer>Filed under weather.</footer></article>"
            f"<aside><p>{COMMENT_TEXT}</p></aside></main><footer>© The Daily Mill</footer>",
            ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH],
            id="semantic tags",
        ),
        pytest.param(
            f'<div class="a"><ul>{NAV_LINKS_HTML}</ul></div><div class="b">Buy boots now!</div>'
            f'<div class="c"><h2>Flood</h2>{ARTICLE_HTML}<p>Wet.</p></div>'
            f'<div class="d"><div><span>Kim</span><p>Oh dear, again.</p></div></div>'
            f'<div class="e">All rights reserved.</div>',
            ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH, "Wet."],
            id="no telling names",
        ),
        pytest.param(
            f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><p>Open daily<td><h1>Flood</h1>{ARTICLE_HTML}"
            f"<tr><td><p>Imprint and terms</table>",
            ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH],
            id="table layout with one path everywhere",
        ),
        pytest.param(
            f'<div id="story"><p>{FIRST_PARAGRAPH}</p></div><div id="comments"><h3>Comments</h3>'
            + f"<div><p>{COMMENT_TEXT} {COMMENT_TEXT}</p></div>" * 20,
            [FIRST_PARAGRAPH],
            id="more comments than article",
        ),
        pytest.param(
            f'<article><p>{FIRST_PARAGRAPH}<div class="ad-slot"><p>{COMMENT_TEXT}</p></div><h2>Damage</h2>'
            f"<ul><li>Mud<li>Sacks</ul><blockquote>Not again</blockquote><p>{SECOND_PARAGRAPH}"
            f"<form><p>Sign up, today.</p><input></form><ul>{NAV_LINKS_HTML}</ul></article>",
            [FIRST_PARAGRAPH, "Damage", "Mud", "Sacks", "Not again", SECOND_PARAGRAPH],
            id="lists stay and inserts go",
        ),
        pytest.param(
            f'<div class="post"><h1>Flood</h1><div class="body">{ARTICLE_HTML}</div></div><div>Top</div>',
            ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH],
            id="heading beside the body",
        ),
        pytest.param(
            f"<div><section><h2>Night</h2><p>{FIRST_PARAGRAPH}</p></section><section><h2>Day</h2><p>{SECOND_PARAGRAPH}</p>"
            f"<p>{THIRD_PARAGRAPH}</p></section><section><p>Dry.</p></section></div><div>Imprint</div>",
            [
                "Night",
                FIRST_PARAGRAPH,
                "Day",
                SECOND_PARAGRAPH,
                THIRD_PARAGRAPH,
                "Dry.",
            ],
            id="sections",
        ),
        pytest.param(
            f'<form id="page"><div class="with-sidebar"><div>{ARTICLE_HTML}</div>'
            f'<div class="sidebar"><p>{COMMENT_TEXT}</p></div></div></form>',
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH],
            id="wrappers with misleading names",
        ),
        pytest.param(
            f'<article><p>Hi</p></article><div class="cookie-notice">{COMMENT_TEXT}</div>',
            ["Hi"],
            id="tiny article",
        ),
        pytest.param(
            f'<ul>{NAV_LINKS_HTML}</ul><div class="ad">Boots!</div><footer>{COMMENT_TEXT}</footer>',
            [],
            id="no article",
        ),
        pytest.param(
            f'<div><p>{FIRST_PARAGRAPH}</p><div class="k7"><p>Buy boots now</p></div><p>{SECOND_PARAGRAPH}</p></div>',
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
            id="unnamed insert",
        ),
        pytest.param(
            f'<ul>{NAV_LINKS_HTML}</ul><section id="comments">'
            + f"<article><p>{COMMENT_TEXT}</article>" * 4,
            [],
            id="comments without an article",
        ),
        pytest.param(
            f'<div class="page-and-sidebar"><main><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}</main>'
            f'<div class="z1"><p>{COMMENT_TEXT}</div></div>',
            ["Flood", FIRST_PARAGRAPH],
            id="short main text beside a longer unnamed one",
        ),
        pytest.param(
            f'<div class="content-sidebar-wrap"><main><article>{ARTICLE_HTML}</article></main></div>'
            "<div>© 2020 The Daily Mill. All rights reserved.</div>",
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH],
            id="wrapper named after the sidebar",
        ),
        pytest.param(
            f'<article class="post comments-open"><h2>Flood</h2>{ARTICLE_HTML}</article>'
            "<div>Imprint</div>",
            ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH],
            id="article named after its comments",
        ),
        pytest.param(
            f"<div>Skip to content</div><form><article>{ARTICLE_HTML}</article></form>",
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH],
            id="page-wide form",
        ),
        pytest.param(
            f'<article><h1>Flood</h1><div class="builder-widget-container">{ARTICLE_HTML}</div></article>',
            ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH],
            id="body in a widget",
        ),
        pytest.param(
            f'<article><p>{FIRST_PARAGRAPH}</p></article><div class="responses">{COMMENT_HTML * 8}</div>',
            [FIRST_PARAGRAPH],
            id="replies under an unknown name",
        ),
        pytest.param(
            f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p></div><div>{COMMENT_HTML * 12}</div>",
            ["Flood", FIRST_PARAGRAPH],
            id="unnamed replies",
        ),
        pytest.param(
            f"<div>{ARTICLE_HTML}</div>"
            + f"<div><div>Kim, 3 May</div><p>{COMMENT_TEXT}</p></div>" * 12,
            [FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH],
            id="signed replies on the article's own path",
        ),
        pytest.param(
            f'<article>{ARTICLE_HTML}<section id="social-impact"><h2>Impact</h2><p>Little.</p></section>'
            '<h2 id="related-work"><a href="#related-work">Earlier floods</a></h2><p>Two.</p>'
            f'<section id="related-posts"><h2>Read on</h2><ul>{NAV_LINKS_HTML}</ul></section></article>',
            [
                FIRST_PARAGRAPH,
                SECOND_PARAGRAPH,
                THIRD_PARAGRAPH,
                "Impact",
                "Little.",
                "Earlier floods",
                "Two.",
            ],
            id="anchors made from titles",
        ),
        pytest.param(
            "<div><h1>Flood</h1>"
            + ARTICLE_HTML.replace("<p>", "<div><p>").replace("</p>", "</div>"),
            ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH],
            id="a box for each paragraph",
        ),
        pytest.param(
            f'<div class="left"><p>{FIRST_PARAGRAPH}</p></div><div class="right"><p>{FIRST_PARAGRAPH.upper()}</p></div>',
            [FIRST_PARAGRAPH, FIRST_PARAGRAPH.upper()],
            id="two paths tie",
        ),
        pytest.param("just  text,\nno tags", ["just text, no tags"], id="plain text"),
    ],
)
def test_extracts_article_text(page, expected):
    assert extract_page_text(page).splitlines() == expected


def test_block_extraction_decodes_entities_and_skips_hidden_content():
    page = (
        '<title>T</title><style>p{}</style><script>var t="</p>";</script><!-- note -->'
        "<P>Fish &amp; <b>ch</b>ips&#33; 1 < 2<br>\n &lt;b&gt;<span hidden>x</span>"
        '<p style="display: none">y</p><noscript><p>z</p></noscript><p><b>Cut off <a href="/x'
    )
    assert [block.text for block in extract_text_blocks(page)] == [
        "Fish & chips! 1 < 2 <b>",
        "Cut off",
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS.split())))
def test_malformed_html_yields_subset_of_text_blocks(fragments):
    page = "".join(fragments)
    assert set(extract_page_text(page).splitlines()) <= {
        block.text for block in extract_text_blocks(page)
    }


def test_handles_edge_case_pages(spark):
    nested_html = "<div>" * 5000 + ARTICLE_HTML
    long_html = ARTICLE_HTML * 5000
    pages = [
        (None, None),
        (1, ""),
        (2, ARTICLE_HTML),
        (2, ARTICLE_HTML),
        (3, nested_html),
        (4, long_html),
    ]
    pages_df = make_df(spark, "page_id bigint, html string", pages).selectExpr(
        "*", "0 AS text"
    )
    actual = rows(
        extract_main_text(with_conflicting_columns(pages_df)), "page_id", "text"
    )
    article_text = "\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH])
    long_text = "\n".join([article_text] * 5000)
    assert actual == [
        (None, ""),
        (1, ""),
        (2, article_text),
        (2, article_text),
        (3, article_text),
        (4, long_text),
    ]
    assert rows(extract_main_text(pages_df.limit(0))) == []


def test_page_texts_job_extracts_article_element_from_every_page(spark, small):
    expected = []
    for page in pq.read_table(f"{small}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(jobs.page_texts(spark, small)) == sorted(expected)


def test_ratios_identify_article_without_semantic_tags_or_class_names(small):
    pages = pq.read_table(f"{small}/pages.parquet")["html"].to_pylist()
    semantic_pattern = re.compile(
        r'(?<=[</])(?:article|aside|nav|header|footer|div class="\w+")(?=>)'
    )
    matches = [
        extract_page_text(semantic_pattern.sub("div", page)) == extract_page_text(page)
        for page in pages
    ]
    assert sum(matches) >= 0.98 * len(pages)
