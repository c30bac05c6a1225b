"""Test main text extraction across HTML layouts. All pages are synthetic."""

import html
import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import queries
from strata.llm.main_text import composite_density, extract_main_text, extract_page_text
from strata.session import create_local_df
from tests.llm.corpus import prose, read_table_rows, with_conflicting_columns
from tests.support import bag

A, B, C = (prose(seed, 70) for seed in range(3))
ARTICLE_HTML = f"<p>{A}</p><p>Short.</p><p>{B}</p>"
ARTICLE_TEXT = f"{A}\nShort.\n{B}"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(12))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>Reader</b><p>{prose(seed, 90)}</p></div>" for seed in range(10, 19)
)

LAYOUTS = {
    "no labels at all": (
        f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><a href=/>Home</a> (c) 2025</div>",
        ARTICLE_TEXT,
    ),
    "table": (
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Top</a></table>",
        ARTICLE_TEXT,
    ),
    "paragraphs in the body": (f"{LINKS_HTML}{ARTICLE_HTML}{LINKS_HTML}", ARTICLE_TEXT),
    "two dense columns": (
        f"{LINKS_HTML}<div>{ARTICLE_HTML}</div>{LINKS_HTML}<div><p>{C}</p></div>",
        f"{ARTICLE_TEXT}\n{C}",
    ),
    "line breaks": (
        f"<div>{LINKS_HTML}</div><div>{A}<br>Short.<br><br>{B}</div>",
        ARTICLE_TEXT,
    ),
    "labelled boilerplate": (
        f"""<header><h1>Site</h1></header><div class="cookieNotice">{C}</div>
        <main><article><header><h1>Title</h1></header><div>{ARTICLE_HTML}</div>
        <div class="ad">{C}</div>{LINKS_HTML}<p>End.</p><footer>Tags</footer></article>
        <section id="comments">{COMMENTS_HTML}</section></main><aside>{C}</aside>
        <form><label>Mail</label><input><button>Go</button></form>""",
        f"Title\n{ARTICLE_TEXT}\nEnd.",
    ),
    "headline beside the text": (
        f"{LINKS_HTML}<div><h1>Title</h1><div>{ARTICLE_HTML}</div></div><div>{prose(5, 30)}</div>",
        f"Title\n{ARTICLE_TEXT}",
    ),
    "wrappers with misleading labels": (
        f'<form><div class="has-sidebar">{LINKS_HTML}<div><h1>Title</h1>{ARTICLE_HTML}</div></div></form>',
        f"Title\n{ARTICLE_TEXT}",
    ),
    "short article among long remarks": (
        f"<article><h1>Title</h1><p>Brief.</p></article><div>{COMMENTS_HTML}</div>",
        "Title\nBrief.",
    ),
    "inline markup and references": (
        """<title>No</title><script>x = "</p>"</script><style>p {}</style><!-- no -->
        <article><p> a<b>b</b>\n <a href=/>c</a> &amp; &#x41;&eacute;&nbsp;<i hidden>no</i>d
        <p>1 &lt; 2<div style="display: none">no</div>""",
        "ab c & Aé d\n1 < 2",
    ),
    "remarks known by their heading alone": (
        f"<div><h1>Title</h1>{ARTICLE_HTML}<div><h3>Comments (9)</h3>{COMMENTS_HTML}</div></div>",
        f"Title\n{ARTICLE_TEXT}",
    ),
    "a section about comments": (
        f"<article>{ARTICLE_HTML}<section><h2>Comments in code</h2><p>{C}</p></section></article>",
        f"{ARTICLE_TEXT}\nComments in code\n{C}",
    ),
    "inline adverts beside highlighted code": (
        f"""<article>{ARTICLE_HTML}<span class="ad">Buy</span><a class="share" href=/>Share</a>
        <pre>x <span class="comment"># why</span></pre></article>""",
        f"{ARTICLE_TEXT}\nx # why",
    ),
    "heading between dense parts": (
        f"<div>{LINKS_HTML}</div><div><h1>Title</h1><div>{ARTICLE_HTML}</div><h2>Two</h2><div>{C}</div></div>",
        f"Title\n{ARTICLE_TEXT}\nTwo\n{C}",
    ),
    "nothing but menus": (f"<nav>{LINKS_HTML}</nav>{LINKS_HTML}", ""),
    "plain text": ("just  text", "just text"),
    "deep nesting": ("<div>" * 20_000 + "deep", "deep"),
    "absurd references": ("<![x]>a&#" + "9" * 5000 + ";b", "a�b"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_layout(layout):
    page, expected = LAYOUTS[layout]
    assert extract_page_text(page) == expected


def test_composite_density_matches_published_formula():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(10, base)
    )
    assert composite_density(100, 4, 100, 4, 0.25) == 0


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <h1> <article> <nav> <svg> </a> <br> <!-- < & x".split()


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, "<a href>", "<b hidden>", " ", "<![", "<?"]),
        max_size=20,
    )
)
def test_malformed_html_yields_normalized_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_extracts_exact_article_text_from_pages_table(spark, data_dir):
    expected = Counter()
    for page_id, url, page in read_table_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected[page_id, url, text, len(text)] += 1
    assert bag(queries.page_texts(spark, data_dir)) == expected


def test_extracts_text_from_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, f"<p>{long_text}"),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, html string")
    )
    texts = bag(
        extract_main_text(pages_df.selectExpr("*", "0 AS text")), "page_id", "text"
    )
    assert texts == {
        (1, ""): 1,
        (2, ""): 1,
        (None, "a"): 1,
        (3, "b"): 2,
        (4, long_text): 1,
    }
    assert extract_main_text(pages_df.limit(0)).collect() == []
