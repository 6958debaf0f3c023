"""Tests that the full article is extracted without boilerplate across page layouts. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest

from cardsift.llm import queries
from cardsift.llm.main_text import main_text, with_main_text
from cardsift.sources.tables import create_small_dataframe
from tests.llm.corpus import read_table_rows

LINES = [
    "The river rose overnight, covering the lower meadows, the towpath and most of the old ferry landing.",
    "Short.",
    "By morning, volunteers had filled sandbags, moved the cattle uphill and opened the school as a shelter.",
    "Nobody was hurt, though the bridge, closed since spring, will need another inspection.",
]
FIRST, SECOND = (
    "".join(f"<p>{line}</p>" for line in half) for half in (LINES[:2], LINES[2:])
)
ARTICLE_HTML = FIRST + SECOND
COMMENTS_HTML = (
    "<p>I disagree, strongly, with this, and, frankly, with everything else that was ever printed here.</p>"
    * 9
)
REPLY_HTML = "<div><div>Sam</div><p>Well, honestly, I saw it all, and it was rather worse than this.</p></div>"
LINKS_HTML = (
    "<ul>"
    + "<li><a href=/x>Another long, tempting, unrelated headline to click on</a></li>"
    * 8
    + "</ul>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{COMMENTS_HTML}</aside><footer>End",
        f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>Made by us</div>",
        f"<div><p>We use cookies.</p><div>{ARTICLE_HTML}</div><div>{REPLY_HTML * 5}</div><p>Imprint</p></div>",
        f"<div><div class=t><p>{LINES[0]}</div><p>{LINES[1]}</p><div class=t>{SECOND}</div></div>",
        f"<div class=post>{ARTICLE_HTML}</div><div id=commentList><article>{COMMENTS_HTML}</article></div>",
        f"<article>{FIRST}<div class='ad-slot'>Buy, buy</div>{LINKS_HTML}<form>Join<input></form>{SECOND}"
        f"<section class=comments>{COMMENTS_HTML}</section></article>",
        f"<div class=part>{FIRST}</div><div class=promo>Offer</div><div class=part>{SECOND}</div><div>Imprint</div>",
        f"<article><section>{FIRST}</section><div><section>{SECOND}</section></div></article>",
        f"<table><tr><td>{LINKS_HTML}<td>{'<br><br>'.join(LINES)}<tr><td>Imprint</table>",
        f"<form><div class=menu>Home</div><div id=content>{ARTICLE_HTML}</div></form>",
        f"<div class='content-sidebar-wrap'><main>{ARTICLE_HTML}</main><div class=sidebar>{COMMENTS_HTML}</div></div>",
        f"<div class='page has-sidebar'><div class=cookie-notice>We use cookies, sadly.</div><div>{ARTICLE_HTML}</div></div>",
        f"<div>{FIRST}<p hidden>Secret</p><button>Like</button><svg><title/><text>x</text></svg>{SECOND}</div>",
        f"<div><p>{LINES[0]}<div>{''.join(f'<p>{line}' for line in LINES[1:])}</div></div>",
        f"<TITLE>Tab</TITLE><script>s = '<p>no</p>'</script><!-- <p>no</p> --><![x]><DIV title='a > b'>{ARTICLE_HTML}",
    ],
)
def test_extracts_article_text(page):
    assert main_text(page).split("\n") == LINES


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><article><header><h1>Flood</h1><p>By staff</p></header>{ARTICLE_HTML}</article>",
        f"<div>Site</div><div><h1>Flood</h1>{ARTICLE_HTML}</div><div>{REPLY_HTML * 9}</div>",
        f"<div class=header><h1>Site</h1></div><div><h1>Flood</h1><div class=entry-content>{ARTICLE_HTML}</div></div>",
        f"<nav>{LINKS_HTML}</nav><article class='post comments-open'><h1>Flood</h1>{ARTICLE_HTML}</article><footer>End</footer>",
        f"<main><article class='post share-enabled'><header><h1>Flood</h1></header>{ARTICLE_HTML}</article></main>",
        f"<div id=main><div class=sidebar-right><article><h1>Flood</h1>{ARTICLE_HTML}</article><aside>{COMMENTS_HTML}</aside>",
        f"<div><h1>Site</h1></div><div class=sidebar-layout><article><h1>Flood</h1>{ARTICLE_HTML}</article></div>",
        f"<div><h1>Flood</h1>{ARTICLE_HTML}</div><div class=sidebar><article><h1>Drought</h1><p>{LINES[0]}</article></div>",
        f"<div><div><h1>Flood</h1>{ARTICLE_HTML}</div><div><h3>Comments</h3>{COMMENTS_HTML}<h3>Leave a reply</h3></div></div>",
        f"<article><h1>Flood</h1>{ARTICLE_HTML}<h2>12 Comments</h2><h4>Sam wrote</h4>{REPLY_HTML * 4}</article>",
        f"<article><h1>Flood</h1>{ARTICLE_HTML}<section>{f'<article>{REPLY_HTML}</article>' * 4}</section></article>",
        f"<div><h1>Flood</h1>{''.join(f'<div><div><p>{line}</div></div>' for line in LINES)}</div><div>{LINKS_HTML}</div>",
        f"<div><h1>Flood</h1>{FIRST}<div class=adbox>Buy</div>{SECOND}<div id=usercomments>{COMMENTS_HTML}</div></div>",
        f"<div><h1>Flood</h1>{FIRST}<div aria-label=Advertisement>Buy</div>{SECOND}<p itemprop=comment>Nice</div>",
        f"<div aria-label='The social side of floods'><h1>Flood</h1>{ARTICLE_HTML}</div>",
    ],
)
def test_keeps_headline_and_drops_site_name(page):
    assert main_text(page).split("\n") == ["Flood", *LINES]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t<b>b</b><i>c</i> <a href=x>d</a>&nbsp;&amp;lt; &#x41;&eacute; 1 < 2 </p>",
            "a bc d &lt; Aé 1 < 2",
        ),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "�A"),
        (
            "<article><h2>T</h2><ul><li>a<li>b</ul><pre>c\n d</pre></article>",
            "T\na\nb\nc d",
        ),
        ("no markup at all", "no markup at all"),
        (f"<nav>Home</nav><div class=ad>Buy</div><div>{LINKS_HTML}</div>", ""),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("cut" + "<a " * 100_000, "cut"),
    ],
    ids=[
        "inline",
        "long references",
        "lists",
        "plain",
        "no article",
        "deep",
        "unclosed tag",
    ],
)
def test_decodes_text_and_handles_malformed_html(page, text):
    assert main_text(page) == text


def test_keeps_section_titled_comments_when_article_continues():
    page = f"<article><h1>Syntax</h1><h2>Comments</h2>{FIRST}<h2>Strings</h2>{SECOND}</article>"
    assert main_text(page).split("\n") == [
        "Syntax",
        "Comments",
        *LINES[:2],
        "Strings",
        *LINES[2:],
    ]


def test_page_articles_returns_article_element_text(spark, medium_tables):
    def build_expected_row(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part.replace("<b>", "")).split())
                    for part in blocks
                ),
            )
        )
        return page["page_id"], page["url"], text, len(text)

    extracted = queries.page_articles(spark, medium_tables).collect()
    assert sorted(extracted) == sorted(
        map(build_expected_row, read_table_rows(medium_tables, "pages"))
    )


def test_handles_null_duplicate_and_long_pages(spark):
    rows = [
        (1, None, "old"),
        (2, "", None),
        (3, ARTICLE_HTML, "old"),
        (3, ARTICLE_HTML, "old"),
        (4, ARTICLE_HTML * 7000, "old"),
    ]
    pages_df = with_main_text(
        create_small_dataframe(spark, rows, "page_id long, html string, text string")
    )
    expected = [
        (1, ""),
        (2, ""),
        *[(3, "\n".join(LINES))] * 2,
        (4, "\n".join(LINES * 7000)),
    ]
    assert sorted(pages_df.select("page_id", "text").collect()) == expected
