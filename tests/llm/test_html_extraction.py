import pytest

from tests.support import make_df, collect_sorted
from tripledger.llm.html_extraction import extract_main_text, extract_page_text

# A synthetic article, plus page boilerplate that is longer than the article itself.
LINES = [
    "The title",
    "One, two, three, and a long way beyond them.",
    "Short.",
    "Four, five, six.",
]
BODY = "<h1>{}</h1><p>{}<p>{}</p><p>{}</p>".format(*LINES)
NOISE = (
    "Noise, more noise, and yet more of it, on and on, without any end in sight. " * 4
)
BOILERPLATE = [
    f"<header><h1>Site</h1><p>{NOISE}</p></header>",
    f"<div class='cookieBanner'><p>{NOISE}</p></div>",
    f"<aside><article><p>{NOISE}</p></article></aside>",
    f"<section id='comments'><article class='content'><p>{NOISE}<p>{NOISE}</article></section>",
    f"<form><label>{NOISE}</label><input><button>Send</button></form>",
    f"<div><ul>{f'<li><a href=/x>{NOISE}</a>' * 9}</ul></div>",
    f"<div style='display: none'><p>{NOISE}</p></div>",
    f"<div class='ad-slot'>{NOISE}</div><!-- <p>{NOISE}</p> -->",
    f"<script>write('<p>{NOISE}</p>')</script><style>p {{ margin: 0 }}</style>",
    f"<div role='contentinfo'>{NOISE}</div>",
]


@pytest.mark.parametrize(
    "layout",
    [
        "{noise}<article>{body}</article>{noise}",
        "<article>{noise_inside}{body}{noise_inside}</article><div><p>{text}</p></div>",
        "<div class='page has-sidebar'>{noise}<div><div>{body}</div></div></div>",
        "<form>{noise}<table><tr><td><a href=/>Home</a><td>{body}</table></form>",
        "<body class='sidebar-left'><div id='side-wrap'><main>{body}</main>{noise}</div></body>",
        "<div class='content-sidebar-wrap'><div class='post'>{body}</div>{noise}</div>",
        "<main><div>{body}</div><div>We moved to a new address.</div></main>",
        "<title>Not this</title>{body}",
    ],
)
def test_extracts_full_article_without_boilerplate(layout):
    fragments = {
        "noise": "".join(BOILERPLATE),
        "noise_inside": "".join(BOILERPLATE[1:]),
        "text": NOISE,
    }
    assert extract_page_text(layout.format(body=BODY, **fragments)).split("\n") == LINES


def test_keeps_content_siblings_of_top_scoring_container():
    section = f"<div><div><p>{NOISE}</p><p>{NOISE}</p></div></div>"
    page = f"<div><h1>Title</h1>{section}<div>Print this page</div>{section}</div><div>Imprint</div>"
    assert extract_page_text(page).split("\n") == ["Title", *[NOISE.strip()] * 4]


def test_treats_text_divs_as_paragraphs():
    page = f"<div><div>{NOISE}</div><div>{LINES[1]}</div></div><div>Imprint</div>"
    assert extract_page_text(page).split("\n") == [NOISE.strip(), LINES[1]]


def test_detects_unlabelled_notices_and_comments_by_structure():
    comments = f"<div class=c><p>A reader</p><p>{NOISE[:150]}</p></div>" * 9
    article = f"<div class=a><h1>Title</h1><p>{NOISE}</p><p>{LINES[1]}</p></div>"
    page = f"<div class=n>{NOISE}</div>{article}<div class=b>{comments}</div>"
    assert extract_page_text(page).split("\n") == ["Title", NOISE.strip(), LINES[1]]


def test_prefers_unlabelled_container_with_lower_link_density():
    linked_div = f"<div><p><a href=/>{NOISE}</a> and {NOISE}</p></div>"
    plain_div = f"<div><p>{NOISE}</p><p>{LINES[1]}</p></div>"
    assert extract_page_text(linked_div + plain_div).split("\n") == [
        NOISE.strip(),
        LINES[1],
    ]


def test_preserves_text_except_for_entities_and_whitespace():
    page = """<article><header><h1> A&amp;B </h1></header>
    <p>un<b>broken</b> <a href=/>link</a>,\n\t&lt;p&gt; &#x1F695;&nbsp;&eacute;<br>next
    <ul><li>one<li>two</ul><blockquote>said</blockquote>loose</article>"""
    assert (
        extract_page_text(page)
        == "A&B\nunbroken link, <p> 🚕 é\nnext\none\ntwo\nsaid\nloose"
    )


def test_handles_edge_case_pages(spark):
    # Includes intentionally malformed HTML.
    expected = {
        None: "",
        "": "",
        "<nav>Home</nav>": "",
        "bare text": "bare text",
        "</p></div><![odd]><p>a<i>b</p></i><p <": "ab",
        "<div><b>" * 20_000 + "deep": "deep",
        "<p>word, word</p>" * 30_000: "\n".join(["word, word"] * 30_000),
    }
    rows = [(html, "mine") for html in expected] * 2
    actual = collect_sorted(
        extract_main_text(make_df(spark, {"html": "string", "text": "string"}, rows))
    )
    assert len(actual) == len(rows) and dict(actual) == expected
    assert (
        collect_sorted(extract_main_text(make_df(spark, {"html": "string"}, []))) == []
    )
