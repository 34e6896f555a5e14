import re
from html import unescape

import pytest

from ridegrid.functions.literals import create_local_df
from ridegrid.llm.jobs import page_main_texts
from ridegrid.llm.main_text import extract_main_text, extract_page_text
from tests.llm.support import generate_text, read, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
ASIDE = generate_text(3, 12)
NAV_MENU_HTML = "".join(f'<a href="/{n}">Section {n}</a> | ' for n in range(30))


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read(sample_dir, "pages").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"] or "")
        text = (
            " ".join(unescape(re.sub("<[^>]*>", " ", article[1])).split())
            if article
            else ""
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(collect_rows(page_main_texts(spark, sample_dir)), expected)


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{menu}</div><div>{aside}</div><div>{article}</div><div>{aside}</div>",
        "<table><tr><td>{menu}<td>{article}<td><p>{aside}</p></table><div>{aside}</div>",
        '<div class="a"><p>{aside}</p></div><div class="b">{article}</div><div id=c>{aside}</div>',
    ],
)
def test_finds_article_by_text_distribution_without_semantic_markup(layout):
    article = f"<h1>Title</h1><p>{FIRST}</p><p>So.</p><p>{SECOND}</p><p>End.</p>"
    page = layout.format(menu=NAV_MENU_HTML, aside=ASIDE, article=article)
    assert extract_page_text(page) == f"Title {FIRST} So. {SECOND} End."
    assert ASIDE in extract_page_text(page, surge_share=0.01)


def test_removes_boilerplate_longer_than_article():
    page = f"""<html><head><title>Site</title><style>p {{ color: red }}</style></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav>{NAV_MENU_HTML}</nav>
        <div id="cookieNotice">{FIRST}</div><script>let end = "</div>";</script><!-- <p>old</p> -->
        <main><article><header><h1>News</h1></header><p>Short <b>bo</b>dy.
        <div class="inline-ad">{FIRST}</div><p hidden>{FIRST}</p><p>More.<footer>Tags</footer>
        <article>{SECOND}</article></article><section class="comments"><p>{FIRST}</p></section>
        </main><aside>{FIRST}</aside><form>{SECOND}</form><footer>{FIRST}</footer>"""
    assert extract_page_text(page) == "News Short body. More."


def test_keeps_article_inside_boilerplate_like_wrapper():
    page = f'<form><div class="sidebar-left"><aside>{SECOND}</aside><h1>Title</h1><p>{FIRST}'
    assert extract_page_text(page) == f"Title {FIRST}"
    assert (
        extract_page_text(f"<header><h1>Site</h1></header><form>{FIRST}</form>") == ""
    )


def test_extraction_resumes_after_nested_block():
    page = f'<div><p>{FIRST}</p><div class="x"><p>{ASIDE}</p></div><p>End.</p></div>'
    assert extract_page_text(page) == f"{FIRST} End."


def test_handles_html_entities_whitespace_and_inline_links():
    page = '<p title="a > b">Fish &amp;\n\tchips&nbsp;&#8364;5 &lt;b&gt; 1 < 2, <a href=x>it</a>.'
    assert extract_page_text(page) == "Fish & chips €5 <b> 1 < 2, it."


@pytest.mark.parametrize("junk", ["<div>", "<a ", "<!--", "</p>", '<i x="', "<b>"])
def test_parses_repeated_malformed_markup_in_linear_time(junk):
    assert extract_page_text(f"<p>{FIRST}</p>{junk * 30_000}") == FIRST


def test_handles_edge_case_rows(spark, empty_corpus):
    long_text = generate_text(4, 100_000)
    html = [
        None,
        "",
        "<nav>Home</nav>",
        "<p>😀 twice</p>",
        "<p>😀 twice</p>",
        f"<p>{long_text}</p>",
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, zip(html), "html STRING"), "TEXT n_chars"
    )
    texts = ["", "", "", "😀 twice", "😀 twice", long_text]
    expected = [(page, "mine", text, len(text)) for page, text in zip(html, texts)]
    assert_same_rows(collect_rows(extract_main_text(pages_df)), expected)
    assert page_main_texts(spark, empty_corpus).collect() == []
