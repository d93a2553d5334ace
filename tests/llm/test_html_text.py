import time

import pytest

from panelcast.llm import html_text as h


@pytest.fixture(scope="module")
def tree(spark):
    return h.train_block_tree(spark)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><a href="/">Home</a></header><nav><ul><li><a href=x>One</a></li></ul></nav><!-- ad <p>no</p> -->
<div class="cookie-notice"><p>We use cookies to make this page work for you.</p></div><div class='ad'>Buy now, it is cheap.</div>
<article><h1>A   headline&amp;more</h1><p><b>Opening with caf&eacute;.<br><p>Second &lt;b&gt;
 paragraph with a <a href="a>b">link</a> inside, and <i>it</i>alic.</p><p>Be.</p><aside>Related: other texts</aside><p>1 &lt; 2</p>
<form><label>Mail</label><input name=m></form><div id="comments"><p>First! I read this long article twice and liked it a lot.</p></div>
</article><footer>&copy; us &middot; all rights</footer></body></html>"""


def test_article_without_what_stands_beside_it(tree):
    assert h.main_text(PAGE, tree).split("\n") == [
        "A headline&more", "Opening with café.", "Second <b> paragraph with a link inside, and italic.", "Be.", "1 < 2"]


def test_page_without_article_element(tree):
    long = "This paragraph has enough words to be told from a menu without any hint in the markup around it. " * 2
    page = f"<body><div><a href=1>Start page</a></div><div><a href=2>About us</a></div><div>{long}</div><p>{long}</p><div><a>Next one</a></div>"
    assert h.main_text(page, tree) == "\n".join([long.strip()] * 2)


def test_odd_pages(spark, tree):
    rows = [(1, None), (2, ""), (3, "   "), (4, "<article><p>" + "word " * 50_000), (5, "<article><p>cut <b"), (5, "<article>cut <script>never closed"),
            (6, "<div><nav><article>")]
    out = spark.createDataFrame(rows, "text long, html string").select("text", h.extract_text("html", tree).alias("t")).collect()
    assert [r.t[:9] for r in out] == ["", "", "", "word word", "cut <b", "cut", ""]
    assert len(out[3].t) == 249_999


TEXT = "This paragraph has enough words to be told from a menu, and it is what people come to this page to read."


@pytest.mark.parametrize("before, after", [
    ('<div class="layout has-sidebar">', "</div>"), ('<div class="layout sidebar"><article>', "</article></div>"),
    ('<form id="aspnetForm">', "</form>"), ('<form id="aspnetForm"><div class="banner"><main>', "</main></div></form>"),
    ('<div id="page-with-comments"><div class="row layout--sidebar">', "</div></div>"),
    ('<p class="ad">Buy now, it is cheap.', ""), ('<div><p class="ad">Buy <span class="ad">now</span>, it is cheap.', "</div>"),
])
def test_wrappers_named_after_something_else_keep_the_text(tree, before, after):
    page = f"<html><body>{before}<h1>A headline of some words</h1><p>{TEXT}<p>{TEXT}</p>{after}</body></html>"
    assert h.main_text(page, tree).split("\n")[-2:] == [TEXT, TEXT]
    assert [b.aside for b in h.page_blocks(page)][-3:] == [False] * 3


@pytest.mark.parametrize("beside", ['<aside><article>', '<div class="site-footer">', '<div class="comments"><article>', '<ul class="card__sidebar"><li>',
                                    '<form action="/mail">', '<div id="sidebar-left">'])
def test_what_stands_beside_the_text_stays_out(beside):
    page = f"<body><main><h1>A headline</h1><p>{TEXT}</p><p>{TEXT}</p></main>{beside}<p>{TEXT}"
    assert [b.aside for b in h.page_blocks(page)] == [False] * 3 + [True]


@pytest.mark.parametrize("page", [
    "<html><head><title>A title</title><meta charset=x><body><article><p>{}</p><p>{}</p></article>",
    "<html><head><title>A title<style>p {{}}</style><article><p>{}</p><p>{}</p></article>",
    "<article><button>Menu<p>{}</p><p>{}</p></article>", "<article><select><option>Menu<p>{}</p><p>{}</p></article>",
    "<article><p>{}</p><p>{}</p></article><!-- never closed", "<article><p>{}</p><p>{}</p></article><!-- never <b>closed</b> either",
])
def test_elements_left_open_hide_no_text(tree, page):
    assert h.main_text(page.format(TEXT, TEXT), tree).replace("Menu\n", "").split("\n")[-2:] == [TEXT, TEXT]


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize("links", ["<a href=x>one link</a>", "<a href=x>a link of a few more words</a> and <a href=y>another</a>"])
@pytest.mark.parametrize("last", [12, 20, 60])
def test_last_paragraph_after_links_stays(tree, wrapper, links, last):
    ending = " ".join(["word"] * last)
    page = f"<body><nav><a href=1>Start</a></nav><{wrapper}><h1>A headline of some words</h1><p>{TEXT}</p><p>{TEXT} {links}</p><p>{ending}</p></{wrapper}></body>"
    assert h.main_text(page, tree).split("\n")[-1] == ending


@pytest.mark.parametrize("part", ["<", "<a ", "<a<", "<!", "<a '", '<button>', "<p class="])
def test_broken_markup_takes_linear_time(part):
    for end in ("", ">"):
        start = time.process_time()
        h.page_blocks(part * (1_000_000 // len(part)) + end)
        assert time.process_time() - start < 10
