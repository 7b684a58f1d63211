"""Main texts of web pages: made-up ones with every odd part, and those of a folder."""

import html
import re

import pytest

from screenstats.llm.html_text import best_run, extract_texts, learn_weights, parse
from screenstats.llm.queries import main_texts

#: Parts of a made-up page that are not its article.
AROUND = [
    "<header><h1>The Daily Page</h1><p>News and more since 1901</p></header>",
    "<nav><ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul></nav>",
    '<div class="cookie-notice">We use cookies. <button>Fine</button></div>',
    '<div id=sidebar><h2>Latest</h2><p>Ten things you did not know about paint</div>',
    "<aside>Buy our book about paint, it is good</aside>",
    '<p class="ad">Paint for sale, cheap and good, call now',
    "<form><label>Your name</label><input name=a><textarea>Dear editor</textarea></form>",
    '<section class="reader comments"><p>First! I like what you wrote about paint here.</p></section>',
    '<script>if (a < b) document.write("<p>No text</p>")</script><style>p { color: red }</style><!-- <p>no</p> -->',
    "<div hidden><p>You cannot see this text at all</p></div>",
    '<div><a href="/x">One</a> | <a href="/y">Two</a> | <a href="/z">Three</a></div>',
    "<footer>&copy; The Daily Page. All rights reserved.</footer>",
]
ARTICLE = """<h1>On  Paint&nbsp;&amp; <i>Colour</i></h1><p>It dries
 slowly, as a &lt; b shows.<br>That <a href="/why">is known</a>.<p>So.<div class="advert"><p>Buy now</p></div>
<ul><li>Red<li>Blue</ul><p data-x='>"'>Good<b>bye</b>.</p>"""
TEXT = "On Paint & Colour\nIt dries slowly, as a < b shows. That is known.\nSo.\nRed\nBlue\nGoodbye."


def text_of(page: str, weights=()) -> str:
    parsed = parse(page)
    found = best_run(parsed, dict(weights))
    return parsed.text(*found) if found else ""


@pytest.mark.parametrize("around", [[x] for x in AROUND] + [AROUND])
@pytest.mark.parametrize("element", ["article", "div"])
def test_only_the_article_is_left(around, element):
    parts = "".join(around)
    page = f"<html><head><title>Paint</title></head><body class=no-sidebar>{parts}<{element}>{ARTICLE}</{element}>{parts}</body></html>"
    assert text_of(page) == TEXT


def test_odd_pages_end():
    for part in ("<", "<a '", '<a href="', "<!--", "&amp", "<p><b>", "<li><i>", "</div>", "<script>", "<ul><li>", "<nav>"):
        assert text_of(part * 20_000) in ("", part * 20_000, "&" * 20_000)
    assert len(text_of("<p>" + "word " * 500_000)) == 2_499_999
    assert text_of("") == text_of("<p> </p>") == ""
    assert text_of("plain text, 1 < 2") == "plain text, 1 < 2"


def test_weights_come_from_marked_articles(spark):
    """Made-up pages whose articles never hold a table: tables then cost more than their few words score."""
    table = "<table><tr><td>Share price</td></tr></table>"
    marked = [(i, f"{table}<article><p>Some words of a text that goes on.</p></article>{table}") for i in range(100)]
    plain = f"{table}<p>Some words of a text that goes on.</p>{table}"
    pages = spark.createDataFrame([*marked, (None, None), (None, "")], "text int, html string")
    assert text_of(plain).startswith("Share price")
    weights = learn_weights(pages)
    assert weights["words"] > 0 > weights["td"]
    found = extract_texts(pages.limit(0).union(spark.createDataFrame([(1, plain), (1, plain), (None, None)], pages.schema)), weights)
    assert sorted(r.text for r in found.collect()) == ["", *["Some words of a text that goes on."] * 2]
    assert learn_weights(pages.limit(0)) == {} and extract_texts(pages.limit(0), {}).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_of_a_folder(spark, data_dir, folder):
    expected = {}
    for row in spark.read.parquet(f"{data_dir}/{folder}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", row.html or "", re.DOTALL)
        blocks = re.split("</?(?:h1|p)>", article[1]) if article else []
        lines = (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks)
        expected[row.page_id] = (row.url, "\n".join(x for x in lines if x))
    found = main_texts(spark, f"{data_dir}/{folder}").collect()
    assert {r.page_id: (r.url, r.text) for r in found} == expected
    assert all(r.n_chars == len(r.text) for r in found)
