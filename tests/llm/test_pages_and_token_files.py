"""Main text of made-up pages, and document lengths in made-up token files."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from halyard.llm import pages, token_files

PAGE = """<!DOCTYPE html><html><head><title>T {n}</title><script>if (a < b) x("</p>")</script></head><body>
<nav><ul><li><a href="/">Home {n}</a></li></ul></nav><div class="cookie-notice">We use cookies {n}</div>
<div class="wrap"><div id="strap">The daily made-up paper</div>{article}</div>
<div class="sidebar">More {n}</div><div class='ad slot-3'>Buy {n}!</div><footer>&copy; {n}</footer></body></html>"""


def page(n, article):
    return PAGE.replace("{n}", str(n)).replace("{article}", article)


def test_main_text(spark):
    rows, wanted = [], {}
    for n in range(12):  # without an article element: constant nodes are template
        rows.append((n, f"https://one.example/{n}", page(n, f"<div><h2>Title\n {n}</h2><p>Body <b>of</b> text {n} &amp; more<p>Second&nbsp;part<br>{n}</div>")))
        wanted[n] = f"Title {n}\nBody of text {n} & more\nSecond part {n}"
    for n in range(20, 26):  # the same page again and again has no slots
        rows.append((n, "https://two.example/", page(1, "<article><h1>Same</h1><p>text</p><form>Name</form><div class='comments'><p>Nice</p></div></article>")))
        wanted[n] = "Same\ntext"
    odd = {30: (None, None), 31: ("https://one.example/x", None), 32: ("nowhere", ""), 33: (None, "plain text < 3 & more"),
           34: ("https://one.example/y", "<p>" * 50 + "deep"), 35: ("https://three.example/", page(1, "<article>Only <i>one</i></article>"))}
    rows += [(i, *row) for i, row in odd.items()]
    wanted |= {30: "", 31: "", 32: "", 33: "plain text < 3 & more", 34: "deep", 35: "Only one"}
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id bigint, url string, html string, text string, host int").repartition(4)
    found = {r.row.page_id: r.text for r in pages.page_texts(frame).collect()}
    assert found == wanted
    assert pages.page_texts(frame.where("false")).count() == 0


def test_copies_of_an_article_keep_all_its_parts(spark):
    long = "<h1>Long</h1><p>First</p><h2>Later heading</h2><p>Second</p><table><tr><td>Cell</td></tr></table><pre>Code</pre>"
    made = lambda n, body: page(n, f"<div id='tag'>All about towns</div><div class='text'>{body}</div>")
    rows = [(n, f"https://one.example/{n}", made(n, long)) for n in range(8)]
    rows += [(n, f"https://one.example/{n}", made(n, f"<h1>Short {n}</h1><p>Body {n}</p>")) for n in range(10, 20)]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(4)
    found = {r.row.page_id: r.text for r in pages.page_texts(frame).collect()}
    whole = "Long\nFirst\nLater heading\nSecond\nCell\nCode"
    assert found == {n: whole if n < 10 else f"Short {n}\nBody {n}" for n, *_ in rows}


def test_tree_matching():
    tree = lambda key, *children: [key, 1, None, list(children)]
    a = tree("body", tree("nav"), tree("div", tree("h1"), tree("p")), tree("footer"))
    b = tree("body", tree("div", tree("p")), tree("aside"), tree("footer"))
    assert pages.matching(a, b) == 4
    assert pages.aligned(a[3], b[3]) == [(0, -1), (1, 0), (-1, 1), (2, 2)]
    assert [x[:2] for x in pages.joined(a[3], b[3])] == [["nav", 1], ["div", 2], ["aside", 1], ["footer", 2]]


@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_token_counts(spark, tmp_path, block):
    files = {"a.bin": [3, 4, 0, 0, 5, 0], "b.bin": [0], "c.bin": [7] * 9, "d.bin": [], "e.bin": [1] * 5 + [0] + [2] * 8}
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, "<u4").tobytes())
    wanted = Counter()
    for name, tokens in files.items():
        start = number = 0
        for at, token in enumerate([*tokens, 0] if tokens and tokens[-1] else tokens):
            if token == 0:
                wanted[name, number, start, at - start] += 1
                start, number = at + 1, number + 1
    rows = token_files.token_counts(spark, str(tmp_path), 0, "<u4", block).collect()
    assert Counter((r.path.rsplit("/", 1)[1], r.document, r.start, r.n_tokens) for r in rows) == wanted


ODD_MARKUP = {
    "<div>" * 2000 + "deep" + "</div>" * 2000 + "<p>after</p>": "deep\nafter",
    "<div>" * 2000 + "<nav>menu</nav>deep<div class='ads'>buy</div>": "deep",
    '<body class="post has-sidebar"><div class="content no-sidebar"><p>text</p></div><div class="sidebar">links</div></body>': "text",
    "<header>Site</header><article><header class='entry-header'><h1>Title</h1></header><p>text</p></article>": "Title\ntext",
    "<p>one <span class='ad'>buy <b>now</b></span>two</p><p>three</p>": "one two\nthree",
    "<p>one <span class='ad'>buy</p><p>two</p>": "one\ntwo",
    "<p>text</p>" + "<svg>" * 20000: "text",
    "<p>a</p><svg><path></svg><p>b</p><script>if (a < b) {}</script>c": "a\nb\nc",
}


@pytest.mark.parametrize("page", ODD_MARKUP)
def test_odd_markup(page):
    """Pages made up for the test."""
    assert pages.main_text(pages.parse(page), None) == ODD_MARKUP[page]


def test_headings_that_recur_in_articles_stay(spark):
    """Pages made up for the test: every recipe has the same headings, and every page the same line above its article."""
    html = "<div>Welcome to our kitchen</div><article><h1>Cake {0}</h1><h2>Ingredients</h2><p>Flour {0}</p><h2>Steps</h2><p>Bake {0}</p></article>"
    rows = spark.createDataFrame([(i, "https://cakes.example/", html.format(i)) for i in range(12)], "page_id int, url string, html string")
    for r in pages.page_texts(rows).collect():
        assert r.text == "Cake {0}\nIngredients\nFlour {0}\nSteps\nBake {0}".format(r.row.page_id)
