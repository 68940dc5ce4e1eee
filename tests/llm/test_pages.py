import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from regharvest.llm import pages


@pytest.fixture(scope="module")
def model():
    return pages.train(pages.labelled_pages())


def test_held_out_pages(model):
    right = []
    for html in pages.labelled_pages(150, seed=7):
        page = pages.parse(html)
        right += [(odds >= 1) == main for odds, main, n in zip(model.marginals(page), page.main, page.length) if n]
    assert np.mean(right) > 0.98


def test_marginals_equal_a_sum_over_all_labellings(model):
    page = pages.parse('<div class="x"><nav>menu</nav><p>some text</p><ul><li>a<li>b</ul></div><footer>end</footer>')
    n = len(page.parent)
    own = [np.exp(sum(model.weights.get(f, 0) for f in pages.element_features(*x))) for x in zip(page.names, page.length, page.linked)]
    total = np.zeros((n, 2))
    top = pages.TOP_ODDS
    for code in range(1 << n):
        label = [code >> i & 1 for i in range(n)]
        weight = 1.0
        for i, p in enumerate(page.parent):
            rows = [model.below[label[p]]] if p >= 0 else model.below
            weight *= own[i] ** label[i] * sum(r[label[i]] * w for r, w in zip(rows, [1.0] if p >= 0 else [1.0, top]))
        for i in range(n):
            total[i, label[i]] += weight
    assert np.allclose(model.marginals(page), total[:, 1] / total[:, 0], rtol=1e-6)


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body>
<header class="site-header">Site</header><nav><ul><li><a href=/a>Menu</a><li><a href=/b>More</a></ul></nav>
<article><h1>Fish &amp; chips</h1><!-- <p>hidden</p> --><p>First   para&shy;graph
 with <a href="x">a link</a> and <b>bold<br>text</b>.<p>Caf&eacute;&#33; 5 &lt; 6
<div class="ad">Buy this now</div><ul><li>One item of the list</li><li>Another item</li></ul>
<form><label>Your mail</label><input></form><p>Last words.</p>
<section class="comments"><h3>2 comments</h3><div class="comment"><p>I liked this very much, thank you.</p></div></section></article>
<aside class="sidebar"><p>Popular stories this week</p></aside><div class="cookie-notice">We use cookies.</div><footer>&copy; Site</footer></body></html>"""

TEXT = "Fish & chips\nFirst para\xadgraph with a link and bold text.\nCafé! 5 < 6\nOne item of the list\nAnother item\nLast words."


def test_article_without_what_surrounds_it(model):
    assert pages.main_text(PAGE, model) == TEXT
    assert pages.main_text(PAGE.replace("<article>", '<div id="content">').replace("</article>", "</div>"), model) == TEXT


def test_odd_pages(spark, model):
    cut = PAGE[: PAGE.index("Last")] + 'Last <a href="'
    rows = [(1, "u", None), (2, None, ""), (3, "u", "just text"), (4, "u", cut), (5, "u", "<article><p" + ' a="' * 50_000), (6, "u", "<div>" * 3_000 + "deep"), (6, "u", PAGE)]
    rows += [(7, "u", "<article>" + "<p>some words here</p>" * 20_000 + "</article>")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("x"))
    got = pages.extract(frame, model).orderBy("page_id", "n_chars").collect()
    assert [r.page_id for r in got] == [1, 2, 3, 4, 5, 6, 6, 7]
    assert (got[0].text, got[1].text, got[6].text) == ("", "", TEXT)
    assert got[3].text == TEXT.replace("Last words.", "Last")
    assert all(r.n_chars == len(r.text) for r in got)
    assert got[7].text.count("some words here") == 20_000
    assert pages.extract(frame.limit(0), model).count() == 0


def test_white_space_only_between_blocks(model):
    assert not re.search(r"\n\n|  ", pages.main_text(PAGE * 2, model))


LONG = "The council met on Monday to discuss the new bridge over the river, which has been planned for years. " * 3


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f"<body><p>{LONG}</p><p>{LONG}</p></body>", f"{LONG.strip()}\n{LONG.strip()}"),
        (f"<html><head><title>T</title></head><body><nav><a href=/a>Home</a></nav><h1>News</h1><p>{LONG}</p><footer>Site</footer></body></html>", f"News\n{LONG.strip()}"),
        (f"<div><p>{LONG}</p></div>", LONG.strip()),
        (LONG, LONG.strip()),
        ("just text", "just text"),
        ('<article><p>They discuss the <a class="link" href="/x">new bridge</a>, and <span class="hl">more</span>.</p></article>', "They discuss the new bridge, and more."),
    ],
)
def test_layouts_without_a_named_article_and_named_inline_elements(model, html, text):
    assert pages.main_text(html, model) == text


def test_deeply_nested_pages_take_linear_time(model):
    import time

    start = time.process_time()
    for html in ("<div>" * 50_000 + "deep", "<b>" * 50_000 + "</i>" * 50_000, "<div>" * 50_000 + "</p><p><li>" * 50_000):
        pages.main_text(html, model)
    assert time.process_time() - start < 20
