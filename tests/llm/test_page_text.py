"""Main text of pages, on markup made up for the test."""

import random

from pitchtab.llm import page_text
from pitchtab.llm.html_blocks import read_blocks


def text_of(html):
    return page_text.main_text(read_blocks(html)[0], set())


def test_article_without_its_surroundings():
    html = """<html><head><title>T</title></head><body class="has-sidebar"><header>Site</header><nav><a>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><form><article><header><h1>Big &amp; small</h1></header>
      <p>One  two<br>three&nbsp;four<p>Five <b>six</b><script>var a = "</p>";</script><div class="ad">Buy</div>
      <ul><li>seven<li>eight</ul><!-- > hidden --><p hidden>no</p><p>a <span class="share-count">99</span>b</p>
      <table><tr><td>c<td>d</table><footer>tags</footer></article></form>
      <section id="comments"><article>I disagree</article></section><aside>Also read</aside><footer>(c)</footer>"""
    assert text_of(html) == "Big & small\nOne two three four\nFive six\nseven\neight\na b\nc\nd"


def test_odd_markup():
    assert text_of(None) == text_of("") == text_of("<nav>menu</nav>") == ""
    assert text_of("plain &lt;text&gt; a < b") == "plain <text> a < b"
    assert text_of("</div></p>x<a title='1>0'>y</a> <p>z<img alt=") == "xy\nz"
    assert text_of("<p>" + "word " * 200_000 + "</p>" + "<div>" * 20_000) == ("word " * 200_000).strip()


def test_matching_keeps_order_and_takes_most():
    def tree(*slots):
        return {"parents": [p for p, _ in slots], "labels": [label for _, label in slots]}

    page = tree((0, ""), (0, "a"), (0, "b"), (2, "x"), (2, "y"), (0, "c"))
    model = tree((0, ""), (0, "b"), (1, "x"), (1, "y"), (0, "a"), (0, "c"))
    # "a" and "b" stand crosswise; "b" brings more slots.
    assert page_text.align(page, page_text.slot_places(model)) == {0: 0, 2: 1, 3: 2, 4: 3, 5: 5}
    assert page_text.heaviest_in_order([3, 1, 2, 4], [5, 1, 1, 1]) == [0, 3]


def test_texts_common_to_a_site_are_left_out(spark):
    rng = random.Random(3)

    def words(n):
        return " ".join(f"w{rng.randrange(9999)}" for _ in range(n))

    articles = [words(60) for _ in range(12)]
    passage = words(60)

    def page(article, extra="", tail=""):
        return f"<div class=page><div>Read in peace</div><div class=body7><p>{article}</p>{extra}<p>Written by our staff</p></div>{tail}</div>"

    rows = [(i, "https://News.example.org/" + str(i), page(a)) for i, a in enumerate(articles)]
    # Copies of one article, a passage that two articles share, and an article that stands on other sites too.
    rows += [(20 + i, "http://news.example.org/copy", page(articles[0])) for i in range(30)]
    rows += [(60 + i, "http://news.example.org/shared", page(words(80), f"<p>{passage}</p>")) for i in range(2)]
    rows += [(70, "http://small.example.org/", page(articles[1])), (71, None, page(articles[2])), (72, "no url", None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string").repartition(6)
    found = {r["page_id"]: r["text"] for r in page_text.extract(df).collect()}
    assert len(found) == len(rows)
    assert [found[i] for i in range(12)] == articles
    assert {found[20 + i] for i in range(30)} == {articles[0]}
    assert all(found[60 + i].endswith("\n" + passage) for i in range(2))
    assert found[70] == f"Read in peace\n{articles[1]}\nWritten by our staff"
    assert found[71] == f"Read in peace\n{articles[2]}\nWritten by our staff"
    assert found[72] == ""
    assert page_text.extract(df.limit(0)).count() == 0
