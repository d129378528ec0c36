import re
from html import unescape

import pytest

from panelspark.llm.main_text import PageText, main_text, page_texts
from panelspark.sources.panel import read_table

SCHEMA = "page_id long, url string, html string, text string"


def text_of(html):
    return PageText().finish(html).text()


def test_blocks_and_boilerplate():
    # A page made up for this test.
    html = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header><h2>Site</h2></header>
    <nav><ul><li>Home</ul></nav><div class="cookie-notice">We use cookies</div>
    <article><header><h1>A &amp; B</h1></header><p>One<br>two   <b>th</b>ree<p>Next &lt;x&gt; <span class="ad">buy</span>end
    <form>mail <input name=q></form><ul><li>first<li>second</ul><aside>more</aside>
    <section id="comments"><article><p>Nice!</p></article></section></article>
    <div>outside</div><footer>&copy; us</footer></body></html>"""
    assert text_of(html) == "A & B\n\nOne two three\n\nNext <x> end\n\nfirst\n\nsecond"


def test_odd_pages():
    assert [text_of(h) for h in (None, "", "plain &eacute;", "<p>", "</div></p>a<b", "<p>" + "<b>" * 3000 + "x")] == ["", "", "plain é", "", "a<b", "x"]
    assert text_of("<main><p>in</p></main><p>out</p>") == "in"


def test_recurring_containers_are_cut(spark):
    shared = '<div><p>All our shops</p><ul><li>North</li></ul></div><p>Said before.</p>'
    rows = [(i, f"http://A.example/{i}", f"<body>{shared}<p>Text {i}</p></body>", "old") for i in range(8)]
    rows += [(100 + i, f"http://b{i}.example/", f"<body>{shared}<p>Text {i}</p></body>", None) for i in range(3)] + [(200, None, None, None)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[3] == "Said before.\n\nText 3"
    assert got[101] == "All our shops\n\nNorth\n\nSaid before.\n\nText 1"
    assert got[200] == "" and len(got) == 12
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_article_on_many_pages_is_kept(spark):
    # Pages made up for this test.  A third of the host's pages are copies of one article.
    teaser = "<section><article><p>Latest post</p></article></section>"
    copy = "<div><article><h1>Copied</h1><div><p>The same long story.</p></div><div><p>Its end.</p></div></article></div>"
    rows = [(i, f"http://a.example/{i}", f"<body>{copy}{teaser}<p>Visit {i}</p></body>", None) for i in range(20)]
    rows += [(i, f"http://a.example/{i}", f"<body><article><p>A story of its own, {i}</p></article>{teaser}</body>", None) for i in range(20, 60)]
    rows += [(i, f"http://b.example/{i}", f"<body><div><p>The same page</p></div><nav>{i}</nav></body>", None) for i in range(60, 70)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {got[i] for i in range(20)} == {"Copied\n\nThe same long story.\n\nIts end."}
    assert all(got[i] == f"A story of its own, {i}" for i in range(20, 60))
    assert {got[i] for i in range(60, 70)} == {"The same page"}


def test_template_of_a_section_is_cut(spark):
    # Pages made up for this test.  A tenth of the host's pages are in a section with a block of its own.
    block = "<div><p>All our recipes</p></div>"
    rows = [(i, f"http://a.example/food/{i}", f"<body><article><p>Dish {i}</p>{block}</article></body>", None) for i in range(10)]
    rows += [(i, f"http://a.example/{i}", f"<body><article><p>Story {i}</p></article></body>", None) for i in range(10, 100)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: f"Dish {i}" if i < 10 else f"Story {i}" for i in range(100)}


def test_stored_pages(spark, sf001):
    """These pages hold an article of headings and paragraphs only, so plain patterns give the same text."""
    html = {r.page_id: r.html for r in read_table(spark, sf001, "pages").collect()}
    got = page_texts(spark, sf001).collect()
    assert len(got) == len(html)
    for r in got:
        article = re.search(r"<article>(.*)</article>", html[r.page_id] or "", re.S)
        parts = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        blocks = [" ".join(unescape(re.sub(r"</?b>", "", re.sub("<br>", " ", p))).split()) for p in parts]
        assert r.text == "\n\n".join(b for b in blocks if b)
        assert r.n_chars == len(r.text)


@pytest.mark.parametrize("around", ['<div class="layout with-sidebar">', '<div class="post comments-open">', '<form id="pageForm">', '<div id="header-wrap"><form>'])
def test_elements_around_the_article_do_not_hide_it(around):
    page = f"<body>{around}<p>menu</p><article><h1>Title</h1><p>Text of the page.</p><form>Sign up</form></article><p>more</p></div></form></body>"
    assert text_of(page) == "Title\n\nText of the page."


def test_teasers_are_not_part_of_the_article():
    page = "<body><main><article><p>The article itself, with its text.</p></article><article><p>Teaser</p></article></main><aside><article>Another one</article></aside></body>"
    assert text_of(page) == "The article itself, with its text."
