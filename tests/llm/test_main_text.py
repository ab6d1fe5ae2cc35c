"""Main text of web pages.  All pages are made up for the tests."""

from __future__ import annotations

from cablake.llm.main_text import extract_main_text, main_text

LONG = "This is a sentence of the story, and it has many of the words that are common in the language."
GUEST = "I like this story a lot and I think that it is the best of all that I have read so far."


def test_the_article_is_kept_and_what_surrounds_it_is_not():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
    <header><h1>The Site</h1></header><nav><ul><li><a href="/a">Home</a></ul></nav>
    <div class="cookie-notice">{GUEST}</div><!-- <p>hidden</p> -->
    <article><header><h1>Title &amp; more</h1></header><p>{LONG}<br>Next&nbsp;line.</p><p>Short.
    <script>if (a < b) {{ "</p>" }}</script><form><input name="q"> Search</form><ul><li>one<li>two</ul>
    <div class="ad">{GUEST}</div><section id="comments"><p>{GUEST}</p></section><footer>by me</footer></article>
    <aside>{GUEST}</aside><footer>&copy; 2024</footer></body></html>"""
    assert main_text(page) == f"Title & more\n{LONG} Next line.\nShort.\none\ntwo"


def test_short_blocks_follow_their_nearest_decided_neighbour():
    links = "".join(f'<li><a href="/{i}">Topic number {i}</a></li>' for i in range(5))
    page = f"<body><ul>{links}</ul><p>More</p><ul>{links}</ul><h2>Heading</h2><p>{LONG}</p><p>End.</p></body>"
    assert main_text(page) == f"Heading\n{LONG}\nEnd."


def test_broken_and_odd_pages():
    assert main_text(None) == main_text("") == main_text("<script>x") == main_text("<div></div></p></b>") == ""
    assert main_text("plain &lt;text&gt; 1 < 2") == "plain <text> 1 < 2"
    assert main_text('<p title="a > b" class=x>one<p>two</div>') == "one\ntwo"
    assert main_text("<b><p>a<i>b</i>c") == "abc"
    words = " ".join(f"{LONG} {i}" for i in range(5000))
    assert main_text(f"<p>{words}</p>" + "<div>" * 20000) == words


def test_pages_as_rows(spark):
    columns = "page_id long, url string, html string, text string, n_chars string"
    rows = [(1, "u", "<p>é😀</p>", "x", "y"), (1, "u", "<p>é😀</p>", "x", "y"), (2, None, None, None, None), (None, "v", "", "x", "y")]
    found = extract_main_text(spark.createDataFrame(rows, columns))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "u", "é😀", 2), (1, "u", "é😀", 2), (2, None, "", 0), (None, "v", "", 0)]
    assert extract_main_text(spark.createDataFrame([], columns)).count() == 0
