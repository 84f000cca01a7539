"""The pages are made up for the tests."""

from time import process_time

from ledgerloom.llm.main_text import FEATURES, block_tree, extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="home">
<header><h2>Site name</h2></header><nav><ul><li><a href="/a">A</a></li><li><a href="/b">B</a></li></ul></nav><!-- ad <p>no</p> -->
<div class="cookie-notice">We use cookies on this site. Read more about them here.</div><article><h1>Head &amp; line</h1>
<p>First <b>para</b>graph,\n with &lt;tags&gt; and&nbsp;an <a href="x">inner link</a>.<br>Second line.<p>Short.</p>
<aside>Related stories that you may like to read as well today</aside><div class="ad">Buy now this thing, it is very good.</div><p>Last one of the article, which is a bit longer.</p></article>
<form><label>Your mail</label><input name="m"><button>Send</button></form><section id="comments"><p>I read it all and I liked it very much, thank you for this.</p></section>
<div class="sidebar"><p>Some other text</p></div><footer>&copy; somebody &middot; all rights</footer></body></html>"""
TEXT = "Head & line\nFirst paragraph, with <tags> and an inner link. Second line.\nShort.\nLast one of the article, which is a bit longer."


def test_article_without_the_rest():
    assert main_text(PAGE) == TEXT
    assert main_text(PAGE.replace("</p>", "").replace("</body></html>", "")) == TEXT


def test_page_without_marked_regions():
    story = "<p>" + "</p><p>".join(f"Paragraph {i} has a number of words that make up a real sentence of the story." for i in range(5)) + "</p>"
    links = "<div><a href=1>One</a></div><div><a href=2>Two words</a></div><div><a href=3>Three</a></div>"
    assert main_text(f"<html><body>{links}{story}{links}</body></html>").count("\n") == 4


def test_odd_pages(spark):
    pages = [None, "", "<", "<p", "plain text", "<article>" + "<p>a b</p>" * 20_000, "</p></div>", "<script>", "<!--", PAGE, PAGE]
    table = spark.createDataFrame([(i, None, p, "x") for i, p in enumerate(pages)], "page_id long, url string, html string, text string")
    rows = {r["page_id"]: r for r in extract_main_text(table).collect()}
    assert len(rows) == len(pages)
    assert rows[0]["text"] == rows[1]["text"] == rows[7]["text"] == "" and rows[4]["text"] == "plain text"
    assert rows[5]["n_chars"] == 4 * 20_000 - 1 and rows[9]["n_chars"] == len(TEXT)
    assert extract_main_text(table.limit(0)).count() == 0


def test_neighbours_tell_short_blocks_apart():
    """No tag or class names a region here."""
    sentence = "This sentence belongs to the story and has a good number of plain words in it."
    menu = "".join(f"<div><a href=/{i}>Page {i}</a></div>" for i in range(4))
    page = f"<body><div>Site name</div>{menu}<div>A short heading</div><div>{sentence * 3}</div><div>Next part</div><div>{sentence * 2}</div><div>See also</div>{menu}<div>All rights with us</div></body>"
    assert main_text(page) == f"A short heading\n{sentence * 3}\nNext part\n{sentence * 2}"


def test_the_tree_asks_for_words_and_both_neighbours():
    asked = lambda tree: {FEATURES[tree[0]]} | asked(tree[2]) | asked(tree[3]) if isinstance(tree, tuple) else set()
    assert {"words", "link_density"} <= asked(block_tree()) and len(asked(block_tree()) & {"density_before", "words_before", "density_after", "words_after"}) >= 2


def test_unclosed_brackets_and_quotes():
    assert main_text("<article><p title=\"it's\">a > b</p><p title='x>y'>c</p></article>") == "a > b\nc"
    assert main_text("<article><p title=it's>a b</p><p>c d</p></article>") == "a b\nc d"


def test_broken_pages_take_linear_time():
    begun = process_time()
    for piece in ("<a href=x ", "<p ", "<p '", '<p "> ', "<div></p>", "<", "<!", "</", "<script ", "<div><b>x"):
        assert main_text(piece * (1_000_000 // len(piece))) is not None
    assert process_time() - begun < 60
