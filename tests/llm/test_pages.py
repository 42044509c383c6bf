"""Main text of pages made up for the tests."""

from panelmart.llm.pages import extract_pages, page_lines, shared_lines

ARTICLE = ("<html><head><title>T</title><style>p{}</style><script>var a='</p>';</script></head><body><nav><a>Home</a></nav>"
           "<header>Site</header><div class='ad'>Buy</div><article><header><h1>A &amp; B</h1></header><p><b>one\n two<br><p>three"
           "<div class=\"comments\">nice</div></article><footer>&copy; me</footer></body></html>")
PLAIN = "<div>Welcome</div><div>Only {}</div><div>Imprint</div>"


def test_article_blocks():
    assert [x.text for x in page_lines(ARTICLE)] == ["A & B", "one two", "three"]
    assert page_lines(None) == page_lines("") == page_lines("<!-- open") == []


def test_article_in_a_form_or_beside_a_sidebar():
    for page in ("<form id='aspnetForm'><nav>Home</nav>{}</form>", "<div class=\"content has-sidebar\">{}</div>",
                 "<form><input>Search</form><div class='with_ads no-footer'>{}</div>"):
        assert [x.text for x in page_lines(page.format("<article><p>Text</article>"))] == ["Text"]
    assert page_lines("<form><p>Name</form><article></article><div class='has-ads sidebar'>x</div>") == []


def test_shared_lines_are_a_common_subsequence():
    assert shared_lines(["a", "x", "b", "a", "c"], ["a", "b", "y", "a", "c"]) == {0, 2, 3, 4}
    assert shared_lines([], ["a"]) == set()


def test_neighbours_lose_their_common_frame(spark):
    rows = [(1, "http://h.example/a/1", PLAIN.format("first")), (2, "http://h.example/a/2", PLAIN.format("second")),
            (3, "http://other.example/", PLAIN.format("third")), (4, None, None), (None, "http://h.example/z", ARTICLE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_pages(pages).collect()}
    assert got == {1: ("Only first", 10), 2: ("Only second", 11), 3: ("Welcome\nOnly third\nImprint", 26), 4: ("", 0),
                   None: ("A & B\none two\nthree", 19)}
