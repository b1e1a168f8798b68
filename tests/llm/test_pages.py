"""Main text of web pages; all pages are made up for this test."""

import pytest

from pnlcube.llm.pages import main_texts

ARTICLE = """<!DOCTYPE html><html><head><title>Name &amp; more</title><style>p{margin:0}</style><script>var t="</p><article>no</article>";</script></head>
<body class="has-sidebar"><header><h1>The site</h1></header><nav><ul><li><a href="/a">Home</a><li><a href=/b>News</a></ul></nav>
<!-- ad <p>hidden</p> --><div class="ad">Buy!</div><div class="cookie-notice"><p>We use cookies.</p></div>
<ARTICLE class="post comments-open"><h1>Tea &amp; cake&nbsp;&#8212; a
 guide</h1><p><b>First<i> bold</b> word<br>next line<br><p>Second &lt;b&gt; 1 < 2 &copy 2020<ul><li>one<li>two <em>and</em> a half</ul>
<table><tr><td>a<td>b<tr><td>c</table><div style="display: none">unseen</div><form><input value="x">Sign up</form><p>After</div> it
<section id="comments"><h2>Comments</h2><article class="comment-body"><p>Great!</p></article></section></ARTICLE>
<aside>More stories</aside><footer>&copy; site</footer>"""

EXPECTED = ["Tea & cake — a guide", "First bold word next line", "Second <b> 1 < 2 © 2020", "one", "two and a half", "a b", "c", "After", "it"]


def texts(spark, rows):
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, host string, branches int").repartition(2)
    return {r.page_id: r.text for r in main_texts(pages).collect() if r.n_chars == len(r.text)}


def test_articles_come_without_what_lies_beside_them(spark):
    odd = {
        1: ("http://a.example/1", ARTICLE, "\n\n".join(EXPECTED)),
        2: ("http://a.example/2", None, ""),
        3: (None, "", ""),
        4: ("no address", "plain text &amp; no markup", "plain text & no markup"),
        5: ("http://b.example", "<p>never closed <b>at all", "never closed at all"),
        6: ("http://b.example", '<p title="open quote>text</p><p>more</p>', "text\n\nmore"),
        7: ("http://b.example", "<article>" + "<div>" * 3000 + "deep" + "</div>" * 9 + "</article><footer>x</footer>", "deep"),
        8: ("http://b.example", "<nav>only a menu</nav><script>x", ""),
        9: ("http://b.example", "<main>" + "<p>word</p>" * 20_000 + "</main>", "\n\n".join(["word"] * 20_000)),
    }
    got = texts(spark, [(i, url, html) for i, (url, html, _) in odd.items()])
    assert got == {i: text for i, (_, _, text) in odd.items()}


def page(i, host="c.example", body=None):
    body = body or f"<h2>Title {i}</h2><p>Story number {i} begins.</p><p>A line on every page.</p>"
    html = f"""<body><div class="top">Our town's paper</div><div class="x{i}"><div class="body">{body}</div>
    <div class="box">Tell your friends about us</div></div><div class="end">Printed in Springfield</div></body>"""
    return i, f"https://{host}/{i}", html


@pytest.mark.parametrize("n_copies", [0, 40])
def test_branches_that_never_change_belong_to_the_template(spark, n_copies):
    rows = [page(i) for i in range(8)] + [(100 + i, *page(3)[1:]) for i in range(n_copies)] + [page(50, "other.example")]
    got = texts(spark, rows)
    for i in range(8):
        assert got[i] == f"Title {i}\n\nStory number {i} begins.\n\nA line on every page."
    assert all(got[100 + i] == got[3] for i in range(n_copies))
    # A host with one page has nothing to compare it with.
    assert got[50].startswith("Our town's paper\n\nTitle 50") and got[50].endswith("Printed in Springfield")


def test_no_pages_give_no_rows(spark):
    assert texts(spark, []) == {}
