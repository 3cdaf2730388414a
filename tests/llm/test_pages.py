"""Main text of made-up web pages."""

from __future__ import annotations

import pytest

from ledgerlens.llm.pages import Page, extract, main_text
from tests.llm.conftest import prose

PAGES = "page_id long, url string, html string, text int, host string, paths string"


def _article(n: int, body: str) -> str:
    return (
        '<html><head><title>T</title><style>p{}</style><script>var t="</p><article>no</article>";</script></head><body>'
        '<header><a href="/">Site</a> the daily</header><nav><ul><li><a href="/a">Menu one</a></ul></nav>'
        f'<div class="cookie-notice">We use cookies.</div><div class="wrap with-sidebar"><div class="post post-{n}">{body}'
        '<div class="ad">Buy now</div><form><p>Your mail</p></form></div><aside>About us, and more about us.</aside>'
        '<section id="comments"><p>First! A reader wrote quite a long comment here, longer than the article.</p></section></div>'
        "<footer>&copy; 2024</footer>"
    )


def test_blocks_entities_and_unclosed_tags():
    html = "<h1>A&amp;B</h1><p><b>One\n two<br>three<p>Fo<i>ur</i> &#233;&nbsp;&lt;x&gt;<ul><li>a<li>b</ul><pre> c  d </pre>tail<!-- no > -->!"
    assert extract(html, []) == "A&B\n\nOne two three\n\nFour é <x>\n\na\n\nb\n\nc d\n\ntail!"
    assert extract('<p title="a > b">x</p><p title="broken>y</p>z', []) == "x\n\ny\n\nz"
    assert extract("1 < 2 and <3", []) == "1 < 2 and <3"
    assert extract("a<!-- never closed > <p>x</p> y", []) == "a"
    assert extract("<script>never closed <p>x</p>", []) == extract(None, []) == extract("", []) == ""


def test_furniture_is_left_out():
    got = extract(_article(1, "<header><h1>Title</h1></header><p>Some text.</p><table><tr><td>x<td>y</table>"), [])
    assert got == "Title\n\nSome text.\n\nx\n\ny"
    assert Page(_article(7, "<p>Some text.</p>")).best_path() == "body>div.with-sidebar.wrap>div.post.post-#"


def test_host_decides_where_the_text_is(spark):
    rows = [(n, f"https://News.example/{n}", _article(n, f"<h2>Head {n}</h2><p>{prose(n, 60)}</p>")) for n in range(6)]
    # Alone, this page's long box outside the article would win.
    box = f'<div class="box"><p>{prose(99, 400)}</p></div><footer>'
    rows.append((10, "http://news.example:80/x", _article(10, "<p>Short.</p>").replace("<footer>", box)))
    rows.append((11, "//news.example?x", f"<div><p>{prose(3, 30)}</p></div>"))
    rows += [(12, None, "<p>No host</p>"), (13, "news", None), (14, "http://b.example", ""), (None, "", "<p>a</p>"), (12, None, "<p>No host</p>")]
    table = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], PAGES).repartition(4)
    got = sorted(main_text(table).collect(), key=lambda r: (r["page_id"] is None, r["page_id"]))
    plain = {n: " ".join(prose(n, 60).split()) for n in range(6)}
    assert [r["text"] for r in got[:6]] == [f"Head {n}\n\n{plain[n]}" for n in range(6)]
    assert [r["text"] for r in got[6:]] == ["Short.", " ".join(prose(3, 30).split()), "No host", "No host", "", "", "a"]
    assert all(r["n_chars"] == len(r["text"]) for r in got)
    assert main_text(table.limit(0)).collect() == []


@pytest.mark.parametrize("html", ["<div>" * 5000 + "deep", "x" * 2_000_000, "<p>" * 20_000 + "p", "<" * 5000, "<a '" * 30_000, "<a '>" * 30_000])
def test_long_and_broken_pages(html):
    assert extract(html, []).strip("<a '>") in ("deep", "x" * 2_000_000, "p", "")
