"""Page extraction against the articles the pages were built from."""

from __future__ import annotations

import html as entities
import re

from keelson.llm import jobs, style_tree
from tests.llm.corpus import prose, save


def text_of(page: str) -> str:
    return style_tree.PageReader().read(page).main_text()


def test_given_pages(spark, small_dir):
    """In these pages the article is one element whose blocks are headings and paragraphs."""
    pages = {p.page_id: p.html for p in jobs.table(spark, small_dir, "pages").collect()}
    rows = jobs.extract_pages(spark, small_dir).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search(r"<article>(.*)</article>", pages[row.page_id], re.S)[1]
        blocks = [entities.unescape(re.sub(r"<[^>]*>", " ", b)) for b in re.split(r"</?(?:p|h1)>", article)]
        assert row.text == "\n".join(" ".join(b.split()) for b in blocks if b.strip())
        assert row.n_chars == len(row.text)


def test_parts_that_are_not_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="page">
      <header><h2>Site</h2></header><nav><ul><li>Home</ul></nav><div class="cookie-notice">We use cookies</div>
      <div id="sidebar"><p>Latest</p></div><script>if (a < b) document.write("<p>no</p>")</script>
      <div role="main"><header><h1>Title &amp; more</h1></header><p>One<br>two &lt;b&gt; &#233;&nbsp;end <i>in</i>line
      <p>Second<form><label>Mail</label><input></form><ul><li>a<li>b</ul><!-- <p>hidden</p> -->
      <section class="comments"><p>First!</p></section></div><footer>(c)</footer></body></html>"""
    assert text_of(page) == "Title & more\nOne two <b> é end inline\nSecond\na\nb"


def test_damaged_and_missing_pages():
    assert text_of(None) == text_of("") == text_of("<nav>x") == ""
    assert text_of("plain text") == "plain text"
    assert text_of("</div><p>a</b></p></section><div>b") == "a\nb"
    assert text_of("a <" + "b" * 50_000) is not None


def test_branches_that_a_site_repeats_are_removed(spark, tmp_path):
    def page(i: int) -> str:
        return f"<body><div class=x1>Read our terms</div><div class=x2>{prose(i, 30)}</div><div class=x1>Good bye</div></body>"

    rows = [(i, f"https://Site.example/{i}", page(i)) for i in range(12)]
    # Copies of one page do not make its text a template.
    rows += [(100 + i, f"https://copy.example/{i}", page(50)) for i in range(12)]
    rows += [(200 + i, f"https://copies.example/{i}", page(60 + i // 6 * i)) for i in range(12)]
    rows += [(300, None, page(70)), (None, "no address", None), (301, "https://one.example", ""), (300, None, page(70))]
    folder = save(spark.createDataFrame(rows, "page_id long, url string, html string"), tmp_path, "pages")
    text = {r.page_id: r.text for r in jobs.extract_pages(spark, folder).collect()}
    for i in range(12):
        assert text[i] == " ".join(prose(i, 30).split())
        assert " ".join(prose(50, 30).split()) in text[100 + i]
        assert text[200 + i] == " ".join(prose(60 + i // 6 * i, 30).split())
    assert text[301] == text[None] == "" and "Good bye" in text[300]
    none = save(spark.createDataFrame([], "page_id long, url string, html string"), tmp_path / "none", "pages")
    assert jobs.extract_pages(spark, none).count() == 0
