"""Main text of web pages.  All pages are made up for the tests."""

from __future__ import annotations

from docfold.llm.main_text import STOP_WORDS, extract_text, first_pass, main_text, page_blocks

LONG = ("The river that runs past the old mill was once the border of the two towns, and it is "
        "still the place where they meet.")
GERMAN = ("Der Fluss, der an der alten Mühle vorbei fließt, war einst die Grenze der beiden Orte und "
          "ist noch heute ein Treffpunkt für sie.")


def test_article_without_its_surroundings():
    page = f"""<html><head><title>No</title><style>p{{}}</style><script>var t="</p>No";</script></head>
    <body class="has-sidebar"><header><h1>The Daily No</h1></header>
    <nav><ul><li><a href="/">No</a><li><a href="/a">No</a></ul></nav>
    <div class="cookie-notice">{LONG}</div>
    <article><header><h1>Mills &amp; towns</h1></header><p>{LONG}<p>Short.</p>
    <div class="ad">{LONG}</div><form><label>Mail</label><p>{LONG}</p></form>
    <p>So&nbsp;it <b>en</b>ds&#33;</p></article>
    <aside><p>{LONG}</p></aside>
    <section id="comments"><article><p>{LONG}</p></article></section>
    <footer>&copy; No</footer></body></html>"""
    assert main_text(page) == f"Mills & towns {LONG} Short. So it ends!"


def test_pages_without_an_article_element_are_decided_by_words_and_links():
    links = "".join(f'<li><a href="/{k}">Read more about mills</a></li>' for k in range(5))
    page = (f"<body><ul>{links}</ul><div><h2>Mills</h2><p>{LONG}</p><p>Short.</p><p>{GERMAN}</p></div>"
            f"<div><a href='/x'>{LONG}</a></div><div>Imprint</div></body>")
    assert main_text(page) == f"Mills {LONG} Short. {GERMAN}"
    assert first_pass(page_blocks(f"<p>{LONG}</p>")[0]) is True
    assert first_pass(page_blocks("<p>Short.</p>")[0]) is None
    assert first_pass(page_blocks("<p>" + "zap kroo mipt " * 9 + "</p>")[0]) is False


def test_broken_markup():
    assert main_text(f"<article><p><b>One<br><p>two &amp three</article") == "One two & three"
    assert main_text(f"<article><p>{LONG}</p><p>cut of") == f"{LONG} cut of"
    assert main_text("<form><main><p>Whole page in a form</p></main></form>") == "Whole page in a form"
    assert main_text("a < b") == "a < b"
    assert main_text("</div></p>plain") == "plain"
    assert main_text("<script>never closed") == ""


def test_table_with_odd_rows(spark):
    long = "<article>" + f"<p>{LONG}</p>" * 20_000 + "</article>"
    pages = [None, "", " ", "<p>漢字</p>", "<p>漢字</p>", long, "<nav>menu</nav>"]
    table = spark.createDataFrame([(k, "u", h, "old", 1) for k, h in enumerate(pages)],
                                  "page_id long, url string, html string, text string, links int")
    out = extract_text(table)
    assert out.columns == ["page_id", "url", "links", "text"]
    got = {r.page_id: r.text for r in out.collect()}
    assert [got[k] for k in range(5)] == ["", "", "", "漢字", "漢字"]
    assert got[5] == " ".join([LONG] * 20_000) and got[6] == ""
    assert extract_text(table.limit(0)).collect() == []


def test_stop_words_are_lower_case_words():
    assert all(w == w.lower() and w.isalpha() for w in STOP_WORDS)
