"""Main text of web pages.  All pages are made up for the tests."""

from __future__ import annotations

import json
import random

from orderlake.llm import wrappers

SHAPE = "page_id long, url string, html string, text string, n_chars string, host string, part string"


def _marked(title: str, paragraphs: list[str]) -> str:
    body = "".join(f"<p>{p}" for p in paragraphs)
    return ("<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var a='</p>';</script></head><body class=has-sidebar>"
            "<header><h2>Site name</h2></header><nav><ul><li><a href='/'>Home</a><li><a href='/b'>More</a></ul></nav>"
            "<div class='cookie-notice'>We use cookies.</div><aside>Latest news</aside>"
            f"<main><article class=post><header><h1>{title}</h1></header>{body}<div class='ad'>Buy now</div><form>Name: <input></form>"
            "<section id=comments><h3>Comments</h3><p>First!</p></section></article></main><footer>&copy; 2026</footer>")


def _plain(title: str, paragraphs: list[str], tip: bool) -> str:
    """A page without article or main elements, with template texts that only other pages of the host give away."""
    return (f"<html><body><div class=top>The Daily Example</div><div class=box><a href=/1>One</a> <a href=/2>Two</a> and <a href=/3>three</a></div>"
            + "<div class=hint>Read this page in our app.</div>" * tip + f"<div class=text><h1>{title}</h1>{''.join(f'<p>{p}</p>' for p in paragraphs)}"
            f"</div><div class=end>All rights reserved.</div></body></html>")


def test_article_without_its_surroundings(spark):
    draw = random.Random(4)
    words = ["red", "fox &amp; hound", "caf&eacute;", "a\n\t b", "1 &lt; 2", "naïve", "<b>bold", "<i>it</i>alic"]
    clean = {"fox &amp; hound": "fox & hound", "caf&eacute;": "café", "a\n\t b": "a b", "1 &lt; 2": "1 < 2", "<b>bold": "bold", "<i>it</i>alic": "italic"}
    rows, expected = [], {}
    for i in range(240):
        paragraphs = [draw.choices(words, k=draw.randint(1, 9)) + [str(i)] for _ in range(draw.randint(1, 4))]
        html = [" ".join(p) for p in paragraphs]
        page = _marked(f"Title {i}", html) if i % 2 else _plain(f"Title {i}", html, tip=i % 3 == 0)
        rows.append((i, f"https://{'WWW.marked' if i % 2 else 'plain'}.example/{i}", page, "x", "y", "z", "0"))
        expected[i] = "\n\n".join([f"Title {i}"] + [" ".join(clean.get(w, w) for w in p) for p in paragraphs])
    found = wrappers.extract(spark.createDataFrame(rows, SHAPE).repartition(5))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    found = found.collect()
    assert {r.page_id: r.text for r in found} == expected
    assert all(r.n_chars == len(r.text) for r in found) and len(found) == 240


def test_wrapper_of_a_host_does_not_depend_on_how_pages_are_dealt(spark, monkeypatch):
    rows = [("plain.example", _plain(f"T{i}", [f"x{i}"] * (i % 3), tip=i % 5 == 0)) for i in range(60)]
    pages = spark.createDataFrame(rows, "host string, html string")
    monkeypatch.setattr(wrappers, "FAN_IN", 3)
    for parts in (1, 20):
        (row,) = wrappers.infer_wrappers(pages.repartition(parts)).collect()
        assert wrappers.written(json.loads(row.wrapper)) == (
            "html(body(div.top(=) div.box(=) div.hint(=)? div.text(h1(#) (p(#)?)+) div.end(=)))")


def test_repeated_groups():
    one = wrappers.wrapper(wrappers.parse("<h1>a</h1><h2>b</h2><p>c</p><p>d</p><h2>e</h2><ul><li>f<li>g</ul>"))
    other = wrappers.wrapper(wrappers.parse("<h1>k</h1><p>l</p>"))
    assert wrappers.written(one) == "h1(#) (h2(#) p(#))+ ul((li(#))+)"
    assert wrappers.written(wrappers.align(one, other)) == "h1(#) (h2(#)? p(#))+ ul((li(#))+)?"


def test_odd_pages(spark):
    copies = [(i, "http://copy.example/", _plain("Same", ["text"], False)) for i in range(5)]
    odd = [(10, None, None), (11, "", ""), (12, "no host", "just text < here & there"), (13, "http://a.example", "<p>cut off <b"),
           (14, "http://a.example", "<article><p>x</p><!-- open comment <p>y</p>"), (14, "http://a.example", "<div>" * 3000 + "deep"),
           (None, "http://a.example", "<script>only code"), (15, "http://long.example", "<p>" + "word " * 200_000)]
    pages = spark.createDataFrame(copies + odd, "page_id long, url string, html string")
    found = [(r.page_id, r.text) for r in wrappers.extract(pages).collect()]
    assert sorted(found, key=str) == sorted(
        [(i, "The Daily Example\n\nSame\n\ntext\n\nAll rights reserved.") for i in range(5)]
        + [(10, ""), (11, ""), (12, "just text < here & there"), (13, "cut off <b"), (14, "x"), (14, "deep"), (None, ""), (15, ("word " * 200_000).strip())], key=str)
    assert wrappers.extract(pages.limit(0)).count() == 0
