"""Test that HTML extraction keeps the full article and removes boilerplate. All pages are synthetic."""

import pytest

from bateia.llm.html_text import extract_article
from bateia.llm.queries import page_texts
from tests.llm.support import canonicalize_rows, generate_text, table

A, B, C, NOISE = (generate_text(seed, 40) for seed in range(4))
BODY = f"<p>{A}</p><p>{B}</p>"
TEXT = f"{A}\n\n{B}"
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story, about something else entirely</a></li>" * 9
    + "</ul>"
)
COMMENTS_HTML = f"<div><b>Someone</b><p>{NOISE}</p></div>" * 12

CASES = {
    "page parts": (
        f"<title>T</title><header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><div class='ad'>{NOISE}</div>"
        f"<article><h1>Title</h1>{BODY}</article><aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>",
        f"Title\n\n{TEXT}",
    ),
    "no hints at all": (
        f"<div>{LINKS_HTML}</div><div>{BODY}<p>Ok.</p></div><div><div>© Site</div></div>",
        f"{TEXT}\n\nOk.",
    ),
    "longer comments": (
        f"<div class=post><p>Short.</p></div><section id=userComments>{COMMENTS_HTML}</section>",
        "Short.",
    ),
    "unmarked remarks": (
        f"<main><article>{BODY}</article><div>{COMMENTS_HTML}</div></main>",
        TEXT,
    ),
    "teaser marked as the article": (
        f"<div><div>{BODY * 15}</div></div><div>{LINKS_HTML}<article><p>{NOISE}</p><p>{C}</p></article></div>",
        "\n\n".join([TEXT] * 15),
    ),
    "remarks known by their title": (
        f"<div>{BODY}</div><div><h3>12 Comments</h3>{COMMENTS_HTML}</div>",
        TEXT,
    ),
    "a heading about comments": (
        f"<div><p>{A}</p><h2>Comments</h2><p>{B}</p></div>",
        f"{A}\n\nComments\n\n{B}",
    ),
    "highlighted listing": (
        f"<div>{BODY}<pre><code>x = 1 <span class='hljs-comment'># one</span></code></pre></div>",
        f"{TEXT}\n\nx = 1 # one",
    ),
    "clutter inside": (
        f"<article><p>{A}</p><div class='advert'>{NOISE}</div><form><p>{NOISE}</p></form><div>{LINKS_HTML}</div>"
        f"<script>var p = '</p>';</script><!-- <p>x</p> --><p hidden>x<p style='display: none'>x</p><p>{B}</article>",
        TEXT,
    ),
    "split in siblings": (
        f"<div><div>{BODY}</div><div>{LINKS_HTML}</div><h2>More</h2><div><p>{C}</p></div></div>",
        f"{TEXT}\n\nMore\n\n{C}",
    ),
    "sections": (
        f"<article><section>{BODY}</section><section><ul><li>One<li>Two</ul></section></article>",
        f"{TEXT}\n\nOne\n\nTwo",
    ),
    "headline in a header": (
        f"<article><header><h1>Title</h1>By me</header>{BODY}</article>",
        f"Title\n\n{TEXT}",
    ),
    "layout table": (
        f"<table><tr><td>{LINKS_HTML}<td>{BODY}<tr><td>© Site</table>",
        TEXT,
    ),
    "breaks as paragraphs": (
        f"<div>{LINKS_HTML}</div><div>{A}<br> <br/>{B}<br>end</div><div>© Site</div>",
        f"{TEXT} end",
    ),
    "form around everything": (
        f"<form><div class='has-sidebar'><h1>Title</h1>{BODY}</div></form>",
        f"Title\n\n{TEXT}",
    ),
    "unclosed tags": (f"<article><p><b>{A}<br><p>{B}</b></i></span>", TEXT),
    "inline markup": (
        "<p>  a<i>b</i>\n\t<a href=x>link</a> &amp;amp; &#233;&#x6c49; &lt;p&gt; 1 < 2 &am </p>",
        "ab link &amp; é汉 <p> 1 < 2 &am",
    ),
    "deep nesting": ("<div>" * 20_000 + BODY, TEXT),
    "marked section": (f"<![unknown]>{BODY}", TEXT),
    "plain text": ("just words", "just words"),
    "only clutter": (
        f"<nav>{LINKS_HTML}</nav><div class=cookie-notice>{NOISE}</div><article></article>",
        "",
    ),
    "only links": (LINKS_HTML, ""),
}


@pytest.mark.parametrize("case", CASES)
def test_extracts_article_text(case):
    html, expected = CASES[case]
    assert extract_article(html) == expected


def test_handles_edge_case_rows_and_empty_table(spark, tmp_path):
    long_text = "\n\n".join([TEXT] * 3000)
    pages = [
        (1, "u", BODY, TEXT),
        (1, "u", BODY, TEXT),
        (None, None, None, ""),
        (2, "", "", ""),
    ]
    pages.append((3, "v", BODY * 3000, long_text))
    for name, rows in {"odd": pages, "empty": []}.items():
        table(spark, rows, "page_id long, url string, html string").write.parquet(
            f"{tmp_path}/{name}/pages.parquet"
        )
        expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
        assert canonicalize_rows(
            page_texts(spark, f"{tmp_path}/{name}").collect()
        ) == canonicalize_rows(expected)
