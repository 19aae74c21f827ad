"""Tests for extracting the main text from HTML. The pages are synthetic."""

import html
import re
from random import Random

import numpy as np
import pytest

from headway.cli import main
from headway.llm.html_extraction import (
    extract_text,
    main_text,
    gaussian_smooth,
    find_cluster_threshold,
)
from headway.llm.jobs import JOBS
from headway.storage.results import read_stored_table
from tests.compare import assert_same_rows
from tests.llm.documents import documents, generate_random_text, read_sample_rows

A, B, C, OTHER = (generate_random_text(Random(seed), 40) for seed in range(4))
ARTICLE = f"<h1>Title</h1><p>{A}</p><p>Short.</p><h2>Part</h2><p>{B}</p>"
ARTICLE_TEXT = f"Title\n\n{A}\n\nShort.\n\nPart\n\n{B}"
LINKS = "<ul>" + '<li><a href="/">Some page</a></li>' * 6 + "</ul>"
TEASERS = "<div><b>New</b> <i>offer</i> <span>today</span></div>" * 4
COMMENT = f"<div><div><b>Reader</b> wrote:</div><p>{OTHER}</p></div>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>Motto</p></header><nav>{LINKS}</nav>
        <main><article>{ARTICLE}<form><p>{OTHER}</p><button>Go</button></form></article>
        <section id="comments"><article><p>{OTHER * 9}</p></article></section></main>
        <aside>{OTHER}</aside><footer>{OTHER}</footer>""",
    "labelled": f"""<div class="cookieNotice">{OTHER}</div><div class="page has-sidebar">
        <div class="post">{ARTICLE}<div class="ad-slot">{OTHER}</div></div>
        <div role="complementary">{OTHER}</div></div><div hidden>{OTHER}</div>""",
    "unlabelled": f"""<div>{LINKS}</div><div>{TEASERS}</div><div>{ARTICLE}{LINKS}</div>
        <div><div><a href="/u">Reader</a><p>{OTHER}</p></div></div><div>{TEASERS}</div>""",
    "comments inside": f"<main>{ARTICLE}<div>{COMMENT * 3}</div></main>",
    "reply inside": f"<article>{ARTICLE}<article><p>{OTHER}</p></article></article>",
    "mislabelled frame": f'<div class="sidebar-left"><div>{ARTICLE}</div></div>{TEASERS}',
    "plain parts": f"""{LINKS}<div><h1>Title</h1><div><p>{A}</p><p>Short.</p></div>
        <div><h2>Part</h2><p>{B}</p></div></div>""",
    "flat": f"{LINKS}{TEASERS}{LINKS}{ARTICLE}{LINKS}{TEASERS}",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{TEASERS}</table>",
    "page in a form": f"<form><div>{LINKS}</div><div>{ARTICLE}</div></form>",
    "own header": f"""<article><header><h1>Title</h1></header><section><p>{A}<p>Short.</section>
        <section><h2>Part</h2><p>{B}</section><footer>{OTHER}</footer></article>""",
    "split": f"""<div><h1>Title</h1><div class="text"><p>{A}</p><p>Short.</p></div>
        <div>{LINKS}</div>
        <div class="text"><h2>Part</h2><p>{B}</p></div></div><div>{TEASERS}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = '<head><title>Tab</title><style>p{}</style><script>let x = "</p>";</script></head>'
    assert (
        extract_text(f"<html>{head}<body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;\n b&#33; &lt;p&gt;&nbsp;&eacute; </p>", "a & b! <p> é"),
        (
            '<p>in<b>line</b> <a href="/">link</a> and<br>more<!-- note -->',
            "inline link and more",
        ),
        (f"<div>{A}<br> <br>{B}</div>", f"{A}\n\n{B}"),
        (f"</div></p><p><b>{A}<p>{B}</i><![oops[ <", f"{A}\n\n{B}"),
        ("plain text", "plain text"),
        (f"<nav>{LINKS}</nav><article></article><footer>{C}</footer>", ""),
    ],
)
def test_handles_inline_content_and_malformed_markup(page, text):
    assert extract_text(page) == text


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(3, 2.0), sigma=5) == pytest.approx([2, 2, 2])
    impulse_response = gaussian_smooth(np.eye(9)[4], sigma=1)
    assert impulse_response[3] / impulse_response[4] == pytest.approx(np.exp(-0.5))
    assert find_cluster_threshold(np.array([0, 1, 1, 6, 8, 10])) == 4


def test_edge_case_rows(spark):
    long_page = f"<p>{A}</p>" * 5000
    nested_page = "<div><span>" * 5000 + A
    rows = [
        (1, None),
        (2, ""),
        (None, ARTICLE),
        (None, ARTICLE),
        (3, long_page),
        (4, nested_page),
    ]
    expected_texts = ["", "", ARTICLE_TEXT, ARTICLE_TEXT, "\n\n".join([A] * 5000), A]
    assert_same_rows(
        documents(spark, rows).select("doc_id", main_text("text")),
        [(row[0], text) for row, text in zip(rows, expected_texts, strict=True)],
    )
    assert documents(spark, []).select(main_text("text")).collect() == []


def test_cli_extracts_text_from_sample_pages(spark, sample_dir, output_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", part)).split()
            for part in inner_html.split("<p>")
        )
        return "\n\n".join(" ".join(block) for block in blocks if block)

    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert (
        main(["page_texts", "--input", sample_dir, "--output", output_dir], JOBS) == 0
    )
    assert_same_rows(read_stored_table(spark, f"{output_dir}/page_texts"), expected)
