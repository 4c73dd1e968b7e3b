"""Main text of small pages written for the tests."""

import pytest

from kelp.llm.page_text import LABELLED_BLOCKS, classify, extract_texts, fit_tree, main_text

TREE = fit_tree(LABELLED_BLOCKS)
PROSE = "Rain fell on the hills all night and by dawn the river had reached the lower fields again"

CASES = [
    ("", ""),
    ("plain", "plain"),
    ("<div><h2>Rain at dawn</h2><p>It fell.</p><p>It was over.</p></div>", "Rain at dawn\nIt fell.\nIt was over."),
    (f"<div><p>{PROSE} <span class='search'>find</span> and on.</p><span class=ad>Buy!</span></div>", f"{PROSE}\nand on."),
    (
        "<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li>"
        "<a href='/a'>A</a></li></ul></nav><!-- x --><div class=\"ad\">Buy now and save a lot of money today, all of "
        "you.</div><article><h1>On &amp;\n rain</h1><p><b>One</b>two.<br>Three<p>Yes.</p></article>"
        "<footer>&copy; us</footer></body></html>",
        "On & rain\nOnetwo. Three\nYes.",
    ),
    (f"<div><p>{PROSE}</p><p>{PROSE}</p></div><ul><li><a href=x>a</a><li><a href=x>b</a></ul>", f"{PROSE}\n{PROSE}"),
    (f"<article><p>{PROSE}</p><div id='comments'><p>{PROSE}</p></div><form><p>{PROSE}</p></form></article>", PROSE),
    (f"<article><p title='a > b'>{PROSE}</p><p>cut <a hr", f"{PROSE}\ncut"),
    (f"<article><p>{PROSE} 1 < 2</p></article>", f"{PROSE} 1 < 2"),
    (f"<body><form id=f><nav><a href=x>a</a></nav><article><h1>Rain</h1><p>{PROSE}</p></article><footer>{PROSE}</footer></form>", f"Rain\n{PROSE}"),
    (f"<form><div><p>{PROSE}</p><p>{PROSE}</p></div><div class=ad>{PROSE}</div></form>", f"{PROSE}\n{PROSE}"),
    (f"<p>{PROSE}</p><div class='content has-sidebar'><p>{PROSE}</p></div>", f"{PROSE}\n{PROSE}"),
    (f"<div class='sidebar-left'><form><main><p>{PROSE}</p></main><div id=comments><article>{PROSE}</article></div></form></div>", PROSE),
    (f"<article><p>{PROSE}</p></article><div class=related><article>{PROSE}</article></div>", PROSE),
    (f"<header><a href=x>a</a><article><p>{PROSE}</p></article>", PROSE),
    (f"<nav><p>{PROSE}</p></nav><div hidden><article>{PROSE}</article></div>", ""),
]


@pytest.mark.parametrize("page,text", CASES)
def test_pages(page, text):
    assert main_text(page, TREE) == text


def test_links_decide_within_an_article():
    links = "".join(f"<li><a href=x>{name}</a></li>" for name in ("Snow", "Fog and mist", "Hail"))
    page = f"<article><h1><a href=x>Rain</a></h1><p>{PROSE}</p><ul>{links}</ul><p>{PROSE}</p><ul><li>Snow<li>Fog</ul></article>"
    assert main_text(page, TREE) == f"Rain\n{PROSE}\n{PROSE}\nSnow\nFog"


def test_tree_learns_its_table():
    assert all(classify(TREE, row[:-1]) == row[-1] for row in LABELLED_BLOCKS)


def test_very_long_and_broken_pages_take_linear_time():
    assert main_text("<article>" + "<p x='" * 50_000, TREE) == ""
    assert main_text("<article>" + "<div>" * 50_000 + PROSE + "</p>" * 50_000, TREE) == PROSE
    assert main_text("<" * 200_000, TREE) == "<" * 200_000


def test_table(spark):
    rows = [(1, None, "x"), (1, None, "x"), (2, f"<article>{PROSE}", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    out = [tuple(r) for r in extract_texts(pages).collect()]
    assert out == [(1, "", 0), (1, "", 0), (2, PROSE, len(PROSE))]
    assert extract_texts(pages.limit(0)).count() == 0
