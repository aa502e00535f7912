"""Tests for main text extraction. All pages, including their reader comments, are synthetic."""

from __future__ import annotations

import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from tests.support import frame, read_input, collect_sorted_rows, get_sample_dir
from zonecast.llm import queries
from zonecast.llm.main_text import (
    extract_texts,
    main_text,
    auto_label_pages,
    train_extractor,
)
from zonecast.llm.page_layouts import generate_synthetic_pages
from zonecast.llm.page_tree import parse_page
from zonecast.llm.tables import PAGES
from zonecast.llm.tree_field import Forest, TreeCRF, group_nodes_by_depth

A = generate_text(1, 60)
B = generate_text(2, 35)
C = generate_text(3, 50)
OTHER = generate_text(4, 30)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 2)}</a>' for i in range(5))
    + "</ul>"
)
STORY = f"<h1>Title</h1><p>{A}<p>Yes.<h2>More</h2><p>{B}</p><p>{C}</p>"
COMMENT = f'<div class="{{0}}"><b>Ann</b><p>{OTHER}</p></div>'
# Handwritten layouts that wrap the same article. None of them appears in the training data.
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{STORY}</article>
        <section id=comments><h3>Replies</h3><article><p>{OTHER}</article></section></main>
        <aside><p>{OTHER}</aside><footer><p>{OTHER}</footer>""",
    "class names": f"""<div id=cookieBar>{OTHER}<button>OK</button></div><div class=topNav>{LINKS}</div>
        <div class="page has-sidebar"><div class=post>{STORY}</div><div class=sidebar><p>{OTHER}</p></div></div>
        <div id=comments>{COMMENT.format("comment") * 12}</div><div class=foot>{OTHER}</div>""",
    "no hints": f"""<div>{LINKS}</div><div><div>{STORY}</div><div><h3>Also</h3>{LINKS}</div></div>
        <div><h3>Said</h3>{COMMENT.format("") * 3}</div><div>&copy; Someone</div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>Site</a><tr><td>{LINKS}<td>{STORY}
        <tr><td>&copy; Someone</table>""",
    "form around all": f"<form><input type=hidden><div class=menu>{LINKS}</div><div id=content>{STORY}</div></form>",
    "clutter inside": f"""<article><h1>Title</h1><p>{A}</p><div class=ad>{OTHER}</div><p>Yes.</p><aside>{OTHER}</aside>
        <h2>More</h2><p>{B}</p><form><p>Join our list</p><input></form><p>{C}</p><div class=share>{LINKS}</div>
        <div class=comments><p>{OTHER}</p></div></article>""",
    "no container": f"<nav>{LINKS}</nav><div class=ad>{OTHER}</div>{STORY}<footer>{OTHER}</footer>",
    "split": f"""<div class=menu>{LINKS}</div><div><h1>Title</h1><div><p>{A}</p><p>Yes.</p></div>
        <div class=promo><p>{OTHER}</p></div><div><h2>More</h2><p>{B}</p><p>{C}</p></div></div>""",
    "divs for paragraphs": f"""<div>{LINKS}</div><div><h1>Title</h1><div>{A}</div><div>Yes.</div><h2>More</h2>
        <div>{B}</div><div>{C}</div></div><div>&copy; Someone</div>""",
    "lists and quotes": f"""<nav>{LINKS}</nav><article><header><h1>Title</h1></header><p>{A}</p>
        <ul><li>Yes.<li>More</ul><blockquote>{B}</blockquote><pre>{C}</pre></article>""",
}


@pytest.fixture(scope="module")
def model():
    return train_extractor()


def blocks(html):
    return [node.text for node in parse_page(html) if node.text]


def test_marginals_match_brute_force_enumeration():
    random = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 4])
    edge_types = np.array([0, 0, 1, 0, 1, 1])
    forest = Forest(
        parents,
        group_nodes_by_depth(np.array([0, 1, 2, 2, 1, 2])),
        np.arange(6)[None],
        6,
        edge_types,
        2,
    )
    crf = TreeCRF(random.normal(size=(6, 3)), random.normal(size=(2, 3, 3)))
    expected = np.zeros((6, 3))
    for states in map(np.array, product(range(3), repeat=6)):
        score = crf.node_weights[range(6), states].sum()
        score += crf.edge_weights[edge_types, states[parents], states][1:].sum()
        expected[range(6), states] += np.exp(score)

    assert crf.marginals(forest) == pytest.approx(expected / expected[0].sum())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(model, layout):
    assert extract_texts([LAYOUTS[layout]], model)[0].split("\n\n") == [
        "Title",
        A,
        "Yes.",
        "More",
        B,
        C,
    ]


def test_block_error_rate_is_low_on_held_out_pages(model):
    html_pages, expected_texts = zip(*generate_synthetic_pages(200, seed=1))

    extracted_texts = extract_texts(list(html_pages), model)

    n_errors = sum(
        len(set(actual.split("\n\n")) ^ set(expected.split("\n\n")))
        for actual, expected in zip(extracted_texts, expected_texts)
    )
    assert n_errors < 0.02 * sum(len(blocks(html)) for html in html_pages)


def test_parses_html_into_plain_text_blocks():
    html = """<title>no</title><style>p{}</style><script>a="</p>"</script><!-- no --><![odd[ no ]]>
        <p> A&amp;B \n\t&lt;i&gt; w<b>or</b>d<br>next <span hidden>no</span><p><b>open<p>&#233;&nbsp;</p>loose
        <div style="display: none"><p>no</p></div><hr>end<p>&nbsp;</p>"""

    assert blocks(html) == ["A&B <i> word next", "open", "é\xa0", "loose", "end"]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <td> <svg> </b> <!-- <![ & < x </body>".split()
        )
    )
)
def test_malformed_html_does_not_raise(model, fragments):
    assert len(extract_texts(["".join(fragments)], model)) == 1


def test_handles_null_empty_duplicate_deeply_nested_and_long_pages(spark, model):
    long_html = f"<article><h1>Title</h1>{f'<p>{A}' * 3000}</article>"
    nested_html = f"{'<div>' * 3000}<article>{STORY}"
    rows = [
        (None, None, "x"),
        (1, "", "x"),
        (1, "", "x"),
        (2, f"<nav>{LINKS}</nav>", "x"),
        (3, long_html, "x"),
    ]
    pages_df = frame(spark, "page_id bigint, html string, main_text string", rows)

    texts = collect_sorted_rows(
        pages_df.select("page_id", main_text("html", model).alias("text"))
    )

    assert texts == [
        (None, ""),
        (1, ""),
        (1, ""),
        (2, ""),
        (3, "\n\n".join(["Title", *[A] * 3000])),
    ]
    assert collect_sorted_rows(auto_label_pages(pages_df), "main_text") == [
        texts[-1][1:]
    ]
    assert A in extract_texts([nested_html], model)[0]
    assert pages_df.limit(0).select(main_text("html", model)).collect() == []


def test_learns_site_specific_layout_from_labelled_pages(spark):
    pages = [
        (
            f"<p>{generate_text(seed, 40)}</p><aside><p>{generate_text(-seed, 9)}</p></aside>",
            generate_text(-seed, 9),
        )
        for seed in range(1, 30)
    ]

    site_model = train_extractor(
        frame(spark, "html string, main_text string", pages[1:]), n_starter_pages=0
    )

    assert extract_texts([pages[0][0]], site_model) == [pages[0][1]]


def test_extracts_articles_from_sample_pages(spark):
    def extract_article(html):
        inner_html = re.sub(
            "</?b>|<br>", " ", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        parts = re.split("</?(?:p|h1)>", inner_html)
        return "\n\n".join(
            " ".join(unescape(part).split()) for part in parts if part.strip()
        )

    assert collect_sorted_rows(queries.page_texts(spark, get_sample_dir("sf0.1"))) == [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in read_input(get_sample_dir("sf0.1"), PAGES)
    ]
