"""Tests for markup-based boilerplate detection. All pages are synthetic."""

import subprocess
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from stockwire.llm.html_blocks import OUTSIDE, parse_blocks

ARTICLE_HTML = "<h2>Flood</h2><p>The river rose.</p>"
FILLER_TEXT = "What a spring that was! " * 9
PLAIN_TAGS = ("p", "div", "li", "td", "b", "a", "h1")


def get_content_texts(page: str) -> list[str]:
    return [block.text for block in parse_blocks(page) if block.region != OUTSIDE]


@pytest.mark.parametrize(
    "page",
    [
        f"<article class='post category-social tag-cookies'>{ARTICLE_HTML}</article>",
        f"<div class='content has-sidebar'>{ARTICLE_HTML}</div><div id=comments>{FILLER_TEXT}</div>",
        f"<div id=pageWithSidebar>{ARTICLE_HTML}</div>",
        f"<form><nav>Home</nav><article>{ARTICLE_HTML}</article></form>",
        f"{ARTICLE_HTML}<form><div id=comments><article>{FILLER_TEXT}</article></div></form>",
        "<div class=sidebar-layout><h1>Flood</h1><p>The river rose.</div>",
        "<article><h2 id=social-effects>Flood</h2><p>The river rose.",
    ],
)
def test_keeps_article_with_incidental_boilerplate_keywords(page):
    assert get_content_texts(page) == ["Flood", "The river rose."]


@pytest.mark.parametrize(
    "frame",
    [
        f"<ol class=commentlist><li>{FILLER_TEXT}</ol>",
        f"<div id=disqus_thread>{FILLER_TEXT}</div>",
        f"<div class=topnavbar>{FILLER_TEXT}</div>",
        f"<ins class=adsbygoogle>{FILLER_TEXT}</ins>",
        "<p><a class=share>Mail</a> <a class=share><b>Print</b></a></p>",
    ],
)
def test_detects_boilerplate_from_compound_names_and_inline_elements(frame):
    assert get_content_texts(f"<main>{frame}{ARTICLE_HTML}{frame}</main>") == [
        "Flood",
        "The river rose.",
    ]


@pytest.mark.parametrize("name", ["commentary", "shadow", "loading", "headerless"])
def test_ignores_boilerplate_keyword_inside_unrelated_word(name):
    assert get_content_texts(f"<p class={name}>Kept") == ["Kept"]


@pytest.mark.parametrize(
    "header",
    [
        "<div class=entry-header><h1>Flood</h1><p>Monday</div>",
        "<header class=entry-header><div><h1>Flood</h1></div><nav><h2>Menu</h2></nav></header>",
    ],
)
def test_drops_header_content_except_headline_inside_article(header):
    page = f"{header}<article>{header}<p>The river rose.</article>"
    assert get_content_texts(page) == ["Flood", "The river rose."]


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a <button><div>Go</div></button> b <svg><path/><g></g></svg> c", "a b c"),
        (
            "<p>a <math><mi>x</mi><mo>=</mo><mn>1</mn></math> <picture><img></picture> b",
            "a x=1 b",
        ),
        ("<p>See <a class=popup>the map</a>.", "See the map."),
        ("<pre><span class=comment># to do</span></pre>", "# to do"),
        ("<p hidden>a<p>b", "b"),
    ],
)
def test_keeps_line_in_single_block(page, text):
    assert get_content_texts(page) == [text]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(PLAIN_TAGS))))
def test_preserves_words_and_order_for_any_tag_sequence(tags):
    page = "".join(f"<{slash}{tag}> w{i} " for i, (slash, tag) in enumerate(tags))
    assert " ".join(get_content_texts(page)).split() == [
        f"w{i}" for i in range(len(tags))
    ]


def test_pickled_parser_runs_without_package_installed():
    worker_script = (
        "import pickle, sys; sys.modules['stockwire'] = None; "
        "print(pickle.load(sys.stdin.buffer)('<div class=topnav>Home')[0].region)"
    )
    pickled_parser = cloudpickle.dumps(parse_blocks)
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", worker_script], input=pickled_parser
            )
        )
        == OUTSIDE
    )
