"""Tests for the minimum cut solver and main-text extraction. All pages are synthetic."""

import html
import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from stockwire.llm.html_extraction import (
    BlockClassifier,
    GraphCutCosts,
    extract_main_text,
)
from stockwire.llm.min_cut import find_source_side
from stockwire.llm.queries import page_texts, read_table
from tests.llm.corpus import collect_by_id, get_physical_plan, table
from tests.support import collect_sorted

PAGE_SCHEMA = "page_id long, url string, html string"
FIRST_PARAGRAPH = "The river rose for three days, and on the fourth the old bridge was closed to all traffic."
SECOND_PARAGRAPH = "Nobody in the town could remember a spring like it, though many claimed that they did."
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>News of the day</a><li><a href=/b>Sport</a></ul>"
UNMARKED_PAGE = (
    f"<div>{MENU_HTML}</div><div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>Not so<p>{SECOND_PARAGRAPH}</div></div>"
    f"<div><div>{MENU_HTML}<div>All rights kept</div></div></div>"
)


def extract_texts(spark, pages, **options) -> list[str]:
    pages_df = table(
        spark, [(i, None, page) for i, page in enumerate(pages)], PAGE_SCHEMA
    )
    return [
        text
        for _, text in collect_sorted(
            extract_main_text(pages_df, **options), "page_id", "text"
        )
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_cost_matches_brute_force(gains, edges):
    def compute_cost(labels):
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return cut_capacity - sum(
            gain * label for gain, label in zip(gains, labels)
        ), sum(labels)

    assert compute_cost(find_source_side(gains, edges)) == min(
        map(compute_cost, product((0, 1), repeat=7))
    )


def test_extracts_sample_articles_without_shuffle(spark, sample):
    def extract_article(page: str) -> str:
        parts = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    texts_df = page_texts(spark, sample)
    pages = collect_by_id(read_table(spark, sample, "pages"), "html")
    assert "Exchange" not in get_physical_plan(texts_df)
    assert get_physical_plan(texts_df).count("read(") == 1
    assert collect_by_id(texts_df, "text") == {
        page_id: extract_article(page) for page_id, page in pages.items()
    }


def test_removes_boilerplate_inside_and_outside_article(spark):
    boilerplate = [
        *(
            f"<{tag}><p>{SECOND_PARAGRAPH}</p></{tag}>"
            for tag in "nav aside footer header form".split()
        ),
        *(
            f"<{tag}>{SECOND_PARAGRAPH}</{tag}>"
            for tag in "script style noscript template".split()
        ),
        *(
            f"<div {attr}>{SECOND_PARAGRAPH}</div>"
            for attr in ("hidden", "class='top ad'", "id=cookieNotice")
        ),
        f"<section id=comments><article><p>{SECOND_PARAGRAPH * 9}</p></article></section>",
        f"<!-- <p>{SECOND_PARAGRAPH}</p> -->",
    ]
    pages = [
        f"{block}<article><p>{FIRST_PARAGRAPH}</p>{block}<p>End</p></article>{block}"
        for block in boilerplate
    ]
    assert extract_texts(spark, pages) == [f"{FIRST_PARAGRAPH}\nEnd"] * len(pages)


def test_block_features_and_smoothness_can_override_markup(spark):
    long_text = " ".join([SECOND_PARAGRAPH] * 9)
    middle_blocks = MENU_HTML, f"<p class=social>{long_text}</p>"
    pages = [
        f"<article><p>{FIRST_PARAGRAPH}</p>{block}<p>{SECOND_PARAGRAPH}</p></article>"
        for block in middle_blocks
    ]
    assert extract_texts(spark, pages)[0] == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    # A classifier trained on just these pages would learn that long paragraphs are boilerplate.
    texts = extract_texts(spark, pages, classifier=BlockClassifier())
    assert texts == [
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
        f"{FIRST_PARAGRAPH}\n{long_text}\n{SECOND_PARAGRAPH}",
    ]


def test_smoothness_keeps_a_short_line_between_paragraphs(spark):
    no_smoothing = GraphCutCosts(adjacent=0, same_parent=0, same_grandparent=0)
    assert extract_texts(spark, [UNMARKED_PAGE], costs=no_smoothing) == [
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ]
    assert extract_texts(spark, [UNMARKED_PAGE]) == [
        f"Flood\n{FIRST_PARAGRAPH}\nNot so\n{SECOND_PARAGRAPH}"
    ]


def test_trained_classifier_generalizes_to_pages_without_semantic_markup(spark, sample):
    classifier = BlockClassifier().trained(read_table(spark, sample, "pages"))
    assert classifier != BlockClassifier()
    texts = extract_texts(spark, [UNMARKED_PAGE], classifier=classifier)
    assert texts == [f"Flood\n{FIRST_PARAGRAPH}\nNot so\n{SECOND_PARAGRAPH}"]


def test_handles_markup_edge_cases(spark):
    expected = {
        "<main><p> a\n<b>b</b>c&nbsp;&amp;lt; &#233;&#x41;<br>d<p>1 < 2": "a bc &lt; éA d\n1 < 2",
        "<article><header><h1>Title</h1><p>Share</header><ul><li>x<li>y</ul>": "Title\nx\ny",
        f"<body class=has-sidebar><form>{MENU_HTML}<h1>Flood</h1><p>{FIRST_PARAGRAPH}</form>": f"Flood\n{FIRST_PARAGRAPH}",
        "<article></span><![odd]><p>kept</div></p></p>": "kept",
        "<main>" + "<div><b>" * 20_000 + "deep": "deep",
        "<main>" + "<p>Line." * 50_000: "\n".join(["Line."] * 50_000),
        f"{MENU_HTML}<p>Just this<p>and that": "Just this\nand that",
        f"<nav>{MENU_HTML}</nav>": "",
        "": "",
        None: "",
    }
    assert extract_texts(spark, expected) == list(expected.values())


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pages_df = table(spark, [(None, "u", "<main>🦩é")] * 2, PAGE_SCHEMA)
    assert collect_sorted(extract_main_text(pages_df)) == [(None, "u", "🦩é", 2)] * 2
    assert extract_main_text(pages_df.limit(0)).isEmpty()
