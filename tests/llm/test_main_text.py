"""Test the min-cut solver against exhaustive search, and main text extraction on synthetic pages."""

import html
import random
import re
from itertools import product

import pandas as pd
import pytest

from siftwell.llm import queries
from siftwell.llm.main_text import (
    BlockClassifier,
    extract_main_text,
    train_block_classifier,
)
from siftwell.llm.min_cut import solve_min_cut
from tests.comparison import assert_rows_equal
from tests.llm.corpus import make_documents

FIRST_PARAGRAPH = "The harbour was dredged last spring, and the ferries have kept to their timetable ever since the work ended."
SECOND_PARAGRAPH = "Residents say that the crossing now takes ten minutes less, although the fares have gone up twice this year."
ARTICLE_HTML = (
    f"<h1>Ferry news</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Ferry news {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
LINKS_HTML = "<ul>" + "<li><a href='/x'>Another page</a>" * 4 + "</ul>"
COMMENT_HTML = "<p>I took that ferry for thirty years, and I must say that it has never once been on time for me.</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Gazette</h1></header><nav>{LINKS_HTML}</nav><main>{ARTICLE_HTML}</main><aside>{COMMENT_HTML}</aside>",
    "comments": f"<article>{ARTICLE_HTML}<section id=comments>{f'<article>{COMMENT_HTML}</article>' * 9}</section></article>",
    "classes": f"<div class=cookieNotice>{COMMENT_HTML}</div><div id=content>{ARTICLE_HTML}</div><div class=side-bar>{COMMENT_HTML}</div>",
    "unmarked": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>{LINKS_HTML}<div>All rights reserved</div></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Home</a> | <a href=/i>Imprint</a></table>",
    "wrapped": f"<form><div class='content-sidebar-wrap'><article>{ARTICLE_HTML}</article>{COMMENT_HTML}</div></form>",
    "own header": f"<article><header>{ARTICLE_HTML[:19]}<p>By a reporter</header>{ARTICLE_HTML[19:]}{LINKS_HTML}</article>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<p>Yes.</p>", "<div class=ad>Buy</div><p>Yes.<form>Join</form>"
    ),
    "more in main": f"<main><article>{ARTICLE_HTML}</article><div>{COMMENT_HTML * 4}</div></main>",
    "teasers": f"<article>{ARTICLE_HTML}</article><div>{f'<article><h3>Other news</h3>{COMMENT_HTML}</article>' * 3}</div>",
    "nested names": f"<div id=main><div class=post>{ARTICLE_HTML}</div><div>{COMMENT_HTML}</div></div>",
    "headed comments": f"<main>{ARTICLE_HTML}<div><h3>9 Comments</h3>{COMMENT_HTML * 9}</div></main>",
    "unseen": f"<title>T</title><!-- <p>no --><article>{ARTICLE_HTML}<script>a='</p><p>x'</script><p hidden>no</article>",
}


@pytest.fixture(scope="module", params=["prior", "trained"])
def classifier(request, spark, corpus_dir):
    pages_df = spark.read.parquet(f"{corpus_dir}/pages.parquet")
    return (
        train_block_classifier(pages_df)
        if request.param == "trained"
        else BlockClassifier()
    )


def article_of(page):
    return " ".join(
        html.unescape(
            re.sub("<.*?>", " ", re.search("(?s)<article>(.*)</article>", page)[1])
        ).split()
    )


def test_min_cut_matches_exhaustive_search():
    rng = random.Random(3)
    for _ in range(300):
        node_scores = [rng.randint(-6, 6) for _ in range(rng.randint(2, 8))]
        edges = [
            (*rng.sample(range(len(node_scores)), 2), rng.randint(0, 5))
            for _ in range(rng.randint(0, 14))
        ]

        def cost(labels):
            unary_cost = sum(
                abs(score)
                for score, label in zip(node_scores, labels)
                if label != (score > 0)
            )
            return unary_cost + sum(
                weight for u, v, weight in edges if labels[u] != labels[v]
            ), sum(labels)

        assert solve_min_cut(node_scores, edges) == list(
            min(product([False, True], repeat=len(node_scores)), key=cost)
        )


def test_extracts_article_from_every_sample_page(spark, corpus_dir):
    pages = pd.read_parquet(f"{corpus_dir}/pages.parquet")
    texts = pages.html.map(article_of)
    assert_rows_equal(
        queries.page_texts(spark, corpus_dir),
        list(zip(pages.page_id, pages.url, texts, texts.map(len))),
    )


def test_extracts_held_out_articles_without_semantic_markup(spark, corpus_dir):
    pages_df = spark.read.parquet(f"{corpus_dir}/pages.parquet")
    model = train_block_classifier(pages_df.where("page_id % 2 = 0"))
    held_out = [row.html for row in pages_df.where("page_id % 2 = 1").collect()]
    stripped_pages = [
        re.sub(r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in held_out
    ]
    exact_matches = sum(
        model.main_text(page) == article_of(original)
        for page, original in zip(stripped_pages, held_out)
    )
    assert exact_matches >= 0.9 * len(held_out)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(classifier, layout):
    assert classifier.main_text(f"<html><body>{LAYOUTS[layout]}") == ARTICLE_TEXT


def test_keeps_short_sections_of_untagged_article_regardless_of_id(classifier):
    short_section = "<section id=the-ferry-menu><h2>Menu</h2><ul><li><p>Tea</ul><div><pre>1.50</pre></div></section>"
    page = f"<div>{LINKS_HTML}</div><div><section>{ARTICLE_HTML * 5}</section>{short_section}</div><div>Contact us</div>"
    assert classifier.main_text(page) == " ".join(
        [*[ARTICLE_TEXT] * 5, "Menu Tea 1.50"]
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{ARTICLE_HTML}<h2>Comments</h2><p>{FIRST_PARAGRAPH}</p></article>",
        f"<main><div>{ARTICLE_HTML}</div><div><p>Comments</p><p>{FIRST_PARAGRAPH}</p></div></main>",
        f"<article>{ARTICLE_HTML}</article><article><h1>Comments</h1><p>{FIRST_PARAGRAPH}</p></article>",
    ],
    ids=["a section", "a second box", "a second title"],
)
def test_keeps_content_resembling_comments_or_teasers(classifier, page):
    assert classifier.main_text(page) == f"{ARTICLE_TEXT} Comments {FIRST_PARAGRAPH}"


def test_keeps_link_between_paragraphs_and_drops_link_between_link_lists(classifier):
    link = "<p><a href=/t>Timetable</a></p>"
    page = f"<article><p>{FIRST_PARAGRAPH}</p>{link}<p>{SECOND_PARAGRAPH}</p><div>{LINKS_HTML}{link}{LINKS_HTML}</div></article>"
    assert (
        classifier.main_text(page) == f"{FIRST_PARAGRAPH} Timetable {SECOND_PARAGRAPH}"
    )


def test_handles_html_entities_inline_markup_and_whitespace():
    page = "<article><P title='a>b'>\n Fish &amp;amp; <b>chi</b>ps&#x21;<br>1 < 2&nbsp;&lt;p&gt; </P><p>caf&eacute;<a"
    assert BlockClassifier().main_text(page) == "Fish &amp; chips! 1 < 2 <p> café"


def test_returns_text_for_every_edge_case_page(spark):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{LINKS_HTML}</nav>", ""),
        *[(None, ARTICLE_HTML, ARTICLE_TEXT)] * 2,
        (
            4,
            "<article>" + f"<div><p>{FIRST_PARAGRAPH}" * 20_000,
            " ".join([FIRST_PARAGRAPH] * 20_000),
        ),
        (5, "<a b='" * 50_000, ""),
    ]
    schema = "page_id long, html string, text string"
    pages_df = make_documents(
        spark, [(page_id, page, "stale") for page_id, page, _ in cases], schema
    )
    extracted_df = extract_main_text(pages_df, train_block_classifier(pages_df))
    assert_rows_equal(
        extracted_df.select("page_id", "text"),
        [(page_id, text) for page_id, _, text in cases],
    )
    empty_df = make_documents(spark, [], schema)
    assert (
        train_block_classifier(empty_df) == BlockClassifier()
        and extract_main_text(empty_df).collect() == []
    )
