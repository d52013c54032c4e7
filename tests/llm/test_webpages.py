"""Tests for main-text extraction. All pages and their reader comments are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from fareweather.llm import queries
from fareweather.llm.webpages.boosting import BoostingConfig, fit_trees
from fareweather.llm.webpages.extraction import (
    ExtractorTrainingConfig,
    decode,
    extract_main_text,
    extract_main_text_batch,
    train_extractor,
)
from fareweather.llm.webpages.features import Nodes
from fareweather.llm.webpages.layouts import composed_pages
from tests.compare import create_df
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, create_texts_df, generate_text

PAGE_SCHEMA = "page_id long, html string"
ONE = generate_text(1) + "."
TWO = generate_text(2) + "."
OTHER = generate_text(3, 40) + "."
STORY = f"<h1>A title</h1><p>{ONE}</p><p>{TWO}</p>"
TOLD = f"A title\n\n{ONE}\n\n{TWO}"
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/>World news</a><li><a href=/>Sport</a></ul>"
)


@pytest.fixture(scope="module")
def trees(spark, small_dir):
    return train_extractor(queries.read_corpus_table(spark, small_dir, "pages"))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c<p>d<br>e", ["a bc", "d e"]),
        ("<div>a<p>b</p>c</div>d<hr>e", ["a", "b", "c", "d", "e"]),
        ("<p> a\n\t b&amp;c &lt;p&gt; &#233;&eacute; &amp &am", ["a b&c <p> éé & &am"]),
        ('<script>x="</p><p>no"</SCRIPT ><style>p{}</style><!-- <p>no --><P>a', ["a"]),
        ('<p title="1 > 0" data-x=it\'s>a < b</p><p>c<img alt="no', ["a < b", "c"]),
        (
            "<p hidden>no<p style='display: none'>no<p>a<button>no</button><svg/>b",
            ["ab"],
        ),
        (
            "<title>no</title><ul><li>a<li>b</ul></div></b><h1>c</h2>d<!-- no",
            ["a", "b", "c", "d"],
        ),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [text for text in Nodes([markup]).text if text] == blocks


def test_decodes_character_references_with_thousands_of_digits():
    markup = f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#{'0' * 5000} &#66;&amp;"
    assert Nodes([markup]).text[-1] == "A \ufffd \ufffd B&"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>{STORY}</article>"
        f"<aside><p>{OTHER}</p></aside></main><footer>{OTHER}</footer>",
        f'<div id="cookieNotice">{OTHER}</div><div class="post-content">{STORY}</div>'
        f'<div id="comments"><h2>Replies</h2>{f"<article><p>{OTHER}</p></article>" * 9}</div>',
        f'<article>{STORY}<div class="ad">{OTHER}</div><form><p>Join us</p></form>'
        f'<section class="comments"><p>{OTHER}</p></section></article>',
        f"<div>{NAV_LINKS_HTML}</div><div>{STORY}</div><div>{NAV_LINKS_HTML}</div><div>All rights reserved.</div>",
        f'<form><div class="with-sidebar"><nav>{NAV_LINKS_HTML}</nav><div>{STORY}</div></div></form>',
        f"<table><tr><td>{NAV_LINKS_HTML}</td><td>{STORY}</td></tr><tr><td>Contact us</td></tr></table>",
        STORY,
    ],
)
def test_extracts_main_text_from_handwritten_layouts(trees, page):
    assert extract_main_text_batch([page], trees) == [TOLD]


def test_extracts_main_text_from_held_out_layouts(trees):
    pages, expected_texts = zip(*composed_pages(300, seed=1))
    text_pairs = zip(extract_main_text_batch(pages, trees), expected_texts)
    block_sets = [
        (set(actual.split("\n\n")), set(expected.split("\n\n")))
        for actual, expected in text_pairs
    ]
    assert (
        sum(len(a & b) for a, b in block_sets) / sum(len(a | b) for a, b in block_sets)
        > 0.97
    )


def test_handles_edge_case_long_nested_and_duplicate_pages_with_colliding_columns(
    spark, trees
):
    paragraphs = [generate_text(n, 30) for n in range(4000)]
    cases = {
        None: "",
        "": "",
        "<" * 9 + "a" * 100_000: None,
        f"<nav>{NAV_LINKS_HTML}</nav><article></article><footer>{OTHER}</footer>": "",
        f"<nav>{NAV_LINKS_HTML}</nav><article><p>Hi</p></article><footer>{OTHER}</footer>": "Hi",
        f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(paragraphs)}": "\n\n".join(
            paragraphs
        ),
        "<div>" * 5000 + f"<article>{STORY}": TOLD,
    }
    pages_df = corpus.with_colliding_columns(
        create_texts_df(spark, list(cases), PAGE_SCHEMA), "TEXT"
    )
    extracted_df = extract_main_text(pages_df.union(pages_df), trees)
    corpus.assert_colliding_columns_preserved(extracted_df)
    texts = collect_by_id(extracted_df, "text", "page_id")
    assert texts[::2] == texts[1::2]
    assert all(
        expected in (None, text) for text, expected in zip(texts[::2], cases.values())
    )


def test_training_and_extraction_handle_empty_input(spark):
    empty_df = create_texts_df(spark, [], PAGE_SCHEMA)
    model = train_extractor(empty_df)
    assert extract_main_text(empty_df, model).collect() == []
    assert extract_main_text_batch(
        [f"<nav>{NAV_LINKS_HTML}</nav><article>{STORY}</article>"], model
    ) == [TOLD]


def test_main_text_labels_take_precedence_over_markup(spark):
    def make_example(seed):
        return (
            f"<article>{generate_text(seed)}</article><aside>{generate_text(-seed, 9)}</aside>",
            generate_text(-seed, 9),
        )

    rows = [(seed % 9, *make_example(seed)) for seed in range(1, 40)] + [
        (None, None, None)
    ]
    pages_df = create_df(spark, f"{PAGE_SCHEMA}, wanted string", rows)
    model = train_extractor(
        pages_df, ExtractorTrainingConfig(composed_pages=0), main_text="wanted"
    )
    assert extract_main_text_batch([make_example(99)[0]], model) == [
        make_example(99)[1]
    ]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4, 6000), np.float32)
    labels = (features[0] > 0.4) ^ (features[1] > 0.7)
    model = fit_trees(features[:, :5000], labels[:5000], BoostingConfig(trees=30))
    assert ((model.log_odds(features[:, 5000:]) > 0) == labels[5000:]).mean() > 0.96


def test_decode_finds_highest_scoring_consistent_node_set():
    rng = np.random.default_rng(1)
    for _ in range(60):
        parents = np.array([-1, *(rng.integers(node) for node in range(1, 8))])
        is_text = ~np.isin(range(8), parents) & (rng.random(8) < 0.8)
        log_odds = rng.normal(size=8)

        def is_consistent(mask):
            is_rooted = all(mask[parents[node]] for node in range(1, 8) if mask[node])
            return is_rooted and all(
                mask[parents == n].any() for n in np.flatnonzero(mask & ~is_text)
            )

        valid_masks = filter(
            is_consistent, map(np.array, product([False, True], repeat=8))
        )
        assert list(decode(parents, log_odds, is_text)) == list(
            max(valid_masks, key=log_odds.dot)
        )


def test_extracts_exact_article_text_from_every_crawled_page(spark, medium_dir):
    def extract_article_text(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", " ", block)
            for block in re.split("</?(?:p|h1)>", article_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = collect_by_id(
        queries.read_corpus_table(spark, medium_dir, "pages"), "html", "page_id"
    )
    actual = queries.page_main_text(spark, medium_dir).toArrow().sort_by("page_id")
    assert actual["text"].to_pylist() == [extract_article_text(page) for page in pages]
    assert actual["n_chars"].to_pylist() == [
        len(extract_article_text(page)) for page in pages
    ]
