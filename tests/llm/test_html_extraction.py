"""Test main-text extraction on held-out and hand-written synthetic pages."""

from itertools import product

import numpy as np
import pytest

from loadledger.llm.boosting import fit_trees
from loadledger.llm.dom import parse_pages
from loadledger.llm.dom_features import decode
from loadledger.llm.html_extraction import (
    default_training_pages,
    extract_main_text,
    fit_extractor,
    self_labelled_pages,
)
from loadledger.llm.layouts import example_page
from tests.builders import make_df, rows_of
from tests.llm.site_pages import PAGES

FIRST_PARAGRAPH = "The council met on Tuesday, and after a long debate it voted to rebuild the old bridge across the river."
SECOND_PARAGRAPH = "Work starts in spring. Until then, buses will take the northern road, which adds ten minutes to the trip."
USER_COMMENT = "I have lived here for thirty years, and I must say that this is the worst decision that I can remember."
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
ARTICLE_HTML = f"<h1>A new bridge</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"
LAYOUTS = [
    f"<header><h1>Daily</h1></header><nav>{MENU}</nav><main><article>{ARTICLE_HTML}</article></main>"
    + "<footer>All rights</footer>",
    f'<body class="has-sidebar"><div id=menu>{MENU}</div><div id=content>{ARTICLE_HTML}</div>'
    + f'<div id="sidebar"><p>{USER_COMMENT}</div>',
    f'<article>{ARTICLE_HTML}<section id="comments"><h2>Replies</h2>'
    + f"<article><p>{USER_COMMENT}</p></article>" * 9
    + "</section></article>",
    f'<div class="cookieNotice"><p>{USER_COMMENT}</p><button>OK</button></div><div class="post">{ARTICLE_HTML}</div>',
    f'<article><h1>A new bridge</h1><p>{FIRST_PARAGRAPH}</p><div class="ad">{USER_COMMENT}</div>'
    + f"<p>{SECOND_PARAGRAPH}</p><form>Join<input></form></article>",
    f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}</table><div><a href=/i>Imprint</a> | <a href=/p>Privacy</a></div>",
    f"<form><div>{MENU}</div><div><h1>A new bridge</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</div></form>",
    f"<ARTICLE>{ARTICLE_HTML}<p hidden>{USER_COMMENT}<p style='display: none'>x</p>"
    + "<script>a='<p>b</p>'</script><!-- <p>c --></ARTICLE>",
    ARTICLE_HTML,
]


def pages(spark, html_docs):
    return make_df(
        spark,
        "page_id bigint, html string, text string",
        [(n, html, "old") for n, html in enumerate(html_docs)],
    )


@pytest.fixture(scope="module")
def extract(spark):
    model = fit_extractor(default_training_pages(pages(spark, [])))
    return lambda html_docs: [
        text for _, text in rows_of(extract_main_text(pages(spark, html_docs), model))
    ]


def test_extracts_same_article_from_all_layouts(extract):
    assert extract(LAYOUTS) == [
        f"A new bridge\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ] * len(LAYOUTS)


def test_keeps_content_with_misleading_attributes_and_removes_boilerplate(extract):
    cases = {
        '<p>It costs <span class="price-alert">40 million</span> euros.</p>': "It costs 40 million euros.",
        '<p>See <a class="related-link">the earlier report</a> for details.</p>': "See the earlier report for details.",
        '<pre><code>x = 1 <span class="token comment"># set the counter</span></code></pre>': "x = 1 # set the counter",
        '<h2 id="social-impact">Social impact</h2>': "Social impact",
        f'<section id="side-effects"><h2>Side effects</h2><p>{SECOND_PARAGRAPH}</p></section>': f"Side effects\n{SECOND_PARAGRAPH}",
    }
    prefix = f'<header><svg><title/><style a="b" /></svg>{MENU}</header><article><h1>A new bridge</h1><p>{FIRST_PARAGRAPH}</p>'
    suffix = f'<div class="ad">{USER_COMMENT}</div><p>{SECOND_PARAGRAPH}</p></article><div id="comments"><p>{USER_COMMENT}</p></div>'
    expected = [
        f"A new bridge\n{FIRST_PARAGRAPH}\n{text}\n{SECOND_PARAGRAPH}"
        for text in cases.values()
    ]
    assert extract([prefix + markup + suffix for markup in cases]) == expected


def test_training_sample_is_independent_of_partitioning(spark):
    crawl_df = pages(
        spark, [f"<article><p>{n % 40} {FIRST_PARAGRAPH}</article>" for n in range(90)]
    )
    single_partition_rows, multi_partition_rows = (
        rows_of(self_labelled_pages(crawl_df.repartition(num_partitions), 10))
        for num_partitions in (1, 7)
    )
    assert (
        single_partition_rows == multi_partition_rows
        and len(set(single_partition_rows)) == 10
    )


def test_held_out_layouts_have_high_line_precision_and_recall(extract):
    html_docs, expected_texts = zip(*map(example_page, range(10**6, 10**6 + 300)))
    actual_and_expected = extract(html_docs), expected_texts
    actual_lines, expected_lines = (
        {(n, line) for n, text in enumerate(texts) for line in text.split("\n")}
        for texts in actual_and_expected
    )
    assert len(actual_lines & expected_lines) >= 0.97 * max(
        len(actual_lines), len(expected_lines)
    )


def test_extracts_main_text_from_common_site_layouts(extract):
    assert extract([html for html, _ in PAGES]) == [
        "\n".join(lines) for _, lines in PAGES
    ]


def test_handles_html_entities_whitespace_and_inline_markup(extract):
    html = f'<article><h1> Q&amp;A:\n&lt;b&gt; </h1><p title="a>b">{FIRST_PARAGRAPH} '
    html += "<b>un</b><i>broken</i>&nbsp; 1 < 2 &#x1F600;</article>"
    assert extract([html]) == [f"Q&A: <b>\n{FIRST_PARAGRAPH} unbroken 1 < 2 \U0001f600"]


def test_handles_edge_case_and_malformed_pages(extract):
    long_page = f"<nav>{MENU}</nav><article><h1>Long</h1>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"
    html_docs = [
        None,
        "",
        "<p> </p>",
        "<script>never closed",
        long_page,
        "<div>" * 5000 + ARTICLE_HTML,
    ]
    assert extract(html_docs) == [
        "",
        "",
        "",
        "",
        "Long" + f"\n{FIRST_PARAGRAPH}" * 20_000,
        f"A new bridge\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ]
    malformed_docs = [
        "<" * 50_000,
        '<a b="' * 20_000,
        f"&#{'9' * 9000};",
        "</html></div>x",
        "<b>" * 50_000 + "<p>x",
    ]
    assert len(extract(malformed_docs)) == len(malformed_docs)


def test_decode_finds_highest_scoring_consistent_labels():
    nodes = parse_pages(["<div><p>a</p><p>b</p></div>c", "<p>d"])
    rng = np.random.default_rng(0)
    assignments = np.array([*product([False, True], repeat=len(nodes.parent))])
    consistent = assignments[
        (~assignments | assignments[:, nodes.parent] | (nodes.parent < 0)).all(axis=1)
    ]
    for log_odds in rng.normal(size=(50, len(nodes.parent))):
        assert (
            decode(nodes, log_odds) == consistent[(consistent @ log_odds).argmax()]
        ).all()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((6000, 4), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    assert (
        (fit_trees(features[:5000], labels[:5000], 30, 3).log_odds(features[5000:]) > 0)
        == labels[5000:]
    ).mean() > 0.96


def test_returns_one_output_row_per_input_row(spark):
    untrained_model = fit_extractor(pages(spark, []))
    edge_case_df = make_df(
        spark,
        "page_id bigint, url string, html string",
        [(None, None, ARTICLE_HTML), (1, "u", None), (1, "u", None)],
    )
    assert rows_of(extract_main_text(edge_case_df, untrained_model)) == [
        (None, None, ""),
        (1, "u", ""),
        (1, "u", ""),
    ]
    assert extract_main_text(pages(spark, []), untrained_model).count() == 0
