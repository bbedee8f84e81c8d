"""Tests for HTML block parsing, CRF decoding and article extraction. All pages are synthetic."""

import html
import itertools
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import jobs
from tallyhouse.llm.pages import crf, extraction
from tallyhouse.llm.pages.blocks import parse_blocks
from tallyhouse.llm.pages.features import NUM_RELATIONS, BlockFeatures
from tallyhouse.llm.pages.layouts import generate_labelled_pages
from tests.feeds import create_df
from tests.llm.corpora import prose, stored, add_conflicting_columns

TITLE = "Tides of the north"
FIRST = f"{prose(45, 1)}."
LAST = f"{prose(30, 2)}."
BODY_TEMPLATE = f"<p>{FIRST}</p><h2>Why</h2><ul><li>the moon<li>the wind</ul><p>Yes.</p>{{}}<p>{LAST}</p>"
EXPECTED_ARTICLE_TEXT = "\n\n".join(
    [TITLE, FIRST, "Why", "the moon", "the wind", "Yes.", LAST]
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Contact</a></ul>"
COMMENT_HTML = f"<p>{prose(120, 3)}.</p>"

# Written by hand, independently of the layouts that the model is trained on.
SITE_LAYOUTS = {
    "semantic": f"""<body><header><h1><a href=/>Site</a></h1><nav>{NAV_LINKS_HTML}</nav></header><main>
        <article><header><h1>{TITLE}</h1></header>{BODY_TEMPLATE.format(f"<aside>{COMMENT_HTML}</aside>")}
        <footer>Filed under tides</footer></article><section id=comments><h2>2 comments</h2>
        <article>{COMMENT_HTML}</article><article>{COMMENT_HTML}</article></section></main>
        <footer><p>{prose(20, 4)}.</p></footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookie-bar">We use cookies here.</div>
        <div id="topNav">{NAV_LINKS_HTML}</div><div class="wrap"><div class="post-body"><h1>{TITLE}</h1>
        {BODY_TEMPLATE.format('<div class="ad-slot"><p>Buy our boots today, while stocks last.</p></div>')}
        </div>
        <div class="post commentbox"><div><b>Ann</b>{COMMENT_HTML}</div></div></div>
        <div class="right-rail">{COMMENT_HTML}</div>
        <form><label>Mail</label><button>Join</button></form>""",
    "no hints": f"""<div class=c1>{NAV_LINKS_HTML}</div><div class=c2>This site stores cookies.</div>
        <div class=c3><div class=c4><h1>{TITLE}</h1>{BODY_TEMPLATE.format("")}</div><div class=c5>
        <div class=c6><div>Ann</div>{COMMENT_HTML}</div><div class=c6><div>Bo</div>{COMMENT_HTML}</div></div>
        </div><div class=c7>&copy; 2020 Example. {prose(12, 5)}.</div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>Site</a><tr><td>{NAV_LINKS_HTML}<td><h1>{TITLE}</h1>
        {BODY_TEMPLATE.format("")}<tr><td>Copyright Example</table>""",
    "bare": f"<h1>{TITLE}</h1>{BODY_TEMPLATE.format('')}",
}


@pytest.fixture(scope="module")
def model(spark):
    return extraction.train(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>e &amp; f&nbsp;&#x41;&lt;p&gt;",
            ["ab c d", "e & f A<p>"],
        ),
        (
            '<title>t</title><script>x="</p><p>y"</script><!-- <p>z --><STYLE>s</Style>a',
            ["a"],
        ),
        (
            '<div title="a>b">1 < 2<p>x</p>y</div></span></div>z',
            ["1 < 2", "x", "y", "z"],
        ),
        ("<p>a<span hidden>b</span><svg><g><text>c</text></g></svg>d", ["ad"]),
        ("<p style='display: none'>a<p>b", ["b"]),
        (
            "<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul><![if x]><p",
            ["a", "b", "c", "d", "e"],
        ),
        ("<p><b>a<p>b</b>c<!-- never closed <p>d", ["a", "bc"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_parses_blocks_from_malformed_html(page, texts):
    assert [block.text for block in parse_blocks(page)[0]] == texts


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in range(1, 8):
        emissions, transitions = rng.normal(size=length), rng.normal(
            size=(NUM_RELATIONS, 2, 2)
        )
        relations = rng.integers(NUM_RELATIONS, size=length)
        scores = transitions[relations] + emissions[:, None, None] * [0, 1]
        label_sequences = np.array(list(itertools.product((0, 1), repeat=length)))
        potentials = np.exp(
            [
                scores[range(length), [0, *seq[:-1]], seq].sum()
                for seq in label_sequences
            ]
        )
        weights = {str(i): weight for i, weight in enumerate(emissions)}
        model = crf.Crf(weights, transitions.tolist())
        features = BlockFeatures([[str(i)] for i in range(length)], relations.tolist())
        assert model.decode(features) == label_sequences[potentials.argmax()].tolist()
        marginals = crf.pair_marginals(
            np.vstack([scores, scores]), np.array([length, 0, length])
        )
        assert marginals[length:, :, 1].sum(axis=1) == pytest.approx(
            potentials @ label_sequences / potentials.sum()
        )


@pytest.mark.parametrize("site", SITE_LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, site):
    assert (
        extraction.extract_main_text(SITE_LAYOUTS[site], model) == EXPECTED_ARTICLE_TEXT
    )


def test_accuracy_on_unseen_layouts(spark, model):
    test_df = generate_labelled_pages(spark, 300, seed=1).withColumnRenamed(
        "text", "truth"
    )
    rows = extraction.extract(test_df, model).collect()
    expected, predicted = (
        {
            (n, block)
            for n, row in enumerate(rows)
            for block in row[col_name].split("\n\n")
        }
        for col_name in ("truth", "text")
    )
    assert len(expected & predicted) / max(len(expected), len(predicted)) > 0.96


def test_extraction_handles_fuzzed_and_pathological_html(model):
    fragments = '<|>|</|<p|<div>|</div>|<h1>|<li>|<td>|<a>|</a>|<svg>|<body>|<main>|=|"|<!--|&|a| '
    for seed in range(2000):
        extraction.extract_main_text(
            "".join(Random(seed).choices(fragments.split("|"), k=30)), model
        )
    for malformed_html in ("<div>", "<a <a ", '<p a="', "<b></i>"):
        extraction.extract_main_text(malformed_html * 50_000 + "deep", model)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    paragraphs = [prose(20, n) for n in range(5000)]
    pages = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        SITE_LAYOUTS["bare"],
        SITE_LAYOUTS["bare"],
    ]
    pages.append("<p>".join(["<article>", *paragraphs]))
    pages_df = create_df(
        spark, "page_id bigint, html string", [(None, page) for page in pages]
    )
    extracted_df = extraction.extract(add_conflicting_columns(pages_df, "text"), model)
    texts = [row.text for row in extracted_df.collect()]
    assert texts == [
        "",
        "",
        "",
        EXPECTED_ARTICLE_TEXT,
        EXPECTED_ARTICLE_TEXT,
        "\n\n".join(paragraphs),
    ]
    assert extraction.extract(pages_df.limit(0), model).collect() == []
    untrained_model = extraction.train(pages_df.limit(0).withColumn("text", lit("")))
    assert extraction.extract_main_text(SITE_LAYOUTS["bare"], untrained_model) == ""


def test_job_extracts_article_from_every_page(spark, corpus):
    def get_expected_article(page):
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = stored(corpus, "pages")
    articles = [
        (row["page_id"], row["url"], get_expected_article(row["html"])) for row in pages
    ]
    actual = sorted(map(tuple, jobs.page_texts(spark, corpus).collect()))
    assert actual == sorted((*article, len(article[2])) for article in articles)
