"""Tests for HTML block segmentation, network gradients and text extraction from unseen layouts.

All pages here, including the malformed ones, are synthetic.
"""

import html
import re
import time

import numpy as np
import pytest

from musterbook.llm.extraction import (
    BlockLabeller,
    extract_main_text,
    train_block_labeller,
)
from musterbook.llm.extraction.blocks import split_blocks
from musterbook.llm.extraction.examples import SyntheticPageGenerator, self_labelled
from musterbook.llm.extraction.features import PageBatch
from musterbook.operators.rows import create_small_df
from musterbook.sources.tables import read_table
from tests.llm.corpus import add_conflicting_columns
from tests.support import physical_plan, rows_of

PAGES_SCHEMA = "page_id long, html string"
TITLE = "Tides return to the old harbour"
STORY = [
    "After eleven dry years the sea came back on Tuesday, filling the basin within a single hour.",
    "Fishers & traders watched from the quay, and some had already begun to mend their nets.",
    "Nobody had expected it.",
    "The council will meet next week to decide whether the market can stay where it stands today.",
]
TEMPLATE_PARTS = {
    "title": TITLE,
    "story": "".join(f"<p>{html.escape(line)}</p>" for line in STORY),
    "opening": "".join(f"<p>{html.escape(line)}</p>" for line in STORY[:2]),
    "rest": "".join(f"<p>{line}</p>" for line in STORY[2:]),
    "links": "".join(
        f'<li><a href="/{w}">{w}</a></li>' for w in ("World", "Sport", "Arts")
    ),
    "pitch": "Our readers save a third on every order of boots until the end of the month.",
    "remark": "I grew up beside that harbour and can hardly believe what I have just been reading.",
}
PAGE_TEMPLATES = {
    "semantic": """<header><a href="/">The Courier</a><nav><ul>{links}</ul></nav></header><main>
        <article><header><h1>{title}</h1></header>{story}</article><section id="comments">
        <h2>2 replies</h2><article><p>{remark}</p></article><article><p>{remark}</p></article>
        </section></main><aside><p>{pitch}</p></aside><footer><p>{pitch}</p></footer>""",
    "named": """<body class="has-sidebar"><div class="cookieBanner"><p>{pitch}</p></div>
        <div id="top-menu"><ul>{links}</ul></div><div class="post has-ads"><h1>{title}</h1>{opening}
        <div class="ad-slot"><p>{pitch}</p></div>{rest}</div><div class="user-comment"><p>{remark}
        </p></div><form><label>{pitch}</label><input></form><div class="footer">{pitch}</div>""",
    "unnamed": """<div class="x1"><ul>{links}</ul></div><div class="x2"><div class="x3">
        <h1>{title}</h1>{story}</div><div class="x4"><div><b>mira</b><p>{remark}</p></div>
        <div><b>jon</b><p>{remark}</p></div></div></div><div class="x5"><p>{pitch}</p></div>""",
    "table": """<table><tr><td colspan=2><a href="/">The Courier</a><tr><td><ul>{links}</ul>
        <td><h1>{title}</h1>{story}<tr><td colspan=2>&copy; 1999 The Courier</table>""",
    "wrapped": """<form id="page"><nav><ul>{links}</ul></nav><article><h1>{title}</h1>{story}
        </article><footer>{pitch}</footer></form>""",
}


@pytest.fixture(scope="module")
def model(spark, small_data):
    return train_block_labeller(read_table(spark, small_data, "pages"))


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a <b>bo</b>ld\n\t word<p>next<br>line", ["a bold word", "next line"]),
        ("one<br> <br>two", ["one", "two"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;x &bogus;</p>",
            ["<p> &amp; éé x &bogus;"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>a{}</style><!-- <p>c -->x',
            ["x"],
        ),
        (
            '<a title="1 > 0">one</a> < two<div hidden>no</div><svg><text>no</svg>',
            ["one < two"],
        ),
        (
            '<p style="display: none">no</p><select><option>no</select><ul><li>a<li>b',
            ["a", "b"],
        ),
        ("</div></p>a<![odd]>b<script>never closed", ["ab"]),
        ("&#" + "9" * 5000 + ";&#0000000065;", ["\ufffdA"]),
    ],
)
def test_blocks_contain_only_visible_text(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<div>x", "<b>", "</i>", '<a b="', "<script ", "<"]
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    PageBatch([split_blocks(piece * 30_000)])
    assert time.process_time() - start_time < 10


def test_derives_labels_from_semantic_markup():
    blocks, labels = self_labelled(
        split_blocks(PAGE_TEMPLATES["semantic"].format(**TEMPLATE_PARTS))
    )
    assert [block.text for block, label in zip(blocks, labels) if label == 1] == STORY
    assert [block.text for block, label in zip(blocks, labels) if np.isnan(label)] == [
        TITLE
    ]
    assert (
        self_labelled(split_blocks(PAGE_TEMPLATES["unnamed"].format(**TEMPLATE_PARTS)))
        is None
    )


def generate_labelled_pages(num_pages: int, seed: int) -> tuple[PageBatch, np.ndarray]:
    generator = SyntheticPageGenerator([*STORY, TEMPLATE_PARTS["pitch"]], seed)
    pages, labels = zip(*(generator.page() for _ in range(num_pages)))
    return PageBatch(pages), np.concatenate(labels)


def test_gradients_match_finite_differences():
    (batch, labels), network, rng = (
        generate_labelled_pages(3, seed=1),
        BlockLabeller(),
        np.random.default_rng(0),
    )
    network.weights = {
        name: rng.normal(0, 0.2, w.shape) for name, w in network.weights.items()
    }

    def compute_perturbed_loss(name: str, step: np.ndarray) -> float:
        network.weights[name] += step
        probabilities = network.run(batch).probabilities
        network.weights[name] -= step
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in network.run(batch).gradients(labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = (
            compute_perturbed_loss(name, step) - compute_perturbed_loss(name, -step)
        ) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-4), name


def test_accuracy_on_held_out_layouts(model):
    batch, labels = generate_labelled_pages(300, seed=99)
    assert ((model.run(batch).probabilities >= 0.5) == labels).mean() > 0.97


def test_extracts_articles_from_handwritten_layouts(spark, model):
    pages = [
        (name, template.format(**TEMPLATE_PARTS))
        for name, template in PAGE_TEMPLATES.items()
    ]
    extracted_df = extract_main_text(
        create_small_df(spark, pages, "name string, html string"), model
    )
    article = "\n\n".join([TITLE, *STORY])
    assert dict(rows_of(extracted_df.select("name", "text"))) == dict.fromkeys(
        PAGE_TEMPLATES, article
    )


def test_extracts_exact_article_text_from_unseen_pages(spark, model, medium_data):
    extracted_df = extract_main_text(read_table(spark, medium_data, "pages"), model)
    for page, text, length in rows_of(extracted_df.select("html", "text", "n_chars")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert text == "\n\n".join(filter(None, blocks)) and length == len(text)
    assert "Exchange" not in physical_plan(extracted_df)


def test_edge_case_rows_produce_non_null_text(spark, model):
    long_page = (
        f"<nav><a>Home</a></nav><article>{'<p>One 🦊 of very many lines.' * 20_000}"
    )
    rows = [(1, None), (1, None), (None, ""), (3, "<script>x</script>"), (4, long_page)]
    pages_df = add_conflicting_columns(
        create_small_df(spark, rows, PAGES_SCHEMA), "text", "N_CHARS"
    )
    extracted_df = extract_main_text(pages_df, model)
    long_text = "\n\n".join(["One 🦊 of very many lines."] * 20_000)
    expected = [
        (None, "", 0),
        (1, "", 0),
        (1, "", 0),
        (3, "", 0),
        (4, long_text, len(long_text)),
    ]
    assert rows_of(extracted_df.select("page_id", "text", "n_chars")) == expected
    assert "a.b`c" in extracted_df.columns


def test_training_and_extraction_handle_empty_input(spark):
    pages_df = create_small_df(spark, [], PAGES_SCHEMA)
    assert extract_main_text(
        pages_df, train_block_labeller(pages_df, typeset_pages=10)
    ).isEmpty()
