"""Train the block labeller on a sample of a crawl, and apply it to every page."""

from __future__ import annotations

import random
from functools import partial
from itertools import batched, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from musterbook.llm import arrays
from musterbook.llm.extraction.blocks import split_blocks
from musterbook.llm.extraction.examples import SyntheticPageGenerator, self_labelled
from musterbook.llm.extraction.features import PageBatch
from musterbook.llm.extraction.network import BlockLabeller
from musterbook.llm.frames import bounded_sample, sampling_key, with_batch_columns

_PAGES_PER_STEP = 24
_BATCH_BYTES = 2 << 20


def train_block_labeller(
    pages: DataFrame,
    sample_pages: int = 200,
    sample_page_bytes: int = 200_000,
    typeset_pages: int = 1600,
    epochs: int = 4,
    seed: int = 0,
) -> BlockLabeller:
    """Train a block labeller on unlabelled (page_id, html) rows.

    The network is fitted on a bounded sample: at most ``sample_pages`` pages of up to
    ``sample_page_bytes`` each, plus ``typeset_pages`` synthetic pages generated from their text.
    If no page qualifies, e.g. for an empty table, only synthetic pages are used.
    """
    eligible_df = pages.select("page_id", "html").filter(
        octet_length("html") <= sample_page_bytes
    )
    sample_key = sampling_key(seed, "page_id", "html")
    sample_df = bounded_sample(eligible_df, sample_pages, sample_key, pages.count())
    parsed_pages = [
        split_blocks(page) for page in sorted({row.html for row in sample_df.collect()})
    ]
    generator = SyntheticPageGenerator(
        [block.text for blocks in parsed_pages for block in blocks], seed
    )
    examples = [generator.page() for _ in range(typeset_pages)]
    examples += filter(None, map(self_labelled, parsed_pages))
    # Batch pages of similar length together, since the longest page determines a step's run time.
    rng = random.Random(seed)
    examples.sort(key=lambda example: len(example[0]) * rng.uniform(1, 2))
    minibatches = [zip(*group) for group in batched(examples, _PAGES_PER_STEP)]
    model = BlockLabeller(seed)
    model.fit(
        [(PageBatch(blocks), np.concatenate(labels)) for blocks, labels in minibatches],
        epochs,
    )
    return model


def _extract_batch(model: BlockLabeller, markup: pa.Array) -> list:
    pages = [split_blocks(page or "") for page in arrays.to_python_list(markup)]
    batch = PageBatch(pages)
    predictions = np.split(
        model.run(batch).probabilities >= 0.5, np.cumsum(batch.lengths)[:-1]
    )
    texts = [
        "\n\n".join(block.text for block in compress(blocks, is_main))
        for blocks, is_main in zip(pages, predictions)
    ]
    return [
        texts,
        [len(text) for text in texts],
        batch.lengths,
        [*map(np.count_nonzero, predictions)],
    ]


def extract_main_text(
    pages: DataFrame, model: BlockLabeller, html: str = "html"
) -> DataFrame:
    """Add each page's main text as ``text``, plus ``n_chars``, ``n_blocks`` and ``n_main_blocks``.

    Every block of the page is classified. Main-text blocks are joined in page order with blank
    lines, with character references decoded and whitespace collapsed. A null or empty page, or one
    without main text, produces an empty string. All rows and other columns are preserved, and
    existing columns with the output names are replaced. No shuffle is required.
    """
    schema = "text string, n_chars long, n_blocks long, n_main_blocks long"
    extract = partial(_extract_batch, model)
    return with_batch_columns(pages, html, schema, lambda: extract, _BATCH_BYTES)
