"""Per-block input features for the network: tag path tokens, words and dense layout features."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa

from musterbook.llm import arrays
from musterbook.llm.arrays import TokenizedTexts
from musterbook.llm.extraction.blocks import Block, Element

PATH_BUCKETS = 1 << 13
WORD_BUCKETS = 1 << 12
NUM_DENSE_FEATURES = 14
# Tag paths are truncated to this many of the nearest elements; regions are included at any depth.
MAX_PATH_ELEMENTS = 12


def _hash_to_buckets(tokens: Iterable[str]) -> set[int]:
    return {zlib.crc32(token.encode()) % PATH_BUCKETS for token in tokens}


def _path_tokens(element: Element) -> Iterator[str]:
    yield f"leaf {element.box.tag}"
    yield from (f"in {region}" for region in element.regions)
    yield from (f"innermost {region}" for region in element.regions[-1:])
    for _ in range(min(element.depth, MAX_PATH_ELEMENTS)):
        yield f"<{element.tag}>"
        yield from element.names
        element = element.parent


def _dense_features(blocks: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    """Yield each block's length, link density and position relative to the page's non-link text."""
    word_counts = [block.text.count(" ") + 1 for block in blocks]
    non_link_counts = [
        max(count - block.link_words, 0) for count, block in zip(word_counts, blocks)
    ]
    prefix_sums = [0, *accumulate(non_link_counts)]
    total = max(sum(non_link_counts), 1)
    boxes = [block.element.box for block in blocks]
    # Bare text between other blocks has no element of its own, so its box is already its parent.
    parents = [
        box if box.end - box.first > 1 else box.container or box for box in boxes
    ]
    words_by_parent: Counter[Element] = Counter()
    for parent, count in zip(parents, non_link_counts):
        words_by_parent[parent] += count
    max_parent_words = max(words_by_parent.values(), default=0)
    h1_prefix_sums = [0, *accumulate(box.tag == "h1" for box in boxes)]
    for index, (block, box, parent) in enumerate(zip(blocks, boxes, parents)):
        grandparent = parent.container or parent
        previous_depth = boxes[index - 1].depth if index else 0
        yield (
            min(math.log(word_counts[index]), 5) / 2 - 1,
            1 - non_link_counts[index] / word_counts[index],
            block.text[-1] in ".!?。",
            max(min(previous_depth - block.fork_depth, 4), 0) / 2,
            max(min(box.depth - block.fork_depth, 4), 0) / 2,
            words_by_parent[parent] / total,
            words_by_parent[parent] == max_parent_words,
            (prefix_sums[parent.end] - prefix_sums[parent.first]) / total,
            (prefix_sums[grandparent.end] - prefix_sums[grandparent.first]) / total,
            h1_prefix_sums[parent.end] > h1_prefix_sums[parent.first],
            h1_prefix_sums[grandparent.end] > h1_prefix_sums[grandparent.first],
            parent.end - parent.first == len(blocks),
            h1_prefix_sums[index + 1] > 0,
            any(region != "content" for region in block.element.regions),
        )


class PageBatch:
    """Feature arrays for the blocks of several pages, concatenated in page order.

    ``bags`` maps ``paths`` and ``words`` to their hashed tokens and each token's block index.
    """

    def __init__(self, pages: Sequence[Sequence[Block]]):
        blocks = [*chain.from_iterable(pages)]
        self.lengths = np.fromiter(map(len, pages), np.int64, len(pages))
        dense_features = [*chain.from_iterable(map(_dense_features, pages))]
        self.measures = np.array(dense_features, np.float32).reshape(
            -1, NUM_DENSE_FEATURES
        )
        paths = arrays.to_int32_list_array(
            [_hash_to_buckets(_path_tokens(block.element)) for block in blocks]
        )
        words = TokenizedTexts.split(
            pa.array([block.text.lower() for block in blocks], pa.large_string())
        )
        word_buckets = arrays.hash_strings(words.vocabulary) % np.uint64(WORD_BUCKETS)
        self.word_counts = words.counts
        self.bags = {
            "paths": (
                paths.values.to_numpy(),
                arrays.run_indices(arrays.list_lengths(paths)),
            ),
            "words": (
                word_buckets.astype(np.int64)[words.codes],
                arrays.run_indices(words.counts),
            ),
        }
