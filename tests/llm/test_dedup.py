"""Test signatures, the exact join, union-find and end-to-end deduplication against brute force."""

import random
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from musterbook.llm import queries, queries_sql
from musterbook.llm.dedup import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
    signatures,
)
from musterbook.llm.dedup.signatures import compute_shingle_sets, super_minhash
from musterbook.llm.dedup.union_find import find_components
from musterbook.llm.dedup.verification import find_cross_group_edges
from musterbook.operators.rows import create_small_df
from musterbook.sources import files
from musterbook.workspace import get_shared_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    create_texts_df,
    generate_text,
    shingles_of,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, rows_of


def reference_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    converged = False
    while not converged:
        converged = all(roots[src] == roots[dst] for src, dst in edges)
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def find_similar_pairs(shingle_sets: list[set]) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 75 * len(left | right)
    ]


def generate_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate duplicates, variants around the threshold, an edit chain and shared boilerplate."""
    rng = random.Random(seed)

    def replace_words(text: str, num_edits: int) -> str:
        words = text.split()
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = generate_text(rng, 1, "ol")
        return " ".join(words)

    base_text = generate_text(rng, 140)
    boilerplate = generate_text(rng, 80)
    chain = [generate_text(rng, 100)]
    for _ in range(30):
        chain.append(replace_words(chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        *[base_text.upper()] * 100,
        "a b c d e f g",
        "a b c d e f g h",
    ]
    texts += [replace_words(base_text, rng.randint(1, 8)) for _ in range(150)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(8, 40))}" for _ in range(120)
    ]
    rng.shuffle(texts)
    return texts


def test_hashed_shingles_preserve_set_sizes_and_overlaps():
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a B",
        "b a",
        "a b c d e",
        "a b c d e a b c d e",
        "É",
        "é",
    ]
    hashed = [*map(set, compute_shingle_sets(pa.array(texts), 5))]
    expected = [*map(shingles_of, texts)]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_early_termination_does_not_change_signatures(monkeypatch):
    elements = np.random.default_rng(0).integers(0, 2**63, 900).astype(np.uint64)
    singleton_signatures = super_minhash([*elements[:, None]], 64)
    # A single-element set uses every rank, each in a different slot.
    assert (np.sort(singleton_signatures >> 40, axis=1) == np.arange(64)).all()
    monkeypatch.setattr(signatures, "_ELEMENTS_AT_ONCE", 100)
    split_points = [1, 4, 30, 200]
    expected = [
        part.min(axis=0) for part in np.split(singleton_signatures, split_points)
    ]
    assert (super_minhash(np.split(elements, split_points), 64) == expected).all()


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(0, 2**63, (1500, 60)).astype(np.uint64)
    matches = super_minhash([*elements[:, :45]], 128) == super_minhash(
        [*elements[:, 15:]], 128
    )
    assert matches.mean() == pytest.approx(0.5, abs=0.004)
    assert matches.mean(axis=1).var() < 0.65 * 0.25 / 128


def test_pairs_at_threshold_share_an_lsh_band():
    rng = random.Random(2)
    texts = [
        generate_text(rng, 4 * rng.randint(1, 30) + 4).split() for _ in range(3000)
    ]
    truncated = [words[: 3 * (len(words) - 4) // 4 + 4] for words in texts]
    full_bands, truncated_bands = (
        np.array(
            signatures.sketch_texts(pa.array(map(" ".join, side)), Similarity())[
                2
            ].tolist()
        )
        for side in (texts, truncated)
    )
    assert (full_bands == truncated_bands).any(axis=1).all()


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_union_find_handles_chains_hubs_and_self_loops(spark, links_per_task):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(-1, -n) for n in range(2, 100)]
        + [(900, 900)]
    )
    components = defaultdict(list)
    edges_df = create_small_df(spark, edges, "a long, b long")
    for node, root in rows_of(find_components(edges_df, links_per_task)):
        components[root].append(node)
    assert sorted(components.values()) == [[*range(-99, 0)], [*range(201)], [900]]


def test_exact_join_preserves_connectivity_across_many_blocks(spark):
    shingle_sets = compute_shingle_sets(pa.array(generate_near_duplicate_texts(3)), 5)
    edges = find_similar_pairs([*map(set, shingle_sets)])
    groups = reference_connected_components(
        range(len(shingle_sets)), [edge for edge in edges if edge[1] < 200]
    )
    rows = [
        (n, groups[n], shingles.view(np.int64).tolist())
        for n, shingles in enumerate(shingle_sets)
    ]
    shingles_df = create_small_df(
        spark, rows, "doc_id long, group long, shingles array<long>"
    )
    cross_edges = rows_of(
        find_cross_group_edges(shingles_df, Similarity(), block_shingles=4096)
    )
    assert reference_connected_components(
        groups, [*groups.items(), *cross_edges]
    ) == reference_connected_components(groups, edges)


def test_groups_match_all_pairs_comparison(spark):
    texts = generate_near_duplicate_texts(4)
    shingle_sets = [*map(shingles_of, texts)]
    roots = reference_connected_components(
        range(len(texts)), find_similar_pairs(shingle_sets)
    )
    shared_folder = Path(files.absolute_path(spark, get_shared_folder(spark)))
    groups_df = find_near_duplicates(
        add_conflicting_columns(
            create_texts_df(spark, texts), "kept", "bands", "digest"
        )
    )
    assert rows_of(groups_df) == [
        (n, len(shingle_sets[n]), roots[n], n == roots[n]) for n in roots
    ]
    assert not [*shared_folder.glob("scratch-*")]


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (2, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (3, None),
        (4, None),
        *[(None, "a b")] * 2,
    ]
    documents_df = add_conflicting_columns(
        create_small_df(spark, rows, TEXTS_SCHEMA), "row", "kept"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert rows_of(deduplicated_df.select("doc_id", "text")) == [
        *rows[-2:],
        rows[1],
        (3, None),
        (4, None),
    ]


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicates(create_texts_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_data):
    result_df = queries.near_duplicate_groups(spark, medium_data)
    assert_matches_sql(result_df, medium_data, queries_sql.NEAR_DUPLICATE_GROUPS)
