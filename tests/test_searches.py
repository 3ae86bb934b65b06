"""Check graph, spelling, Pareto, k-NN, set cover and assignment operators against brute force."""

import math
import random
from collections import defaultdict
from itertools import permutations, product

import numpy as np
import pytest

from musterbook.operators import neighbors, set_cover
from musterbook.operators.assignment import assign_slots
from musterbook.operators.components import connected_components
from musterbook.operators.pareto import prune_dominated_points, pareto_front
from musterbook.operators.rows import create_small_df
from musterbook.operators.spelling import group_spelling_variants, suggest_names
from musterbook.plans.classes import class_cover_greedy
from musterbook.plans.inputs import GROWTH_COLUMNS, read_growth_rates
from musterbook.plans.inputs_sql import REACHABLE_CLASSES
from tests.made_up import INT_MAX, INT_MIN, EDGE_CASE_NAMES
from tests.support import duckdb_rows, sort_rows, rows_of


def edits(left: str, right: str) -> int:
    """Return the Levenshtein distance in code points, lowercasing ASCII letters only."""
    left, right = (
        [c.lower() if c.isascii() else c for c in name] for name in (left, right)
    )
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous[column] + (left_char != right_char)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[column] + 1)
            )
        previous = current
    return previous[-1]


def generate_similar_names(seed: int, count: int) -> list[str]:
    """Generate near-duplicate names from a small alphabet, with repeated letters and case variants."""
    rng = random.Random(seed)
    names = [
        "".join(rng.choices("aaAbéÉ\U0001f98a", k=rng.randint(1, 6)))
        for _ in range(count)
    ]
    return sorted({*names, *EDGE_CASE_NAMES})


@pytest.mark.parametrize("small_graph", [3, 10_000])
def test_connected_components_handles_long_chains_hubs_and_cycles(spark, small_graph):
    chain = [(n, n + 1) for n in range(60)]
    hub = [(n, 1000) for n in range(1001, 1100)]
    other_edges = [
        (2000, 2001),
        (2001, 2000),
        (2001, 2002),
        (2002, 2000),
        (7000, 7000),
        (8000, None),
    ]
    edges_df = create_small_df(spark, chain + hub + other_edges, "x int, y int")
    members = defaultdict(list)
    for node, component in rows_of(
        connected_components(edges_df, "x", "y", small_graph)
    ):
        members[component].append(node)
    assert sorted(members.values()) == [
        [*range(61)],
        [*range(1000, 1100)],
        [2000, 2001, 2002],
    ]


def test_suggest_names_counts_each_fuzzy_match_exactly_once(spark):
    query_names = generate_similar_names(1, 120)
    known_names = generate_similar_names(2, 400)
    expected = []
    for name in query_names:
        matches = sorted(
            (edits(name, other), other)
            for other in known_names
            if edits(name, other) <= 1
        )
        expected.append(
            (name, len(matches), *(matches[0][::-1] if matches else (None, None)))
        )
    dfs = [
        create_small_df(spark, [(name,) for name in names], "name string")
        for names in (query_names, [*known_names, *known_names, None])
    ]
    assert rows_of(suggest_names(*dfs, "name")) == expected


def test_spelling_variants_are_grouped_transitively_within_scope(spark):
    scopes = {
        "one": generate_similar_names(3, 70),
        "two": generate_similar_names(4, 40),
    }
    expected = []
    for scope, names in scopes.items():
        groups: list[set[str]] = []
        for name in names:
            matching_groups = [
                group for group in groups if any(edits(name, m) <= 1 for m in group)
            ]
            groups = [g for g in groups if g not in matching_groups] + [
                {name}.union(*matching_groups)
            ]
        expected += [
            (scope, name, min(g), len(g)) for g in groups if len(g) > 1 for name in g
        ]
    rows = [
        (scope, name)
        for scope, names in scopes.items()
        for name in [*names, *names, None]
    ]
    names_df = create_small_df(spark, [*rows, (None, "a")], "scope string, name string")
    assert rows_of(group_spelling_variants(names_df, "name", ["scope"])) == sorted(
        expected
    )


def test_very_long_names_are_compared_without_truncation(spark):
    prefix = "".join(random.Random(0).choices("abcdé", k=6000))
    spellings = [prefix + "xy", prefix + "xz", prefix + "qqqq"]
    names_df = create_small_df(
        spark, [("one", name) for name in spellings], "scope string, name string"
    )
    groups_df = group_spelling_variants(names_df, "name", ["scope"])
    assert rows_of(groups_df) == [
        ("one", name, spellings[0], 2) for name in spellings[:2]
    ]
    query_df = create_small_df(spark, [(prefix + "x",)], "name string")
    assert rows_of(suggest_names(query_df, names_df, "name")) == [
        (prefix + "x", 2, spellings[0], 1)
    ]


@pytest.mark.parametrize("block_points", [25, 10_000])
def test_pareto_front_is_exact_even_when_most_points_are_non_dominated(
    spark, block_points
):
    rng = random.Random(5)
    points = [("mixed", *(rng.randrange(-3, 6) for _ in range(3))) for _ in range(300)]
    grid = product(range(12), repeat=2)
    points += [("flat", a, b, rng.choice([0, 0, -4]) - a - b) for a, b in grid]
    points += [("twins", 1, 1, 1)] * 3 + [
        ("far", INT_MAX, INT_MAX, 0),
        ("far", INT_MIN, 0, 0),
    ]
    rows = [(row_id, *point) for row_id, point in enumerate(points)]

    def dominates(other: tuple, point: tuple) -> bool:
        weakly_dominates = all(x >= y for x, y in zip(other[1:], point[1:]))
        return other != point and other[0] == point[0] and weakly_dominates

    points_df = create_small_df(spark, rows, "id int, team string, a int, b int, c int")
    front_df = pareto_front(points_df, "team", ["a", "b", "c"], block_points)
    assert rows_of(front_df) == [
        r for r in rows if not any(dominates(other, r[1:]) for other in points)
    ]


def test_pruning_reduces_large_group_with_small_front_to_one_block(spark):
    points_df = spark.range(10_000).selectExpr(
        "'all' AS team", "id % 100 AS a", "id div 100 AS b"
    )
    remaining = rows_of(
        prune_dominated_points(
            points_df.filter("a + b <= 196"), "team", ["a", "b"], block_points=100
        )
    )
    assert len(remaining) <= 100
    assert {("all", 97, 99, 1), ("all", 98, 98, 1), ("all", 99, 97, 1)} <= set(
        remaining
    )


@pytest.fixture(scope="module")
def located():
    """Random points by name; a third are duplicates of one point, and one is an outlier."""
    rng = random.Random(6)
    points = [tuple(rng.randrange(12) for _ in range(4)) for _ in range(400)]
    points += [(5, 5, 5, 5)] * 200 + [(900, -900, 0, 0)]
    return {f"item{rng.random()}": point for point in points}


def brute_force_neighbors(points_by_name: dict, k: int) -> list[tuple]:
    rows = []
    for name, point in points_by_name.items():
        candidates = sorted(
            (sum((x - y) ** 2 for x, y in zip(point, other_point)), other)
            for other, other_point in points_by_name.items()
            if other != name
        )
        rows += [
            (name, n, other, math.sqrt(d))
            for n, (d, other) in enumerate(candidates[:k], 1)
        ]
    return sorted(rows)


def search(spark, points_by_name: dict, **options) -> list[tuple]:
    rows = [(name, *point) for name, point in points_by_name.items()]
    points_df = create_small_df(spark, rows, "name string, a int, b int, c int, d int")
    return rows_of(
        neighbors.nearest_neighbors(points_df, "name", list("abcd"), 5, **options)
    )


@pytest.mark.parametrize("cell_points, depth", [(4, 15), (40, 15), (40, 1)])
def test_neighbors_are_exact_across_cells(
    spark, monkeypatch, located, cell_points, depth
):
    monkeypatch.setattr(neighbors, "SHARED_DEPTH", depth)
    actual = search(spark, located, cell_points=cell_points, probes=None)
    assert actual == brute_force_neighbors(located, 5)


@pytest.mark.parametrize("depth", [15, 2])
def test_default_probes_achieve_90_percent_recall(
    spark, monkeypatch, medium_data, depth
):
    monkeypatch.setattr(neighbors, "SHARED_DEPTH", depth)
    rates_df = read_growth_rates(spark, medium_data)
    names, *columns = zip(*rows_of(rates_df))
    points = np.array(columns).T
    kth_distance = {
        n: np.sort(np.linalg.norm(points - p, axis=1))[5] for n, p in zip(names, points)
    }
    actual = rows_of(
        neighbors.nearest_neighbors(
            rates_df, "char_id", GROWTH_COLUMNS, 5, cell_points=60
        )
    )
    assert len(actual) == 5 * len(names)
    assert (
        np.mean(
            [distance <= kth_distance[name] + 1e-9 for name, _, _, distance in actual]
        )
        >= 0.9
    )


def test_reduced_search_radius_has_bounded_approximation_error(spark, located):
    approximate = search(spark, located, cell_points=20, reach=0.5, probes=None)
    exact = brute_force_neighbors(located, 5)
    assert [row[:2] for row in approximate] == [row[:2] for row in exact]
    assert all(
        exact_row[3] <= row[3] <= 2 * exact_row[3]
        for row, exact_row in zip(approximate, exact)
    )


def test_all_other_points_are_neighbors_when_fewer_than_k(spark):
    points_by_name = {"a": (0, 0, 0, 0), "b": (0, 0, 0, 0), "c": (3, 4, 0, 0)}
    assert search(spark, points_by_name) == brute_force_neighbors(points_by_name, 5)


def reference_greedy_cover(memberships: list[tuple]) -> list[tuple]:
    members_by_set = defaultdict(set)
    for member, set_id in memberships:
        members_by_set[set_id].add(member)
    covered, selected = set(), []
    while members_by_set:
        best_set = min(
            members_by_set,
            key=lambda set_id: (-len(members_by_set[set_id] - covered), set_id),
        )
        if newly_covered := members_by_set.pop(best_set) - covered:
            covered |= newly_covered
            selected.append(
                (len(selected) + 1, best_set, len(newly_covered), len(covered))
            )
    return selected


@pytest.mark.parametrize("max_guess", [4, 128])
def test_greedy_set_cover_matches_reference(spark, monkeypatch, max_guess):
    monkeypatch.setattr(set_cover, "MAX_GUESS", max_guess)
    rng = random.Random(8)
    memberships = [
        (member, rng.choice(EDGE_CASE_NAMES))
        for member in range(150)
        for _ in range(member % 4)
    ]
    df = create_small_df(spark, memberships, "member int, choice string")
    assert rows_of(
        set_cover.greedy_set_cover(df, "member", "choice")
    ) == reference_greedy_cover(memberships)


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data", "empty_data"])
def test_class_cover_greedy_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"SELECT char_id, class_name FROM {REACHABLE_CLASSES} SEMI JOIN class_catalog USING (class_name)"
    expected = reference_greedy_cover(duckdb_rows(data_dir, query))
    assert rows_of(class_cover_greedy(spark, data_dir)) == expected


def test_assign_slots_maximizes_filled_slots_then_total_score(spark):
    rng = random.Random(9)
    slots, members = "wxyz", "abcdefg"
    scores = {
        (team, slot, member): rng.randrange(-5, 20)
        for team, slot, member in product(range(40), slots, members)
        if rng.random() < 0.15 + team / 50
    }
    rows = [(*key, score) for key, score in scores.items()]
    candidates_df = create_small_df(
        spark, rows, "team int, slot string, member string, score bigint"
    )
    assigned = sort_rows(
        assign_slots(
            candidates_df, "team", "slot", "member", "score", len(slots)
        ).collect()
    )
    assert set(assigned) <= set(rows)
    for team in range(40):
        assignment_scores = (
            [
                scores[key]
                for key in zip([team] * 4, slots, permutation)
                if key in scores
            ]
            for permutation in permutations(members, len(slots))
        )
        team_rows = [row for row in assigned if row[0] == team]
        assert (
            len({row[1] for row in team_rows})
            == len({row[2] for row in team_rows})
            == len(team_rows)
        )
        assert (len(team_rows), sum(row[3] for row in team_rows)) == max(
            (len(s), sum(s)) for s in assignment_scores
        )
