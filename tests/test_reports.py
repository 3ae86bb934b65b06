"""Tests for report values (against hand-computed results), row order and parameters."""

from collections import defaultdict
from decimal import Decimal
from itertools import groupby

import pytest

from musterbook.datasets import ROUTES
from musterbook.plans import (
    classes,
    classes_sql,
    inputs_sql,
    lookups,
    lookups_sql,
    pairings,
    pairings_sql,
    party,
    projections,
    projections_sql,
)
from musterbook.session import temporary_settings
from tests import made_up
from tests.support import NO_BROADCAST, duckdb_rows, rows_of


@pytest.fixture(scope="module")
def one_adult(spark, tmp_path_factory) -> str:
    def make_class(name: str, promoted: bool, base: int, growth: int, cap: int) -> dict:
        return made_up.make_class_row(
            name, promoted, base_mag=base, growth_mag=growth, max_mag=cap
        )

    return made_up.write_tables(
        tmp_path_factory.mktemp("one_adult"),
        class_catalog=[
            make_class("Archer", False, 1, 0, 15),
            make_class("Seer", False, 4, 15, 22),
            make_class("Sage", True, 7, 20, 33),
            make_class("Warden", True, 3, 5, 25),
        ],
        class_promotions=[
            {"base_class": "Seer", "promoted_class": c} for c in ("Warden", "Sage")
        ],
        character_growths=[made_up.make_growth_row("Ann", growth_mag=10, mod_mag=-1)],
        character_starts=[
            made_up.make_start_row("Ann", "Archer", base_level=11, base_mag=2)
        ],
    )


def test_growth_projection_matches_hand_computed_result(spark, one_adult):
    # As a Seer: base 4 - 1 + 2 = 5, plus 8 level-ups at 25% = 7.
    # As a Sage: 7 + base 8 + 19 level-ups at 30% = 20.7.
    seer_values = (2, 11, 8, 21, 5, 25, Decimal(7))
    assert projections.growth_projection(spark, one_adult, stat="mag").collect() == [
        (1, "Ann", "Seer", "Sage", *seer_values, 19, 32, 8, 30, Decimal("20.7"), 1),
        (1, "Ann", "Seer", "Warden", *seer_values, 19, 24, 4, 15, Decimal("13.85"), 2),
    ]


def test_growth_projection_level_counts_are_configurable(spark, one_adult):
    # 9 level-ups at 25% give 7.25; adding base 8 and 10 level-ups at 30% gives 18.25.
    top_row = projections.growth_projection(spark, one_adult, "mag", 20, 10).first()
    assert (top_row.steps1, top_row.steps2, top_row.avg2) == (9, 10, Decimal("18.25"))


def test_growth_sheet_returns_requested_character(spark, one_adult):
    sheet = projections.character_growth_sheet(
        spark, one_adult, character="Ann"
    ).collect()
    assert len(sheet) == 16
    assert [row.avg2 for row in sheet if row.stat == "mag"] == [
        Decimal("20.7"),
        Decimal("13.85"),
    ]


def test_growth_projection_rejects_unknown_stat(spark, one_adult):
    with pytest.raises(ValueError, match="unknown stat speed"):
        projections.growth_projection(spark, one_adult, stat="speed")


@pytest.mark.parametrize(
    "job, statement",
    [
        (classes.class_access_list, classes_sql.CLASS_ACCESS_LIST),
        (classes.weapon_coverage, classes_sql.WEAPON_COVERAGE),
        (pairings.poll_pairing, pairings_sql.POLL_PAIRING),
        (lookups.published_ranking, lookups_sql.PUBLISHED_RANKING),
        (lookups.games_by_field_size, lookups_sql.GAMES_BY_FIELD_SIZE),
        (lookups.fastest_growers, lookups_sql.FASTEST_GROWERS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_sorted_reports_match_sql_row_order(spark, awkward_data, job, statement):
    with temporary_settings(spark, NO_BROADCAST):
        assert job(spark, awkward_data).collect() == duckdb_rows(
            awkward_data, statement
        )


@pytest.mark.parametrize(
    "job, group",
    [
        (projections.growth_projection, "start_id"),
        (projections.character_growth_sheet, "stat"),
    ],
)
def test_each_group_is_contiguous_and_sorted_by_rank(spark, awkward_data, job, group):
    with temporary_settings(spark, NO_BROADCAST):
        rows = job(spark, awkward_data).collect()
    runs = [
        [row.place for row in run] for _, run in groupby(rows, lambda row: row[group])
    ]
    assert len(runs) == len({row[group] for row in rows}) > 1
    assert all(ranks == list(range(1, len(ranks) + 1)) for ranks in runs)


VALID_WEAPON_CONDITION = """weapon_type IN (SELECT weapon_type FROM weapon_types)
    AND max_rank IN ('S', 'A', 'B', 'C', 'D', 'E')"""
PARTY_CANDIDATES_SQL = inputs_sql.union_all(
    f"""SELECT '{route}', weapon_type, b.char_id, class1, class2, max_rank, score
    FROM (SELECT start_id, char_id, class1, class2,
            sum(least(base2 + (rate1 * greatest(steps1, 0) + rate2 * 19) * 0.01, cap2)) AS score
          FROM {projections_sql.REACHABLE_PATH_PROJECTIONS} GROUP BY ALL HAVING count(avg2 + cap2) = 8) b
    JOIN character_starts s ON s.row_id = start_id
    JOIN (SELECT *, {inputs_sql.SINGLE_GENDER} AS gender FROM {inputs_sql.CHARACTERS}) c
      ON c.char_id = b.char_id
    JOIN {inputs_sql.first_row_per_key("class_weapons", "class_name, weapon_type", VALID_WEAPON_CONDITION)} w
      ON w.class_name = class2
    WHERE c.{route} AND (s.{route} OR s.child_file) AND NOT EXISTS (
        FROM class_catalog k WHERE k.class_name IN (class1, class2)
        AND (gender = 'male' AND NOT can_be_male OR gender = 'female' AND NOT can_be_female))"""
    for route in ROUTES
)


def brute_force_best_party(candidates: list[tuple]) -> tuple:
    """Return the best (weapons covered, total score) by trying every character in every role."""
    roles_by_character = defaultdict(list)
    for _, weapon, name, *_, score in candidates:
        roles_by_character[name].append((weapon, score))
    best_scores = {frozenset(): 0}
    for roles in roles_by_character.values():
        for covered, total in list(best_scores.items()):
            for weapon, score in roles:
                if weapon not in covered:
                    extended = covered | {weapon}
                    best_scores[extended] = max(
                        best_scores.get(extended, total + score), total + score
                    )
    return max((len(covered), total) for covered, total in best_scores.items())


@pytest.mark.parametrize("tables", ["small_data", "awkward_data", "empty_data"])
def test_party_selection_is_valid_and_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    candidates = duckdb_rows(data_dir, PARTY_CANDIDATES_SQL)
    selected = rows_of(party.party_selection(spark, data_dir))
    assert set(selected) <= set(candidates)
    for route in ROUTES:
        members = [row for row in selected if row[0] == route]
        assert (
            len({row[1] for row in members})
            == len({row[2] for row in members})
            == len(members)
        )
        optimum = brute_force_best_party([row for row in candidates if row[0] == route])
        assert (len(members), sum(row[-1] for row in members)) == optimum


def test_party_score_matches_hand_computed_result(spark, tmp_path):
    weapon_ranks = [("Tome", "A+"), ("Tome", "B"), ("tome", "S"), ("Staff", "?")]
    data_dir = made_up.write_tables(
        tmp_path,
        class_catalog=[
            made_up.make_class_row("Seer", base_mag=4, growth_mag=15),
            made_up.make_class_row("Sage", True, base_mag=7, growth_mag=20, max_hp=25),
        ],
        weapon_types=[{"weapon_type": "Tome"}, {"weapon_type": "Staff"}],
        class_weapons=[
            {"class_name": "Sage", "weapon_type": w, "max_rank": r}
            for w, r in weapon_ranks
        ],
        class_promotions=[{"base_class": "Seer", "promoted_class": "Sage"}],
        character_roster=[
            made_up.make_character_row("Ann", "Seer", route_b=False, route_c=False)
        ],
        reclasses=[{"char_id": "Ann", "base_class": "Seer"}],
        character_growths=[made_up.make_growth_row("Ann", growth_mag=10)],
        character_starts=[
            made_up.make_start_row("Ann", "Seer", base_level=11, base_mag=5, base_hp=30)
        ],
    )
    # Magic: base 5 - 4 + 7 = 8, plus 8 level-ups at 25% and 19 at 30% = 15.7. HP is capped at 25.
    expected = ("route_a", "Tome", "Ann", "Seer", "Sage", "B", Decimal("40.7"))
    assert rows_of(party.party_selection(spark, data_dir)) == [expected]
