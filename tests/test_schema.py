"""Schema definitions are validated at construction time."""

from dataclasses import replace

import pytest

from musterbook import datasets
from musterbook.schema import Dataset, ForeignKey, Table, integer, text


@pytest.mark.parametrize("name", ["poll votes", "", "../votes", "votes;"])
def test_table_name_must_be_valid_identifier(name):
    with pytest.raises(ValueError, match="not a valid name"):
        replace(datasets.VOTES, name=name)


@pytest.mark.parametrize(
    "fields, key, complaint",
    [
        ((text("a"), integer("a")), ("a",), "twice"),
        ((text("a"),), (), "needs a key"),
        ((text("a"),), ("b",), "no column b"),
        ((text("a", required=False),), ("a",), "must be required"),
    ],
)
def test_invalid_table_definitions_are_rejected(fields, key, complaint):
    with pytest.raises(ValueError, match=complaint):
        Table("sample", fields, key)


def test_foreign_key_column_count_must_match_parent_key():
    with pytest.raises(ValueError, match="cannot refer"):
        ForeignKey(("a", "b"), "parent", ("a",))


def test_parent_tables_must_precede_child_tables():
    with pytest.raises(ValueError, match="votes must come before gender"):
        Dataset("backwards", (datasets.GENDER, datasets.VOTES))


def test_generations_follow_foreign_key_dependency_order():
    assert [
        {table.name for table in group} for group in datasets.ROSTER.generations()
    ] == [
        {"class_catalog", "weapon_types"},
        {"character_roster", "class_promotions", "class_weapons"},
        {"reclasses", "adult_growths", "child_growths", "adult_starts", "child_starts"},
    ]


def test_full_dataset_is_self_contained():
    tables = datasets.FULL.tables
    assert len(tables) == 14
    assert sum(len(table.foreign_keys) for table in tables) == 16
    assert sum(bool(table.row_rules) for table in tables) == 7
    assert not datasets.FULL.outside_parents
    assert datasets.PERSONAL_SKILLS.outside_parents == {"character_roster"}


@pytest.mark.parametrize(
    "layout", [{"ballots": {}}, {"votes": {"headers": {"name": "Name"}}}]
)
def test_layout_rejects_undeclared_tables_and_columns(layout):
    with pytest.raises(ValueError, match="has no"):
        datasets.POLL.with_layout(layout)


def test_unknown_dataset_error_lists_valid_names():
    with pytest.raises(ValueError, match="roster"):
        datasets.resolve_dataset("rooster")
