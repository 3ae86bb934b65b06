"""Schemas and constraints for the game's tables, used by all loaders and validation checks."""

from __future__ import annotations

from dataclasses import replace

from musterbook.schema import (
    MAX_DESCRIPTION_LENGTH,
    Dataset,
    ExclusiveFlags,
    Field,
    ForeignKey,
    ParentRule,
    SharedRawTable,
    Table,
    flag,
    integer,
    text,
    timestamp,
)

# The eight character stats. Every stat but hit points has a personal cap modifier.
STATS = ("hp", "str", "mag", "skl", "spd", "lck", "def", "res")
MODIFIED_STATS = STATS[1:]
ROUTES = ("route_a", "route_b", "route_c")
# Weapon ranks, best first.
WEAPON_RANKS = ("S", "A", "B", "C", "D", "E")
# Composite key of a poll entry: character name and game title.
POLL_ENTRY_KEY = ("char_id", "game")


def _stat_fields(prefix: str, stats: tuple[str, ...] = STATS) -> list[Field]:
    return [integer(f"{prefix}_{stat}") for stat in stats]


def _class_foreign_key(column: str) -> ForeignKey:
    return ForeignKey((column,), "class_catalog", ("class_name",))


def _tier_rule(
    column: str, *, promoted: bool, problem: str, message: str
) -> ParentRule:
    return ParentRule(
        _class_foreign_key(column), "is_promoted", promoted, True, problem, message
    )


_DESCRIPTION = text("description", MAX_DESCRIPTION_LENGTH)
_CHARACTER_FOREIGN_KEY = ForeignKey(("char_id",), "character_roster", ("char_id",))
_ADULTS_ONLY_RULE = ParentRule(
    _CHARACTER_FOREIGN_KEY,
    flag="is_child",
    value=True,
    must_exist=False,
    problem="child_in_adult_file",
    message="a child is listed among the adults",
)
_CHILDREN_ONLY_RULE = replace(
    _ADULTS_ONLY_RULE,
    must_exist=True,
    problem="not_a_child",
    message="the roster does not know this name as a child",
)

_CLASS_ATTRIBUTE_FIELDS = (
    *map(
        flag,
        (
            "is_east",
            "is_west",
            "is_promoted",
            "is_special",
            "can_be_male",
            "can_be_female",
        ),
    ),
    _DESCRIPTION,
)
_CLASS_STAT_FIELDS = (
    *_stat_fields("base"),
    *map(integer, ("base_mov", "hit_boost", "avo_boost", "crt_boost", "cev_boost")),
    *_stat_fields("growth"),
    *_stat_fields("max"),
)

CLASS_CATALOG = Table(
    "class_catalog",
    (text("class_name"), *_CLASS_ATTRIBUTE_FIELDS, *_CLASS_STAT_FIELDS),
    key=("class_name",),
    trusted=True,
)

# In CSV form, the catalog is split into two tables: class attributes and class stats.
CLASS_LIST = replace(
    CLASS_CATALOG, fields=(text("class_name"), *_CLASS_ATTRIBUTE_FIELDS)
)
CLASS_STATS = Table(
    "class_stats",
    (text("class_name"), *_CLASS_STAT_FIELDS),
    key=("class_name",),
    foreign_keys=(_class_foreign_key("class_name"),),
    shared_list=SharedRawTable("class_catalog"),
    trusted=True,
)

WEAPON_TYPES = Table(
    "weapon_types",
    (text("weapon_type"), text("west_name"), text("east_name")),
    key=("weapon_type",),
    trusted=True,
)

CHARACTER_ROSTER = Table(
    "character_roster",
    (
        text("char_id"),
        text("english_name"),
        *map(flag, ("is_male", "is_female", *ROUTES, "is_child")),
        text("class_name"),
        integer("birthday_day", required=False),
        integer("birthday_month", required=False),
        _DESCRIPTION,
    ),
    key=("char_id",),
    foreign_keys=(_class_foreign_key("class_name"),),
    row_rules=(
        ExclusiveFlags(("is_male", "is_female"), "exactly one gender flag must be set"),
    ),
)

RECLASSES = Table(
    "reclasses",
    (text("char_id"), text("base_class")),
    key=("char_id", "base_class"),
    foreign_keys=(_CHARACTER_FOREIGN_KEY, _class_foreign_key("base_class")),
    row_rules=(
        ParentRule(
            _class_foreign_key("base_class"),
            flag="is_promoted",
            value=True,
            must_exist=False,
            problem="promoted_class",
            message="the link leads to a promoted class",
        ),
        _tier_rule(
            "base_class",
            promoted=False,
            problem="unknown_class",
            message="the link leads to no unpromoted class",
        ),
    ),
)

CLASS_PROMOTIONS = Table(
    "class_promotions",
    (text("promoted_class"), text("base_class")),
    key=("promoted_class", "base_class"),
    foreign_keys=(
        _class_foreign_key("promoted_class"),
        _class_foreign_key("base_class"),
    ),
    row_rules=(
        _tier_rule(
            "base_class",
            promoted=False,
            problem="bad_source",
            message="the edge does not start at an unpromoted class",
        ),
        _tier_rule(
            "promoted_class",
            promoted=True,
            problem="bad_target",
            message="the edge does not end at a promoted class",
        ),
    ),
)

CLASS_WEAPONS = Table(
    "class_weapons",
    (text("class_name"), text("weapon_type"), text("max_rank", 1)),
    key=("class_name", "weapon_type"),
    foreign_keys=(
        _class_foreign_key("class_name"),
        ForeignKey(("weapon_type",), "weapon_types", ("weapon_type",)),
    ),
)

ADULT_GROWTHS = Table(
    "adult_growths",
    (text("char_id"), *_stat_fields("growth"), *_stat_fields("mod", MODIFIED_STATS)),
    key=("char_id",),
    foreign_keys=(_CHARACTER_FOREIGN_KEY,),
    row_rules=(_ADULTS_ONLY_RULE,),
    shared_list=SharedRawTable("character_growths", "child_file", False),
)

CHILD_GROWTHS = Table(
    "child_growths",
    (text("char_id"), *_stat_fields("growth")),
    key=("char_id",),
    foreign_keys=(_CHARACTER_FOREIGN_KEY,),
    row_rules=(_CHILDREN_ONLY_RULE,),
    shared_list=SharedRawTable("character_growths", "child_file", True),
)

_START_FIELDS = (
    text("chapter"),
    text("class_name"),
    integer("base_level"),
    *_stat_fields("base"),
)

ADULT_STARTS = Table(
    "adult_starts",
    (text("char_id"), *map(flag, ROUTES), *_START_FIELDS),
    key=("char_id", *ROUTES, "chapter"),
    foreign_keys=(_CHARACTER_FOREIGN_KEY, _class_foreign_key("class_name")),
    row_rules=(_ADULTS_ONLY_RULE,),
    shared_list=SharedRawTable("character_starts", "child_file", False),
)

CHILD_STARTS = Table(
    "child_starts",
    (text("char_id"), *_START_FIELDS),
    key=("char_id",),
    foreign_keys=(_CHARACTER_FOREIGN_KEY, _class_foreign_key("class_name")),
    row_rules=(_CHILDREN_ONLY_RULE,),
    shared_list=SharedRawTable("character_starts", "child_file", True),
)

# Tables ingested from CSV files. A file's kind is the name of its target table.
SKILLS = Table(
    "skills",
    (text("char_id"), text("personal_skill"), _DESCRIPTION),
    key=("char_id",),
    foreign_keys=(_CHARACTER_FOREIGN_KEY,),
)

VOTES = Table(
    "votes",
    (integer("ranking"), text("char_id"), text("game"), integer("votes")),
    key=POLL_ENTRY_KEY,
)

GENDER = Table(
    "gender",
    (text("char_id"), text("game"), flag("is_male"), flag("is_female")),
    key=POLL_ENTRY_KEY,
    foreign_keys=(ForeignKey(POLL_ENTRY_KEY, "votes", POLL_ENTRY_KEY),),
)

# Timestamped variants of the two poll tables.
_REPORTED_AT = timestamp("reported_at", required=False)
POLL_VOTES = replace(VOTES, name="poll_votes", fields=(*VOTES.fields, _REPORTED_AT))
POLL_GENDER = replace(
    GENDER,
    name="poll_gender",
    fields=(*GENDER.fields, _REPORTED_AT),
    foreign_keys=(ForeignKey(POLL_ENTRY_KEY, "poll_votes", POLL_ENTRY_KEY),),
)

CATALOG_TABLES = (CLASS_CATALOG, WEAPON_TYPES)
STAT_TABLES = (ADULT_GROWTHS, CHILD_GROWTHS, ADULT_STARTS, CHILD_STARTS)
MANUAL_TABLES = (
    CHARACTER_ROSTER,
    RECLASSES,
    CLASS_PROMOTIONS,
    CLASS_WEAPONS,
    *STAT_TABLES,
)
# Reports identify a stat table by its raw source table, regardless of the input format.
STAT_TABLE_SOURCES = {table.name: table.source for table in STAT_TABLES}
DELIVERED_TABLES = (VOTES, GENDER, SKILLS)

ROSTER = Dataset("roster", (*CATALOG_TABLES, *MANUAL_TABLES))
PERSONAL_SKILLS = Dataset("skills", (SKILLS,))
POLL = Dataset("poll", (VOTES, GENDER))
POLL_REPORTS = Dataset("poll_reports", (POLL_VOTES, POLL_GENDER))
CAMPAIGN = Dataset(
    "campaign", (CLASS_LIST, CLASS_STATS, WEAPON_TYPES, *MANUAL_TABLES, SKILLS)
)
FULL = Dataset("full", (*CAMPAIGN.tables, *POLL.tables))

# An edition is the campaign dataset read from CSV files, even if the source also has raw tables.
EDITION_CLASSES = replace(CLASS_LIST, file="classes", deliveries="catalog_files")
EDITION_CHARACTER_TABLES = (
    replace(CHARACTER_ROSTER, file="characters", deliveries="roster_files"),
    *(replace(table, deliveries="roster_files") for table in (RECLASSES, *STAT_TABLES)),
)
_CLASS_DETAIL_TABLES = (CLASS_STATS, WEAPON_TYPES, CLASS_PROMOTIONS, CLASS_WEAPONS)
EDITION = Dataset(
    "edition",
    (
        EDITION_CLASSES,
        *(replace(table, deliveries="catalog_files") for table in _CLASS_DETAIL_TABLES),
        *EDITION_CHARACTER_TABLES,
        replace(SKILLS, deliveries="csv_files"),
    ),
)

DATASETS = {
    dataset.name: dataset
    for dataset in (
        POLL,
        POLL_REPORTS,
        ROSTER,
        PERSONAL_SKILLS,
        CAMPAIGN,
        FULL,
        EDITION,
    )
}


def resolve_dataset(dataset: Dataset | str) -> Dataset:
    """Look up a built-in dataset by name, or return a ``Dataset`` instance unchanged."""
    if isinstance(dataset, Dataset):
        return dataset
    if dataset not in DATASETS:
        raise ValueError(
            f"unknown dataset {dataset!r}; choose from {', '.join(DATASETS)}"
        )
    return DATASETS[dataset]
