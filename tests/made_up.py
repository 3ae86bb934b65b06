"""Small input tables for tests. Every name, number and damaged text here is made up."""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from musterbook.datasets import CLASS_CATALOG, EDITION, MODIFIED_STATS, ROUTES, STATS
from musterbook.sources.tables import RAW_SCHEMAS, table_path

BASE_TIMESTAMP = datetime(2025, 4, 1, tzinfo=UTC)
INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

EDGE_CASE_NAMES = [
    *("Orsivane", "orsivane", "Orsivan", "Orsivane ", " Orsivane", "Orssivane"),
    *(
        "",
        " ",
        "NULL",
        "null",
        "#1",
        "a",
        "A",
        "ab",
        "b",
        "\\",
        'say "hi"',
        '"',
        "Lee, the Grey",
    ),
    *("two\nlines", "tab\t", "O'Hare", "Zoë", "ZOË", "Zoe\N{COMBINING DIAERESIS}"),
    *("\N{FULLWIDTH TILDE}", "\N{FOX FACE}"),
    *("x" * 64, "x" * 65, "\N{FOX FACE}" * 64),
]
GAMES = [
    "Banners of Ulmareth",
    "banners of ulmareth",
    "Tides, Part 2",
    "Tides ",
    "Tides",
    "",
]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Rows of a raw table. Columns left out are null, and row_id defaults to the position."""
    schema = RAW_SCHEMAS[name]
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    numbered = [{"row_id": number, **row} for number, row in enumerate(rows, start=1)]
    return pa.Table.from_pylist(numbered, to_arrow_schema(struct))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Make a data folder with the given rows; the other tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in RAW_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def make_stat_columns(prefix: str, value: int, stats=STATS) -> dict[str, int]:
    return {f"{prefix}_{stat}": value for stat in stats}


def make_class_row(name: str, promoted: bool = False, **changes) -> dict:
    blank = {"string": "a class", "boolean": True, "integer": 0}
    row = {
        field.name: blank[field.data_type.typeName()] for field in CLASS_CATALOG.fields
    }
    return {
        **row,
        **make_stat_columns("max", 99),
        "class_name": name,
        "is_promoted": promoted,
        **changes,
    }


def make_character_row(name: str, class_name: str, **changes) -> dict:
    flags = {
        "is_male": True,
        "is_female": False,
        "is_child": False,
        **dict.fromkeys(ROUTES, True),
    }
    texts = {
        "char_id": name,
        "english_name": name,
        "class_name": class_name,
        "description": "...",
    }
    return {**flags, **texts, **changes}


def make_growth_row(name: str, **changes) -> dict:
    numbers = {
        **make_stat_columns("growth", 0),
        **make_stat_columns("mod", 0, MODIFIED_STATS),
    }
    return {"child_file": False, "char_id": name, **numbers, **changes}


def make_start_row(name: str, class_name: str, **changes) -> dict:
    joining = {
        "chapter": "1",
        "class_name": class_name,
        "base_level": 1,
        **make_stat_columns("base", 0),
    }
    routes = dict.fromkeys(ROUTES, True)
    return {"child_file": False, "char_id": name, **routes, **joining, **changes}


def _generate_csv_file(rng: random.Random, file_id: int, names: list[str]) -> dict:
    numbers = [*"1234567" * 4, " 7 ", "+8", "-9", "007", "", "1.0", "1\n", "\t1", "٣"]
    numbers += [str(INT_MAX), str(INT_MAX + 1), str(INT_MIN), "9" * 40]
    flags = [*"01" * 8, " 1 ", "2", "true", "01", ""]
    choices = {
        "votes": {
            "ranking": numbers,
            "char_id": names,
            "game": GAMES,
            "votes": numbers,
        },
        "gender": {
            "char_id": names,
            "game": GAMES,
            "is_male": flags,
            "is_female": flags,
        },
        "skills": {
            "char_id": names,
            "personal_skill": EDGE_CASE_NAMES,
            "description": [*EDGE_CASE_NAMES, "a\n\nb,", "y" * 1024, "y" * 1025],
        },
    }
    kind = rng.choice(list(choices))
    columns = {
        **choices[kind],
        **rng.choice([{}, {}, {"note": EDGE_CASE_NAMES}, {"": ["1"]}]),
    }
    titles = rng.sample(list(columns), len(columns) - (rng.random() < 0.1))
    text = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        text,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    text.write(line_end * rng.randrange(2))
    writer.writerow(
        [title.upper() if rng.random() < 0.02 else title for title in titles]
    )
    for _ in range(rng.choice([0, 1, 20, 60])):
        fields = [*(rng.choice(columns[title]) for title in titles), "surplus"]
        writer.writerow(fields[: rng.choice([*[len(titles)] * 9, 0, 1, len(fields)])])
    whole = text.getvalue()
    content = rng.choice(
        [*[whole] * 8, *[whole.removesuffix(line_end)] * 4, None, "", "\n\r\n"]
    )
    kind = kind.upper() if rng.random() < 0.05 else kind
    sent_at = rng.choice([BASE_TIMESTAMP, None])
    return {"file_id": file_id, "kind": kind, "sent_at": sent_at, "content": content}


def _generate_updated_csv_files(
    rng: random.Random, tables: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    """The class and character tables as delivered files, with some cells edited or damaged."""

    def cell(value):
        if rng.random() < 0.01:
            return rng.choice(["", " 1 ", "0", "7", "x"])
        return int(value) if isinstance(value, bool) else value

    deliveries = {"catalog_files": [], "roster_files": []}
    for table in (table for table in EDITION.tables if table.deliveries in deliveries):
        is_child = table.name.startswith("child")
        rows = [
            row
            for row in tables[table.source]
            if row.get("child_file", False) == is_child
        ]
        for first, lacking in ((0, 0), (1, 0), (0, 1)):
            titles = rng.sample(table.columns, len(table.columns) - lacking)
            text = io.StringIO()
            records = (
                [cell(row.get(title)) for title in titles] for row in rows[first::2]
            )
            csv.writer(text).writerows([titles, *records])
            files = deliveries[table.deliveries]
            files.append(
                {"file_id": -len(files), "kind": table.kind, "content": text.getvalue()}
            )
    return deliveries


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """All tables, dense with nulls, ties, repeats, odd text and extreme numbers.

    One name holds about a third of the rows.
    """
    rng = random.Random(seed)
    bases = [f"Base {n}" for n in range(6)]
    promoted = [f"Elite {n}" for n in range(5)]
    strange = ["base 0", "Nowhere", ""]
    classes = [*bases, *bases, *promoted, *strange]
    people = [*EDGE_CASE_NAMES, *(f"Recruit {n}" for n in range(0, 600, 13))]
    names = [*people, *["Orsivane"] * (len(people) // 2)]
    weapons = ["Blade", "Maul", "Sling", "Horn"]
    flags = [True, False]
    hours = [-200, -72, -6, 0, 0, 6, 72, 144, 500]
    times = [
        BASE_TIMESTAMP + timedelta(hours=h, microseconds=m)
        for h in hours
        for m in (0, 0, -1, 1)
    ]

    def rows(
        count: int, pools: dict[str, list], null_share: float = 0.04
    ) -> list[dict]:
        def draw(column: str):
            is_null = column != "child_file" and rng.random() < null_share
            return None if is_null else rng.choice(pools[column])

        drawn = [
            {**{name: draw(name) for name in pools}, "request_id": n}
            for n in range(count)
        ]
        drawn += rng.choices(drawn, k=count // 8)
        row_ids = rng.sample(range(-5, 5 * len(drawn)), len(drawn))
        return [{**row, "row_id": row_id} for row, row_id in zip(drawn, row_ids)]

    def class_row(name: str) -> dict:
        pools = {
            **dict.fromkeys(
                ["can_be_male", "can_be_female"], [True, True, True, False]
            ),
            **make_stat_columns("base", [1, 2, 5], (*STATS, "mov")),
            **make_stat_columns("growth", [0, 10, 20]),
            **make_stat_columns("max", [18, 25, 40]),
        }
        return make_class_row(
            name, name in promoted, **{c: rng.choice(p) for c, p in pools.items()}
        )

    listed = {"child_file": [False, False, True], "char_id": names}
    entry = {"char_id": names, "game": GAMES, "reported_at": times}
    levels = [-1, 0, 0, 1, 2, 7, 19, 33, 34, 130]
    rates = [-5, 0, 1, 35, 50, 50, 99, 100, 101]
    roster = {
        **dict.fromkeys(["is_male", "is_female", *ROUTES], flags),
        "char_id": names,
        "english_name": people,
        "is_child": listed["child_file"],
        "class_name": classes,
        "birthday_day": [None, 0, 1, 29, 30, 31, 32],
        "birthday_month": [None, -1, 0, 2, 2, 4, 12, 13],
        "description": [*["..."] * 9, "", "y" * 1024, "y" * 1025],
    }
    starts = {
        **listed,
        **dict.fromkeys(ROUTES, flags),
        **make_stat_columns("base", [0, 3, 9, 20]),
        "chapter": ["1", "2", "10", "12x", ""],
        "class_name": classes,
        "base_level": [-3, 0, 1, 5, 10, 19, 20, 99],
    }
    growths = {
        **listed,
        **make_stat_columns("growth", [-15, 30, 30, 45, 110]),
        **make_stat_columns("mod", [-2, 0, 3], MODIFIED_STATS),
    }
    requests = {
        "asked_at": times,
        "char_id": names,
        "stat": ["spd", "SPD", "hp", ""],
        "target_gains": [INT_MIN, -1, 0, 1, 2, 5, 19, 65, 131, INT_MAX],
        **{"levels1": levels, "levels2": levels, "rate1": rates, "rate2": rates},
    }
    arms = {
        "class_name": classes,
        "weapon_type": [*weapons[:3] * 3, "blade", ""],
        "max_rank": [*"SABCDE", "A+", "s", ""],
    }
    numbers = [INT_MIN, -1, 0, 1, 2, 2, 3, 10, 50, 50, 700, INT_MAX]
    tables = {
        "class_catalog": [class_row(name) for name in (*bases, *promoted, "Hermit")],
        "weapon_types": [
            {"weapon_type": w, "west_name": w, "east_name": w} for w in weapons
        ],
        "class_promotions": rows(
            14, {"base_class": classes, "promoted_class": classes[10:]}
        ),
        "class_weapons": rows(45, arms),
        "character_roster": rows(160, roster, 0.02),
        "reclasses": rows(400, {"char_id": names, "base_class": classes}),
        "character_growths": rows(220, growths, 0.02),
        "character_starts": rows(260, starts, 0.02),
        "poll_votes": rows(600, {**entry, "ranking": numbers, "votes": numbers}),
        "poll_gender": rows(600, {**entry, "is_male": flags, "is_female": flags}),
        "levelup_requests": rows(400, requests, 0.02),
        "csv_files": [
            _generate_csv_file(rng, file_id, names)
            for file_id in rng.sample(range(900), 70)
        ],
    }
    return tables | _generate_updated_csv_files(rng, tables)
