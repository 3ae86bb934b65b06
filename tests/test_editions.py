"""Test the output files of the class and character reporting job."""

import csv
import io
import re
from decimal import Decimal
from pathlib import Path

import pytest

from musterbook import datasets
from musterbook.functions.projection import StatProjection
from musterbook.plans import editions
from musterbook.sources.database import Database, Draft
from musterbook.sources.tables import read_declared
from tests.support import physical_plan


def records(folder: Path) -> list[dict]:
    contents = (
        part_file.read_bytes().decode() for part_file in sorted(folder.glob("*.csv"))
    )
    return [
        record
        for content in contents
        for record in csv.DictReader(io.StringIO(content, newline=""))
    ]


def test_rerun_overwrites_reports_with_sorted_output(
    spark, small_data, awkward_data, tmp_path
):
    editions.roster_files_to_reports(spark, awkward_data, str(tmp_path))
    result_df = editions.roster_files_to_reports(
        spark, small_data, str(tmp_path), "mag", 20, 10
    )
    table_names = {table.name for table in datasets.EDITION.tables}
    assert len(table_names) == 12 and set(Database(spark, tmp_path).tables) == {
        *table_names,
        "quarantine",
    }

    class_rows, weapon_rows, growth_rows = (
        records(tmp_path / "exports" / name)
        for name in ("classes", "weapons", "growth")
    )
    assert len(class_rows) + len(weapon_rows) + len(growth_rows) == result_df.count()
    sort_keys_per_report = [
        [(row["Character"], row["Class"]) for row in class_rows],
        [-int(row["Characters"]) for row in weapon_rows],
        [
            (
                row["Character"],
                -Decimal(row["Avg. Magic (Promoted Class)"]),
                int(row["Magic Cap (Promoted Class)"]),
            )
            for row in growth_rows
        ],
    ]
    assert all(keys == sorted(keys) != [] for keys in sort_keys_per_report)
    for row in growth_rows:
        assert int(row["Starting Level"]) + int(row["Level-Ups (Base Class)"]) == 20
        assert row["Level-Ups (Promoted Class)"] == "10"


def test_growth_report_explodes_paths_after_final_shuffle(
    spark, awkward_data, tmp_path
):
    draft = Draft(spark, str(tmp_path))
    for table in (
        datasets.CLASS_STATS,
        datasets.CLASS_PROMOTIONS,
        datasets.ADULT_GROWTHS,
        datasets.ADULT_STARTS,
    ):
        draft.write(table.name, read_declared(spark, awkward_data, table))
    plan = physical_plan(editions._build_growth_report(draft, StatProjection("spd")))
    final_operators = re.findall(r"\b(Sort|Generate|Exchange) \(", plan)[:3]
    assert final_operators == ["Sort", "Generate", "Exchange"]


def test_unknown_stat_raises_before_writing_output(spark, small_data, tmp_path):
    with pytest.raises(ValueError, match="unknown stat speed"):
        editions.roster_files_to_reports(spark, small_data, str(tmp_path), "speed")
    assert not [*tmp_path.iterdir()]
