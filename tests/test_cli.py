"""End-to-end CLI tests, from loading CSV files to running reports."""

import json

import pytest

from musterbook import datasets
from musterbook.cli import find_jobs, main
from tests import made_up
from tests.support import rows_of, write_files


def to_csv(table, rows: list[dict]) -> str:
    def format_cell(value) -> str:
        return (
            ""
            if value is None
            else str(int(value) if isinstance(value, bool) else value)
        )

    lines = [
        table.columns,
        *([format_cell(row.get(name)) for name in table.columns] for row in rows),
    ]
    return "\n".join(",".join(line) for line in lines)


def test_list_includes_jobs_and_excludes_helpers(capsys):
    assert main(["list"]) == 0
    assert "poll_pairing " in capsys.readouterr().out
    assert {"weapon_coverage", "stream_csv_ingest"} <= set(find_jobs())
    assert not {"vote_entries", "distinct_requests", "merge_reports"} & set(find_jobs())


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "x"], ["weapon_coverage", "x", "stat=hp"]]
)
def test_invalid_arguments_report_usage_error(capsys, arguments):
    assert main(["run", *arguments]) == 2
    assert arguments[0] in capsys.readouterr().err


def test_missing_source_directory_reports_usage_error(spark, capsys, tmp_path):
    assert (
        main(["load", "poll", str(tmp_path / "nowhere"), str(tmp_path / "database")])
        == 2
    )
    assert "nowhere" in capsys.readouterr().err


def test_options_are_passed_to_job_as_typed_values(spark, small_data, tmp_path):
    output_path = str(tmp_path / "winners")
    assert (
        main(
            [
                "run",
                "game_top_entries",
                small_data,
                "places=1",
                "--parquet",
                output_path,
            ]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(output_path).select("place").distinct()) == [(1,)]


def test_reports_and_sql_run_on_database_loaded_from_csv(spark, tmp_path, capsys):
    catalog = [
        made_up.make_class_row("Scout"),
        made_up.make_class_row("Ranger", True, base_lck=4),
    ]
    rows_by_table = {
        "class_catalog": catalog,
        "class_stats": catalog,
        "character_roster": [made_up.make_character_row("Bo", "Scout")],
        "class_promotions": [{"base_class": "Scout", "promoted_class": "Ranger"}],
        "adult_growths": [made_up.make_growth_row("Bo", growth_lck=50)],
        "adult_starts": [made_up.make_start_row("Bo", "Scout")],
        "gender": [{"char_id": "Bo", "game": "G", "is_male": True, "is_female": False}],
    }
    files = {
        f"{t.name}.csv": to_csv(t, rows_by_table.get(t.name, []))
        for t in datasets.FULL.tables
    }
    files["Ballots.csv"] = "Name,game,votes,ranking\nBo,G,12,3\n"
    layout = {"votes": {"file": "Ballots", "headers": {"char_id": "Name"}}}
    files["layout.json"] = json.dumps(layout)
    source_dir = write_files(tmp_path / "source", files)
    database_dir = str(tmp_path / "database")

    assert (
        main(
            [
                "load",
                "full",
                source_dir,
                database_dir,
                "--layout",
                f"{source_dir}/layout.json",
            ]
        )
        == 0
    )
    assert (
        main(["run", "poll_pairing", database_dir, "--csv", str(tmp_path / "pairs")])
        == 0
    )
    csv_output = "".join(
        part_file.read_text() for part_file in (tmp_path / "pairs").glob("*.csv")
    )
    assert "1,Bo,G,NULL,NULL,NULL" in csv_output
    assert main(["run", "growth_projection", database_dir]) == 0
    assert main(["sql", database_dir, "SELECT exact_factorial(votes) FROM votes"]) == 0
    stdout = capsys.readouterr().out
    assert "22.5000" in stdout and "479001600" in stdout


@pytest.mark.parametrize(
    "command",
    [["audit"], ["load", "--on-error", "stop"], ["load", "--on-error", "refuse"]],
)
def test_constraint_violations_return_nonzero_exit_code(
    spark, awkward_data, tmp_path, command
):
    assert main([*command, "poll_reports", awkward_data, str(tmp_path / "out")]) == 1
