"""Test publishing, row quarantine and failure handling in the load jobs."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from musterbook import datasets
from musterbook.operators.joins import lookup_join
from musterbook.operators.rows import create_small_df
from musterbook.operators.validation import split_valid_invalid
from musterbook.plans import corrections, rule_checks, rule_checks_sql
from musterbook.schema import Dataset, Table, integer, text
from musterbook.session import temporary_settings
from musterbook.sources import jdbc
from musterbook.sources.csv_tables import write_csv
from musterbook.sources.database import Database, Draft, publish_table
from musterbook.sources.tables import (
    RAW_SCHEMAS,
    read_declared,
    read_parent_tables,
    read_table,
)
from tests import made_up
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    largest_partition_share,
    physical_plan,
    rows_of,
    write_files,
)

# Synthetic files containing one validation error of each type.
POLL_FILES = {
    "votes/1.csv": "ranking,char_id,game,votes\nfirst,Ann,G,9\n2,Bo,G,8\n3,Cy,G,\n",
    "votes/2.csv": f"votes,game,char_id,ranking\n7,G,Ann,1\n6,G,Bo,5\n5,G,{'x' * 65},6\n",
    "votes/3.csv": "ranking,name,game,votes\n7,Di,G,1\n",
    "gender.csv": "char_id,game,is_male,is_female\nAnn,G,0,1\nBo,G,1,0\nCy,G,1,0\n",
}


@pytest.fixture
def poll_files(tmp_path) -> str:
    return write_files(tmp_path / "files", POLL_FILES)


@pytest.fixture
def old_target(spark, tmp_path) -> str:
    """Return the path of a database containing one table from a previous load."""
    publish_table(spark.range(3), str(tmp_path / "database"), "earlier")
    return str(tmp_path / "database")


def make_valid_roster() -> dict[str, list[dict]]:
    return {
        "class_catalog": [
            made_up.make_class_row("Scout"),
            made_up.make_class_row("Ranger", True),
        ],
        "weapon_types": [
            {"weapon_type": "Bow", "west_name": "Bow", "east_name": "Bow"}
        ],
        "character_roster": [
            made_up.make_character_row("Ann", "Scout"),
            made_up.make_character_row("Bo", "Scout"),
        ],
        "reclasses": [
            {"char_id": name, "base_class": "Scout"} for name in ("Ann", "Bo")
        ],
        "class_promotions": [{"base_class": "Scout", "promoted_class": "Ranger"}],
        "class_weapons": [
            {"class_name": "Ranger", "weapon_type": "Bow", "max_rank": "S"}
        ],
        "character_growths": [made_up.make_growth_row("Ann")],
        "character_starts": [made_up.make_start_row("Ann", "Scout")],
    }


def test_draft_is_isolated_until_published_and_fails_on_write_conflict(
    spark, old_target
):
    stale_draft = Draft(spark, old_target)
    winning_draft = Draft(spark, old_target, amend=True)
    stale_draft.write("other", spark.range(1))
    winning_draft.append("earlier", spark.range(3, 5))
    assert Database(spark, old_target).read("earlier").count() == 3
    database = winning_draft.publish()
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert rows_of(Database(spark, old_target).read("earlier")) == [
        (n,) for n in range(5)
    ]
    assert database.unused_folders() == stale_draft.folders("other")


def test_appended_folders_are_compacted_without_data_loss(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("musterbook.sources.database.MERGE_PERIOD", 3)
    folder_counts = []
    for batch_id in range(10):
        draft = Draft(spark, tmp_path, amend=True)
        draft.append("log", spark.range(batch_id, batch_id + 1, numPartitions=1))
        folder_counts.append(len(draft.publish().folders("log")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert rows_of(Database(spark, tmp_path).read("log")) == [(n,) for n in range(10)]


@pytest.fixture(scope="module")
def fourteen_csv_tables(spark, small_data, tmp_path_factory) -> str:
    """Write the sample tables and delivered files to a CSV-only folder and return its path."""
    folder = tmp_path_factory.mktemp("fourteen")
    for table in set(datasets.FULL.tables).difference(datasets.DELIVERED_TABLES):
        df = read_declared(spark, small_data, table)
        flag_casts = {
            name: df[name].cast("int")
            for name, dtype in df.dtypes
            if dtype == "boolean"
        }
        sorted_df = (
            df.withColumns(flag_casts).coalesce(1).sortWithinPartitions(df.columns[0])
        )
        write_csv(sorted_df.drop("row_id"), folder / table.name, null_text="")
    file_rows = read_table(spark, small_data, "csv_files").collect()
    contents = {f"{f.kind}/{f.file_id:09}.csv": f.content or "" for f in file_rows}
    return write_files(folder, contents)


def test_valid_rows_are_not_sorted_or_shuffled_when_duplicates_are_few(
    spark, small_data
):
    table = datasets.CHARACTER_ROSTER
    df = read_declared(spark, small_data, table)
    parent_dfs = read_parent_tables(spark, small_data, table)
    plan = physical_plan(split_valid_invalid(df, table, parent_dfs)[0])
    assert "Sort" not in plan and "hashpartitioning" not in plan


def test_invalid_and_duplicate_rows_are_found_in_single_scan(spark, small_data):
    table = datasets.CHARACTER_ROSTER
    df = read_declared(spark, small_data, table)
    parent_dfs = read_parent_tables(spark, small_data, table)
    plan_lines = physical_plan(
        split_valid_invalid(df, table, parent_dfs)[1]
    ).splitlines()
    assert (
        sum(
            line.startswith("ReadSchema") and "english_name" in line
            for line in plan_lines
        )
        == 1
    )


def test_invalid_rows_are_not_shuffled_when_duplicates_exceed_broadcast_threshold(
    spark, small_data
):
    table = datasets.CHARACTER_ROSTER
    df = read_declared(spark, small_data, table)
    parent_dfs = read_parent_tables(spark, small_data, table)
    with temporary_settings(spark, NO_BROADCAST):
        plan_nodes = physical_plan(split_valid_invalid(df, table, parent_dfs)[1]).split(
            "\n\n"
        )
    shuffles = [node for node in plan_nodes if "hashpartitioning" in node]
    assert shuffles and not any("rule_name" in node for node in shuffles)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_row_is_rejected_once_and_field_errors_take_precedence_over_duplicates(
    spark, settings
):
    table = Table("scores", (text("name"), integer("score")), key=("name",))
    valid_rows = [(2, "Ann", 5), (7, "Bo", 1), (7, "Bo", 1)]
    rejected_rows = [
        (1, "Ann", None, "required", "score", "score has no value"),
        (3, "Ann", 6, "key", "name", "an earlier row has the same name"),
        (4, "Ann", None, "required", "score", "score has no value"),
        (5, None, 1, "required", "name", "name has no value"),
        (5, None, 1, "required", "name", "name has no value"),
        (6, "", 1, "required", "name", "name has no value"),
    ]
    input_rows = [*valid_rows, *(row[:3] for row in rejected_rows)]
    df = create_small_df(spark, input_rows, "row_id bigint, name string, score int")
    with temporary_settings(spark, settings):
        assert [*map(rows_of, split_valid_invalid(df, table, {}))] == [
            valid_rows,
            rejected_rows,
        ]
        assert [*map(rows_of, split_valid_invalid(df.limit(0), table, {}))] == [[], []]


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_dry_run_writes_all_violations_and_counts(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    report_df = rule_checks.roster_violation_report(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        report_df.drop("message"), data_dir, rule_checks_sql.ROSTER_RULE_VIOLATIONS
    )
    assert report_df.filter("coalesce(message, '') = ''").isEmpty()
    counts_df = (
        Database(spark, tmp_path).read("violation_counts").filter("violating_rows > 0")
    )
    assert rows_of(counts_df) == rows_of(
        report_df.groupBy("table_name", "rule_name").count()
    )


def test_batch_merge_is_idempotent(spark, awkward_data, tmp_path):
    corrections.poll_corrections_merge(spark, awkward_data, str(tmp_path))
    rows_before = rows_of(corrections.standing_votes(Database(spark, tmp_path)))
    database = corrections.merge_reports(
        read_table(spark, awkward_data, "poll_votes"), str(tmp_path)
    )
    assert rows_of(corrections.standing_votes(database)) == rows_before
    assert database.read("last_merge").isEmpty()


def test_small_merges_do_not_rewrite_base_table_until_compaction(spark, tmp_path):
    def merge_and_verify(votes: int, char_ids: range) -> Database:
        rows = [
            (100 * votes + n, 1, str(n), "G", votes, made_up.BASE_TIMESTAMP)
            for n in char_ids
        ]
        expected.update(dict.fromkeys(map(str, char_ids), votes))
        reports_df = create_small_df(spark, rows, RAW_SCHEMAS["poll_votes"])
        database = corrections.merge_reports(reports_df, str(tmp_path))
        current_df = corrections.standing_votes(database).select("char_id", "votes")
        assert rows_of(current_df) == sorted(expected.items())
        return database

    expected = {}
    base_folders = merge_and_verify(1, range(50)).folders("settled_votes")
    merge_and_verify(2, range(48, 50))
    assert merge_and_verify(3, range(49, 51)).folders("settled_votes") == base_folders
    assert "recent_votes" not in merge_and_verify(4, range(5))


def test_jdbc_write_is_lossless_idempotent_and_enforces_constraints(spark):
    names = [name for name in made_up.EDGE_CASE_NAMES if 0 < len(name) <= 64]
    votes = sorted((1, name, "G", 5) for name in names)
    gender = sorted((name, "G", True, False) for name in names)

    def write_poll_tables(connection, vote_rows, gender_rows):
        dfs_by_table = {
            table.name: create_small_df(spark, rows, table.schema)
            for table, rows in zip(datasets.POLL.tables, (vote_rows, gender_rows))
        }
        jdbc.deliver(spark, datasets.POLL, dfs_by_table, connection, rows_per_chunk=10)

    with jdbc.in_process_database(spark) as connection:
        write_poll_tables(connection, votes[:1], [])
        # Duplicate every row to simulate each task being retried after it commits.
        write_poll_tables(connection, votes * 2, gender * 2)
        with pytest.raises(Py4JJavaError, match="foreign key"):
            write_poll_tables(connection, votes, [("a ", "G", True, False)])
        with pytest.raises(Py4JJavaError, match="duplicate key"):
            write_poll_tables(connection, [*votes, (2, "a", "G", 6)], [])
        assert rows_of(jdbc.read_jdbc_table(spark, datasets.VOTES, connection)) == votes
        assert (
            rows_of(jdbc.read_jdbc_table(spark, datasets.GENDER, connection)) == gender
        )


def test_jdbc_read_is_evenly_partitioned_despite_key_skew(spark):
    rows = [(1, "Ann" if n % 3 else f"{n:03}", f"{n:03}", 5) for n in range(400)]
    dfs_by_table = {"votes": create_small_df(spark, rows, datasets.VOTES.schema)}
    with jdbc.in_process_database(spark) as connection:
        jdbc.deliver(
            spark, Dataset("votes", (datasets.VOTES,)), dfs_by_table, connection
        )
        actual_df = jdbc.read_jdbc_table(spark, datasets.VOTES, connection)
        assert rows_of(actual_df) == sorted(rows)
        assert largest_partition_share(actual_df) == 1 / connection.max_connections
