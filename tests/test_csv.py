"""Test CSV reads against Python's csv module and CSV writes with round trips.

The malformed and irregularly quoted files used here are synthetic test data.
"""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from musterbook.datasets import DELIVERED_TABLES, SKILLS, VOTES
from musterbook.functions.conversion import conversion_error_code, try_cast_field
from musterbook.operators.rows import create_small_df
from musterbook.plans import csv_checks, pairings
from musterbook.schema import flag, integer
from musterbook.session import temporary_settings
from musterbook.sources import deliveries
from musterbook.sources.csv_folder import read_csv_folder
from musterbook.sources.csv_tables import scan_csv, write_csv
from musterbook.sources.database import Database
from musterbook.sources.tables import RAW_SCHEMAS
from tests.made_up import INT_MIN, EDGE_CASE_NAMES, generate_edge_case_tables
from tests.support import sort_rows, largest_partition_share, rows_of, write_files

FILES = generate_edge_case_tables(seed=11)["csv_files"]

csv.field_size_limit(10**7)


def reference_records(files: dict, table) -> list[tuple]:
    """Return sorted (file, record_no, fields...) tuples, skipping files with missing columns."""
    records = []
    for name, content in files.items():
        rows = filter(None, csv.reader(io.StringIO(content, newline="")))
        header = next(rows, [])
        if set(table.columns) <= set(header):
            for record_no, row in enumerate(rows, start=1):
                fields = dict(zip(header, row))
                records.append(
                    (name, record_no, *(fields.get(c) or None for c in table.columns))
                )
    return sort_rows(records)


def collect_records(files_df, table, file_column: str = "file_id") -> list[tuple]:
    records_df = deliveries.read_records(files_df, [table])
    return rows_of(records_df.select(file_column, "record_no", *table.columns))


def create_single_file_df(spark, kind: str, content: str):
    return create_small_df(spark, [(1, kind, None, content)], RAW_SCHEMAS["csv_files"])


@pytest.mark.parametrize("table", DELIVERED_TABLES, ids=lambda table: table.name)
def test_records_are_numbered_across_blocks(spark, monkeypatch, table):
    monkeypatch.setattr(deliveries, "RECORDS_PER_BLOCK", 7)
    files_df = create_small_df(
        spark, [file.values() for file in FILES], RAW_SCHEMAS["csv_files"]
    )
    contents = {
        f["file_id"]: f["content"] or "" for f in FILES if f["kind"] == table.name
    }
    assert collect_records(files_df, table) == reference_records(contents, table) != []


def test_parses_long_fields_and_stray_quotes_without_truncation(spark):
    long_field = '"' + 'a,""b""\n' * 100_000 + '"'
    content = (
        f'char_id,personal_skill,description\nA,6" nail,{long_field}\nB,back\\,"\\"\n'
    )
    assert collect_records(
        create_single_file_df(spark, "skills", content), SKILLS
    ) == reference_records({1: content}, SKILLS)


def test_large_file_is_parsed_across_partitions(spark):
    content = "ranking,char_id,game,votes\n" + "1,A,G,2\n" * 60_000
    records_df = deliveries.read_records(
        create_single_file_df(spark, "votes", content), [VOTES]
    )
    assert largest_partition_share(records_df) < 0.33


@pytest.mark.parametrize("max_whole_bytes", [10**6, 200])
def test_whole_file_and_split_reads_return_same_records(
    spark, tmp_path, max_whole_bytes
):
    skill_files = {
        f"skills/batch {index % 2}/{index:02}+é%.csv": file["content"] or ""
        for index, file in enumerate(FILES)
        if file["kind"] == "skills"
    }
    skill_files["skills.csv"] = (
        "char_id,personal_skill,description\r\n" + 'A,"b\n\nc",d\r\n\r\n' * 40
    )
    files_with_bom = {
        **skill_files,
        "skills.csv": "\N{BYTE ORDER MARK}" + skill_files["skills.csv"],
    }
    folder = write_files(
        tmp_path / "in box", {**files_with_bom, "notes.txt": "x", "other.csv": "a\n1\n"}
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        files_df = read_csv_folder(
            spark, folder, (), max_whole_bytes, records_per_part=9
        )
        assert collect_records(files_df, SKILLS, "file_name") == reference_records(
            skill_files, SKILLS
        )
    file_ids_and_names = rows_of(files_df.select("file_id", "file_name").distinct())
    assert file_ids_and_names == list(
        enumerate(sorted([*skill_files, "other.csv"]), start=1)
    )


def read_in_parts(spark, folder: str, max_whole_bytes: int):
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        return read_csv_folder(spark, folder, (), max_whole_bytes, records_per_part=10)


@pytest.mark.parametrize("max_whole_bytes", [10**6, 700, 0])
def test_stray_quotes_and_line_endings_parse_consistently_across_split_thresholds(
    spark, tmp_path, max_whole_bytes
):
    rng = random.Random(3)
    tokens = [*'ab,,,""\n\n\r', "\r\n", '""', '6" nail', ',"x\n\ny",']
    # The last line closes any unterminated quoted field.
    bodies = ["".join(rng.choices(tokens, k=40 * n)) + '\nz"\n' for n in range(25)]
    header = "char_id,personal_skill,description\r"
    skill_files = {
        f"skills/{index:02}.csv": header + body for index, body in enumerate(bodies)
    }
    files_df = read_in_parts(spark, write_files(tmp_path, skill_files), max_whole_bytes)
    assert collect_records(files_df, SKILLS, "file_name") == reference_records(
        skill_files, SKILLS
    )


@pytest.mark.parametrize(
    "stray, field", [('6" nail', '"two\nlines"'), ('"unclosed', "plain")]
)
def test_stray_quote_does_not_skew_file_splits(spark, tmp_path, stray, field):
    content = (
        f"char_id,personal_skill,description\nA,{stray},c\n" + f"B,b,{field}\n" * 59
    )
    folder = write_files(tmp_path, {"skills.csv": content})
    whole_df, split_df = (read_in_parts(spark, folder, limit) for limit in (10**6, 0))
    assert split_df.count() == 6
    assert collect_records(split_df, SKILLS) == collect_records(whole_df, SKILLS)
    assert [row[1] for row in collect_records(whole_df, SKILLS)] == [*range(1, 61)]


def test_scan_reports_files_with_missing_columns(spark, tmp_path):
    source_dir = write_files(
        tmp_path / "source",
        {
            "votes/a.csv": "votes,game,char_id,ranking\n5,G,A,1",
            "votes/b.csv": "Ranking,char_id,game\n1,B,G\n",
            "gender.csv": "\n",
        },
    )
    records_df = csv_checks.csv_record_scan(spark, source_dir, str(tmp_path / "report"))
    assert rows_of(records_df.select("char_id", "ranking", "votes")) == [
        ("A", "1", "5")
    ]
    report_df = Database(spark, tmp_path / "report").read("unusable_files")
    assert rows_of(report_df.select("file_name", "message")) == [
        ("gender.csv", "the file is empty"),
        ("votes/b.csv", "the header lacks ranking, votes"),
    ]


@pytest.mark.parametrize(
    "field, outcomes",
    [
        (
            integer("n"),
            {" 1": 1, "+007 ": 7, str(INT_MIN): INT_MIN, "2147483648": "out_of_range"},
        ),
        (
            integer("n"),
            dict.fromkeys(["1.0", "1e3", "1\n", "\t1", "- 1", " ", "٣"], "not_integer"),
        ),
        (
            flag("f"),
            {" 1 ": True, "0": False, "true": "not_flag", "01": "not_flag", None: None},
        ),
    ],
)
def test_string_casts_are_strict(spark, field, outcomes):
    input_df = create_small_df(spark, [(text,) for text in outcomes], "text string")
    raw_col = col("text")
    result_df = input_df.select(
        raw_col, try_cast_field(raw_col, field), conversion_error_code(raw_col, field)
    )
    assert {
        text: error_code or value for text, value, error_code in result_df.collect()
    } == outcomes


def test_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [*EDGE_CASE_NAMES, "cr\rlf\r\n", '""', ',"', '\\"', "\0", "￿", "ends in \\"]
    rows = [(str(index), text, text) for index, text in enumerate(texts)]
    labels = {"text": "Text (a.b)"}
    df = create_small_df(spark, rows, "n string, text string, last string")
    write_csv(df, tmp_path / "out [a]", labels)
    header = ["n", "Text (a.b)", "last"]
    scanned_df = scan_csv(spark, tmp_path / "out [a]", header, keep_empty_text=True)
    assert rows_of(scanned_df) == sorted(rows)


def test_nulls_round_trip_as_empty_fields(spark, tmp_path):
    df = create_small_df(
        spark, [("1", None), ("2", ""), ("3", "NULL")], "n string, text string"
    )
    write_csv(df, tmp_path / "out", null_text="")
    expected = [("1", None), ("2", None), ("3", "NULL")]
    assert rows_of(scan_csv(spark, tmp_path / "out", ["n", "text"])) == expected


def test_scan_resolves_columns_by_name_and_fails_on_missing_column(spark, tmp_path):
    folder = write_files(tmp_path, {"t.csv": "b,extra,a\n2,x,1\n\n,y,3\n\n"})
    assert rows_of(scan_csv(spark, folder, ["a", "b"])) == [("1", "2"), ("3", None)]
    with pytest.raises(ValueError, match="no column A"):
        scan_csv(spark, folder, ["A"])


@pytest.mark.parametrize("second_file", ["b,a,c\n1,2,3\n", "a,b,c\n1\n"])
def test_scan_fails_on_header_mismatch_or_missing_fields(spark, tmp_path, second_file):
    folder = write_files(tmp_path, {"1.csv": "a,b,c\n1,2,3\n", "2.csv": second_file})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_csv(spark, folder, ["a", "b"]).collect()


def test_export_is_sorted_and_overwrites_previous_output(
    spark, small_data, awkward_data, tmp_path
):
    output_dir = str(tmp_path / "exp [a]")
    pairings.poll_pairing_export(spark, small_data, output_dir)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        returned_rows = rows_of(
            pairings.poll_pairing_export(spark, awkward_data, output_dir)
        )
    part_files, records = (
        sorted(Path(output_dir, "exports", "pairs_csv").glob("*.csv")),
        [],
    )
    for part_file in part_files:
        header, *rows = csv.reader(
            io.StringIO(part_file.read_bytes().decode(), newline="")
        )
        assert header == list(pairings.PAIR_LABELS.values())
        records += [(int(rank), *names) for rank, *names in rows]
    assert len(part_files) > 1
    assert records == returned_rows
    assert [record[0] for record in records] == list(range(1, len(records) + 1))
