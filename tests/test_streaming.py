"""Batch boundaries, arrival order, stops and replays do not change a streaming job's result."""

import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import create_autospec

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from musterbook.plans import corrections, csv_checks
from musterbook.sources import files
from musterbook.sources.database import Database, Draft
from musterbook.sources.tables import read_table, table_path
from musterbook.streaming import poll, reclasses, requests, results_sql, runner
from musterbook.streaming.runner import Pace
from musterbook.workspace import get_shared_folder
from tests import made_up
from tests.support import assert_matches_sql, rows_of, write_files

JOBS = {
    poll.stream_csv_ingest: ["csv_files"],
    poll.stream_poll_standings: ["poll_votes"],
    poll.stream_poll_gender_join: ["poll_votes", "poll_gender"],
    reclasses.stream_reclass_validation: ["reclasses"],
    reclasses.stream_weapon_coverage: ["reclasses"],
    requests.stream_levelup_scoring: ["levelup_requests"],
    requests.stream_request_windows: ["levelup_requests"],
}


def write_stream_file(data_dir: Path, name: str, rows: list[dict], number: int) -> None:
    folder = Path(table_path(data_dir, name))
    folder.mkdir(parents=True, exist_ok=True)
    # The file gets a visible name only once it is whole.
    pq.write_table(made_up.make_arrow_table(name, rows), folder / "_arriving")
    (folder / "_arriving").rename(folder / f"{number}.parquet")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_job_survives_stops_on_both_sides_of_a_release(
    spark, monkeypatch, tmp_path, job
):
    data_dir = tmp_path / "data"
    target = str(tmp_path / "target")
    tables = made_up.generate_edge_case_tables(seed=21)
    for name, rows in tables.items():
        random.Random(1).shuffle(rows)
        parts = [rows[0::3], rows[1::3]] if name in JOBS[job] else [rows]
        for number, part in enumerate(parts):
            write_stream_file(data_dir, name, part, number)

    publish = Draft.publish
    stops = iter(["after", "before"])

    def publish_or_stop(draft: Draft) -> Database:
        stop = next(stops, None)
        database = publish(draft) if stop != "before" else None
        if stop:
            raise RuntimeError(f"stopped {stop} the release")
        return database

    monkeypatch.setattr(Draft, "publish", publish_or_stop)
    one_file_at_a_time = Pace(files_per_batch=1)
    for stop in ("after", "before"):
        with pytest.raises(StreamingQueryException, match=f"stopped {stop}"):
            job(spark, str(data_dir), target, one_file_at_a_time)
        assert Database(spark, target).number == 1

    for name in JOBS[job]:
        write_stream_file(data_dir, name, tables[name][2::3], 2)
    result = job(spark, str(data_dir), target, one_file_at_a_time)
    assert Database(spark, target).number == 3
    assert_matches_sql(
        result, str(data_dir), getattr(results_sql, job.__name__.upper())
    )


def report(row_id: int, name: str | None, hour: int | None) -> dict:
    when = (
        None
        if hour is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hour)
    )
    return {"row_id": row_id, "char_id": name, "game": "G", "reported_at": when}


def test_matching_counts_no_batch_and_probes_each_side_once(
    spark, monkeypatch, tmp_path
):
    for number in range(2):
        for feed in JOBS[poll.stream_poll_gender_join]:
            write_stream_file(tmp_path, feed, [report(number, "Ann", number)], number)
    frame = type(spark.range(0))
    for action in ("count", "sample"):
        real = getattr(frame, action)
        monkeypatch.setattr(frame, action, create_autospec(real, side_effect=real))
    matches = poll.stream_poll_gender_join(
        spark, str(tmp_path), pace=Pace(files_per_batch=1)
    )
    assert [row[:2] for row in rows_of(matches)] == [(0, 0), (0, 1), (1, 0), (1, 1)]
    # The first batch has two sides, and the second also the earlier reports of both.
    assert (frame.count.call_count, frame.sample.call_count) == (0, 2 + 4)


def test_matching_keeps_repeats_and_skips_later_batches_without_usable_reports(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    target = str(tmp_path / "target")
    unusable = [report(8, None, 0), report(9, "Ann", None)]
    batches = [
        ([], []),
        ([report(1, "Ann", 0)] * 2, [report(1, "", 0), *unusable]),
        (unusable, unusable),
        ([report(2, "", -72)], [report(2, "Ann", 72), report(3, "Ann", 73)]),
    ]
    for number, (votes, gender) in enumerate(batches):
        write_stream_file(data_dir, "poll_votes", votes, number)
        write_stream_file(data_dir, "poll_gender", gender, number)
        for path in data_dir.rglob(f"{number}.parquet"):
            os.utime(path, (number + 1, number + 1))
    matches = poll.stream_poll_gender_join(
        spark, str(data_dir), target, Pace(files_per_batch=1)
    )
    assert [row[:3] for row in rows_of(matches)] == [
        (1, 2, "Ann"),
        (1, 2, "Ann"),
        (2, 1, ""),
    ]
    assert Database(spark, target).number == 3


def test_a_paced_job_picks_up_files_until_it_is_stopped(spark, tmp_path):
    data_dir = tmp_path / "data"
    target = str(tmp_path / "target")
    reports = made_up.generate_edge_case_tables(seed=22)["poll_votes"]
    write_stream_file(data_dir, "poll_votes", reports[5:], 0)
    with ThreadPoolExecutor(1) as pool:
        pace = Pace(interval="1 second")
        running = pool.submit(
            poll.stream_poll_standings, spark, str(data_dir), target, pace
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_stream_file(data_dir, "poll_votes", reports[:5], 1)
            while query.isActive and Database(spark, target).number < 2:
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(
        running.result(), str(data_dir), results_sql.STREAM_POLL_STANDINGS
    )


def test_ingest_accounts_for_every_record_and_file(spark, awkward_data, tmp_path):
    loaded = poll.stream_csv_ingest(spark, awkward_data, str(tmp_path)).count()
    quarantine = Database(spark, tmp_path).read("quarantine")
    records = csv_checks.csv_typed_ingest(spark, awkward_data).filter("kind = 'votes'")
    assert loaded + quarantine.filter("record_no > 0").count() == records.count()
    assert not quarantine.filter("rule_name = 'unusable_file'").isEmpty()


def test_a_cluster_keeps_its_state_on_disk(spark, monkeypatch, awkward_data, tmp_path):
    monkeypatch.setattr(runner, "runs_in_one_process", lambda session: False)
    result = requests.stream_request_windows(spark, awkward_data, str(tmp_path))
    assert_matches_sql(result, awkward_data, results_sql.STREAM_REQUEST_WINDOWS)
    assert "RocksDB" in (tmp_path / "progress" / "offsets" / "0").read_text()


def test_tables_and_progress_that_do_not_belong_together_are_refused(spark, tmp_path):
    data_dir = tmp_path / "data"
    asked = made_up.generate_edge_case_tables(seed=23)["levelup_requests"]

    def run(target: str):
        return requests.stream_request_windows(
            spark, str(data_dir), str(tmp_path / target)
        )

    write_stream_file(data_dir, "levelup_requests", asked[:50], 0)
    run("own")
    shutil.copytree(tmp_path / "own", tmp_path / "earlier")
    write_stream_file(data_dir, "levelup_requests", asked[50:], 1)
    run("own")
    run("foreign")
    for tables, progress in [
        ("own", None),
        ("own", "foreign"),
        ("own", "earlier"),
        (None, "own"),
    ]:
        mixed = tmp_path / f"{tables}-{progress}"
        if tables:
            shutil.copytree(
                tmp_path / tables, mixed, ignore=shutil.ignore_patterns("progress")
            )
        if progress:
            shutil.copytree(tmp_path / progress / "progress", mixed / "progress")
        with pytest.raises(runner.ProgressMismatch):
            run(mixed.name)
        assert Database(spark, mixed).number == (2 if tables else 0)


@pytest.mark.parametrize("job", [poll.stream_poll_standings, poll.stream_csv_ingest])
def test_a_wrong_source_raises_and_publishes_nothing(spark, tmp_path, job):
    source = write_files(
        tmp_path / "source", {"votes.csv": "ranking,char_id,game,votes\n"}
    )
    with pytest.raises(FileNotFoundError, match="only Parquet tables"):
        job(spark, source, str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()


def test_a_backlog_is_worked_off_in_small_batches_that_leave_few_folders(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    target = tmp_path / "target"
    shared = Path(files.absolute_path(spark, get_shared_folder(spark)))
    lookups = {*shared.rglob("lookup-*")}
    reports = made_up.generate_edge_case_tables(seed=24)["poll_votes"]
    for number in range(5):
        write_stream_file(data_dir, "poll_votes", reports[number::5], number)
    pace = Pace.parse("bytes_per_batch=1, keep_releases=1")
    standings = poll.stream_poll_standings(spark, str(data_dir), str(target), pace)
    assert_matches_sql(standings, str(data_dir), results_sql.STREAM_POLL_STANDINGS)
    database = Database(spark, target)
    assert database.number == 5 and database.unused_folders() == []
    assert {*shared.rglob("lookup-*")} == lookups


def test_a_batch_reads_only_the_partitions_of_its_games(spark, small_data, tmp_path):
    reports = read_table(spark, small_data, "poll_votes")
    database = corrections.merge_reports(reports, str(tmp_path))
    everything = corrections.standing_votes(database)
    in_game = col("game") == everything.first().game
    near = corrections.standing_votes(database, reports.filter(in_game))
    assert near.count() < everything.count() / 2
    assert rows_of(near.filter(in_game)) == rows_of(everything.filter(in_game))
