"""Query plans for large inputs are correct and suited to running on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from musterbook import workspace
from musterbook.plans import (
    lookups,
    projections,
    rule_checks,
)
from musterbook.session import temporary_settings
from musterbook.sources import jdbc
from musterbook.streaming import poll
from tests.support import NO_BROADCAST, physical_plan


def test_growth_projection_prunes_other_stat_columns(spark, small_data):
    plan = physical_plan(projections.growth_projection(spark, small_data, stat="spd"))
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert (
        "base_spd" in read_schemas
        and "_lck" not in read_schemas
        and "chapter" not in read_schemas
    )
    assert "Not(EqualTo(child_file,true))" in plan
    assert "Window" not in plan and "Sort" not in plan


def test_child_file_violations_uses_one_join_and_pushes_down_child_filter(
    spark, awkward_data
):
    with temporary_settings(spark, NO_BROADCAST):
        plan = physical_plan(rule_checks.child_file_violations(spark, awkward_data))
    assert len(re.findall(r"^\(\d+\) \w+Join", plan, re.MULTILINE)) == 1
    assert "EqualTo(is_child,true)" in plan


def test_equality_filter_is_pushed_down_to_scan(spark, small_data):
    assert "EqualTo(game,Tides)" in physical_plan(
        lookups.game_reports(spark, small_data, "Tides")
    )


def test_scratch_space_deletes_staged_tables_but_retains_result(spark):
    def get_input_paths(df) -> list[Path]:
        return [Path(urlsplit(uri).path) for uri in df.inputFiles()]

    with workspace.scratch_space(spark) as retain:
        (staged_df,) = workspace.run_concurrently(
            spark, workspace.store_sized, [spark.range(3)]
        )
        retained_df = retain(staged_df)
        staged_files = get_input_paths(staged_df)
    assert retained_df.count() == 3 and not any(path.exists() for path in staged_files)


def make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    """Return a fake cluster session whose checkpoint directory has not been set yet."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, chosen=[])
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.resolve_output_folder(session, None, "job").startswith(
        "hdfs:///shared/job-"
    )
    assert session.sparkContext.chosen == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_storage():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_cluster_session({}))
    with pytest.raises(ValueError, match="jdbc.url"), jdbc.in_process_database(
        make_fake_cluster_session({})
    ):
        pass


def test_jdbc_connection_is_read_from_session_config(spark):
    # The URL and credentials are dummy values for this test.
    options = {"url": "jdbc:example://poll", "user": "clerk", "password": "made-up"}
    assert jdbc.get_configured_connection(spark) is None
    with temporary_settings(
        spark, {jdbc.SETTINGS_PREFIX + name: options[name] for name in options}
    ):
        connection = jdbc.get_configured_connection(spark)
    assert {"url": connection.url, **connection.properties} == options
    assert "made-up" not in repr(connection)
