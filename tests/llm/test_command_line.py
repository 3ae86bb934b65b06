"""Tests for the corpus operators' command-line interface."""

from musterbook.llm import queries
from musterbook.llm.__main__ import main
from tests.support import rows_of


def test_job_writes_result_to_parquet(spark, small_data, tmp_path):
    output_path = str(tmp_path / "mix")
    main(["source_mix", small_data, output_path])
    assert rows_of(spark.read.parquet(output_path)) == rows_of(
        queries.source_mix(spark, small_data)
    )
