"""Run each job that has reference SQL through the CLI and compare its output with the query result."""

from __future__ import annotations

import duckdb
import pytest

from ordertrail.expected import get_expected_sql
from ordertrail.llm.__main__ import main
from ordertrail.llm.jobs import JOBS
from tests.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_expected_sql(job)]
)
def test_job_output_matches_sql_on_sample_corpus(spark, data_root, tmp_path, name):
    data_dir = data_root / "sf0.01"
    output_path = str(tmp_path / "result")
    main([name, "--data-dir", str(data_dir), "--output", output_path])
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.execute(get_expected_sql(JOBS[name])).fetchall()
    assert_same_rows(collect_rows(spark.read.parquet(output_path)), expected)
