"""Tests for running individual operators from the command line."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tallywell.llm import queries
from tallywell.llm.__main__ import main
from tests.support import assert_rows_match, get_sample_data_dir


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    input_dir = get_sample_data_dir("sf0.001")
    output_dir = str(tmp_path / "licenses")
    args = ["license-scan", "--input", input_dir, "--output", output_dir]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    assert_rows_match(
        spark.read.parquet(output_dir), queries.license_scan(spark, input_dir).collect()
    )
