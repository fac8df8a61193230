"""Tests for resuming an interrupted pipeline from its stage checkpoints."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import isnull, raise_error

from tallywell.llm.stages import resume_stages
from tests.llm.corpus import documents
from tests.support import assert_rows_match


def filter_long_documents(spark, docs, folder):
    return docs.filter("length(text) > 1")


def fail_while_writing(spark, docs, folder):
    return docs.filter(isnull(raise_error("stopped on purpose")))


@pytest.fixture
def folder(spark, tmp_path):
    docs = documents(spark, [(1, "a"), (2, "bb"), (3, None)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_resume_reruns_only_incomplete_stage(spark, folder, tmp_path):
    work_dir = str(tmp_path / "work")
    with pytest.raises(Exception, match="stopped on purpose"):
        resume_stages(
            spark,
            [("one", filter_long_documents), ("two", fail_while_writing)],
            folder,
            work_dir,
        )
    result_df = resume_stages(
        spark,
        [("one", fail_while_writing), ("two", filter_long_documents)],
        folder,
        work_dir,
    )
    assert_rows_match(result_df.select("doc_id"), [(2,)])
    stage_metadata = json.loads((tmp_path / "work" / "one.json").read_text())
    assert (stage_metadata["rows_in"], stage_metadata["rows_out"]) == (3, 1)


def test_resume_rejects_checkpoints_from_different_input(spark, folder, tmp_path):
    stages = [
        ("none", lambda spark, docs, folder: docs.filter("false")),
        ("long", filter_long_documents),
    ]
    assert resume_stages(spark, stages, folder, str(tmp_path / "work")).isEmpty()
    with pytest.raises(ValueError, match="was made from"):
        resume_stages(spark, stages, f"{folder}/other", str(tmp_path / "work"))
