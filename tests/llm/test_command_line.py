"""Tests for running a corpus query from the command line."""

import pytest

from barflow.llm.__main__ import main


@pytest.mark.parametrize(
    ("query", "count"), [("document_fingerprints", 1000), ("chat_transcripts", 100)]
)
def test_runs_query_by_name_and_writes_all_rows(
    spark, data_dir, tmp_path, query, count
):
    main([query, "--inputs", data_dir, "--output", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == count
