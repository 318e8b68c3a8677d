"""Tests for the corpus operators' command-line interface."""

import pytest

from reelwright.llm.__main__ import JOBS, main
from tests.support import read_table_rows


def test_job_writes_all_output_rows(spark, settings, small_sample_dir, tmp_path):
    settings({"spark.sql.session.timeZone": "UTC"})
    output_path = str(tmp_path / "out.parquet")
    main(["page_url_verdicts", "--tables", small_sample_dir, "--out", output_path])
    assert len(read_table_rows(tmp_path, "out")) == len(
        read_table_rows(small_sample_dir, "pages")
    )


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"{job.__name__}: {job.__doc__}" in help_text for job in JOBS)
