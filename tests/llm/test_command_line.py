"""Tests for the command-line interface of the corpus jobs."""

import pytest

from panelspark import cli
from panelspark.llm.__main__ import JOBS, main


@pytest.mark.parametrize("job", JOBS)
def test_help_shows_job_docstring(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__, "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_passes_options_to_job_and_writes_output(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    main(
        [
            "embedding_neighbours",
            small_dir,
            "--k",
            "3",
            "--query-step",
            "100",
            "--output",
            str(tmp_path),
        ]
    )
    rows = spark.read.parquet(str(tmp_path / "embedding_neighbours")).collect()
    assert {row.query_id % 100 for row in rows} == {0} and {
        row.rank for row in rows
    } == {1, 2, 3}
