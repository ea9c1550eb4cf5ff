"""Tests for running jobs through ``python -m matchform``."""

import pytest

from matchform.__main__ import find_jobs, main


def test_job_accepts_options_and_writes_result(spark, sample_dir, tmp_path):
    main(
        [
            "latest_ten_matches",
            sample_dir,
            "--matches",
            "2",
            "--result",
            str(tmp_path / "latest"),
        ]
    )
    assert {
        row.recency for row in spark.read.parquet(str(tmp_path / "latest")).collect()
    } == {1, 2}


def test_prints_rows_when_result_path_is_omitted(spark, sample_dir, capsys):
    main(["upsets_by_rank_gap", sample_dir])
    assert "upset_rate" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(find_jobs()) <= set(capsys.readouterr().out.split())
