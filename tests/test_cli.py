"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import os

import pytest

from ludex.__main__ import _job_names, main


def test_lists_jobs_but_not_building_blocks(capsys):
    names = _job_names()
    assert "clean_catalog" in names and "refresh_all_marts" in names and "streaming_free_vs_paid" in names
    assert not any(n.endswith("_plan") for n in names) and "all_cleaned_rows" not in names
    assert main(["--list"]) == 0
    assert "reviews_by_genre" in capsys.readouterr().out.split()


def test_runs_a_job(spark, data_root, capsys):
    assert main(["price_histogram", os.path.join(data_root, "sf0.001"), "--show", "3"]) == 0
    assert "bucket_low" in capsys.readouterr().out


def test_job_parameters(spark, data_root, capsys):
    tables_dir = os.path.join(data_root, "sf0.001")
    assert main(["search_games", tables_dir, "--set", "limit=1", "--set", "max_price=5"]) == 0
    assert len([line for line in capsys.readouterr().out.splitlines() if line.startswith("|")]) == 2
    for wrong in ("price=5", "limit=few"):
        with pytest.raises(SystemExit):
            main(["search_games", tables_dir, "--set", wrong])
