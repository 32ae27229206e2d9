"""Test the command-line interface."""

import pytest

from cityshade.cli import build_parser, find_jobs, main


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in find_jobs())


def test_job_writes_to_output_dir_and_prints_result(spark, sample, tmp_path, capsys):
    main(["cooling_space_counts", sample.folder, "--output-dir", str(tmp_path)])
    assert "75020" in capsys.readouterr().out
    assert (tmp_path / "processed/processed_cooling_spaces.csv").exists()


def test_passes_options_to_job_and_saves_result(spark, sample, tmp_path):
    main(
        [
            "tree_audit_sample",
            sample.folder,
            "--size",
            "2",
            "--seed",
            "5",
            "--save",
            str(tmp_path / "drawn"),
        ]
    )
    assert {
        row.draw_no for row in spark.read.parquet(str(tmp_path / "drawn")).collect()
    } == {1, 2}


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["no_such_job", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err
