import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import halfstar
from halfstar.cli import build_parser, find_jobs
from halfstar.plans import holdouts


def test_every_job_has_a_help_page(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in find_jobs())
    for name in find_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--result" in capsys.readouterr().out


def test_option_types_and_defaults_match_job_signature():
    options = build_parser().parse_args(
        "stratified_split --data-dir d --fraction 0.2".split()
    )
    assert options.job is holdouts.stratified_split
    assert (options.fraction, options.seed, options.out_dir) == (0.2, 1, None)


def test_run_writes_result_and_cleans_up_intermediate_tables(small_dir, tmp_path):
    command = [
        sys.executable,
        "-m",
        "halfstar",
        "popularity_deciles",
        "--data-dir",
        small_dir,
        "--result",
        f"{tmp_path}/result",
        "--conf",
        f"spark.checkpoint.dir={tmp_path}/shared",
    ]
    repo_root = Path(halfstar.__file__).parents[1]
    process = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, timeout=300
    )
    assert process.returncode == 0, process.stderr
    assert "mean_rating" in process.stdout
    assert pq.read_table(tmp_path / "result").num_rows == 20
    assert (tmp_path / "shared").exists() and not list(
        tmp_path.glob("shared/**/*.parquet")
    )
