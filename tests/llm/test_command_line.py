import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import halfstar


def test_corpus_job_writes_result_and_cleans_up_intermediate_files(small_dir, tmp_path):
    command = [
        sys.executable,
        "-m",
        "halfstar.llm",
        "benchmark_leaks",
        "--data-dir",
        small_dir,
        "--result",
        f"{tmp_path}/result",
        "--conf",
        f"spark.checkpoint.dir={tmp_path}/shared",
    ]
    env = os.environ | {"PYTHONPATH": str(Path(halfstar.__file__).parents[1])}
    process = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, timeout=300
    )
    assert process.returncode == 0, process.stderr
    assert pq.read_table(tmp_path / "result").num_rows > 0
    assert not list(tmp_path.glob("shared/**/*.parquet"))
