"""The command-line runner runs a job and writes its result."""

import os
import subprocess
import sys

import pyarrow.parquet as pq


def test_runner_writes_a_job_result(sf0001, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = tmp_path / "freshness"
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "trendlens", "source_freshness", sf0001, "--as-of", "2026-11-16T00:00:00Z",
         "--output", str(out), "--master", "local[2]"],
        capture_output=True, text=True, timeout=300, cwd=tmp_path, env=env,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(str(out)).to_pydict()
    assert sorted(table["source"]) == ["click_out", "saved", "search_area_history", "search_history"]
    assert set(table["status"]) <= {"pass", "warn", "error"}
