"""The command-line runner lists the jobs and runs one of them."""

from __future__ import annotations

import os
import subprocess
import sys

from catalog_engine.__main__ import jobs

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_jobs_are_plan_functions():
    found = jobs()
    assert {"clean_catalog", "recommend_for_watch_lists", "access_decisions", "backup_differential"} <= set(found)
    assert "star_tables" not in found


def test_runs_a_job(data_root, tmp_path):
    out = tmp_path / "status_shares"
    env = dict(os.environ, PYTHONPATH=ROOT)
    done = subprocess.run([sys.executable, "-m", "catalog_engine", "status_shares", os.path.join(data_root, "sf0.001"),
                           "--master", "local[2]", "--show", "0", "--write", str(out)],
                          cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
