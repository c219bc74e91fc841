"""The command-line runner lists jobs and runs one."""

import os
import subprocess
import sys

from compare import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    return subprocess.run([sys.executable, "-m", "ledgerlens", *args], cwd=ROOT, capture_output=True,
                          text=True, timeout=600, check=True).stdout


def test_list_names_the_jobs():
    names = run("list").split()
    assert {"active_accounts", "load_metrics_day", "ledger_scan", "stream_period_metrics"} <= set(names)


def test_a_job_runs_and_shows_rows():
    out = run("network_tps", data_dir("sf0.001"), "--show", "2")
    assert "start_ns" in out and "total" in out
