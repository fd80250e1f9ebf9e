"""The command line lists the queries and runs one as a standalone job that writes Parquet."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from logweave import jobs
from tests.conftest import rows_of

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args: str) -> subprocess.CompletedProcess:
    return subprocess.run([sys.executable, "-m", "logweave", *args], cwd=REPO, capture_output=True, text=True,
                          timeout=600)


def test_list_names_batch_and_stream_queries():
    out = run_cli("list").stdout.split()
    assert "top_visitors" in out and "pagerank" in out and "stream_event_type_counts" in out


def test_run_writes_the_result(spark, sf_small):
    target = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top_visitees")
    done = run_cli("run", "top_visitees", "--input", sf_small, "--output", target, "--master", "local[2]")
    assert done.returncode == 0, done.stderr[-2000:]
    assert rows_of(spark.read.parquet(target)) == rows_of(jobs.top_visitees(spark, sf_small))
