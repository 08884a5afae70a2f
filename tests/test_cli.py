"""The command-line job runner: results print, and the quality gate fails the run."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from frostline.plans import jobs, store
from tests.conftest import data_root

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(job: str, tables: str) -> subprocess.CompletedProcess:
    env = {**os.environ, "PYTHONPATH": REPO}
    return subprocess.run(
        [sys.executable, "-m", "frostline.plans.jobs", job, "--tables", tables, "--master", "local[2]"],
        capture_output=True,
        text=True,
        timeout=600,
        env=env,
        cwd=REPO,
    )


@pytest.mark.parametrize("job", ["executive_summary"])
def test_report_job_prints_its_result(job):
    done = run(job, os.path.join(data_root(), "sf0.001"))
    assert done.returncode == 0, done.stderr[-2000:]
    assert "total_shipments" in done.stdout


def test_quality_gate_job_fails_on_dirty_tables():
    done = run("quality_gate", os.path.join(data_root(), "sf0.001"))
    assert done.returncode != 0
    assert "One or more structural data-quality checks failed" in done.stderr


def test_writing_job_uses_out_as_its_location(tmp_path):
    out = tmp_path / "layout"
    done = subprocess.run(
        [sys.executable, "-m", "frostline.plans.jobs", "layout_open_shipments", "--tables",
         os.path.join(data_root(), "sf0.001"), "--out", str(out), "--master", "local[2]"],
        capture_output=True, text=True, timeout=600, env={**os.environ, "PYTHONPATH": REPO}, cwd=REPO,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert (out / "layout_open_shipments.parquet" / "_SUCCESS").exists()


def test_jobs_take_their_parameters(spark, tmp_path, capsys):
    tables = os.path.join(data_root(), "sf0.001")
    jobs.main(["receivables_aging", "--tables", tables, "--as-of", "2020-01-01"])
    assert "DAYS" not in capsys.readouterr().out
    jobs.main(["receivables_aging", "--tables", tables])
    assert "DAYS" in capsys.readouterr().out
    jobs.main(["customer_performance", "--tables", tables, "--limit", "2", "--out", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 2
    with pytest.raises(SystemExit):
        jobs.main(["table_row_counts", "--tables", tables, "--limit", "2"])


def test_a_named_snapshot_is_restored(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.001")
    name = jobs.snapshot_tables(spark, tables, str(tmp_path / "backup")).first()["snapshot_name"]
    jobs.main(["restore_snapshot", "--tables", tables, "--snapshot", f"{tmp_path}/backup/{name}", "--out", str(tmp_path / "restored")])
    restored = store.read_store(spark, str(tmp_path / "restored" / "target"))
    assert restored.shipments.count() == spark.read.parquet(f"{tables}/shipments.parquet").count()
