"""Test the command-line interface for the corpus jobs."""

import subprocess
import sys

import pyarrow.parquet as pq
from pyspark import cloudpickle

from meterhouse.llm.cli import JOBS, main
from meterhouse.llm.main_text import Page
from tests.llm.support import document_table, prose


def test_job_writes_full_output_and_refuses_to_overwrite(spark, tmp_path, capsys):
    pq.write_table(
        document_table([prose(1), "too short"]), tmp_path / "documents.parquet"
    )
    arguments = [
        "quality-rules",
        "--corpus",
        str(tmp_path),
        "--to",
        str(tmp_path / "verdicts"),
    ]
    assert [main(argv=arguments) for _ in range(2)] == [0, 1]
    assert pq.read_table(tmp_path / "verdicts")["kept"].to_pylist() == [True, False]
    assert "already exists" in capsys.readouterr().err and len(JOBS) == 10


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys; print(pickle.load(sys.stdin.buffer)('<p>hi').main_text())"
    )
    command = [sys.executable, "-I", "-c", script]
    assert (
        subprocess.check_output(command, input=cloudpickle.dumps(Page), cwd=tmp_path)
        == b"hi\n"
    )
