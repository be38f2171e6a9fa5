"""Tests for the CLI, in the current session and across processes."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

import orderloom


@pytest.fixture
def landed(data_root):
    return ["--input", str(data_root / "sf0.001")]


@pytest.fixture
def target(database):
    return ["--database", database.name, "--location", database.folder.path]


def test_backfill_resumes_in_new_process(landed, tmp_path):
    period_args = [
        "--start",
        "2025-06-01",
        "--end",
        "2025-06-05",
        "--window-hours",
        "36",
    ]
    command = [
        sys.executable,
        "-m",
        "orderloom",
        "sales-backfill",
        "--location",
        "retail",
    ]
    environment = {**os.environ, "PYTHONPATH": str(Path(orderloom.__file__).parents[1])}

    def run_backfill(*options):
        arguments = [*command, *landed, *period_args, *options]
        result = subprocess.run(
            arguments, cwd=tmp_path, env=environment, capture_output=True
        )
        assert result.returncode == 0, result.stderr.decode()[-2000:]
        counts = json.loads(result.stdout)
        return counts["skipped_windows"], counts["loaded_windows"]

    assert run_backfill("--max-windows", "1") == (0, 1)
    assert run_backfill() == (1, 2)
