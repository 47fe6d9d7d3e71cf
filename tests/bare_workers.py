"""Run reports in a Spark session whose Python workers cannot import the package."""

import subprocess
import sys
from pathlib import Path

_SCRIPT = """
import importlib, sys
root, tables, module, *reports = sys.argv[1:]
sys.path.insert(0, root)
from skillatlas.session import build_session
spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
for report in reports:
    assert getattr(importlib.import_module(module), report)(spark, tables).collect(), report
"""


def assert_runs_without_package_on_workers(
    working_dir: Path, data_dir: str, module: str, *reports: str
) -> None:
    """Run the reports from an empty directory, since workers can import from the working directory."""
    repo_root = str(Path(__file__).resolve().parent.parent)
    command = [
        sys.executable,
        "-c",
        _SCRIPT,
        repo_root,
        str(Path(data_dir).resolve()),
        module,
        *reports,
    ]
    result = subprocess.run(
        command, cwd=working_dir, capture_output=True, text=True, timeout=900
    )
    assert result.returncode == 0, result.stderr[-2_000:]
