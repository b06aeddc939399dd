"""Run entry points in a Spark application whose Python workers can't import this library."""

import os
import subprocess
import sys
from pathlib import Path

_PROLOGUE = """
import importlib.util, sys
sys.path.insert(0, {root!r})
from pyspark.sql import functions as F
from tillworks.session import build_session

spark = build_session("bare", {{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
is_installed = F.udf(lambda: importlib.util.find_spec("tillworks") is not None, "boolean")
assert not spark.range(1).select(is_installed()).first()[0], "the workers do have the library"
"""


def run_without_pythonpath(working_dir: Path, script: str) -> None:
    """Run ``script`` in a subprocess from ``working_dir``, with a ``spark`` session defined and ``PYTHONPATH`` unset."""
    program = _PROLOGUE.format(root=str(Path(__file__).resolve().parents[1])) + script
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        [sys.executable, "-c", program],
        cwd=working_dir,
        env=environment,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert result.returncode == 0, result.stderr[-3000:]
