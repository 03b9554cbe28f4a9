"""Python worker functions must not need this package installed on executors."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
from consent_analytics.runtime import read_event_archives
from consent_analytics.sources import archives
print("ROWS", archives.archive_events(read_event_archives(spark, {data!r})).count())
spark.stop()
"""


def test_archive_reader_runs_where_workers_cannot_import_the_package(data_root):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    script = SCRIPT.format(repo=REPO, data=os.path.join(data_root, "sf0.001"))
    done = subprocess.run(
        [sys.executable, "-c", script], cwd=tempfile.mkdtemp(prefix="elsewhere-"), env=env,
        capture_output=True, text=True, timeout=600,
    )
    rows = [line for line in done.stdout.splitlines() if line.startswith("ROWS")]
    assert done.returncode == 0 and rows and int(rows[0].split()[1]) > 0, done.stderr[-2000:]
