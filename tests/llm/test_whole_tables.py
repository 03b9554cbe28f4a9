"""Every job over whole tables, run from a folder where Python workers cannot import the package."""

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.ui.showConsoleProgress", "false").getOrCreate())
import corpus_pipeline
from consent_analytics.llm import queries
jobs = [queries.corpus_token_totals, queries.page_url_verdicts, queries.document_shards, queries.document_quality,
        queries.embedding_neighbours, queries.document_language, queries.document_duplicate_classes,
        queries.benchmark_contamination, queries.document_tokens, queries.document_personal_data,
        queries.whitened_embeddings, queries.document_fingerprint_components, corpus_pipeline.run]
for job in jobs:
    print("ROWS", job.__name__, len(job(spark, {data!r}).collect()))
spark.stop()
"""


def test_jobs_run_where_workers_cannot_import_the_package(spark, data_root):
    data = os.path.join(data_root, "odd")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=REPO, data=data)], cwd=tempfile.mkdtemp(prefix="elsewhere-"), env=env,
        capture_output=True, text=True, timeout=900,
    )
    rows = dict(line.split()[1:] for line in done.stdout.splitlines() if line.startswith("ROWS"))
    assert done.returncode == 0, done.stderr[-2000:]
    documents = spark.read.parquet(f"{data}/documents.parquet").count()
    whole = [name for name in rows if name.startswith(("document_", "benchmark_"))]
    assert len(rows) == 13 and len(whole) == 8 and all(int(rows[name]) == documents for name in whole)
    assert 0 < int(rows["run"]) < documents
