"""Tests that operators running Python on executors work without the library installed there."""

import subprocess
import sys
from pathlib import Path

import ordermart

JOB_SCRIPT = """
import sys

library, corpus = sys.argv[1:]
sys.path.insert(0, library)

from ordermart.llm import queries
from ordermart.session import build_session

spark = build_session("local[2]", {"spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1"})
for query in (
    queries.benchmark_contamination,
    queries.main_text,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.pseudonymized_texts,
):
    assert query(spark, corpus).collect(), query
"""


def test_queries_run_without_library_on_executors(data_root, tmp_path):
    # Workers search their working directory first, so this stub shadows the library even if it is installed.
    (tmp_path / "ordermart.py").write_text(
        "raise ImportError('the library is not on this executor')"
    )
    command = [
        sys.executable,
        "-c",
        JOB_SCRIPT,
        Path(ordermart.__file__).parents[1],
        data_root / "sf0.001",
    ]
    job = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=600
    )
    assert job.returncode == 0, job.stderr[-2000:]
