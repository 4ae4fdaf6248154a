"""The package reaches executors by value: a job run from another folder, with
the package only on the driver's path, still decodes images on the workers."""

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
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
from tessera.plans import uploads
rows = uploads.png_decode_report(spark, {tables!r}).collect()
print("TOTAL", sum(r.n for r in rows))
spark.stop()
"""


def test_job_runs_without_package_on_worker_path(odd):
    import pyarrow.parquet as pq

    expected = len(set(pq.read_table(f"{odd}/png_images.parquet").column("image_id").to_pylist()))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    with tempfile.TemporaryDirectory() as cwd:
        out = subprocess.run(
            [sys.executable, "-c", SCRIPT.format(repo=REPO, tables=odd)],
            cwd=cwd, env=env, capture_output=True, text=True, timeout=600,
        )
    assert out.returncode == 0, out.stderr[-2000:]
    assert f"TOTAL {expected}" in out.stdout
