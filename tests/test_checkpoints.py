"""Jobs run in a local session that names no checkpoint folder, from any working directory."""

import os
import subprocess
import sys
import tempfile
import textwrap


def test_local_session_without_checkpoint_folder():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {repo!r})
        from pyspark.sql import SparkSession
        from shoplens.plans import analyses, intake
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.shuffle.partitions", "4").getOrCreate())
        assert spark.sparkContext.getCheckpointDir() is None
        n = analyses.co_purchase_pairs(spark, {data!r}).count()
        assert spark.sparkContext.getCheckpointDir() is not None
        assert intake.manifest_reconciliation(spark, {data!r}).count() > 0
        print("rows", n)
    """)
    # An empty configuration folder keeps any site-wide default checkpoint folder out.
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp())
    # A foreign working directory: Python workers must not need the package on their path.
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=600, env=env,
                          cwd=tempfile.mkdtemp())
    assert done.returncode == 0, done.stderr[-2000:]
    assert "rows" in done.stdout
