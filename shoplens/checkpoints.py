"""Reliable checkpoints under the cluster's shared checkpoint folder.

Iterative and multi-use steps (pair mining levels, clustering inputs, incremental load
decisions) cut their lineage by writing a table under the checkpoint folder, so a lost
executor never forces a recomputation from the raw input. The folder is the one named by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, making sure the SparkContext uses it.

    A session without one gets a fresh private folder only when it runs on a local master
    (one machine, nothing to share); on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-"))
    else:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table under the checkpoint folder and read back.

    Reading the written table cuts the lineage, like ``DataFrame.checkpoint()``, but the input
    is computed once (an eager RDD checkpoint computes it for its count and again for the
    write) and is stored compressed and columnar, so later reads prune columns.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/shoplens-tables/{uuid.uuid4().hex}"
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written once under the checkpoint folder for several reads, and deleted at the end.

    What is computed from it has to be written before.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/shoplens-tables/{uuid.uuid4().hex}"
    df.write.mode("error").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        delete_folder(spark, path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has made itself in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
