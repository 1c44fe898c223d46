"""Where jobs write tables and checkpoints: under the cluster's shared checkpoint folder.

Jobs that write results, quarantine tables or streaming progress put them under the folder
named by ``spark.checkpoint.dir`` (a shared file system on a cluster), in a subfolder per
library version, job and input folder, so runs over different inputs never overwrite each
other.
"""

import hashlib

from pyspark.sql import SparkSession

from shoplens import __version__
from shoplens.checkpoints import checkpoint_root


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (see :func:`shoplens.checkpoints.checkpoint_root`)."""
    return checkpoint_root(spark)


def job_dir(spark: SparkSession, job: str, data_dir: str, root: str | None = None) -> str:
    """``<root>/shoplens/<version>/<job>/<tag of data_dir>``: the job's folder for one input folder.

    The library version is part of the path, so ledgers and streaming checkpoints written by
    one release are never resumed by another whose tables or state may differ.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{root or shared_root(spark)}/shoplens/{__version__}/{job}/{tag}"
