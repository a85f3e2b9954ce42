"""Where jobs keep the tables they write when the caller gives no location.

Written tables go under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session).  Only when that setting is
absent in a local session, as in tests, is a private folder created and set;
on a cluster a missing setting is an error.
Each run gets its own subfolder, so runs never overwrite each other.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one if none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        # Executors on other machines cannot see a folder local to this one.
        raise RuntimeError("spark.checkpoint.dir must name a shared folder: jobs write their tables under it")
    local = tempfile.mkdtemp(prefix="complake-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


_GIVEN: set[str] = set()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    folder = f"{checkpoint_root(spark)}/complake/{job}/{uuid.uuid4().hex}"
    _GIVEN.add(folder)
    return folder


def remove_run_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this process got from :func:`run_folder`, and nothing else."""
    if folder not in _GIVEN:
        raise ValueError(f"{folder} is not a run folder of this process")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _GIVEN.remove(folder)
