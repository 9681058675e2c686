"""Where jobs write their intermediate and output tables.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``, never to a machine-local temporary folder. Only a
local session (tests, a laptop) without that setting gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = (
        sc.getCheckpointDir()
        or sc.getConf().get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.checkpoint.dir", None)
    )
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for the job's tables")
    root = tempfile.mkdtemp(prefix="bidlens-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def file_system(spark: SparkSession, path: str):
    """(file system, path object) of a path on any storage that Spark can reach."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to the new folder ``path`` and returns the table read back
    from there, so that later steps start from it instead of computing it again."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
