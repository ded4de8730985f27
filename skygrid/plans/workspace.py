"""Where jobs write their intermediate and output tables.

Jobs that write (stores, exports, staged tables, streaming checkpoints) place their output
under the shared folder named by the session's ``spark.checkpoint.dir``, which on a cluster
must be storage every executor can reach.  Each run takes a fresh sub-folder, so runs
never collide and nothing written by an earlier run is removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's folder for this application under the shared checkpoint folder.

    Spark returns it as a full URI, so that a setting without a scheme means the cluster's
    default file system to every reader and writer, not a local disk.

    Only a local-mode session without one gets a private folder (as tests do); a cluster
    session without ``spark.checkpoint.dir`` is refused, since a machine-local folder would
    not be visible to the executors.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not context.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
            root = tempfile.mkdtemp(prefix="skygrid-checkpoints-")
        context.setCheckpointDir(root)
    return context.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/skygrid/{job}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared checkpoint area and read back.

    The written table cuts the lineage, is computed once however often it is read, and
    survives lost executors.  Spark takes its size from its files, not from an estimate."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
