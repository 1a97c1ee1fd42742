"""Where jobs keep the tables they store.

Stored outputs go under the shared folder the session names in
``spark.checkpoint.dir`` (the cluster's shared storage), falling back to the
catalog warehouse folder; never a machine-local temporary folder.  Each run
takes a fresh sub-folder, so reruns never clash with earlier outputs.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "outbreak_analytics"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder set with ``setCheckpointDir``, when the session has a local SparkContext."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except PySparkException:
        return None


def storage_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, else its warehouse folder.

    ``spark.checkpoint.dir`` states that a folder is shared.  Without it, a
    warehouse on the machine's own disk is refused on a cluster, where every
    executor would write to a disk of its own.
    """
    root = _context_checkpoint_dir(spark)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        master = spark.conf.get("spark.master", "")
        if root.startswith(("file:", "/")) and not re.match(r"local($|\[)", master):
            raise ValueError(f"{root} is local to each machine: name a shared folder in spark.checkpoint.dir")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    return f"{storage_root(spark)}/{PACKAGE_FOLDER}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared storage and read it back.

    Cuts the lineage before a plan is read several times (iterative
    algorithms, multi-pass statistics): later passes read the stored rows
    instead of recomputing them, and a lost executor only costs the tasks of
    the pass it was running.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
