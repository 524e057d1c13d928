"""Reading the input tables and choosing scratch folders.

Input tables are Parquet files named ``<table>.parquet`` in one folder.  Only
the columns a job selects are read: Parquet scans prune columns and push
filters, so a job that needs ``path`` and ``saved_at`` never touches ``body``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one input table (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it arrives in fewer splits than the session can run at once.

    A table stored as a few large row groups scans in a few tasks, and the
    parse fused into that scan would run in them alone.  A large table arrives
    in many splits and is returned unchanged, so it pays no shuffle.
    """
    cores = spark_parallelism(df.sparkSession)
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def spark_parallelism(spark: SparkSession) -> int:
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _checkpoint_dir(spark: SparkSession) -> str | None:
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current or None


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, exports and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``, which every executor can
    reach.  Only a local-mode session without that setting gets a fresh folder
    of its own (and records it as its checkpoint folder); a cluster session
    without it is refused, because a machine-local folder would not be shared.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="railyard-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under :func:`scratch_root` for one run of a job."""
    return f"{scratch_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new scratch folder and read it back, so that it is computed only once."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
