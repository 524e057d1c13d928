"""The snapshot store: accepted bodies kept verbatim under feed, line and minute.

The store is a Parquet table partitioned by ``feed``, ``rer_line`` and
``stamp``.  Writes use dynamic partition overwrite: only the partitions being
written are replaced, so a later save in the same minute replaces the earlier
one and every other minute stays untouched.  Partition values are read back as
strings (a line code such as ``1`` stays text).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions import names

PARTITIONS = ["feed", "rer_line", "stamp"]
STORE_SCHEMA = "body string, feed string, rer_line string, stamp string"


def write_store(bodies: DataFrame, path: str) -> None:
    """Write (feed, rer_line, stamp, body) rows, replacing only the partitions present."""
    (
        bodies.select("body", *PARTITIONS)
        .repartition(*PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store back: one row per saved body with its file name.

    Each line has a folder for every minute.  Given the folders of all lines at once,
    Spark lists them in one parallel step instead of one line after the other.
    """
    reader = spark.read.schema(STORE_SCHEMA).option("basePath", path)
    try:
        rows = reader.parquet(f"{path}/feed=*/rer_line=*")
    except AnalysisException:  # a store without bodies has no such folders
        rows = reader.parquet(path)
    return rows.select(
        "feed",
        "rer_line",
        "stamp",
        names.snapshot_file_name(F.col("feed"), F.col("rer_line"), F.col("stamp")).alias("file_name"),
        "body",
    )
