"""Tables that are replaced as a whole, under a fixed folder.

Each write makes a new version folder beside the old ones. Spark puts
``_SUCCESS`` into a folder last, so a version that has it is complete, and
readers always find the newest complete one. Older versions are left to the
storage's own expiry rules, since a reader may still be using them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def next_version(root: str) -> str:
    """A new folder under ``root`` that sorts after the earlier ones."""
    return f"{root.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version under ``root``, or None."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/v-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return max((status.getPath().getParent().toString() for status in found), default=None)


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the newest version under ``root`` and return it as written."""
    path = next_version(root)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_newest(spark: SparkSession, root: str) -> DataFrame | None:
    path = newest_version(spark, root)
    return None if path is None else spark.read.parquet(path)
