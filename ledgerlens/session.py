"""Spark session defaults and the shared working folder.

Jobs that write (the metric store, snapshots, CSV exports, stream
checkpoints) put their files under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage visible to
every executor; it is read from the session and never invented here.

Each run gets a folder of its own there, unless ``spark.ledgerlens.home`` names
a lasting folder: then loads resume from the store that earlier runs left,
streams from their checkpoints, and snapshots replace the ones before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every ledgerlens job relies on: UTC for the few timestamp
# outputs, adaptive execution for join choice, partition coalescing and
# skewed-partition splitting at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Names the folder that keeps results between runs.
HOME = "spark.ledgerlens.home"


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = jdir.get() if jdir.isDefined() else None
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; ledgerlens writes its store, snapshots "
            "and checkpoints under that shared folder"
        )
    return d.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/ledgerlens/{purpose}/{uuid.uuid4().hex}"


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` from a new table under the shared folder, for results that a job
    reads several times."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lasting_dir(spark: SparkSession, purpose: str) -> str:
    """The folder that keeps ``purpose`` between runs if the session names a
    home, else a fresh one."""
    home = spark.conf.get(HOME, None)
    return f"{home.rstrip('/')}/{purpose}" if home else run_dir(spark, purpose)
