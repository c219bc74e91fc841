"""Tables that a job writes once and reads several times.

They lie under the cluster's shared folder, so a lost executor costs a task
and not the work behind the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import run_dir


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back."""
    path = f"{run_dir(df.sparkSession, 'llm')}/{purpose}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
