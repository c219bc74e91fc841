"""Tables that grow by one segment for each new stretch of time.

A segment is a folder with the rows of all events after one moment and up to
another. Segments that follow each other make up the table, so extending it reads
new events only. Spark puts ``_SUCCESS`` into a folder last: a write that died
leaves a folder that nobody reads, and the next run covers that stretch again.
Nothing is deleted; once a table has many segments, the next one written holds
all rows and takes their place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BEGINNING = -(2**63)
# Segments of a table before they are merged.
MOST = 64


class Segments:
    """One table under ``root``, with rows of ``schema``. One writer is assumed."""

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), StructType.fromDDL(schema)
        # Puts rows together that several segments have for the same key.
        self.merge = merge or (lambda rows: rows)

    def _chain(self) -> tuple[list[str], int]:
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/s_*/_SUCCESS")
        files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        following: dict[int, tuple[int, str, str]] = {}
        for path in (f.getPath().getParent() for f in files):
            _, after, upto, written = path.getName().split("_", 3)
            following[int(after)] = max(following.get(int(after), (BEGINNING, "", "")), (int(upto), written, path.toString()))
        paths, at = [], BEGINNING
        while at in following:
            at, _, path = following[at]
            paths.append(path)
        return paths, at

    @property
    def covered(self) -> int:
        """The last moment whose events are stored, or BEGINNING."""
        return self._chain()[1]

    def read(self) -> DataFrame:
        paths = self._chain()[0]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self.spark.read.schema(self.schema).parquet(*paths))

    def extend(self, upto: int, events: Callable[[int, int], DataFrame]) -> Segments:
        """Add the rows that ``events`` gives for the time after the stored part
        and up to ``upto``; nothing happens if that is stored already."""
        paths, at = self._chain()
        if at < upto:
            rows, after = events(at, upto), at
            if len(paths) >= MOST:
                rows, after = self.merge(self.read().unionByName(rows)), BEGINNING
            rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.parquet(
                f"{self.root}/s_{after}_{upto}_{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
        return self
