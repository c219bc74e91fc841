"""Columns computed from Arrow batches, with the other columns untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows computed at a time, so that a batch of long texts takes little memory.
_ROWS = 1000


def other_columns(df: DataFrame, names: list[str]) -> list[str]:
    """The columns of ``df`` whose names aren't in ``names``, case ignored."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def with_columns(df: DataFrame, source: str, schema: str,
                 compute: Callable[[pa.Array], list[pa.Array]], *, drop_source: bool = False) -> DataFrame:
    """``df`` with the columns of ``schema`` computed from the column ``source``.

    ``compute`` gets the source column of one batch and returns one array per
    new column. A new column replaces one of the same name. With
    ``drop_source`` the source column is not sent back from Python.
    """
    added = T.StructType.fromDDL(schema)
    position = df.columns.index(source)
    others = other_columns(df, added.fieldNames() + ([source] if drop_source else []))
    places = [i for i, name in enumerate(df.columns) if name in others]
    kept = [df.schema.fields[i] for i in places]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                arrays = [part.column(i) for i in places] + compute(part.column(position))
                yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in kept] + added.fieldNames())

    return df.mapInArrow(run, T.StructType(kept + added.fields))


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def hashed_fold(key: str, folds: int) -> F.Column:
    """A stable fold from 0 to ``folds`` - 1: CRC-32 of the key's text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds
