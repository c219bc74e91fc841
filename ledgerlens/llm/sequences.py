"""Token ids as equal-length sequences in Arrow files.

All documents, in order of their ids and each with an end token, form one
stream that is cut into sequences of equal length. A file holds record batches
of three columns: the ids and the mask as fixed-size lists, and the documents
that end in the sequence with the places where they do. A reader maps a file
into memory and reaches any sequence by its number without copying or decoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import run_dir
from . import files
from .staging import stage

LENGTH = 2048
_BATCH = 256
_CACHED = 1_200_000
# White space before a word goes with it. The four separators from U+001C are
# white space to Python, but not to the vocabulary's own pattern.
_PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class PieceEncoder:
    """Encodes texts with a byte-level vocabulary, each distinct piece once.

    Such a vocabulary never joins a character to white space after it, so a
    text's ids are those of its pieces in order.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, two or four bytes each; none for null."""
        split = [_PIECES.findall(t or "") for t in texts]
        if len(self.known) > _CACHED:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        for at in range(0, len(new), 10_000):
            some = new[at:at + 10_000]
            coded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            ids = [c.ids for c in coded]
            ends = (self.kind.itemsize * np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))).tolist()
            packed = np.fromiter(chain.from_iterable(ids), self.kind).tobytes()
            self.known.update(zip(some, map(packed.__getitem__, map(slice, [0, *ends], ends))))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def _batch(ids: np.ndarray, used: int, ends: list[tuple[int, int | None]], length: int) -> pa.RecordBatch:
    """A batch of whole sequences; ``ends`` has the places of last tokens in ``ids``."""
    rows = len(ids) // length
    cuts = np.searchsorted([place for place, _ in ends], np.arange(rows + 1) * length)
    offsets = pa.array(cuts, pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
        pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < used), length),
        pa.ListArray.from_arrays(offsets, pa.array([place % length for place, _ in ends], pa.int32())),
        pa.ListArray.from_arrays(offsets, pa.array([doc for _, doc in ends], pa.int64())),
    ], names=["ids", "mask", "end_places", "end_docs"])


def write_sequences(docs: DataFrame, vocabulary: str, folder: str, *, end: int, key: str = "doc_id",
                    text: str = "text", length: int = LENGTH) -> DataFrame:
    """Write the files; return one row for each: ``part, file, tokens``.

    ``key`` is a column of longs; documents without a key come first. Files in
    order of ``part`` hold the documents in order of the key. Only the last
    sequence of a file can be filled up, with zeros that the mask leaves out.
    """
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        last = np.array([end], dtype=encoder.kind).tobytes()
        system, path, address = files.create(folder, ".arrow")
        held, ends, size, total = [], [], 0, 0
        empty = _batch(np.zeros(0, encoder.kind), 0, [], length)
        with system.open_output_stream(path, compression=None) as out, pa.ipc.new_file(out, empty.schema) as sink:
            def flush(final: bool) -> None:
                nonlocal held, ends, size
                ids = np.frombuffer(b"".join(held), dtype=encoder.kind)
                whole = len(ids) // (_BATCH * length) * _BATCH * length
                if final:
                    whole = -(-len(ids) // length) * length
                    ids = np.pad(ids, (0, whole - len(ids)))
                for at in range(0, whole, _BATCH * length):
                    to = min(whole, at + _BATCH * length)
                    sink.write_batch(_batch(ids[at:to], min(size, to) - at,
                                            [(p - at, d) for p, d in ends if at <= p < to], length))
                held, ends = [ids[whole:].tobytes()], [(p - whole, d) for p, d in ends if p >= whole]
                size = max(0, size - whole)

            for batch in batches:
                for at in range(0, len(batch), 500):
                    part = batch.slice(at, 500)
                    for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                        held += [ids, last]
                        count = len(ids) // encoder.kind.itemsize + 1
                        size, total = size + count, total + count
                        ends.append((size - 1, doc))
                    if size >= _BATCH * length:
                        flush(False)
            flush(True)
        if total:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [address],
                                              "tokens": [total]})

    ordered = docs.select(F.col(key).cast("long"), text).repartitionByRange(key).sortWithinPartitions(key)
    return stage(ordered.mapInArrow(write, "part long, file string, tokens long"), "sequence_files")


def sequence(stored: pa.ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of an open file, by its number.

    With ``pa.ipc.open_file(pa.memory_map(path))`` the ids are a view of the file.
    All batches but the last have the same number of sequences, so nothing is
    searched."""
    batch = stored.get_batch(number // _BATCH)
    ids, mask = (batch.column(c)[number % _BATCH].values for c in ("ids", "mask"))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def read_documents(listed: DataFrame) -> DataFrame:
    """The documents of written files: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit
    integers, the end token included)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    started = listed.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0).cast("long")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start in (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
            system, path = files.locate(file)
            with system.open_input_file(path) as source:
                stored, rest = pa.ipc.open_file(source), np.zeros(0, "<u4")
                for i in range(stored.num_record_batches):
                    batch = stored.get_batch(i)
                    length = batch.schema.field("ids").type.list_size
                    ids = batch.column("ids").flatten().to_numpy()[
                        batch.column("mask").flatten().to_numpy(zero_copy_only=False)].astype("<u4")
                    rows = np.repeat(np.arange(len(batch)), batch.column("end_places").value_lengths().to_numpy())
                    stops = rows * length + batch.column("end_places").flatten().to_numpy() + 1 + len(rest)
                    ids = np.concatenate([rest, ids])
                    cuts = [0, *stops.tolist()]
                    rest = ids[cuts[-1]:]
                    yield pa.RecordBatch.from_arrays([
                        batch.column("end_docs").flatten(), pa.array([start + c for c in cuts[:-1]], pa.int64()),
                        pa.array(np.diff(cuts), pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])
                    start += cuts[-1]

    return files.dealt(started.select("file", "start")).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def document_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None, end: int = 2) -> DataFrame:
    """Write all documents as sequences and read each one's place and checksum
    back. ``vocabulary`` defaults to the byte-level vocabulary in the folder
    that ``TOKENIZER_DIR`` names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    listed = write_sequences(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary,
                             f"{run_dir(spark, 'llm')}/sequences", end=end)
    return read_documents(listed).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
