"""Binary files that tasks write and read on storage shared by all machines."""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyarrow import fs
from pyspark.sql import DataFrame


def create(folder: str, suffix: str) -> tuple[fs.FileSystem, str, str]:
    """File system, path on it, and full address of a new file.

    Every attempt of a task gets a name of its own, so a repeated or doubled
    task leaves at most an extra file that no list names.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return system, f"{path}/{name}", f"{folder}/{name}"


PARTS = "parts array<struct<file: string, at: bigint, length: bigint>>"


class Heap:
    """A file to which a task writes what others will read, so that rows carry
    addresses instead of large values and nothing is stored twice."""

    def __init__(self, folder: str):
        self.folder, self.out, self.size = folder, None, 0

    def __enter__(self) -> Heap:
        return self

    def __exit__(self, *_) -> None:
        if self.out:
            self.out.close()

    def put(self, body: bytes) -> dict:
        """Store ``body``; the address is valid once the file is closed."""
        if not self.out:
            system, path, self.address = create(self.folder, ".bin")
            self.out = system.open_output_stream(path, compression=None)
        self.out.write(body)
        self.size += len(body)
        return {"file": self.address, "at": self.size - len(body), "length": len(body)}


@lru_cache(maxsize=64)
def _opened(address: str):
    system, path = locate(address)
    return system.open_input_file(path)


def fetch(part: dict) -> bytes:
    """What lies at an address that :meth:`Heap.put` gave."""
    return _opened(part["file"]).read_at(part["length"], part["at"])


def dealt(listed: DataFrame) -> DataFrame:
    """Rows with a ``file`` column, dealt out to about one task for each file. A
    number of tasks is given because the names are too small to be spread otherwise."""
    return listed.repartitionByRange(max(1, listed.select("file").distinct().count()), "file")


def locate(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address)
