"""Conversion of legacy ARC archives to WARC.

An ARC file starts with a version block that declares the fields of its record
lines; each record is such a line followed by as many bytes as it declares. The
converter reads any declared order of fields and gives every record what WARC
asks for and ARC lacks: an identifier, an ISO timestamp, a type and digests.
Records that repeat an earlier payload become revisits without a payload.

Conversion takes three steps: the records of all archives are listed with their
places and digests, the list decides which are revisits, and then the payloads
are copied from their places into WARC files.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from . import files
from .staging import stage

FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
_LISTED = ("file string, offset long, length long, number long, url string, ip string, date string, payload_bytes long, "
           "payload_digest string")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def arc_version_block(version: int, name: str, date: str) -> bytes:
    """First record of an ARC file; it declares the fields of all record lines."""
    body = f"{version} 0 ledgerlens\n{FIELDS[version]}\n".encode()
    known = {"URL": f"filedesc://{name}", "IP-address": "0.0.0.0", "Archive-date": date, "Content-type": "text/plain",
             "Result-code": "200", "Filename": name, "Archive-length": str(len(body))}
    return " ".join(known.get(f, "-") for f in FIELDS[version].split()).encode() + b"\n" + body


def arc_record(version: int, values: dict[str, str], body: bytes) -> bytes:
    """A record line with its body. White space in a value is percent-encoded,
    because blanks separate the fields; a missing value is a dash."""
    known = {**values, "Archive-length": str(len(body))}
    line = " ".join(quote(known.get(f) or "-", safe="!\"#$%&'()*+,/:;<=>?@[\\]^`{|}~") for f in FIELDS[version].split())
    return line.encode() + b"\n" + body + b"\n"


def arc_records(source) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """Fields, offset and body of each record of an open ARC file.

    Field names come from the file's own version block. A record line with
    another number of fields, or a body cut short, is an error.
    """
    head = source.readline().split()
    if not head or not head[0].startswith(b"filedesc:"):
        raise ValueError("an ARC file starts with a filedesc record")
    block = source.read(int(head[-1])).decode().split("\n")
    names = block[1].split()
    while found := source.readline():
        if found == b"\n":
            continue
        values = found.decode().rstrip("\n").split(" ")
        if len(values) != len(names):
            raise ValueError(f"expected the fields {names}, found {values}")
        record, at = dict(zip(names, values)), source.tell()
        body = source.read(int(record["Archive-length"]))
        if len(body) < int(record["Archive-length"]):
            raise ValueError("an ARC record is cut short")
        yield record, at, body


def payload_of(body: bytes) -> bytes:
    """What follows the HTTP header of a record body."""
    return body.partition(b"\r\n\r\n")[2] if body.startswith(b"HTTP/") else body


def warc_record(kind: str, row: dict, body: bytes) -> bytes:
    """A WARC/1.1 record as a gzip member of its own, so that readers can start
    at any record."""
    moment = datetime.strptime(row["date"], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")

    def identity(url: str, date: str, number: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {number} {row['payload_digest']}')}>"

    first = row["first"] if kind == "revisit" else None
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": identity(row["url"], row["date"], row["number"]), "WARC-Date": moment, "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"], "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
        "WARC-Profile": _PROFILE if first else None,
        "WARC-Refers-To": first and identity(first["url"], first["date"], first["number"]),
        "WARC-Refers-To-Target-URI": first and first["url"],
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body)),
        "X-Source-Number": str(row["number"]),
        "X-Refers-To-Number": str(first["number"]) if first else None,
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return gzip.compress(head.encode() + b"\r\n" + body + b"\r\n\r\n", 6)


def warc_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and body of each record of an open, compressed WARC file."""
    with gzip.open(source) as plain:
        while version := plain.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"expected a WARC record, found {version[:40]!r}")
            headers = {}
            while (line := plain.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().partition(":")
                headers[name] = value.strip()
            body = plain.read(int(headers["Content-Length"]))
            if plain.read(4) != b"\r\n\r\n":
                raise ValueError("a WARC record is cut short")
            yield headers, body


def write_arcs(pages: DataFrame, folder: str, *, number: str, url: str, html: str, version: int = 2,
               date: str = "20240101000000") -> DataFrame:
    """Write pages as compressed ARC records, one file per task; return the
    ``file`` names.

    The page's number goes into the field for its name. A null page is empty.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path, address = files.create(folder, ".arc.gz")
        with system.open_output_stream(path, compression=None) as out:
            out.write(gzip.compress(arc_version_block(version, path.rpartition("/")[2], date), 1))
            for batch in batches:
                for row in zip(*(batch.column(i) for i in range(3))):
                    key, link, page = (v.as_py() for v in row)
                    payload = (page or "").encode()
                    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n"
                    out.write(gzip.compress(arc_record(version, {
                        "URL": link, "IP-address": "0.0.0.0", "Archive-date": date, "Content-type": "text/html",
                        "Result-code": "200", "Filename": str(key)}, head.encode() + payload), 1))
        yield pa.RecordBatch.from_pydict({"file": [address]})

    return stage(pages.select(number, url, html).mapInArrow(write, "file string"), "arc_files")


def list_records(arcs: DataFrame) -> DataFrame:
    """Place, fields and payload digest of every record in the ARC files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address in (a for batch in batches for a in batch.column(0).to_pylist()):
            system, path = files.locate(address)
            rows = []
            with system.open_input_file(path) as stored, gzip.open(stored) as source:
                for record, offset, body in arc_records(source):
                    payload = payload_of(body)
                    name = record.get("Filename", "-")
                    rows.append((address, offset, len(body), int(name) if name.lstrip("-").isdigit() else None, record["URL"],
                                 record["IP-address"], record["Archive-date"], len(payload),
                                 hashlib.sha256(payload).hexdigest()))
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(),
                     pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             names=[c.split()[0] for c in _LISTED.split(", ")])

    return files.dealt(arcs).mapInArrow(read, _LISTED)


def convert(arcs: DataFrame, folder: str, *, smallest: int = 100) -> DataFrame:
    """Write the records of ARC files as WARC files; return the ``file`` names.

    Of records with equal payloads of at least ``smallest`` bytes, the one with
    the least number is the response and the others are revisits of it.
    """
    listed = stage(list_records(arcs), "arc_records")
    first = (listed.filter(F.col("payload_bytes") >= smallest).groupBy("payload_digest")
             .agg(F.min(F.when(F.col("number").isNotNull(), F.struct("number", "url", "date"))).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    other = F.col("number") != F.col("first.number")
    decided = listed.join(first, "payload_digest", "left").select(
        *listed.columns, F.when(other, F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path, address = files.create(folder, ".warc.gz")
        source, opened = None, None
        with system.open_output_stream(path, compression=None) as out:
            for row in (row for batch in batches for row in batch.to_pylist()):
                if row["file"] != opened:
                    if source:
                        source.close()
                    held, at = files.locate(row["file"])
                    source, opened = gzip.open(held.open_input_file(at)), row["file"]
                source.seek(row["offset"])
                body = source.read(row["length"])
                if row["first"] is None:
                    out.write(warc_record("response", row, body))
                else:  # a revisit keeps the HTTP header only
                    out.write(warc_record("revisit", row, body[:len(body) - row["payload_bytes"]]))
        if source:
            source.close()
        yield pa.RecordBatch.from_pydict({"file": [address]})

    ordered = files.dealt(decided).sortWithinPartitions("file", "offset")
    return stage(ordered.mapInArrow(write, "file string"), "warc_files")


def read_warcs(warcs: DataFrame) -> DataFrame:
    """``number, url, payload_bytes, payload_digest, record_type, refers_to`` of
    every record. A response's payload is checked against its digest."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address in (a for batch in batches for a in batch.column(0).to_pylist()):
            system, path = files.locate(address)
            rows = []
            with system.open_input_stream(path, compression=None) as source:
                for headers, body in warc_records(source):
                    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"]
                    if kind == "response" and hashlib.sha256(payload_of(body)).hexdigest() != digest:
                        raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't match its digest")
                    size = next(int(line.split(b":")[1]) for line in body.split(b"\r\n") if line.startswith(b"Content-Length:"))
                    refers = headers.get("X-Refers-To-Number")
                    rows.append((headers["X-Source-Number"], headers["WARC-Target-URI"], size, digest, kind, refers))
            yield pa.RecordBatch.from_arrays([
                pa.array([None if r[0] == "None" else int(r[0]) for r in rows], pa.int64()),
                pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.int64()),
                pa.array([r[3] for r in rows], pa.string()), pa.array([r[4] for r in rows], pa.string()),
                pa.array([int(r[5]) if r[5] else None for r in rows], pa.int64()),
            ], names=["number", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return files.dealt(warcs).mapInArrow(
        read, "number long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as ARC, convert the archives to WARC, and describe each
    record as read back."""
    root = f"{run_dir(spark, 'llm')}/archives"
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    warcs = convert(write_arcs(pages, f"{root}/arc", number="page_id", url="url", html="html"), f"{root}/warc")
    return read_warcs(warcs).select(F.col("number").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                    "refers_to")
