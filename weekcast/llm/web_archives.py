"""Web archives (WARC): write them, give every record its own gzip member, and read them by index.

An archive compressed as one gzip stream can only be read from its start.
``normalise`` inflates such a file once, writes every record as a member of its
own and puts an index of offsets beside it, so that any record can be read alone.
Records whose payload another record has already are stored as short revisits.

Files lie in a folder that all executors share. Each task writes under a name of
its own and reports it when done; files of failed tasks are never read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.session import materialize

ARCHIVE_BYTES = 256 << 20
LEVEL = 3

_CHUNK = 1 << 20
_DATE = "1970-01-01T00:00:00Z"
_ENTRY = "archive string, number long, page_id long, payload_bytes long, payload_digest string"


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder and the folder's path in it."""
    for spark_name, name in (("s3a://", "s3://"), ("s3n://", "s3://"), ("file:/", "file:///")):
        if folder.startswith(spark_name):
            folder = name + folder[len(spark_name):].lstrip("/" if name == "file:///" else "")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, headers: dict[str, str], payload: bytes) -> bytes:
    """One WARC record."""
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Date: {_DATE}", *(f"{k}: {v}" for k, v in headers.items()),
             f"Content-Length: {len(payload)}", "", ""]
    return "\r\n".join(lines).encode() + payload + b"\r\n\r\n"


def records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record in a stream of inflated bytes, one in memory at a time."""
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            more = next(chunks, None)
            if more is None:
                return False
            held.extend(more)
        return True

    while fill(1):
        searched = 0
        while (end := held.find(b"\r\n\r\n", max(0, searched - 3))) < 0:
            searched = len(held)
            if not fill(searched + 1):
                raise ValueError("archive ends inside the headers of a record")
        lines = held[:end].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        if not fill(end + 8 + size):
            raise ValueError("archive ends inside a record")
        payload = bytes(held[end + 4:end + 4 + size])
        del held[:end + 8 + size]
        yield headers, payload


def inflated(source: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece."""
    stream, pending = zlib.decompressobj(31), b""
    while data := pending or source.read(_CHUNK):
        yield stream.decompress(data, 4 * _CHUNK)
        pending = stream.unconsumed_tail
        if stream.eof:
            pending, stream = stream.unused_data, zlib.decompressobj(31)


def _page_headers(page_id: int | None, url: str | None, payload: bytes) -> dict[str, str]:
    target = "".join((url or "").split())
    return {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target} {digest(payload)}')}>",
            "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest(payload)}",
            "X-Page-ID": "" if page_id is None else str(page_id)}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write each page as a record of a gzip archive and list the records.

    Every task writes archives of up to 256 MB of payload, each one gzip stream.
    The payload is the html in UTF-8 (null: empty).
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(folder)
        store.create_dir(path)
        out, name, size, number = None, "", 0, 0
        for batch in batches:
            entries = []
            for page_id, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html")), strict=True):
                if out is None or size >= ARCHIVE_BYTES:
                    if out is not None:
                        out.write(packer.flush())
                        out.close()
                    name, size, number = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out, packer = store.open_output_stream(f"{path}/{name}", compression=None), zlib.compressobj(LEVEL, wbits=31)
                payload = (html or "").encode()
                out.write(packer.compress(record("response", _page_headers(page_id, url, payload), payload)))
                entries.append((name, number, page_id, len(payload), digest(payload)))
                size, number = size + len(payload), number + 1
            if entries:
                yield _batch(entries, _ENTRY)
        if out is not None:
            out.write(packer.flush())
            out.close()

    return materialize(pages.select("page_id", "url", "html").mapInArrow(write, _ENTRY))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.record_batch([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows, strict=True), fields, strict=True)],
                           names=[n for n, _ in fields])


def find_revisits(entries: DataFrame, least_bytes: int = 0) -> DataFrame:
    """The records that repeat an earlier payload: (archive, number, refers_to).

    Of equal payloads, the record with the smallest page id (null first) is the
    original; payloads under ``least_bytes`` are all originals.
    """
    spot = F.struct("page_id", "archive", "number")
    equal = entries.where(F.col("payload_bytes") >= least_bytes)
    originals = equal.groupBy("payload_digest").agg(F.min(spot).alias("original"), F.max(spot).alias("last")).where("original != last")
    return equal.join(originals, "payload_digest").where(spot != F.col("original")).select(
        "archive", "number", F.col("original.page_id").alias("refers_to"))


def normalise(entries: DataFrame, folder: str, revisits: DataFrame) -> DataFrame:
    """Rewrite archives with one gzip member per record and list the new archives and their index files.

    Each archive is inflated once, in pieces. The new file ``<name>.members.warc.gz``
    has an index ``<name>.members.idx`` beside it: a JSON line with offset and
    length for each record.
    """
    lists = revisits.groupBy("archive").agg(F.collect_list(F.struct("number", F.coalesce(
        F.col("refers_to").cast("string"), F.lit("")).alias("refers_to"))).alias("r"))
    archives = entries.select("archive").distinct().join(lists, "archive", "left").select(
        "archive", F.col("r.number").alias("numbers"), F.col("r.refers_to").alias("refers_to"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                old = dict(zip(row["numbers"] or (), row["refers_to"] or (), strict=True))
                name = f"{row['archive'].removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}.members"
                with (store.open_input_stream(f"{path}/{row['archive']}", compression=None) as source,
                      store.open_output_stream(f"{path}/{name}.warc.gz", compression=None) as out,
                      store.open_output_stream(f"{path}/{name}.idx", compression=None) as index):
                    offset = 0
                    for number, (headers, payload) in enumerate(records(inflated(source))):
                        fixed = {k: v for k, v in headers.items() if k not in ("WARC-Type", "WARC-Date", "Content-Length")}
                        if number in old:
                            fixed |= {"X-Refers-To-Page-ID": old[number], "X-Payload-Bytes": str(len(payload)),
                                      "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"}
                        packer = zlib.compressobj(LEVEL, wbits=31)
                        member = packer.compress(record("revisit", fixed, b"") if number in old else record(
                            headers["WARC-Type"], fixed, payload)) + packer.flush()
                        out.write(member)
                        index.write(json.dumps({"archive": f"{name}.warc.gz", "offset": offset, "length": len(member)}).encode() + b"\n")
                        offset += len(member)
                yield _batch([(f"{name}.warc.gz", f"{name}.idx")], "archive string, index string")

    # A task for each archive: by a key, the few short names would be merged into one task.
    tasks = max(1, entries.select("archive").distinct().count())
    return materialize(archives.repartition(tasks).select("archive", "numbers", "refers_to").mapInArrow(
        rewrite, "archive string, index string"))


def read_archives(normalised: DataFrame, folder: str, parse: Callable[[dict[str, str], bytes], tuple], schema: str) -> DataFrame:
    """Read every record by the index and return ``parse(headers, payload)`` for each, a row of ``schema``."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(folder)
        for batch in batches:
            for name in batch.column("index").to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as index:
                    rows = [json.loads(line) for line in index.read().splitlines()]
                for at in range(0, len(rows), 1000):
                    yield _batch([(r["archive"], r["offset"], r["length"]) for r in rows[at:at + 1000]],
                                 "archive string, offset long, length long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(folder)
        for batch in batches:
            rows, name, source = [], None, None
            for entry in batch.to_pylist():
                if entry["archive"] != name:
                    if source is not None:
                        source.close()
                    name, source = entry["archive"], store.open_input_file(f"{path}/{entry['archive']}")
                member = source.read_at(entry["length"], entry["offset"])
                rows += [parse(*r) for r in records(iter([zlib.decompress(member, 31)]))]
            if source is not None:
                source.close()
            if rows:
                yield _batch(rows, schema)

    index = normalised.mapInArrow(entries, "archive string, offset long, length long")
    return index.mapInArrow(read, schema)


def page_record(headers: dict[str, str], payload: bytes) -> tuple:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of a record written from a page."""
    number = {k: int(headers[k]) if headers.get(k) else None for k in ("X-Page-ID", "X-Refers-To-Page-ID")}
    revisit = headers["WARC-Type"] == "revisit"
    return (number["X-Page-ID"], int(headers["X-Payload-Bytes"]) if revisit else len(payload),
            headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
            headers["WARC-Type"], number["X-Refers-To-Page-ID"])
