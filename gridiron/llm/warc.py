"""Web archives that can be read record by record.

Archives often come as one gzip stream for a whole file: to reach a record, all before it
must be inflated. ``normalize_archives`` inflates each such stream once, rewrites every
record as a gzip member of its own (still a valid .warc.gz) and writes a sidecar index with
the offset of each member, so that readers can fetch any record, or split a file, at will.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.tables import file_system, new_folder
from gridiron.sources.sinks import stage

#: Shorter payloads are stored in full each time.
LEAST_SHARED = 100
_CHUNK = 1 << 20
_GZIP = 31  # zlib's window bits for the gzip format
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"


def write_archives(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files, each one gzip stream; return their names (``file``).

    Of pages with equal html of at least 100 bytes in UTF-8, the one with the smallest page_id
    is a response record with the payload; the others are revisit records that refer to it.
    Null html is empty; a null url is left out of the record; rows without page_id are left
    out; of rows with the same page_id and html, each gets a record. No pages give no files.
    """
    folder = new_folder(pages.sparkSession, "archives")
    pages = (pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
             .filter("page_id is not null").withColumn("digest", F.sha2("html", 256)))
    first = (pages.filter(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
             .agg(F.min("page_id").alias("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, stream = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(6, zlib.DEFLATED, _GZIP)
        files, path = file_system(name)
        for batch in batches:
            for page in batch.to_pylist():
                out = out or files.open_output_stream(path, compression=None)
                out.write(stream.compress(_record(**page)))
        if out is not None:
            out.write(stream.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name]})

    return stage(pages.join(first, "digest", "left").mapInArrow(write, "file string"), "archive_names")


def _record(page_id: int, url: str | None, html: str, digest: str, first: int | None) -> bytes:
    payload, again = html.encode(), first is not None and first != page_id
    block = _HTTP if again else _HTTP + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if again else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\s\x00-\x1f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    if again:
        head += [f"WARC-Refers-To: <urn:page:{first}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def normalize_archives(archives: DataFrame) -> DataFrame:
    """Rewrite each ``file`` record by record; return the new names (``file``), each with ``NAME.idx`` beside it.

    The index holds little-endian 64-bit integers: the offset of every member, then the file's
    size. Files with several members are read as well. A file that ends within a record or
    isn't WARC raises ValueError.
    """
    folder = new_folder(archives.sparkSession, "normalized_archives")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("file").to_pylist():
                name, offsets = f"{folder}/{uuid.uuid4().hex}.warc.gz", [0]
                files, path = file_system(name)
                with files.open_output_stream(path, compression=None) as out:
                    for record in records(inflated(source)):
                        packer = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
                        member = packer.compress(record) + packer.flush()
                        out.write(member)
                        offsets.append(offsets[-1] + len(member))
                with files.open_output_stream(f"{path}.idx") as index:
                    index.write(np.array(offsets, dtype="<i8").tobytes())
                yield pa.RecordBatch.from_pydict({"file": [name]})

    return stage(_spread(archives).mapInArrow(rewrite, "file string"), "normalized_archive_names")


def inflated(name: str) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in chunks."""
    files, path = file_system(name)
    with files.open_input_stream(path, compression=None) as source:
        stream = zlib.decompressobj(_GZIP)
        while chunk := source.read(_CHUNK):
            while chunk:
                yield stream.decompress(chunk)
                chunk = stream.unused_data
                if stream.eof:
                    stream = zlib.decompressobj(_GZIP)


def records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Cut WARC content into whole records."""
    held = bytearray()
    need = 0  # bytes of the first record, once its header is complete
    for chunk in chunks:
        held += chunk
        while True:
            if not need and (end := held.find(b"\r\n\r\n")) >= 0:
                length = re.search(rb"\r\nContent-Length: *(\d+)", held[:end], re.IGNORECASE)
                if not held.startswith(b"WARC/") or not length:
                    raise ValueError("not a WARC record")
                need = end + 4 + int(length[1]) + 4
            if not need or len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError("the archive ends within a record")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of normalized files: page_id, payload_bytes, payload_digest, record_type,
    refers_to and html (null for revisits), each record fetched by its offset in the index.

    A payload that doesn't have the length and digest of its header raises ValueError.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("file").to_pylist():
                files, path = file_system(name)
                with files.open_input_file(f"{path}.idx") as index:
                    offsets = np.frombuffer(index.read(), dtype="<i8").tolist()
                with files.open_input_file(path) as source:
                    for a in range(0, len(offsets) - 1, 200):
                        ends = offsets[a:a + 201]
                        rows = [_parsed(zlib.decompress(source.read_at(y - x, x), _GZIP)) for x, y in zip(ends, ends[1:])]
                        yield pa.RecordBatch.from_pylist(rows, schema=_ROW)

    return _spread(archives).mapInArrow(read, _RECORDS)


def _spread(archives: DataFrame) -> DataFrame:
    """As many tasks as files; without the number Spark would merge these short rows into one task."""
    return archives.repartition(max(archives.count(), 1), "file")


_ROW = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                  ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())])


def _parsed(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda urn: int(urn.strip("<>").rpartition(":")[2])
    length, digest = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response, payload = fields["WARC-Type"] == "response", block[:-4].partition(b"\r\n\r\n")[2]
    if response and (length, digest) != (len(payload), hashlib.sha256(payload).hexdigest()):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} isn't the one that was written")
    return {"page_id": page(fields["WARC-Record-ID"]), "payload_bytes": length, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": None if response else page(fields["WARC-Refers-To"]),
            "html": payload.decode() if response else None}
