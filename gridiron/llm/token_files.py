"""Token ids of a corpus as flat binary files that training jobs can memory-map.

Each task writes one pair of files for a range of documents in ascending id order:

* ``NAME.bin``: the ids of all its documents, end ids included, as little-endian
  unsigned integers (16 bits where the vocabulary fits, else 32);
* ``NAME.idx``: little-endian signed 64-bit integers, first the document ids, then
  the offset of each document's first id in the ``.bin`` file and the total.

The files' order and the number of ids before each of them (its base) come from a
prefix sum over the files and are returned as a small table, the manifest. A file
counts only if the manifest names it, so a task that ran twice does no harm.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.llm.tables import file_system, new_folder, texts
from gridiron.llm.tokenization import encoder
from gridiron.llm.words import slices
from gridiron.sources.sinks import stage

_FILES = "file string, first_doc long, docs long, ids long, width int"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text), append ``end_id`` and write the files.

    Returns the manifest: file, first_doc, docs, ids, width (bytes an id takes) and
    base (ids in all earlier files). Null text is empty and holds the end id alone; a
    repeated row is written again; no documents give no files.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "token_files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, name = encoder(tokenizer), f"{folder}/{uuid.uuid4().hex}"
        width = 2 if max(known.tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else 4
        files, path = file_system(name)
        out, doc_ids, lengths = None, [], []
        for batch in batches:
            for part in slices(batch):
                out = out or files.open_output_stream(f"{path}.bin")
                ids, first = known.encode(part.column("text"))
                ids = np.insert(ids, first[1:], end_id)
                out.write(ids.astype(f"<u{width}").tobytes())
                doc_ids.append(part.column("doc_id").to_numpy())
                lengths.append(np.diff(first) + 1)
        if out is None:
            return
        out.close()
        doc_ids, lengths = np.concatenate(doc_ids), np.concatenate(lengths)
        with files.open_output_stream(f"{path}.idx") as index:
            index.write(np.concatenate([doc_ids, [0], np.cumsum(lengths)]).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{"file": name, "first_doc": int(doc_ids[0]), "docs": len(doc_ids),
                                           "ids": int(lengths.sum()), "width": width}],
                                         schema=pa.schema([("file", pa.string()), ("first_doc", pa.int64()),
                                                           ("docs", pa.int64()), ("ids", pa.int64()),
                                                           ("width", pa.int32())]))

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stage(ordered.mapInArrow(write, _FILES), "token_file_manifest")
    earlier = Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.withColumn("base", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it), n_tokens and the
    CRC-32 of its ids as little-endian unsigned 32-bit integers, all read from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for f in batch.to_pylist():
                files, path = file_system(f["file"])
                with files.open_input_file(f"{path}.idx") as index:
                    numbers = np.frombuffer(index.read(), dtype="<i8")
                doc_ids, offsets = numbers[:f["docs"]], numbers[f["docs"]:]
                ids = _ids(files, f"{path}.bin", f["width"])
                for a in range(0, len(doc_ids), 10_000):
                    at = offsets[a:a + 10_001]
                    crc = [zlib.crc32(ids(x, y).astype("<u4").tobytes()) for x, y in zip(at[:-1], at[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[a:a + 10_000]), pa.array(at[:-1] + f["base"]),
                         pa.array(np.diff(at)), pa.array(crc, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # As many tasks as files; without the number Spark would merge these short rows into one task.
    return manifest.repartition(max(manifest.count(), 1), "file").mapInArrow(read, _DOCUMENTS)


def _ids(files, path: str, width: int):
    """A function giving the ids from one offset to another: memory-mapped on a local disk, else read by range."""
    if files.type_name == "local":
        mapped = np.memmap(path, dtype=f"<u{width}", mode="r")
        return lambda a, b: mapped[a:b]
    source = files.open_input_file(path)
    return lambda a, b: np.frombuffer(source.read_at((b - a) * width, a * width), dtype=f"<u{width}")
