"""Token ids as length-delimited binary records, with an offset index beside each file.

A record is

* the payload's length, 8 bytes little-endian, and the masked CRC-32 of those
  8 bytes, 4 bytes;
* the payload: a byte that gives the width of an id (2 or 4) plus 16 when the
  document has a key, the key (8 bytes), and the ids, all little-endian;
* the masked CRC-32 of the payload, 4 bytes.

The index file holds the offset of each record and the file's length, 8 bytes
each, so that a loader can read records in any order. Files are written and
read through ``pyarrow.fs``: a folder may be local or an address such as
``hdfs://`` or ``s3://``.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkfunnel.llm.storage import stored
from linkfunnel.llm.tokens import encoder, with_end
from linkfunnel.llm.words import chunks

HAS_KEY = 16
FILE_SCHEMA = "path string, index_path string, first_key long, n_records long, n_ids long, n_bytes long"
RECORD_SCHEMA = "doc_id long, start long, ids binary, path string, offset long"
READ_IDS = 1 << 19


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of data holding checksums stays useful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int | None, ids: np.ndarray, width: int) -> bytes:
    """One record."""
    head = bytes([width + (HAS_KEY if key is not None else 0)])
    payload = head + struct.pack("<q", key or 0) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def read_frame(source) -> tuple[int | None, np.ndarray] | None:
    """The next record's key and ids, or None at the end of the file; raises ValueError when damaged."""
    head = source.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    n = struct.unpack("<Q", head[:8])[0]
    body = source.read(n + 4)
    if len(body) < n + 4 or struct.unpack("<I", body[n:])[0] != masked_crc(body[:n]):
        raise ValueError("damaged record")
    key = struct.unpack("<q", body[1:9])[0] if body[0] & HAS_KEY else None
    return key, np.frombuffer(body, f"<u{body[0] & 15}", offset=9, count=(n - 9) // (body[0] & 15))


def write_records(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode every text and write the ids, with end id 0, to record files in ascending ``doc_id`` order.

    Returns one row per file. A task that runs twice writes another file; only
    the files of committed tasks are in the returned table, which is therefore
    what readers must go by. A null text gives a record with the end id alone,
    null keys come first, and rows with equal keys each get their record.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        width = 2 if len(encoder(tokenizer).n_bytes) <= 1 << 16 else 4
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/ids-{uuid.uuid4().hex}"
        store.create_dir(root, recursive=True)
        offsets, first, n_ids, at = [], None, 0, 0
        out = None
        for batch in chunks(batches, size=1 << 20):
            ids, ends = with_end(*encode(batch.column("text")))
            out = out or store.open_output_stream(f"{name}.rec")
            for k, key in enumerate(batch.column("doc_id").to_pylist()):
                first = key if not offsets else first
                record = frame(key, ids[ends[k] : ends[k + 1]], width)
                offsets.append(at)
                at += len(record)
                out.write(record)
            n_ids += len(ids)
        if out:
            out.close()
            with store.open_output_stream(f"{name}.idx") as index:
                index.write(np.array([*offsets, at], "<u8").tobytes())
            row = [f"{name}.rec", f"{name}.idx", first, len(offsets), n_ids, at]
            names = [part.split()[0] for part in FILE_SCHEMA.split(", ")]
            types = [pa.string()] * 2 + [pa.int64()] * 4
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, FILE_SCHEMA), "record-files")


def read_records(files: DataFrame, folder: str) -> DataFrame:
    """Read record files back: each document's ids (32-bit little-endian), and how many ids stand before it.

    ``files`` is the table that :func:`write_records` returned for ``folder``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                start, at, rows, held = file["before"], 0, [], 0
                with store.open_input_stream(file["path"], buffer_size=1 << 20) as source:
                    while (record := read_frame(source)) is not None:
                        key, ids = record
                        rows.append((key, start, ids.astype("<u4").tobytes(), file["path"], at))
                        start += len(ids)
                        at += 25 + ids.nbytes
                        held += len(ids)
                        if held > READ_IDS:
                            yield _records(rows)
                            rows, held = [], 0
                if rows:
                    yield _records(rows)

    # One row per file: the running total is over a short table.
    order = Window.orderBy(F.col("first_key").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(order), F.lit(0)))
    spread = placed.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, RECORD_SCHEMA)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.int64()]
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def read_at(wanted: DataFrame, folder: str) -> DataFrame:
    """Read single records for shuffled loading: ``wanted`` holds a file's ``path`` and a record's ``position`` in it.

    The offset index gives each record's place, so nothing else of the file is read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, position in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(path.removesuffix(".rec") + ".idx") as index:
                    offset = struct.unpack("<Q", index.read_at(8, 8 * position))[0]
                with store.open_input_file(path) as source:
                    source.seek(offset)
                    key, ids = read_frame(source)
                yield _records([(key, None, ids.astype("<u4").tobytes(), path, offset)])

    return wanted.select("path", F.col("position").cast("long")).mapInArrow(read, RECORD_SCHEMA)
