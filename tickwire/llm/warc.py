"""Write and read web archives as Zstandard-compressed WARC files.

An archive starts with a skippable frame that holds its compression dictionary; every record
is a frame of its own after it. Archives are written and read through Spark's own file
sources, so they may lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.llm.staging import stage

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
# An empty skippable frame. Its bytes are all ASCII, so the text writer can put it between
# records as its line separator; readers of the format skip it.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 1 << 20
RECORD_URN = "urn:record:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary, problem string")


def mark_revisits(pages: DataFrame, record_id: str, payload: str, revisit_from: int = 0) -> DataFrame:
    """(id, target columns) with the SHA-1 of each payload and the record it repeats, if any.

    Of records whose equal payloads have ``revisit_from`` bytes or more, the one with the
    largest id is the response and the others refer to it.
    """
    hashed = pages.withColumn("_sha1", F.sha1(payload))
    known = stage(hashed.where(F.octet_length(payload) >= revisit_from).groupBy("_sha1")
                  .agg(F.max(record_id).alias("_response"), F.count("*").alias("_copies"))
                  .where("_copies > 1").drop("_copies"), "repeated-payloads")
    other = F.when(F.col("_response") != F.col(record_id), F.col("_response"))
    return hashed.join(known, "_sha1", "left").withColumn("_refers_to", other).drop("_response")


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:  # too few or too short samples
        return None


def _record(name: str, uri: str | None, body: bytes, sha1: str, refers_to: str | None, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(body)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + body
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{RECORD_URN}{quote(name, safe='')}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), uri))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_URN}{quote(refers_to, safe='')}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, record_id: str = "page_id", url: str = "url",
                   payload: str = "html", revisit_from: int = 0, date: str | None = None) -> None:
    """Write a record for every row of ``pages``, one archive for each task, into a new folder.

    Ids must be unique. A null payload is an empty one; a null URL gives a record without a
    target. Further columns are left out, and an empty table gives a folder without archives.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(record_id).alias("_id"), F.col(url).cast("string").alias("_url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("_body"))
    rows = mark_revisits(rows, "_id", "_body", revisit_from).select(
        F.col("_id").cast("string"), "_url", "_body", "_sha1", F.col("_refers_to").cast("string"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, compressor = [], 0, None
        frame = lambda values: pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], ["frame"])

        def started() -> Iterator[pa.RecordBatch]:
            nonlocal compressor
            trained = _dictionary([body.as_py() for held in waiting for body in held.column(2)][:2000])
            if trained:
                content = trained.as_bytes()
                yield frame([struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content])
            compressor = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
            for held in waiting:
                yield from written(held)

        def written(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256).to_pylist()
                yield frame([compressor.compress(_record(
                    r["_id"], r["_url"], r["_body"], r["_sha1"], r["_refers_to"], date)) for r in rows])

        for batch in batches:
            if compressor:
                yield from written(batch)
                continue
            waiting.append(batch)
            size += batch.nbytes
            if size >= SAMPLE_BYTES:
                yield from started()
                waiting = []
        if waiting:
            yield from started()

    (rows.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 0).option("compression", "none").text(path))


def _frame_end(data: memoryview, at: int) -> int:
    """Where the frame that starts at ``at`` ends, by its header and block lengths."""
    head = data[at:at + 18]
    end = at + zstandard.frame_header_size(head)
    last = False
    while not last:
        block = int.from_bytes(data[end:end + 3], "little")
        last, kind, size = bool(block & 1), block >> 1 & 3, block >> 3
        end += 3 + (1 if kind == 1 else size)
        if end > len(data) or kind == 3:
            raise ValueError("a frame is cut short")
    return end + 4 * zstandard.get_frame_parameters(head).has_checksum


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parsed(record: bytes) -> dict:
    """The fields of one record; ``problem`` tells what is wrong with it."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    named = lambda value: value and unquote(value.strip("<>").removeprefix(RECORD_URN))
    out = {"record_id": named(fields.get("warc-record-id")), "record_type": fields.get("warc-type"),
           "target_uri": fields.get("warc-target-uri"), "refers_to": named(fields.get("warc-refers-to")),
           "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    length = fields.get("content-length", "")
    if not head.startswith(b"WARC/1.") or not gap or not out["record_id"] or not out["record_type"]:
        return out | {"problem": "a mandatory header is missing"}
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"problem": "the block is not as long as its header says"}
    payload = rest[:-4]
    size = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        stated = _headers(http).get("content-length", "")
        size = int(stated) if stated.isdecimal() else len(payload)
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": size}
    if size != len(payload):
        return out | {"problem": "the payload is not as long as its header says"}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if digest != (out["payload_digest"] or digest):
        return out | {"problem": "the payload does not have its digest"}
    return out | {"payload_bytes": size, "payload_digest": digest, "payload": payload}


def archive_records(content: bytes) -> Iterator[dict]:
    """The records of one archive, in order. After a broken frame nothing more can be read."""
    data, at, decompressor = memoryview(content), 0, zstandard.ZstdDecompressor()
    try:
        while at < len(data):
            magic, size = struct.unpack_from("<II", data.obj, at) if len(data) - at >= 8 else (0, 0)
            if magic & 0xFFFFFFF0 == 0x184D2A50:
                if magic == DICTIONARY_MAGIC and at == 0:
                    held = bytes(data[8:8 + size])
                    if held[:4] == struct.pack("<I", FRAME_MAGIC):
                        held = decompressor.decompress(held)
                    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
                at += 8 + size
            elif magic == FRAME_MAGIC:
                end = _frame_end(data, at)
                yield _parsed(decompressor.decompressobj().decompress(data[at:end]))
                at = end
            else:
                raise ValueError("no frame starts here")
    except (ValueError, zstandard.ZstdError) as error:
        yield {"problem": f"byte {at}: {error}"}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder, with its payload.

    A revisit has the digest and length of the payload it repeats, but no payload. A record
    whose headers, lengths or digest do not hold comes with the reason in ``problem``. A task
    holds whole archives, each of at most 2 GB.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for content in batch.column(0):
                for record in archive_records(content.as_py()):
                    rows.append(record)
                    size += len(record.get("payload") or b"") + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, _RECORD.split(", "))])
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, _RECORD)
