"""Web archives: convert legacy ARC files to WARC, and read and write WARC files.

An ARC file is a run of records, each a header line and as many bytes as the line's last field says. The file's
first record names the version, which decides the header fields. WARC records need more than ARC has, so their
identifiers come from the file's name and the record's offset, their times from the archive date, and their
digests from the payload.

Spark's text writer stores one WARC record per row, with the blank lines that end a record as its row separator.
So files are committed like any other table and can lie in any store that Spark writes to.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators.materialize import materialize

#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT = 1000
#: Payload bytes in one WARC file.
FILE_BYTES = 32_000_000
_END = "\r\n\r\n"
_FIELDS = {1: 5, 2: 10}
_RECORD = "record_id string, uri string, date string, ip string, rank long, http binary, payload binary, digest string"
_ROWS = 200


def _plain(content: bytes) -> bytes:
    """The file's bytes, unpacked if it is gzipped (with one member for each record or one for all)."""
    if content[:2] != b"\x1f\x8b":
        return content
    parts = []
    while content:
        reader = zlib.decompressobj(31)
        parts.append(reader.decompress(content))
        content = reader.unused_data
    return b"".join(parts)


def parse_arc(content: bytes) -> Iterator[tuple[int, list[str], bytes]]:
    """Offset, header fields and block of every record after the version record."""
    at, fields = 0, 5
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").split(" ")
        if line == [""]:
            at += 1
            continue
        if end < 0 or not line[-1].isdigit() or end + 1 + int(line[-1]) > len(content):
            raise ValueError(f"broken ARC record at byte {at}")
        block = content[end + 1 : end + 1 + int(line[-1])]
        if line[0].startswith("filedesc:"):
            fields = _FIELDS[int(block.split(b" ", 1)[0])]
        elif len(line) != fields:
            raise ValueError(f"{len(line)} fields instead of {fields} at byte {at}")
        else:
            yield at, line, block
        at = end + 1 + len(block)


def _header(http: bytes, name: str) -> str | None:
    for line in http.decode("latin-1").split("\r\n")[1:]:
        key, _, value = line.partition(":")
        if key.lower() == name.lower():
            return value.strip()
    return None


def _convert(rank_header: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "uri", "date", "ip", "rank", "http", "payload", "digest"]
        kinds = [pa.string()] * 4 + [pa.int64(), pa.binary(), pa.binary(), pa.string()]
        for batch in batches:
            rows = []
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                for at, line, block in parse_arc(_plain(content.as_py() or b"")):
                    http, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    stamp = line[2].ljust(14, "0")
                    date = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z"
                    rank = _header(http, rank_header) or ""
                    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}>"
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((name, line[0], date, line[1], int(rank) if rank.lstrip("-").isdigit() else None, http + gap, payload, digest))
                    if len(rows) == _ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return run


def arc_records(files: DataFrame, rank_header: str = "X-Archive-Rank") -> DataFrame:
    """The records of ARC files (path, content), as ``spark.read.format("binaryFile")`` reads them.

    Both header versions are read. ``rank`` is the whole number in the HTTP header ``rank_header``, else null;
    ``payload`` is what follows the HTTP headers and ``digest`` its SHA-1 in base 32. An empty file has no records; one whose lengths do not add up
    raises ``ValueError``.
    """
    return files.select("path", "content").mapInArrow(_convert(rank_header), _RECORD)


def find_revisits(records: DataFrame) -> DataFrame:
    """(record_id, refers_to): of records with equal payloads of ``LEAST_REVISIT`` bytes or more, all but the one
    of highest rank (then record_id) refer to that one."""
    return _revisits(records.select("record_id", "rank", "digest", F.length("payload").alias("size")))


def _revisits(sizes: DataFrame) -> DataFrame:
    long = sizes.where(F.col("size") >= LEAST_REVISIT)
    first = long.groupBy("digest").agg(F.max(F.struct("rank", "record_id")).alias("m"), F.count(F.lit(1)).alias("n"))
    first = first.where("n > 1").select("digest", F.col("m.record_id").alias("refers_to"))
    return long.join(first, "digest").where("record_id <> refers_to").select("record_id", "refers_to")


def write_warc(records: DataFrame, folder: str) -> None:
    """Write ``records`` as gzipped WARC 1.1 files; a record with an equal payload elsewhere becomes a revisit."""
    sizes = materialize(records.select("record_id", "rank", "digest", F.length("payload").alias("size")), "record_sizes")
    files = max(1, -(-(sizes.agg(F.sum("size")).first()[0] or 0) // FILE_BYTES))
    # Payloads are dealt to their files first; the join then only brings the few revisits to them.
    rows = records.repartition(files, "record_id").join(_revisits(sizes).hint("shuffle_hash"), "record_id", "left")
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(F.length("http") > 0, "response").otherwise("resource")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("uri")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Content-Type", F.when(F.length("http") > 0, "application/http;msgtype=response")),
        line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )
    text = rows.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
    text.write.text(folder, compression="gzip", lineSep=_END)


def _parse_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            data, at, rows = _plain(content.as_py()), 0, []
            while at < len(data):
                end = data.index(b"\r\n\r\n", at)
                head = dict(x.split(": ", 1) for x in data[at:end].decode().split("\r\n")[1:])
                block = data[end + 4 : end + 4 + int(head["Content-Length"])]
                at = end + 8 + len(block)
                http, gap, payload = block.partition(b"\r\n\r\n") if "Content-Type" in head else (b"", b"", block)
                digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                if head["WARC-Type"] != "revisit" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"payload of {head['WARC-Record-ID']} does not match its digest")
                rows.append(
                    [head["WARC-Record-ID"], head["WARC-Type"], head.get("WARC-Target-URI"), head["WARC-Date"], digest]
                    + [head.get("WARC-Refers-To"), http + gap, payload]
                )
                if len(rows) == _ROWS or at >= len(data):
                    kinds = [pa.string()] * 6 + [pa.binary()] * 2
                    names = ["record_id", "record_type", "uri", "date", "digest", "refers_to", "http", "payload"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows = []


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of gzipped or plain WARC files, ``digest`` in hexadecimal; a payload that does not match its digest raises ``ValueError``."""
    schema = "record_id string, record_type string, uri string, date string, digest string, refers_to string"
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_parse_warc, f"{schema}, http binary, payload binary")
