"""Web archives: write pages as WARC files and read them with tasks that each take a byte range.

Every record is a gzip member of its own, so a reader can start at any member. A task looks for gzip magic in its byte
range, accepts a candidate only if it decodes to a WARC header and the members behind it follow one another to the end
of the range, and owns the records that start inside its range. No index of the file is needed.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekpi.llm.common import default_parallelism, open_filesystem, stored, unique_name
from pulsekpi.session import new_run_dir

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"

RECORDS = "record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, payload_digest string"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_member(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit that names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{ID_PREFIX}{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '', url or '') or 'about:blank'}",
        f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}",
        "Content-Type: application/http;msgtype=response",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    block = http if refers_to is not None else http + payload
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: for a page whose payload another page has too, the largest such ``page_id``, else null.

    Payloads are compared by SHA-1. Digests are grouped before the texts are joined, so a payload that a third of all
    pages share costs one row a task, and its join partition can be split.
    """
    named = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    kept = named.groupBy(F.col("digest").alias("same")).agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n"))
    kept = kept.filter("n > 1").drop("n")
    return named.join(kept, F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", "html", F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to")
    )


def write_archives(
    pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z", max_file_bytes: int = 1 << 30
) -> DataFrame:
    """Write one record a row of ``pages`` (``page_id, url, html``; further columns are ignored).

    Null html is an empty payload and a null address becomes ``about:blank``. Of records with equal payloads the one
    with the largest id holds the payload and the others refer to it; rows that repeat that id hold it too. An empty
    table writes no file. ``folder`` must be reachable from every executor.

    Returns the written files: ``path, file_bytes, n_records``. Only files of successful task attempts are listed.
    """
    folder = folder or new_run_dir(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, size, count = None, "", 0, 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.record_batch([[f"{folder}/{path}"], [size], [count]], names=["path", "file_bytes", "n_records"])

        for batch in batches:
            for row in (r for start in range(0, batch.num_rows, 200) for r in batch.slice(start, 200).to_pylist()):
                if out is None:
                    files, top = open_filesystem(folder)
                    files.create_dir(top, recursive=True)
                    path = unique_name(f"pages-{TaskContext.get().partitionId():06d}", ".warc.gz")
                    out, size, count = files.open_output_stream(f"{top}/{path}", compression=None), 0, 0
                payload = row["html"].encode("utf-8", "surrogatepass")
                member = record_member(row["page_id"], row["url"], payload, row["refers_to"], date)
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= max_file_bytes:
                    yield done()
                    out = None
        if out is not None:
            yield done()

    return stored(mark_revisits(pages).mapInArrow(write, "path string, file_bytes long, n_records long"), "archive-files")


def read_member(source, at: int, keep: bool = True) -> tuple[int, bytes] | None:
    """Decode the gzip member at ``at``: where the next one starts and its content, or None if there is no WARC record.

    ``keep=False`` only checks the member and returns the first bytes of its content.
    """
    unpacker, parts, read = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof:
            source.seek(read)
            data = source.read(CHUNK)
            if not data:
                return None
            read += len(data)
            content = unpacker.decompress(data)
            if keep or not parts:
                parts.append(content)
            if parts[0] and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return read - len(unpacker.unused_data), b"".join(parts)


def first_member(source, start: int, end: int, size: int) -> int | None:
    """Where the first record that starts in the range begins.

    A payload can hold bytes that look like a member. Those are not followed by members up to the end of the range.
    """
    if start == 0:
        return 0 if size else None
    at = start
    while at < end:
        source.seek(at)
        data = source.read(CHUNK + len(MAGIC) - 1)
        found = data.find(MAGIC)
        if found < 0 or at + found >= end:
            at += CHUNK
            continue
        candidate = follow = at + found
        while follow is not None and follow < end:
            member = read_member(source, follow, keep=False)
            follow = member and member[0]
        if follow is not None and (follow == size or read_member(source, follow, keep=False)):
            return candidate
        at = candidate + 1
    return None


def parse_record(content: bytes) -> dict:
    """The fields of one record. A response's digest is computed from its payload and must equal the stated one."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    size = len(payload)
    if fields["WARC-Type"] == "revisit":
        length = re.search(rb"(?im)^content-length: *(\d+)", http)
        size = int(length[1]) if length else 0
    elif stated and base32_sha1(payload) != stated:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"), "record_type": fields["WARC-Type"],
        "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "target_uri": fields.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": stated, "payload": payload,
    }


def read_archives(files: DataFrame, split_bytes: int = 8 << 20, with_payload: bool = True) -> DataFrame:
    """Read the records of gzip-compressed archives. ``files`` has ``path`` and ``file_bytes``.

    Files are cut into ranges of ``split_bytes``, so one large file is read by many tasks. Returns ``record_id,
    record_type, refers_to, target_uri, payload_bytes, payload_digest`` and, if asked for, ``payload``.
    """
    schema = RECORDS + ", payload binary" * with_payload
    names = [field.split()[0] for field in schema.split(", ")]
    binary = {"payload": pa.binary(), "payload_bytes": pa.int64()}
    arrow = pa.schema([(name, binary.get(name, pa.string())) for name in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                rows, held = [], 0
                for row in _range_records(split["path"], split["begin"], split["end"], split["file_bytes"]):
                    held += len(row["payload"])
                    rows.append({name: row[name] for name in names})
                    if len(rows) >= 1000 or held >= 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    begins = F.sequence(F.lit(0).cast("long"), F.col("file_bytes") - 1, F.lit(split_bytes).cast("long"))
    splits = files.filter("file_bytes > 0").select("path", "file_bytes", F.explode(begins).alias("begin"))
    splits = splits.withColumn("end", F.least(F.col("begin") + split_bytes, F.col("file_bytes")))
    return splits.repartition(default_parallelism(files.sparkSession), "path", "begin").mapInArrow(read, schema)


def _range_records(path: str, begin: int, end: int, size: int) -> Iterator[dict]:
    files, local = open_filesystem(path)
    with files.open_input_file(local) as source:
        at = first_member(source, begin, end, size)
        while at is not None and at < end:
            member = read_member(source, at)
            if member is None:
                raise ValueError(f"no record at byte {at} of {path}")
            at, content = member
            yield parse_record(content)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives and describe each page from what is read back.

    Returns ``page_id, payload_bytes, payload_digest`` (base-32 SHA-1)``, record_type`` and ``refers_to``.
    """
    read = read_archives(write_archives(pages), with_payload=False)
    page = {name: F.substring(name, len(ID_PREFIX) + 1, 30).cast("long") for name in ("record_id", "refers_to")}
    return read.select(
        page["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page["refers_to"].alias("refers_to"),
    )
