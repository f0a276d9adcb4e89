"""Web archives (WARC 1.1) that store equal payloads once.

Only headers are compared: pages with equal payload digests are joined to the
first of them, and each archive record is then written with headers of its
own, either with its payload or as a revisit that names the record holding it.
Records are compressed one by one, so readers can start at any of them.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.staging import SharedFile, open_shared

LEAST_REVISIT_BYTES = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 31  # zlib's window size with a gzip header
_READ_BYTES = 1 << 20


def resolve_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """page_id and refers_to of each page of ``pages`` (page_id, html) whose payload a smaller page_id has too.

    Payloads under ``least_bytes`` bytes are never revisits; a page without an id is none either.
    """
    size = F.octet_length("html")
    headers = pages.where((size >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", F.sha2("html", 256).alias("digest"))
    originals = headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    return headers.join(originals, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = hashlib.sha256(payload).hexdigest()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'none' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html) into archives in ``folder``.

    A NULL html is an empty payload. A page_id names one page. ``date`` is the
    capture time, now if not given. Returns the ``parts`` table: the archives'
    names and numbers of records.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisits = resolve_revisits(pages)
    rows = pages.select("page_id", "url", "html").join(revisits, "page_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        name, out, records = f"pages-{context.partitionId():05d}.warc.gz", None, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to")), strict=True):
                out = out or SharedFile(folder, name, context.taskAttemptId())
                out.write(_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), stamp))
                records += 1
        if out:
            out.commit()
            yield pa.RecordBatch.from_pydict({"name": [name], "records": [records]})

    rows.mapInArrow(write, "name string, records long").write.parquet(f"{folder}/parts")
    return pages.sparkSession.read.parquet(f"{folder}/parts")


def _records(source: pa.NativeFile) -> Iterator[bytes]:
    """The unpacked records of an archive, one at a time."""
    data = source.read(_READ_BYTES)
    while data:
        member, parts = zlib.decompressobj(_GZIP), []
        while not member.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(data))
            data = member.unused_data or (b"" if member.eof else source.read(_READ_BYTES))
        yield b"".join(parts)
        data = data or source.read(_READ_BYTES)


def _page(uri: str | None) -> int | None:
    name = (uri or "").strip("<>").rpartition(":")[2]
    return int(name) if re.fullmatch(r"-?\d+", name) else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, a row each.

    page_id, url, record_type, refers_to, payload (NULL for revisits), and
    payload_bytes and payload_digest (hexadecimal SHA-256) of the full payload,
    which a revisit takes from its headers.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]

    def parse(record: bytes) -> tuple:
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
        common = _page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], _page(fields.get("WARC-Refers-To"))
        if fields["WARC-Type"] == "revisit":
            return *common, None, int(http.rpartition(b"Content-Length: ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
        return *common, payload, len(payload), hashlib.sha256(payload).hexdigest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for name in batch["name"].to_pylist():
                rows: list[tuple] = []
                with open_shared(folder, name) as source:
                    for record in _records(source):
                        rows.append(parse(record))
                        if len(rows) == 500:
                            yield packed(rows)
                            rows = []
                if rows:
                    yield packed(rows)

    parts = spark.read.parquet(f"{folder}/parts")
    return parts.repartition(max(1, parts.count()), "name").mapInArrow(read, schema)
