"""Web archives (WARC): writing captures and putting them together again.

A capture is several records: the request, the response (or, for a payload
stored before, a revisit that refers to it) and metadata. Records name the one
they were made with in ``WARC-Concurrent-To``; reading joins them by it into
one nested row. Spark writes and reads the files, so they can live in any
storage it reaches, and a lost task is simply written again.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormetric.session import materialize

END = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes bigint, body binary"
)
INFLATE = 4_000_000
BATCH_BYTES = 16_000_000


def _record_id(page_id: Column, kind: str) -> Column:
    """A stable identifier in UUID form, from the page and the kind of record."""
    h = F.md5(F.concat(F.lit(f"{kind}:"), page_id.cast("string")))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(fields: dict[str, Column | str], block: Column) -> Column:
    """One record without its closing blank lines. A null field is left out."""
    lines = [F.concat(F.lit(f"{name}: "), v if isinstance(v, Column) else F.lit(v)) for name, v in fields.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines, length), F.lit(END + END), block)


def write_archives(
    pages: DataFrame, path: str, captured_at: str, least_revisit_bytes: int = 100, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> None:
    """Write three records per row of ``pages`` as gzip-compressed archives.

    Of rows with equal payloads of at least ``least_revisit_bytes``, the one
    with the smallest id is written in full and the others as revisits of it.
    A null html is an empty payload; a null url is left out. Ids must be unique
    and not null. An empty table gives a folder without records.
    """
    page = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    page = page.select("*", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("bytes"))
    first = materialize(
        page.where(F.col("bytes") >= least_revisit_bytes).groupBy("digest")
        .agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1").select("digest", "first")
    )
    page = page.join(first, "digest", "left")
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("page"))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    main = _record_id(F.col("page"), "response")
    common = {"WARC-Date": captured_at, "WARC-Target-URI": uri}
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("bytes").cast("string"), F.lit(END + END)
    )
    response = _record(
        {
            "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": main,
            **common,
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Refers-To": F.when(revisit, _record_id(F.col("first"), "response")),
            "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
            "Content-Type": "application/http;msgtype=response",
        },
        F.when(revisit, http).otherwise(F.concat(http, "html")),
    )
    request = _record(
        {"WARC-Type": "request", "WARC-Record-ID": _record_id(F.col("page"), "request"), "WARC-Concurrent-To": main, **common,
         "Content-Type": "application/http;msgtype=request"},
        F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{END}{END}")),
    )
    metadata = _record(
        {"WARC-Type": "metadata", "WARC-Record-ID": _record_id(F.col("page"), "metadata"), "WARC-Concurrent-To": main, **common,
         "Content-Type": "application/warc-fields"},
        F.concat(F.lit("page-id: "), F.col("page").cast("string"), F.lit(END)),
    )
    records = page.select(F.explode(F.array(request, response, metadata)).alias("record"))
    # The writer ends each record with the two blank lines the format asks for.
    records.write.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", 60_000).text(path)


def _inflated(content: memoryview) -> Iterator[bytes]:
    """The bytes of an archive, whether plain, one gzip member or one per record."""
    if bytes(content[:2]) != b"\x1f\x8b":
        yield bytes(content)
        return
    rest = content
    while len(rest):
        member, at = zlib.decompressobj(31), 0
        while not member.eof and at < len(rest):
            yield member.decompress(rest[at : at + INFLATE])
            at += INFLATE
        rest = rest[min(at, len(rest)) - len(member.unused_data) :] if member.eof else rest[:0]


def parse_archive(content: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, names in lower case, and block of each record. Blocks are
    cut by their stated length, so they may hold anything, other records too.
    A record broken off at the end of the file is left out."""
    parts, buffer, at = _inflated(content), bytearray(), 0

    def have(n: int) -> bool:
        nonlocal buffer, at
        while len(buffer) - at < n:
            part = next(parts, None)
            if part is None:
                return False
            buffer, at = buffer[at:] + part, 0
        return True

    while True:
        while have(1) and buffer[at] in b"\r\n":
            at += 1
        seen = 0
        while (end := buffer.find(b"\r\n\r\n", at + max(0, seen - 3))) < 0:
            seen = len(buffer) - at
            if not have(seen + 1):
                return
        lines = bytes(buffer[at:end]).decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(fields.get("content-length", 0))
        at = end + 4
        if not have(size):
            return
        yield fields, bytes(buffer[at : at + size])
        at += size


def read_records(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Every record of the archives in ``path``: :data:`RECORD`.

    Digest and size of a response are computed from the payload read; those of
    a revisit are what its headers say. ``body`` is the payload, or the block
    of other records; without ``payload`` it is left out of responses.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "body" else pa.string()) for n in (c.split()[0] for c in RECORD.split(", "))])
        rows, held = [], 0
        for batch in batches:
            for content in batch.column("content"):
                for fields, block in parse_archive(memoryview(content.as_buffer())):
                    kind, digest, size, body = fields.get("warc-type"), None, None, block
                    if kind in ("response", "revisit"):
                        head, _, body = block.partition(b"\r\n\r\n")
                        digest, size = hashlib.sha256(body).hexdigest(), len(body)
                        if kind == "revisit":
                            digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
                            said = [x.partition(b":")[2] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                            size = int(said[0]) if said else None
                        body = body if payload else None
                    names = ("warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri")
                    rows.append((kind, *(fields.get(n) for n in names), digest, size, body))
                    held += 500 + len(body or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(records, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``record_id``, the structs ``request``, ``response``
    (or revisit) and ``metadata``, joined through their concurrent-to
    identifiers. A capture without request or metadata has null there."""
    cols = [F.col(c) for c in records.columns]
    response = records.where(F.col("type").isin("response", "revisit")).select("record_id", F.struct(*cols).alias("response"))
    for kind in ("request", "metadata"):
        other = records.where(F.col("type") == kind).select(F.col("concurrent_to").alias("record_id"), F.struct(*cols).alias(kind))
        response = response.join(other, "record_id", "left")
    return response.select("record_id", "request", "response", "metadata")
