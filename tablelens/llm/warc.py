"""Web archives: write captures as WARC files, read records back and put captures together again.

A capture is a transaction of three records: the request, the response (or a revisit record that
refers to an earlier response with the same payload) and metadata. Request and metadata name the
response in WARC-Concurrent-To; reading joins the three on it into one nested row.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.staging import staged
from tablelens.session import scratch_path, ship_package

#: smaller payloads are written out each time
REVISIT_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: payload bytes in one archive file, which a task reads whole; a larger payload has a file of its own
FILE_BYTES = 1 << 26
#: captures are written by size, from 0 bytes, 64 KiB and 8 MiB on
SIZE_CLASSES = (0, 1 << 16, 1 << 23)

_NL = "\r\n"
RECORD = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
          "http_status int, payload_digest string, payload_bytes long, payload binary, fields string")


def _record(kind, record_id: Column, uri: Column, content_type: str, block: Column, *headers: Column) -> Column:
    """One WARC record as text, without the line break that ends it."""
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    lines = [F.concat(F.lit("WARC-Type: "), kind if isinstance(kind, Column) else F.lit(kind)),
             F.concat(F.lit("WARC-Record-ID: "), record_id), F.concat(F.lit("WARC-Date: "), date),
             F.concat(F.lit("WARC-Target-URI: "), uri), *headers, F.lit(f"Content-Type: {content_type}"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    return F.concat(F.lit("WARC/1.1" + _NL), F.concat_ws(_NL, *lines), F.lit(_NL * 2), block, F.lit(_NL))


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                  revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write a capture of three records for every row of ``pages`` into gzipped WARC files under ``path``.

    The payload is the HTML in UTF-8, empty for a null. Of captures with equal payloads of at least
    ``revisit_bytes`` bytes the one with the largest key is a response and the others are revisits of
    it, which keep the HTTP headers but not the payload. Line breaks in a url are percent-encoded.
    Rows without a key are always responses; a repeated largest key makes several responses."""
    captures = pages.select(F.col(key).alias("key"), F.coalesce(url, F.lit("")).alias("url"),
                            F.coalesce(html, F.lit("")).alias("html"))
    captures = captures.withColumns({"digest": F.sha1(F.col("html").cast("binary")), "bytes": F.octet_length("html")})
    copies = staged(captures.where(F.col("bytes") >= revisit_bytes).groupBy("digest").agg(
        F.max("key").alias("original"), F.count("*").alias("n")).where("n > 1").select(F.col("digest").alias("same"), "original"),
        "repeated-payloads")
    captures = captures.join(copies, (F.col("digest") == F.col("same")) & (F.col("bytes") >= revisit_bytes), "left")
    again = F.coalesce(F.col("key") < F.col("original"), F.lit(False))

    def urn(part: str, of: str = "key"):
        return F.concat(F.lit("<urn:capture:"), F.coalesce(F.col(of).cast("string"), F.uuid()), F.lit(f":{part}>"))

    captures = captures.withColumns({
        "own": urn("response"), "again": again,
        "uri": F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))})
    own, uri, digest = F.col("own"), F.col("uri"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))
    together = F.concat(F.lit("WARC-Concurrent-To: "), own)
    refers = F.when(F.col("again"), F.concat(F.lit("WARC-Refers-To: "), urn("response", "original"), F.lit(f"{_NL}WARC-Profile: {_PROFILE}")))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_NL}Content-Type: text/html; charset=utf-8{_NL}Content-Length: "), F.col("bytes"), F.lit(_NL * 2))
    request = F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{_NL * 2}"))
    metadata = F.concat(F.lit("captureKey: "), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(_NL))
    records = [
        _record("request", F.replace(own, F.lit(":response>"), F.lit(":request>")), uri, "application/http;msgtype=request", request, together),
        _record(F.when(F.col("again"), "revisit").otherwise("response"), own, uri, "application/http;msgtype=response",
                F.when(F.col("again"), http).otherwise(F.concat(http, F.col("html"))), digest, refers),
        _record("metadata", F.replace(own, F.lit(":response>"), F.lit(":metadata>")), uri, "application/warc-fields", metadata, together),
    ]
    for least, end in zip(SIZE_CLASSES, (*SIZE_CLASSES[1:], None)):
        own_class = (F.col("bytes") >= least) & (F.lit(True) if end is None else F.col("bytes") < end)
        # the writer's line separator is the second of the two line breaks that end a record
        (captures.where(own_class).select(F.concat_ws(_NL, *records)).write.mode("append" if least else "error")
         .option("lineSep", _NL).option("compression", "gzip")
         .option("maxRecordsPerFile", FILE_BYTES // end if end else 1).text(path))


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split(_NL)
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of one WARC file, plain or gzipped in one or many members. Block lengths come from
    the headers, so payloads may hold anything, WARC headers included."""
    import gzip
    import hashlib

    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        start = data.index(b"\r\n\r\n", at) + 4
        head = _headers(data[at:start - 4])
        at = start + int(head.get("content-length", 0))
        record = {"record_id": head.get("warc-record-id"), "type": head.get("warc-type"), "target_uri": head.get("warc-target-uri"),
                  "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to")}
        if record["type"] in ("response", "revisit"):
            body = data.find(b"\r\n\r\n", start, at)
            body = at if body < 0 else body + 4
            http = data[start:body]
            status = re.match(rb"HTTP/\S+ (\d{3})", http)
            record["http_status"] = int(status[1]) if status else None
            if record["type"] == "response":
                payload = data[body:at]
                record |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}
            else:
                length = _headers(http).get("content-length")
                record |= {"payload_bytes": int(length) if length else None,
                           "payload_digest": (head.get("warc-payload-digest") or "").removeprefix("sha1:") or None}
        elif record["type"] == "metadata":
            record["fields"] = data[start:at].decode("utf-8", "replace")
        yield record


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files under ``path``. Digest and length of a payload are taken from the
    payload itself, for revisits from the headers. ``payloads=False`` leaves the payloads out."""
    ship_package(spark)
    names = [column.split()[0] for column in RECORD.split(", ")]

    def parse(batches: Iterator) -> Iterator:
        import pyarrow as pa

        kinds = {"http_status": pa.int32(), "payload_bytes": pa.int64(), "payload": pa.binary()}
        for batch in batches:
            for archive in batch.column(0):
                rows: list[dict] = []
                size = 0
                for record in parse_records(archive.as_py()):
                    size += len(record.get("payload", b"")) if payloads else 0
                    rows.append(record if payloads else {**record, "payload": None})
                    if size > 1 << 25:
                        yield _batch(rows, names, kinds)
                        rows, size = [], 0
                yield _batch(rows, names, kinds)

    def _batch(rows, names, kinds):
        import pyarrow as pa

        return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], kinds.get(n, pa.string())) for n in names], names=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: (capture_id, response, request, metadata).

    Requests and metadata are joined to the response or revisit whose id they name as concurrent; a
    missing one is null. If several name the same response, the one with the smallest id is taken.
    Requests and metadata of no response in ``records`` are left out."""
    columns = [c for c in records.columns]

    def companions(kind: str) -> DataFrame:
        own = records.where(F.col("type") == kind).select("concurrent_to", F.struct("record_id", "target_uri", "fields").alias(kind))
        return own.groupBy("concurrent_to").agg(F.min(kind).alias(kind)).withColumnRenamed("concurrent_to", f"{kind}_of")

    responses = records.where(F.col("type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"), F.struct(*columns).alias("response"))
    for kind in ("request", "metadata"):
        side = companions(kind)
        responses = responses.join(side, F.col("capture_id") == F.col(f"{kind}_of"), "left").drop(f"{kind}_of")
    return responses


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back and report each capture's payload and record type."""
    path = scratch_path(spark, "archive")
    write_archive(spark.read.parquet(os.path.join(data_dir, "pages.parquet")), path)
    captures = assemble_captures(staged(read_records(spark, path, payloads=False), "archive-records"))
    return captures.select(
        F.regexp_extract("metadata.fields", r"captureKey: (-?\d+)", 1).try_cast("long").alias("page_id"),
        "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"),
        F.nullif(F.regexp_extract("response.refers_to", r"capture:(-?\d+):", 1), F.lit("")).cast("long").alias("refers_to"))
