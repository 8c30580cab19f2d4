"""Web archives (WARC): writing captures and assembling them again.

A capture is one fetch of a page: a request record, a response record and a
metadata record.  The request and metadata records name the response by
``WARC-Concurrent-To``.  A payload that another capture already holds is
archived as a revisit record that refers to that capture's response.
"""

from __future__ import annotations

import gzip
import io

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logspark.llm.binary_files import read_files, write_blocks
from logspark.llm.common import written
from logspark.session import ship_package

CRLF = "\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = ("record_id string, type string, concurrent_to array<string>, refers_to string, target_uri string, "
          "date string, fields map<string,string>, payload binary")


def _record_id(kind: str, key: Column) -> Column:
    digits = F.md5(F.concat_ws(":", F.lit(kind), key.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(fields: dict[str, Column | str], block: Column) -> Column:
    """A record without its closing line ends; fields that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in fields.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines, length), F.lit(CRLF * 2), block)


def write_captures(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least: int = 1000) -> None:
    """Archive every row of ``pages`` as a capture in gzipped WARC files in the new folder ``path``.

    Of captures with equal payloads of ``least`` bytes or more, the one with
    the largest id keeps the payload; the others revisit it.  Null payloads
    are empty, a null URL is an empty one.  Repeated rows make equal records.
    Rows with a null id are captures whose id is empty.
    """
    body = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    keys = written(pages.select(F.col(id_col).alias("id"), F.octet_length(body).alias("n"), F.unhex(F.sha1(body.cast("binary"))).alias("digest"))
                   .filter(F.col("n") >= least), "payload-digests")
    shared = keys.groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    # Usually few, and then broadcast, so the pages are not shuffled.
    again = written(keys.join(shared, "digest").filter(F.col("id") < F.col("first"))
                    .select(F.col("id").alias("_id"), F.col("first").alias("_first")).distinct(), "revisits")
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.regexp_replace(url_col, r"[\r\n]", ""), F.lit("")).alias("url"),
                        body.alias("body")).join(again, F.col("id") == F.col("_id"), "left")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("body").cast("string"), F.lit(CRLF * 2))
    revisit = F.col("_first").isNotNull()
    name = F.coalesce(F.col("id").cast("string"), F.lit(""))
    own = _record_id("response", name)
    common = {"WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), "WARC-Target-URI": F.col("url")}
    response = _record({
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": own, **common,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1(F.col("body").cast("binary"))),
        "WARC-Profile": F.when(revisit, IDENTICAL), "WARC-Refers-To": F.when(revisit, _record_id("response", F.col("_first"))),
        "Content-Type": "application/http; msgtype=response"}, F.concat(http, F.when(revisit, "").otherwise(F.col("body"))))
    request = _record({"WARC-Type": "request", "WARC-Record-ID": _record_id("request", name), **common, "WARC-Concurrent-To": own,
                       "Content-Type": "application/http; msgtype=request"}, F.lit(f"GET / HTTP/1.1{CRLF * 2}"))
    metadata = _record({"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", name), **common, "WARC-Concurrent-To": own,
                        "Content-Type": "application/warc-fields"}, F.concat(F.lit("page-id: "), name, F.lit(CRLF)))
    write_blocks(rows, F.concat_ws(CRLF * 2, request, response, metadata), path, CRLF * 2, "gzip")


def _headers(lines: list[bytes]) -> list[tuple[str, str]]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return [(name.strip().lower(), value.strip()) for name, _, value in pairs]


def parse_records(stream) -> list[dict]:
    """The records of an uncompressed WARC stream, one at a time, by their stated lengths."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record: {line[:40]!r}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        pairs = _headers(lines)
        head = dict(pairs)
        block = stream.read(int(head["content-length"]))
        kind, fields = head.get("content-type", ""), {}
        if kind.startswith("application/http"):
            top, _, block = block.partition(b"\r\n\r\n")
            fields = dict(_headers(top.split(b"\r\n")[1:]))
        elif kind.startswith("application/warc-fields"):
            fields, block = dict(_headers(block.splitlines())), b""
        yield {"record_id": head["warc-record-id"], "type": head["warc-type"],
               "concurrent_to": [v for n, v in pairs if n == "warc-concurrent-to"], "refers_to": head.get("warc-refers-to"),
               "target_uri": head.get("warc-target-uri"), "date": head.get("warc-date"), "fields": fields, "payload": block}


def read_records(spark: SparkSession, path: str, batch_bytes: int = 16 << 20) -> DataFrame:
    """One row per record of the WARC files in ``path``, gzipped or not, with its payload.

    A task holds its compressed files and about ``batch_bytes`` of records.
    """
    def read(batches):
        for batch in batches:
            for content in batch["content"]:
                raw = io.BytesIO(content)
                rows, size = [], 0
                for record in parse_records(gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw):
                    rows.append(record)
                    size += len(record["payload"])
                    if size >= batch_bytes or len(rows) >= 5000:
                        yield pd.DataFrame(rows)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    ship_package(spark)
    return read_files(spark, path).mapInPandas(read, SCHEMA)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: (capture_id, response, request, metadata), each a struct of the record's columns.

    ``response`` is the response or revisit record.  Request and metadata
    records belong to the response that they name by concurrent-to, or that
    names them.  Records without a response make a capture of their own with a
    null response.  Records repeated under one id count once.
    """
    main = F.col("type").isin("response", "revisit")
    named = written(records.filter(main).select(F.col("record_id").alias("_main"), F.explode("concurrent_to").alias("_named")), "named")
    keyed = records.join(named, ~main & (F.col("record_id") == F.col("_named")), "left").withColumn(
        "capture_id", F.when(main, F.col("record_id")).otherwise(F.coalesce("_main", F.get("concurrent_to", F.lit(0)), "record_id")))
    whole = F.struct(*[F.col(c) for c in records.columns])

    def one(kind: Column, name: str) -> Column:
        return F.first(F.when(kind, whole), ignorenulls=True).alias(name)
    return keyed.groupBy("capture_id").agg(one(main, "response"), one(F.col("type") == "request", "request"),
                                           one(F.col("type") == "metadata", "metadata"))
