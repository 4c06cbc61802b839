"""Web archives (WARC) that store each payload once.

Only the headers of the records, with the digest of the payload, are shuffled to
find repeated payloads.  The first record of each payload keeps it as a
response; the others become revisit records that refer to it.  Spark's text
writer lays the records end to end in compressed archives and Spark's text
reader streams them back, so archives may lie in any store that Spark reaches
and a task holds one record at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
RECORD_ID = "urn:page:"
NO_ID = "none"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_BYTES = 100


def payload_headers(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Page id, size and SHA-256 of every payload; a missing payload is an empty one."""
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    return pages.select(F.col(id_col).alias("page_id"), F.octet_length(payload).cast("long").alias("payload_bytes"),
                        F.sha2(payload, 256).alias("payload_digest"))


def revisits(headers: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Pages whose payload another page with a smaller id has too: ``page_id``, ``payload_digest`` and that page, ``refers_to``.

    A page without an id comes after all others.  Payloads under ``least_bytes`` are not worth a reference.  The originals are
    aggregated before the shuffle, so a payload that very many pages share
    costs one row per task there, and the join may split its pages.
    """
    large = headers.where(F.col("payload_bytes") >= least_bytes)
    originals = (large.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"))
    later = large.join(originals, "payload_digest").where("refers_to is not null and coalesce(page_id > refers_to, true)")
    return later.select("page_id", "payload_digest", "refers_to").distinct()


def lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field without a value is left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value),
                                          F.lit("\r\n")), F.lit("")) for name, value in fields))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z", least_bytes: int = LEAST_BYTES) -> None:
    """Write one record for every page to compressed archives in the new folder ``path``.

    ``date`` is the time of capture, in the form of the WARC standard.  A page
    that repeats the payload of a page with a smaller id becomes a revisit
    record.  Rows with equal page id and payload are written alike.
    """
    repeated = revisits(payload_headers(pages, id_col, html_col), least_bytes).withColumnRenamed("page_id", "id")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.regexp_replace(url_col, r"[\r\n]", "").alias("url"),
                        html.alias("html"), F.sha2(F.encode(html, "UTF-8"), 256).alias("digest"))
    rows = rows.join(repeated, rows.page_id.eqNullSafe(repeated.id) & (rows.digest == repeated.payload_digest), "left")
    size = F.octet_length("html")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), lines(("Content-Type", "text/html; charset=utf-8"),
                                                       ("Content-Length", size.cast("string"))), F.lit("\r\n"))
    block = F.when(F.col("refers_to").isNull(), F.concat(http, "html")).otherwise(http)
    name = lambda column: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(column).cast("string"), F.lit(NO_ID)), F.lit(">"))
    again = F.col("refers_to").isNotNull()
    record = F.concat(
        F.lit(VERSION),
        lines(("WARC-Type", F.when(again, "revisit").otherwise("response")), ("WARC-Record-ID", name("page_id")),
              ("WARC-Target-URI", F.col("url")), ("WARC-Date", date),
              ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
              ("WARC-Profile", F.when(again, PROFILE)), ("WARC-Refers-To", F.when(again, name("refers_to"))),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", F.octet_length(block).cast("string"))),
        F.lit("\r\n"), block)
    record_rows = rows.select(record.alias("value"))
    record_rows.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def fields_of(head: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.lower(): value for name, _, value in pairs}


def parsed(record: bytes, body: int) -> tuple:
    """Page, size, digest, type and original of a record without its version line."""
    fields = fields_of(record[:body])
    http_end = record.index(b"\r\n\r\n", body) + 4
    name = fields["warc-record-id"].strip("<>").removeprefix(RECORD_ID)
    page = None if name == NO_ID else int(name)
    if fields["warc-type"] == "revisit":
        size = int(fields_of(record[body:http_end])["content-length"])
        original = int(fields["warc-refers-to"].strip("<>").removeprefix(RECORD_ID))
        return page, size, fields["warc-payload-digest"].removeprefix("sha256:"), "revisit", original
    payload = memoryview(record)[http_end:]
    return page, len(payload), sha256(payload).hexdigest(), "response", None


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse records from whole archives that the reader cut at each ``RECORD_END``.

    Headers and payloads hold that text too, so the pieces are joined again
    until a record has the length that its header states.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    end = RECORD_END.encode()
    parts: list[bytes] = []
    size = needed = body = 0
    for batch in batches:
        found = []
        for piece in batch.column(0):
            parts.append(piece.as_py() + end)
            size += len(parts[-1])
            while size >= needed:
                held = b"".join(parts)
                if needed:
                    found.append(parsed(held[:needed - len(end)], body))
                held = held[needed:].lstrip(b"\r\n")
                parts, size, needed = [held], len(held), 0
                if not held:
                    break
                body = held.index(end) + len(end)
                needed = body + int(fields_of(held[:body])["content-length"]) + len(end)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (of the full
    payload: measured for a response, as recorded for a revisit),
    ``record_type`` and ``refers_to`` (the page that holds a revisit's payload).
    """
    pieces = spark.read.option("lineSep", RECORD_END).text(path).select(F.col("value").cast("binary"))
    return pieces.mapInArrow(records, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                      "refers_to long")
