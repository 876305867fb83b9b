"""Content-addressed web archive in WARC records.

Each distinct payload is stored once under its SHA-256. The records, their exact
WARC and HTTP headers, are a table of their own: the first page with a payload is
a ``response``, later ones ``revisit`` it. Whole records come back by joining the
two, after every payload has been checked against its digest.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.llm.store import new_folder, stored

LEAST_SHARED = 100  # shorter payloads are never revisits
RECORDS_AT_ONCE = 1000  # a payload of more records is joined to them in shares of about so many
EOL = "\r\n"


def _digest(payload: Column) -> Column:
    return F.sha2(payload, 256)


def _headers(captured: str) -> tuple[Column, Column]:
    """The WARC header and the HTTP header of a record, as text, each with its closing blank line."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=utf-8{EOL}Content-Length: "), F.col("size"), F.lit(EOL * 2))
    revisit = F.col("type") == "revisit"
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))
    lines = F.concat_ws(
        EOL,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "type"),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page"))),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit(EOL),
    )
    return lines, http


def write_archive(pages: DataFrame, path: str | None = None, captured: str | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> str:
    """Archive every row of ``pages`` under ``path`` (a new shared folder by default), which is returned.

    A null page is an empty payload. Among equal payloads of at least 100 bytes the
    smallest page id is the response; if only rows without an id have the payload, all are.
    White space and control characters in a URL are written as ``%20``; a null URL has no header line.
    """
    path = path or new_folder(pages.sparkSession, "web-archive")
    captured = captured or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    whole = pages.select(F.col(id_col).cast("bigint").alias("page"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    whole = whole.select("page", "url", "payload", _digest(F.col("payload")).alias("digest"))
    # One copy of each payload; copies are dropped before the shuffle where they were read together.
    whole.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")
    rows = stored(whole.select("page", "url", "digest", F.octet_length("payload").cast("bigint").alias("size")), "archived-pages")
    first = stored(rows.filter(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("page").alias("first")), "first-pages")
    rows = rows.join(first, "digest", "left").withColumn("type", F.when(F.coalesce(F.col("page") == F.col("first"), F.col("first").isNull()), "response").otherwise("revisit"))
    warc, http = _headers(captured)
    rows.select("digest", warc.alias("warc_header"), http.alias("http_header")).write.parquet(f"{path}/records")
    return path


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The archived records: page_id, payload_bytes, payload_digest, record_type, refers_to, both headers and, if asked for, the payload.

    Everything is read from the stored headers and payloads. A payload that doesn't match its digest is an error.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    same = F.when(_digest(F.col("payload")) == F.col("digest"), F.octet_length("payload")).otherwise(F.raise_error(F.lit("a stored payload doesn't match its digest")).cast("int"))
    payloads = payloads.select("digest", same.cast("bigint").alias("payload_bytes"), *["payload"] * with_payload)
    if not with_payload:
        payloads = stored(payloads, "checked-payloads")  # both sides of the join are then shuffled, so that a payload of many pages can be split
    field = lambda name, value: F.regexp_extract("warc_header", f"\r\n{name}: {value}\r\n", 1)
    number = lambda text: F.when(text.rlike("^-?[0-9]+$"), text).cast("bigint")
    records = spark.read.parquet(f"{path}/records").select(
        number(field("WARC-Record-ID", "<urn:page:([^>]*)>")).alias("page_id"),
        field("WARC-Payload-Digest", "sha256:([0-9a-f]*)").alias("digest"),
        field("WARC-Type", "([a-z]*)").alias("record_type"),
        number(field("WARC-Refers-To", "<urn:page:([^>]*)>")).alias("refers_to"),
        "warc_header",
        "http_header",
    )
    if with_payload:
        shares = F.ceil(F.count(F.lit(1)) / RECORDS_AT_ONCE).cast("int").alias("shares")
        shared = stored(spark.read.parquet(f"{path}/records").groupBy("digest").agg(shares).filter("shares > 1"), "shared-payloads")
        shares = F.coalesce("shares", F.lit(1))
        payloads = payloads.join(shared, "digest", "left").withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))).drop("shares")
        records = records.join(shared, "digest", "left").withColumn("share", F.pmod(F.xxhash64("warc_header"), shares).cast("int"))
    kept = ["page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to", "warc_header", "http_header"]
    return records.join(payloads, ["digest", "share"] if with_payload else "digest").select(*kept, *["payload"] * with_payload)


def rebuilt_records(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, record_type, refers_to, head_bytes, record): each page's original record, its headers and payload, also where the archive holds a revisit."""
    record = F.concat(F.col("warc_header").cast("binary"), F.col("http_header").cast("binary"), "payload")
    head = F.octet_length("warc_header") + F.octet_length("http_header")
    return read_archive(spark, path).select("page_id", "record_type", "refers_to", head.alias("head_bytes"), record.alias("record"))


def export_warc(spark: SparkSession, archive: str, path: str) -> None:
    """Write the archive as ordinary WARC files, one for each task, to the new folder ``path``."""
    records = read_archive(spark, archive)
    block = F.when(F.col("record_type") == "response", F.col("payload").cast("string")).otherwise("")
    # The text writer ends each row with a line feed, which is the last byte of a record.
    records.select(F.concat("warc_header", "http_header", block, F.lit("\r\n\r"))).write.text(path)
