"""Content-addressed web archive: every payload is stored once, record headers exactly as they are.

An archive has two Parquet tables. ``payloads`` has each distinct payload under its
SHA-256. ``headers`` has one row per WARC record with the bytes before its payload and
the address of the payload. Joining the two by address gives the original records.
Payload bytes are shuffled at most once, and copies of a payload not at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.session import materialize, new_run_dir
from candela.sources.tables import read_table

# Payloads from so many bytes on are written once and revisited by equal ones; smaller ones are all responses.
MIN_REVISIT_BYTES = 0
# Pages carry no time of capture.
CAPTURED_AT = "1970-01-01T00:00:00Z"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as 32 upper-case base32 digits: 20 bits, five hex digits, become four of them."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _one_line(url: Column) -> Column:
    """The URL with line breaks percent-encoded, as one would end its header line."""
    return F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def _record_id(*parts: Column) -> Column:
    name = F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_web_archive(spark: SparkSession, pages: DataFrame, path: str, key: str = "page_id", url: str = "url",
                      payload: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES,
                      captured_at: str = CAPTURED_AT) -> None:
    """Write a WARC record per row of `pages` below `path`.

    Of the records with one payload, that with the largest key (then URL) is a
    response and the others revisit it. A null payload is an empty one. Null keys
    come before all others. Rows repeated as a whole are records of their own, of
    which one can be the response.
    """
    body = F.coalesce(F.encode(F.col(payload).cast("string"), "UTF-8"), F.lit(b""))
    content = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                           body.alias("payload")).withColumn("address", F.unhex(F.sha2("payload", 256)))
    rows = materialize(spark, content.select(
        "page_id", "url", "address", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest")), "web_archive") \
        .groupBy("page_id", "url", "address", "payload_bytes", "payload_digest").agg(F.count("*").alias("rows"))
    last = rows.groupBy("address").agg(F.max(F.struct("page_id", "url", "rows")).alias("last"))

    records = rows.join(last, "address").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    own = (F.col("page_id").eqNullSafe(F.col("last.page_id")) & F.col("url").eqNullSafe(F.col("last.url"))
           & (F.col("copy") == 1)) | (F.col("payload_bytes") < min_revisit_bytes)
    target = F.when(~F.col("own"), _record_id(F.col("last.page_id"), F.col("last.url"), F.lit(1)))
    length = F.lit(len(_HTTP_HEAD)) + F.when(F.col("own"), F.col("payload_bytes")).otherwise(0)
    lines = [F.lit("WARC/1.1"),
             F.concat(F.lit("WARC-Type: "), F.col("record_type")),
             F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"), F.col("url"), F.col("copy"))),
             F.concat(F.lit("WARC-Target-URI: "), _one_line(F.col("url"))),
             F.lit(f"WARC-Date: {captured_at}"),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
             F.concat(F.lit("WARC-Refers-To: "), target),
             F.when(~F.col("own"), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
             F.lit("Content-Type: application/http; msgtype=response"),
             F.concat(F.lit("Content-Length: "), length.cast("string"))]
    records = records.withColumn("own", own).withColumn("record_type", F.when(F.col("own"), "response").otherwise("revisit"))
    records.select("page_id", "address", "payload_digest", "record_type",
                   F.when(~F.col("own"), F.col("last.page_id")).alias("refers_to"),
                   F.encode(F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n" + _HTTP_HEAD)), "UTF-8").alias("header")) \
        .write.parquet(f"{path}/headers")

    def of(kept: DataFrame) -> DataFrame:
        same = [content[c].eqNullSafe(kept[c]) for c in ("page_id", "url", "address")]
        return content.join(kept, reduce(Column.__and__, same), "left_semi").select("address", "payload")

    kept = last.select("last.page_id", "last.url", "address", "last.rows")
    of(kept.where("rows = 1")).write.parquet(f"{path}/payloads")
    repeated = kept.where("rows > 1")
    if not repeated.isEmpty():
        of(repeated).dropDuplicates(["address"]).write.mode("append").parquet(f"{path}/payloads")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The original records: page_id, record_type, refers_to and all bytes of each."""
    headers, payloads = spark.read.parquet(f"{path}/headers"), spark.read.parquet(f"{path}/payloads")
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(payloads, "address").select(
        "page_id", "record_type", "refers_to", F.concat("header", block, F.lit(b"\r\n\r\n")).alias("record"))


def _field(name: str) -> Column:
    """The value of a field in a record's header; null if it has none."""
    found = F.regexp_extract(F.decode("header", "UTF-8"), f"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def read_payload_index(spark: SparkSession, path: str) -> DataFrame:
    """Per record what its header says, with the size and digest of its stored payload.

    Record type, digest and the record referred to come from the header's own bytes. A payload that matches
    neither its address nor the digest of a header stops the job, and so does a reference to no response.
    """
    stored = spark.read.parquet(f"{path}/payloads").withColumn("found", F.unhex(F.sha2("payload", 256)))
    checked = stored.select(
        F.when(F.col("found") == F.col("address"), F.col("address"))
        .otherwise(F.raise_error(F.lit("a stored payload does not match its address"))).alias("address"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    records = spark.read.parquet(f"{path}/headers").select(
        "page_id", "address", _field("WARC-Type").alias("record_type"), _field("WARC-Payload-Digest").alias("digest"),
        _field("WARC-Record-ID").alias("record_id"), _field("WARC-Refers-To").alias("target"))
    # A payload has one record that others refer to, so it is found by address, with the payload.
    responses = records.where("record_type = 'response'").select(
        "address", F.col("record_id").alias("response_id"), F.col("page_id").alias("response_page"))
    plain = records.where(F.col("target").isNull()).join(checked, "address").withColumn("refers_to", F.lit(None).cast("long"))
    revisits = records.where(F.col("target").isNotNull()).join(checked, "address").join(responses, "address", "left") \
        .withColumn("refers_to", F.when(F.col("target") == F.col("response_id"), F.col("response_page"))
                    .otherwise(F.raise_error(F.lit("a revisit refers to no response with its payload"))))
    matches = F.when(F.col("digest") == F.concat(F.lit("sha1:"), "payload_digest"), F.col("payload_digest")) \
        .otherwise(F.raise_error(F.lit("a header's digest does not match the stored payload")))
    return plain.unionByName(revisits.select(plain.columns)).select(
        "page_id", "payload_bytes", matches.alias("payload_digest"), "record_type", "refers_to")


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the pages table and read the archive back: payload size, digest and record type per page."""
    path = new_run_dir(spark, "web_archive")
    write_web_archive(spark, read_table(spark, sf_dir, "pages"), path)
    return read_payload_index(spark, path)
