"""A content-addressed web archive: every payload once, every record header as written.

An archive folder holds two tables. ``payloads`` has each distinct payload under its
SHA-256 digest. ``headers`` has the exact WARC and HTTP header of each record, with
the digest of its payload. Joining the two gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.session import ensure_checkpoint_dir, scratch_path
from kith.sources.tables import read_table

#: Smaller payloads are stored under each record's own response.
MIN_REVISIT_BYTES = 0
_CRLF = "\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: each 10 hexadecimal digits give 8 characters."""
    def eight(k: int) -> Column:
        digits = F.lpad(F.conv(F.substring(F.sha1(data), 10 * k + 1, 10), 16, 32), 8, "0")
        return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    return F.concat(*(eight(k) for k in range(4)))


def _line(name: str, value: Column) -> Column:
    """One header line; none if the value is null. Line breaks in a value are escaped."""
    safe = F.regexp_replace(F.regexp_replace(value.cast("string"), "\r", "%0D"), "\n", "%0A")
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(_CRLF)), F.lit(""))


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES,
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Store a record for each row of ``pages`` (``page_id, url, html``) in a new folder.

    Of records with equal payloads, that with the largest ``page_id`` is the response
    and the others revisit it. Payloads below ``min_revisit_bytes`` are all responses.
    A null page is an empty payload; a null ``page_id`` comes before all others; of
    equal rows, one is the response.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    captured = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    captured.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")
    records = captured.select("page_id", "url", "digest", F.length("payload").alias("n"), base32_sha1(F.col("payload")).alias("sha1"),
                              F.monotonically_increasing_id().alias("copy")).checkpoint()
    # stored, so that the join can split the many records of one payload
    last = records.groupBy("digest").agg(F.max(F.struct("page_id", "copy")).alias("last")).checkpoint()
    typed = records.join(last, "digest").withColumn(
        "revisit", (F.col("n") >= min_revisit_bytes) & (F.col("copy") != F.col("last.copy")))

    def record_id(page: str, copy: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(":"), F.col(copy), F.lit(">"))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}"), _line("Content-Length", F.col("n")), F.lit(_CRLF))
    block = F.octet_length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("n"))
    header = F.concat(
        F.lit(f"WARC/1.1{_CRLF}"), _line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _line("WARC-Record-ID", record_id("page_id", "copy")), _line("WARC-Date", F.lit(date)), _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(F.col("revisit"), F.concat(
            _line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            _line("WARC-Refers-To", record_id("last.page_id", "last.copy")))).otherwise(""),
        _line("Content-Type", F.lit("application/http;msgtype=response")), _line("Content-Length", block), F.lit(_CRLF), http)
    typed.select(F.encode(header, "UTF-8").alias("header"), "digest").write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: ``header, payload`` and ``record``, the bytes of the whole WARC record.

    A payload that doesn't have its digest fails the job.
    """
    found = F.unhex(F.sha2("payload", 256))
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", F.when(found == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest")))).alias("payload"))
    joined = spark.read.parquet(f"{path}/headers").join(payloads, "digest")
    revisit = F.decode("header", "UTF-8").startswith(f"WARC/1.1{_CRLF}WARC-Type: revisit")
    record = F.concat("header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")), F.lit(b"\r\n\r\n"))
    return joined.select("header", "payload", record.alias("record"))


def describe(records: DataFrame) -> DataFrame:
    """What the records' headers and payloads say: ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    text = F.decode("header", "UTF-8")

    def field(name: str, value: str) -> Column:
        return F.nullif(F.regexp_extract(text, rf"\r\n{name}: {value}\r\n", 1), F.lit(""))

    return records.select(
        field("WARC-Record-ID", r"<urn:page:(-?\d*):\d+>").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"), field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("payload_digest"),
        field("WARC-Type", "([a-z]+)").alias("record_type"), field("WARC-Refers-To", r"<urn:page:(-?\d*):\d+>").cast("long").alias("refers_to"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages, written to a new archive under the shared checkpoint folder and read back."""
    path = scratch_path(spark, "web-archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return describe(read_archive(spark, path))
