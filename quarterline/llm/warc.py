"""Web archive that stores each payload once.

An archive is two Parquet tables. ``payloads`` holds the bytes of each distinct
payload once, under a strong digest that is checked when the archive is
written. ``headers`` holds the exact header block of each record with the
digest of its payload. Reading joins the two and gives back every original
record, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.llm.rows import ROW, numbered, table
from quarterline.sources.sinks import run_dir

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary ``data`` in upper-case base32: five hex digits are four base32 digits."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(digest_of: Column) -> Column:
    """A record id in UUID form, made from the page's place so that a rerun gives the same id."""
    h = F.md5(digest_of.cast("binary"))
    cuts = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, a, n) for a, n in cuts]), F.lit(">"))


def _header() -> Column:
    """The header block of a record, up to and with its empty line."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))

    revisit = F.col("record_type") == "revisit"
    no_breaks = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", no_breaks),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)), line("WARC-Refers-To", F.col("refers_to_record"))))
        .otherwise(""),
        line("Content-Type", F.lit("text/html")),
        # A revisit has no block of its own: its payload is that of the record it refers to.
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("payload_bytes").cast("string"))),
        F.lit(CRLF))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` to the archive at ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id is a response and the others revisit it; pages with
    smaller payloads are all responses. A NULL page is an empty payload. A NULL
    id comes after all others; of rows that repeat the smallest id, the first
    in the table is the response. Two payloads that differ but share a digest
    stop the job. An empty table gives an empty archive.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    source = numbered(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")))
    source = source.withColumn("payload", payload).withColumn("digest", F.sha2("payload", 256))

    # Equal digests with other lengths or another hash would be different payloads.
    check = F.xxhash64("payload")
    clash = F.raise_error(F.concat(F.lit("two payloads share the digest "), F.col("digest"))).cast("binary")
    distinct = source.groupBy("digest").agg(
        F.any_value("payload").alias("payload"), F.min(check).alias("low"), F.max(check).alias("high"),
        F.min(F.length("payload")).alias("short"), F.max(F.length("payload")).alias("long"))
    (distinct.select("digest", F.when((F.col("low") == F.col("high")) & (F.col("short") == F.col("long")), F.col("payload"))
                     .otherwise(clash).alias("payload"))
     .write.mode("errorifexists").parquet(f"{path}/payloads"))

    heads = source.select(ROW, "page_id", "url", "digest", F.length("payload").cast("long").alias("payload_bytes"),
                          base32_sha1(F.col("payload")).alias("payload_digest"),
                          _record_id(F.concat_ws("/", F.coalesce(F.col("page_id").cast("string"), F.lit("-")), F.col(ROW))).alias("record_id"),
                          F.lit(date).alias("date"))
    place = F.struct(F.col("page_id").isNull().alias("unknown"), F.col("page_id").alias("page_id"), F.col(ROW).alias("row"),
                     F.col("record_id").alias("record_id"))
    first = heads.groupBy("digest").agg(F.min(place).alias("first"))
    revisit = (F.col("payload_bytes") >= revisit_bytes) & (F.col(ROW) != F.col("first.row"))
    records = (heads.join(first, "digest")
               .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
               .withColumn("refers_to", F.when(revisit, F.col("first.page_id")))
               .withColumn("refers_to_record", F.when(revisit, F.col("first.record_id"))))
    (records.select("page_id", "refers_to", "digest", _header().cast("binary").alias("header"))
     .write.mode("errorifexists").parquet(f"{path}/headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive: page_id, refers_to, header, payload, record.

    ``payload`` is the page's full payload, also for a revisit. ``record`` is the
    record as it stands in a WARC file: header, block (empty for a revisit) and
    two line ends.
    """
    joined = spark.read.parquet(f"{path}/headers").join(spark.read.parquet(f"{path}/payloads"), "digest")
    empty = F.lit("").cast("binary")
    block = F.when(header_field("WARC-Type") == "revisit", empty).otherwise(F.col("payload"))
    return joined.select("page_id", "refers_to", "header", "payload",
                         F.concat("header", block, F.lit(CRLF * 2).cast("binary")).alias("record"))


def header_field(name: str) -> Column:
    """The value of a named field in binary column ``header``."""
    return F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: ([^\r\n]*)", 1)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive table ``pages``, read the archive back and describe the record of every page.

    Length and digest are computed from the payload that was read back.
    """
    path = run_dir(spark, "archive")
    write_archive(table(spark, folder, "pages"), path)
    return read_archive(spark, path).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"), "refers_to")
