"""A content-addressed archive of web pages with WARC record headers.

Payload bytes are stored once, under their SHA-256, however many records carry them; the exact
header of every record is stored beside them in a table of its own.  Reading verifies every
payload against its address and joins it to the headers that name it, which gives back the
original records.

An archive is a folder with two Parquet tables: ``records`` (page_id, header, address) and
``payloads`` (address, payload).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyhaven.llm.common import text_bytes

#: Payloads below this size are written in full with every record; a revisit would save little.
MIN_REVISIT_BYTES = 1000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _address(payload: Column) -> Column:
    return F.sha2(payload, 256)


def _line(name: str, value: Column) -> Column:
    """One header line; null where the value is null.  Line breaks in values are percent-encoded."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(f"{name}: "), clean)


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z",
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one with the largest
    page_id is the response and the others revisit it; rows that repeat that page_id are
    responses too.  Null html is an empty payload, a null url leaves out its header line, and a
    null page_id sorts below all others.
    """
    payload = text_bytes("html")
    rows = pages.select("page_id", "url", payload.alias("payload"), _address(payload).alias("address"))
    narrow = rows.select("page_id", "url", "address", F.length("payload").alias("size"),
                         F.sha1("payload").alias("digest"))
    latest = (narrow.where(F.col("size") >= min_revisit_bytes).groupBy("address")
              .agg(F.max("page_id").alias("latest"), F.lit(True).alias("shared")))
    narrow = narrow.join(latest, "address", "left")
    revisit = F.col("shared") & ~F.col("page_id").eqNullSafe(F.col("latest"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", F.lit(captured_at)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, _line("WARC-Refers-To", _record_id(F.col("latest")))),
        F.when(revisit, _line("WARC-Profile", F.lit(_REVISIT_PROFILE))),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit("\r\n"))
    narrow.select("page_id", header.alias("header"), "address").write.parquet(f"{folder}/records")
    (rows.groupBy("address").agg(F.first("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive, each with its whole payload.

    Returns ``page_id``, ``header``, ``payload``, ``payload_bytes``, ``payload_digest`` (SHA-1, hex),
    ``record_type`` and ``refers_to`` (the page_id that a revisit names, as text).  A payload whose
    bytes do not match their address, or that is missing, fails the read.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    intact = _address(F.col("payload")) == F.col("address")
    payloads = stored.select(
        F.when(intact, F.col("address")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("address")))).alias("address"),
        "payload", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    found = spark.read.parquet(f"{folder}/records").join(payloads, "address", "left")
    there = F.when(F.col("payload_bytes").isNotNull(), F.col("payload_bytes")).otherwise(
        F.raise_error(F.concat(F.lit("missing payload "), F.col("address"))))
    field = lambda name, value: F.regexp_extract("header", rf"(?m)^{name}: {value}$", 1)
    return found.select("page_id", "header", "payload", there.cast("long").alias("payload_bytes"), "payload_digest",
                        field("WARC-Type", r"(\w+)").alias("record_type"),
                        F.nullif(field("WARC-Refers-To", r"<urn:page:(.*)>"), F.lit("")).alias("refers_to"))


def record_bytes() -> Column:
    """A record as it stands in a WARC file, from the columns of ``read_archive``."""
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.encode("header", "utf-8"), block, F.lit(b"\r\n\r\n"))
