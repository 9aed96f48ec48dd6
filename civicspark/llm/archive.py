"""Content-addressed WARC archive.

Payload bytes are stored once, under the SHA-256 of what they are; the exact
header of every record is stored apart.  Reading joins the two on the address,
checks each payload against it, and gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.tables import settled

HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as upper-case base 32: five hexadecimal digits make four letters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), HEX32, BASE32)


def _header(min_bytes: int) -> Column:
    """The header block of a record, and of a revisit if an equal payload has a later id."""
    revisit = (F.col("n_bytes") >= min_bytes) & (F.col("id") != F.col("keeper"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_END))
    own = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    # A revisit carries no block of its own: its payload is that of the record it refers to.
    length = F.when(revisit, F.lit("0")).otherwise(F.col("n_bytes").cast("string"))
    return F.concat(
        F.lit(f"WARC/1.1{_END}"), F.when(revisit, line("WARC-Type", F.lit("revisit"))).otherwise(line("WARC-Type", F.lit("response"))),
        F.coalesce(line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">"))), F.lit("")),
        line("WARC-Date", written), F.coalesce(line("WARC-Target-URI", own), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("keeper").cast("string"), F.lit(">"))),
                                 line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(F.lit("")),
        line("Content-Type", F.lit("text/html; charset=utf-8")), line("Content-Length", length), F.lit(_END))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  min_revisit_bytes: int = 0) -> None:
    """Write ``headers`` and ``payloads`` tables of one WARC record per page.

    Null pages have an empty payload.  Of equal payloads of ``min_revisit_bytes``
    or more, the record with the largest id is the response and the others revisit
    it; records without an id are responses.  A null URL has no header line.  Records
    are dated by the time of writing, in UTC.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    records = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    known = settled(records.select("id", "url", F.sha2("payload", 256).alias("address"), base32_sha1(F.col("payload")).alias("digest"),
                                   F.octet_length("payload").cast("bigint").alias("n_bytes")))
    keepers = known.groupBy("address").agg(F.max("id").alias("keeper"))
    known.join(keepers, "address").select("address", F.coalesce(_header(min_revisit_bytes), F.lit("")).alias("header")).write.parquet(f"{folder}/headers")
    (records.select(F.sha2("payload", 256).alias("address"), "payload").dropDuplicates(["address"])
     .write.parquet(f"{folder}/payloads"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's records: ``header`` as written and ``payload``.

    Fails if a payload doesn't match its address or is missing.
    """
    headers, payloads = (spark.read.parquet(f"{folder}/{name}") for name in ("headers", "payloads"))
    whole = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("no intact payload for "), F.col("address"))).cast("binary"))
    return headers.join(payloads, "address", "left").select("header", whole.alias("payload"))


def header_field(name: str) -> Column:
    """The value of a header line, or null."""
    value = F.regexp_extract("header", rf"(?m)^{name}: ([^\r\n]*)$", 1)
    return F.when(value != "", value)


def record_index(records: DataFrame) -> DataFrame:
    """Id, payload size and digest, type and referred record of each record."""
    page = lambda name: F.regexp_extract(header_field(name), "<urn:page:(.*)>", 1).try_cast("bigint")
    return records.select(
        page("WARC-Record-ID").alias("page_id"), header_field("WARC-Target-URI").alias("url"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
