"""Write web pages as WARC 1.1 archives with deduplicated payloads.

Records are built with DataFrame functions and written by Spark's built-in file writer, one archive
per task, so losing an executor does not leave a partially written archive.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    substring,
    translate,
    when,
    xxhash64,
)

from skylattice.llm.bloom import DuplicateBloomFilter
from skylattice.llm.corpus import Corpus
from skylattice.llm.storage import store_table
from skylattice.plans.joins import lookup_join

PAGE_ID_FIELD = "WARC-Page-ID"

_CRLF = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabet used by Spark's conv(), and the standard RFC 4648 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``output_dir``, which must not exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response record and the rest as revisit records that refer to it. Among
    duplicate rows, only one becomes the response.

    A null html becomes an empty payload and a null url becomes ``about:blank``. A null id sorts
    lowest and is omitted from the header. Newlines in a url are percent-encoded. Empty input
    produces archives with no records. All records use the timestamp ``captured``, which defaults to
    the current time.
    """
    corpus = Corpus.of(pages, "page_id", "html")
    payload = coalesce("html", lit(""))
    df = corpus.select(
        "page_id",
        _escape_newlines(coalesce("url", lit("about:blank"))).alias("uri"),
        payload.alias("payload"),
        # SHA-1 collisions can be crafted, so add a second hash to the deduplication key.
        concat(sha1(payload), F.hex(xxhash64(payload))).alias("content"),
    )
    df = df.withColumn("record_id", _record_id())
    timestamp = (
        (captured or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _with_original_ids(df, min_revisit_bytes).select(
        _format_record(timestamp)
    )
    records.write.text(output_dir, lineSep=2 * _CRLF)


def base32_sha1(hex_digest: Column) -> Column:
    """Convert a 40-character hexadecimal SHA-1 digest to base32."""
    chunks = (
        conv(substring(hex_digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
    )
    return translate(
        concat(*(lpad(chunk, 8, "0") for chunk in chunks)),
        _BASE32HEX_ALPHABET,
        _BASE32_ALPHABET,
    )


def _with_original_ids(df: DataFrame, min_bytes: int) -> DataFrame:
    """Add each payload's response record id, shuffling only candidate duplicates."""
    eligible_df = df.filter(octet_length("payload") >= min_bytes)
    digests = store_table(eligible_df.select("content", "page_id", "record_id"))
    bloom_filter = DuplicateBloomFilter.of(digests, "content")
    groups = bloom_filter.split(digests.frame)[1].groupBy("content")
    groups = groups.agg(
        expr("max(struct(page_id, record_id)) AS last"), expr("count(*) AS n")
    )
    originals = store_table(
        groups.filter("n > 1").selectExpr("content", "last.record_id original")
    )
    if not originals.rows:
        return df.withColumn("original", col("record_id"))
    unique_df, candidates_df = bloom_filter.split(df)
    candidates_df = lookup_join(candidates_df, originals, ["content"], "left")
    return candidates_df.unionByName(unique_df, allowMissingColumns=True)


def _format_record(timestamp: str) -> Column:
    """Format a WARC record, excluding its two trailing CRLFs."""
    is_revisit = coalesce(col("original") != col("record_id"), lit(False))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": octet_length("payload"),
        },
    )
    body = when(is_revisit, "").otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(timestamp),
        "WARC-Target-URI": col("uri"),
        PAGE_ID_FIELD: _escape_newlines(col("page_id").cast("string")),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32_sha1(col("content"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(_format_header("WARC/1.1", fields), http_header, body)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block with its terminating blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_CRLF, lit(first_line), *lines, lit(_CRLF))


def _escape_newlines(text: Column) -> Column:
    return replace(replace(text, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _record_id() -> Column:
    """Build a name-based UUID, so ids are deterministic across recomputation and task retries."""
    digest = md5(concat_ws(" ", "row", "content", "uri"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
