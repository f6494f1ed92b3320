"""Derive metadata and plain-text records from archived web responses.

For each WARC response one ``metadata`` record keeps the source's headers and
digest, and one ``conversion`` record holds the page's plain text. Both name the
response they come from, so a reader can follow either back to the capture.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_END = "\r\n\r\n"
# Each pattern also ends where the page does. A search that fails at the end for every opening
# tag would take quadratic time on a broken page.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_HEAD, _HEAD_END = re.compile(r"<head\b", re.I), re.compile(r"</head\s*>|(?=<body\b)", re.I)
_TAG = re.compile(r"</?(?:(p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|blockquote|pre)\b|[a-z!?])[^>]*(?:>|\Z)", re.I)
_BLANKS, _LINES = re.compile(r"[ \t\r\f\v\xa0]+"), re.compile(r" ?\n[ \n]*")


def plain_text(page: str | None) -> str:
    """Visible text of an HTML page, one line per block; '' for null.

    As in browsers, a comment, script or tag that is never closed hides the rest
    of the page. The time taken grows with the length of the page, broken or not.
    """
    text = _HIDDEN.sub(" ", (page or "").replace("\n", " "))
    if (head := _HEAD.search(text)) and (end := _HEAD_END.search(text, head.end())):
        text = text[:head.start()] + " " + text[end.end():]
    text = _TAG.sub(lambda tag: "\n" if tag[1] else "", text)
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


@F.pandas_udf(T.StringType())
def plain_text_udf(pages: pd.Series) -> pd.Series:
    return pages.map(plain_text)


def _urn(*parts: Column) -> Column:
    """A name-based record id, so that a repeated run gives the same ids."""
    h = F.md5(F.concat_ws("\n", *parts))
    cut = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), cut[0], F.lit("-"), cut[1], F.lit("-3"), cut[2], F.lit("-8"), cut[3],
                    F.lit("-"), cut[4], F.lit(">"))


def _digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content.cast("binary"), 256))


def _field(name: str, value: Column) -> Column:
    """``Name: value`` on its own line; nothing for null. Line breaks in a value become spaces."""
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n"))) \
            .otherwise(F.lit(""))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for every response: ``metadata`` and ``conversion``.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (strings as in the
    WARC headers), ``http_headers`` (status line and header lines) and ``body``.
    ``payload_digest``, the digest that the archive states for the response, is
    optional and kept as it is; where there is none, a SHA-256 of the body takes
    its place. Other columns are ignored. A null body converts to an empty text; null
    fields are left out of the headers. Repeated responses give repeated records
    with equal ids.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``target_uri``,
    ``date``, ``content_type``, ``content``, ``content_length`` (UTF-8 bytes),
    ``block_digest`` and ``source_digest`` (of the response's payload).
    """
    stated = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None).cast("string")
    source = responses.select(
        F.col("record_id").alias("refers_to"), "target_uri", "date",
        F.coalesce("http_headers", F.lit("")).alias("_headers"),
        F.coalesce(stated, _digest(F.coalesce("body", F.lit("")))).alias("source_digest"),
        plain_text_udf("body").alias("_text"))
    fields = F.concat(
        _field("source-payload-digest", F.col("source_digest")),
        _field("source-status", F.regexp_extract("_headers", r"^[^\r\n]*", 0)),
        F.regexp_replace(F.regexp_replace("_headers", r"^[^\r\n]*[\r\n]*", ""), r"(?m)^(?=[^\r\n])", "source-http-"),
        F.lit("\r\n"))
    both = F.array(
        F.struct(F.lit("metadata").alias("record_type"), F.lit("application/warc-fields").alias("content_type"),
                 fields.alias("content")),
        F.struct(F.lit("conversion").alias("record_type"), F.lit("text/plain; charset=utf-8").alias("content_type"),
                 F.col("_text").alias("content")))
    return (source.withColumn("_record", F.explode(both))
            .select("refers_to", "target_uri", "date", "source_digest", "_record.*")
            .select(_urn(F.col("record_type"), F.coalesce("refers_to", F.lit("")),
                         F.coalesce("target_uri", F.lit("")), F.col("source_digest")).alias("record_id"),
                    "record_type", "refers_to", "target_uri", "date", "content_type", "content",
                    F.octet_length("content").cast("long").alias("content_length"),
                    _digest(F.col("content")).alias("block_digest"), "source_digest"))


def record_text(records: DataFrame) -> DataFrame:
    """The records as WARC text (column ``value``), without the two line breaks that end one."""
    return records.select(F.concat(
        F.lit("WARC/1.1\r\n"), _field("WARC-Type", F.col("record_type")), _field("WARC-Record-ID", F.col("record_id")),
        _field("WARC-Refers-To", F.col("refers_to")), _field("WARC-Target-URI", F.col("target_uri")),
        _field("WARC-Date", F.col("date")), _field("WARC-Block-Digest", F.col("block_digest")),
        _field("Content-Type", F.col("content_type")), _field("Content-Length", F.col("content_length").cast("string")),
        F.lit("\r\n"), F.col("content")).alias("value"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC files, one per partition."""
    record_text(records).write.option("lineSep", RECORD_END).text(path)
