"""Derived records of a web archive: what a response said, and its plain text.

An archived response is a row of its WARC header fields (``headers``, a map)
and its block, the HTTP response as it was received.  Each one gives a
``metadata`` record with the source's own header fields, the HTTP status and
headers and the payload's digest; HTML and plain-text responses also give a
``conversion`` record with the text.  Both name the response in
``WARC-Refers-To``, and the metadata record names the conversion.  Record ids
are computed from the source's id, so a second run makes the same records.

Records are written as WARC files by Spark's text writer, whose line separator
is the blank line that ends a record.
"""

from __future__ import annotations

import html
import re
import zlib
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.page_text import INLINE
from railpulse.llm.texts import map_texts

VERSION, LINE, RECORD_END = "WARC/1.0\r\n", "\r\n", "\r\n\r\n"
HTTP = "status int, fields array<string>, charset string, payload_digest string, content string"
#: Parts of a page that are never shown; one left open reaches to the end of the page.
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg)\b.*?(?:</\1\b[^>]*>|\Z)",
                    re.S | re.I)
#: The rest of a tag; a quoted value may hold the character that ends tags.
TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+(?:>|\Z)"""
INLINE_TAG = re.compile(rf"</?(?:{'|'.join(sorted(INLINE - {'br'}))})(?=[\s/>]){TAG_REST}", re.I)
OTHER_TAG = re.compile(rf"</?[a-z]{TAG_REST}|<[!?/][^>]*+(?:>|\Z)", re.I)
CHARSET = re.compile(rb"""charset\s*=\s*["']?\s*([\w.:-]+)""", re.I)
LINE_BREAKS = re.compile(r"\r\n?")
#: A page states its encoding within so many of its first bytes.
STATED_WITHIN = 1024


def visible_text(page: str) -> str:
    """All text that a page shows, one line for each block."""
    page = UNSEEN.sub(" ", page.replace("\0", ""))
    page = html.unescape(OTHER_TAG.sub("\0", INLINE_TAG.sub("", page)))
    lines = (" ".join(block.split()) for block in page.split("\0"))
    return "\n".join(line for line in lines if line)


def joined_chunks(body: bytes) -> bytes:
    """The body of a chunked transfer; one that was cut off, or isn't chunked after all, is kept as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = re.fullmatch(rb"\s*([0-9a-fA-F]+)\s*(?:;.*)?", body[at:end], re.S)
        if not size:
            break
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + length])
        at = end + 2 + length + 2
    return b"".join(parts) or body


def unpacked(body: bytes) -> bytes:
    """A gzip body with all its members, or a deflate one, unpacked as far as it is whole; any other body as it is."""
    parts, rest = [], body
    try:
        while rest:
            unpacker = zlib.decompressobj(zlib.MAX_WBITS | 32)
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data
    except zlib.error:
        # some servers send deflate without its header; plain text could pass for that, but has no high bytes
        if not parts and not body.isascii():
            try:
                return zlib.decompressobj(-zlib.MAX_WBITS).decompress(body) or body
            except zlib.error:
                return body
    return b"".join(parts) or body


def decoded(body: bytes, names: list[bytes]) -> tuple[str, str]:
    """``(encoding, text)`` by the first named encoding that is known, else by UTF-8."""
    for name in names:
        try:
            charset = name.decode("ascii").lower()
            text = body.decode(charset, "replace")
            text.encode("utf-8")
            return charset, text
        except (LookupError, UnicodeError):
            continue
    return "utf-8", body.decode("utf-8", "replace")


def read_response(block: bytes) -> tuple:
    """``(status, header lines, encoding, payload digest, text)`` of an HTTP response; other media have no text.

    A block that doesn't begin as HTTP is taken for the payload of a page.
    """
    head, _, body = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    first, *rest = re.split(r"\r?\n(?![ \t])", head.decode("latin-1"))
    status = re.match(r"HTTP/\S+ +(\d{3})\b", first)
    fields = [" ".join(line.split()) for line in rest if ":" in line]
    named = {name.strip().lower(): value.strip() for name, value in (line.split(":", 1) for line in fields)}
    if "chunked" in named.get("transfer-encoding", "").lower():
        body = joined_chunks(body)
    if named.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        body = unpacked(body)
    media = named.get("content-type", "text/html").lower()
    charset = text = None
    if "html" in media:
        charset, page = decoded(body, CHARSET.findall(media.encode()) + CHARSET.findall(body[:STATED_WITHIN]))
        text = visible_text(page)
    elif media.startswith("text/plain"):
        charset, plain = decoded(body, CHARSET.findall(media.encode()))
        text = LINE_BREAKS.sub("\n", plain)
    return int(status[1]) if status else None, fields, charset, f"sha256:{sha256(body).hexdigest()}", text


def derive_records(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The metadata and conversion records of archived responses.

    Returns ``warc_type, record_id, refers_to, target_uri, date, content_type,
    block_digest, n_bytes, content``, after the columns ``keep`` of the source.
    A NULL or empty block gives an empty conversion.  A response without an id
    has records that refer to nothing; equal responses give equal records.
    """
    def source(name: str) -> Column:
        return F.element_at("headers", name)

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"))

    read = map_texts(responses, [*keep, "headers"], HTTP, lambda: read_response, text_col="block")
    known = F.coalesce(source("WARC-Record-ID"), F.concat_ws(" ", source("WARC-Target-URI"), "payload_digest"))
    read = read.withColumns({"metadata_id": derived_id("metadata", known), "conversion_id": F.when(
        F.col("content").isNotNull(), derived_id("conversion", known))})
    own_lines = F.transform(F.array_sort(F.map_entries("headers")), lambda entry: F.concat(
        F.lit("source-"), entry["key"], F.lit(": "), F.regexp_replace(entry["value"], r"\s*[\r\n]+\s*", " ")))
    http_lines = F.transform("fields", lambda field: F.concat(F.lit("http-"), field))
    facts = F.array(line("http-status", F.col("status")), line("charset", F.col("charset")),
                    line("payload-digest", F.col("payload_digest")), line("conversion", F.col("conversion_id")))
    described = F.concat(F.concat_ws(LINE, facts, own_lines, http_lines), F.lit(LINE))

    def record(kind: str, content_type: str, content: Column) -> Column:
        return F.struct(F.lit(kind).alias("warc_type"), F.col(f"{kind}_id").alias("record_id"),
                        F.lit(content_type).alias("content_type"), content.alias("content"))

    records = F.array(record("metadata", "application/warc-fields", described),
                      record("conversion", "text/plain; charset=utf-8", F.col("content")))
    record = F.col("record")
    return (read.select(*keep, "headers", F.explode(records).alias("record")).where(record["content"].isNotNull())
            .select(*keep, record["warc_type"].alias("warc_type"), record["record_id"].alias("record_id"),
                    source("WARC-Record-ID").alias("refers_to"), source("WARC-Target-URI").alias("target_uri"),
                    source("WARC-Date").alias("date"), record["content_type"].alias("content_type"),
                    F.concat(F.lit("sha256:"), F.sha2(record["content"].cast("binary"), 256)).alias("block_digest"),
                    F.octet_length(record["content"]).cast("long").alias("n_bytes"),
                    record["content"].alias("content")))


def derived_id(kind: str, source_id: Column) -> Column:
    """A record id in UUID form, computed from the kind of record and the source's id."""
    digits = F.md5(F.concat(F.lit(f"{kind} "), source_id).cast("binary"))
    return F.regexp_replace(digits, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>")


#: The header field of each column, in the order in which records state them.
HEADER_FIELDS = {"warc_type": "WARC-Type", "record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To",
                 "target_uri": "WARC-Target-URI", "date": "WARC-Date", "content_type": "Content-Type",
                 "block_digest": "WARC-Block-Digest", "n_bytes": "Content-Length"}


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write derived records as gzip-compressed WARC files in the folder ``path``; NULL fields are left out."""
    lines = [F.concat(F.lit(f"{field}: "), F.regexp_replace(F.col(name).cast("string"), r"\s*[\r\n]+\s*", " "))
             for name, field in HEADER_FIELDS.items()]
    record = F.concat(F.lit(VERSION), F.concat_ws(LINE, *lines), F.lit(RECORD_END), F.col("content"))
    records.select(record.alias("value")).write.text(path, compression="gzip", lineSep=RECORD_END)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """The records of files that ``write_warc_files`` wrote, with the columns of ``derive_records``.

    Only there is the separator sure to stand between records alone: texts hold
    no carriage return, and each line of a metadata record begins with a name.
    """
    record = F.regexp_replace("value", f"^{VERSION}", "")
    found = spark.read.text(path, lineSep=RECORD_END + VERSION).select(
        record.alias("record"), F.substring_index(record, RECORD_END, 1).alias("head"))
    fields = F.str_to_map("head", F.lit(LINE), F.lit(": "))
    columns = {name: F.element_at(fields, field) for name, field in HEADER_FIELDS.items()}
    columns["n_bytes"] = columns["n_bytes"].cast("long")
    content = F.substring(F.encode("record", "utf-8"), F.octet_length("head") + len(RECORD_END) + 1,
                          columns["n_bytes"].cast("int"))
    return found.select(*[column.alias(name) for name, column in columns.items()],
                        F.decode(content, "utf-8").alias("content"))
