"""Derived records of responses made up for the test."""

import gzip
import hashlib
import zlib

import pytest

from railpulse.llm.warc_derivatives import derive_records, read_response, read_warc_files, visible_text, write_warc_files

SOURCES = "headers map<string,string>, block binary, content string, record_id string"


def response(body: bytes, *fields: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *fields, "", ""]).encode("latin-1") + body


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain\n words", "plain words"), ("a<br>b<p>c <b>d</b>e", "a\nb\nc de"),
    ("<title>T &amp; U</title><script>var a='<p>no';</script><p title='1 > 0'>yes</p><!-- no -->", "T & U\nyes"),
    ("<p>kept<!-- open <p>lost", "kept"), ("1 < 2 <a", "1 < 2"), ("<p don't>it</p>", "it"),
    ("<blockquote>q</blockquote><button>press</button>", "q\npress"), ("<a '" * 200_000, "")])
def test_visible_text(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize("block, charset, text", [
    (b"", "utf-8", ""), (b"<p>bare", "utf-8", "bare"),
    (response("é".encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"), "iso-8859-1", "é"),
    (response("<meta charset=cp1252>é".encode("cp1252")), "cp1252", "é"),
    (response(b"a\r\nb\rc", "Content-Type: text/plain; charset=undefined"), "utf-8", "a\nb\nc"),
    (response(gzip.compress(b"packed"), "Content-Encoding: gzip"), "utf-8", "packed"),
    (response(gzip.compress(b"packed ") + gzip.compress(b"twice"), "Content-Encoding: gzip"), "utf-8", "packed twice"),
    (response(zlib.compress(b"bare " * 9)[2:-4], "Content-Encoding: deflate"), "utf-8", " ".join(["bare"] * 9)),
    (response(b"3\r\none\r\n4;x\r\n two\r\n0\r\n\r\n", "Transfer-Encoding: chunked"), "utf-8", "one two"),
    (response(b"not chunked", "Transfer-Encoding: chunked"), "utf-8", "not chunked"),
    (response(b"\x89PNG", "Content-Type: image/png"), None, None)])
def test_read_response(block, charset, text):
    found = read_response(block)
    assert (found[2], found[4]) == (charset, text)


def test_records_survive_files(spark, workdir):
    tricky = "WARC/1.0 é " + "long " * 50_000
    blocks = {"a": response(tricky.encode(), "Content-Type: text/plain", "Via: x", " folded"), "b": b"", "c": None,
              "d": response(b"GIF", "Content-Type: image/gif")}
    sources = [({"WARC-Record-ID": f"<urn:test:{name}>", "WARC-Target-URI": f"http://x/{name}: WARC/1.0",
                 "WARC-Date": "2025-01-01T00:00:00Z", "X-Odd": "two\r\nlines", "X-Null": None}, block, "clash", "clash")
               for name, block in blocks.items()]
    sources += [sources[0], (None, None, None, None)]
    records = derive_records(spark.createDataFrame(sources, SOURCES))
    write_warc_files(records, f"{workdir}/warc")
    found = read_warc_files(spark, f"{workdir}/warc")
    assert found.columns == records.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, records.collect()))
    by_source = {(row["refers_to"], row["warc_type"]): row for row in found.collect()}
    assert found.count() == 11 and len(by_source) == 9
    text, facts = by_source["<urn:test:a>", "conversion"], by_source["<urn:test:a>", "metadata"]
    assert text["content"] == tricky and text["n_bytes"] == len(tricky.encode())
    assert text["block_digest"] == f"sha256:{hashlib.sha256(tricky.encode()).hexdigest()}"
    lines = facts["content"].split("\r\n")
    assert {"http-status: 200", "http-Via: x folded", "source-X-Odd: two lines", "source-WARC-Record-ID: <urn:test:a>",
            f"conversion: {text['record_id']}"} < set(lines)
    assert ("<urn:test:d>", "conversion") not in by_source and by_source["<urn:test:c>", "conversion"]["content"] == ""


def test_empty_table(spark, workdir):
    records = derive_records(spark.createDataFrame([], SOURCES))
    write_warc_files(records, f"{workdir}/warc")
    assert read_warc_files(spark, f"{workdir}/warc").isEmpty()
