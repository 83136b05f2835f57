"""Secrets in texts; all credentials here are made up for the test."""

import hashlib
import random
import re

from railpulse.llm.secrets import redact_secrets, secret_report

ASSIGN = re.compile(r'''(?a:((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))''')
HEX, KEY = "0123456789abcdef" * 2, "AKIA" + "B7QXR2MZK4TLW9CD"
TEXTS = [None, "", "no secrets here", f'é password = "{HEX[:18]}" and {KEY}{KEY}, Token: {HEX}', "password=token: abcdefgh",
         "secret=abc api-key=abcdefgh API_KEY:'zzzzzz", "AKIA12", HEX + HEX, "aPIkey=x" * 40, "deadbeef" * 3 + "g" + "a" * 23]


def plain(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def made_up_key(draw):
    return "".join(draw.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(32))


def test_spans_equal_a_plain_scan_and_random_keys_are_added(spark):
    draw = random.Random(6)
    names = ["customer_account_identifier", "maximum_connection_timeout", "internationalization_settings"]
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    rows += [(100 + i, f"call {draw.choice(names)} or {draw.choice(names)}_value now", "x") for i in range(300)]
    rows += [(500 + i, f"key {made_up_key(draw)} is set", "x") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string").repartition(3)
    found = {row["doc_id"]: row for row in secret_report(docs).collect()}
    for doc_id, text, _ in rows:
        spans = plain(text or "")
        assert found[doc_id]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest(), text
        assert [found[doc_id][f"n_{kind}"] for kind in ("assign", "access", "hex")] == [
            spans.count(kind) for kind in ("assign", "access", "hex")], text
        if doc_id >= 500:
            assert found[doc_id]["spans"] == "random:4:36"
        elif doc_id >= 100:
            assert found[doc_id]["spans"] == ""


def test_redaction_keeps_all_else(spark):
    docs = spark.createDataFrame([(1, TEXTS[3], 1, "x"), (2, None, 0, "y"), (3, "clean é", 7, "z")],
                                 "doc_id long, text string, n_chars long, tokens string")
    rows = {row["doc_id"]: row for row in redact_secrets(docs).collect()}
    assert redact_secrets(docs).columns == docs.columns
    assert rows[1]["text"] == 'é [secret]" and [secret], [secret]' and rows[1]["n_chars"] == len(rows[1]["text"])
    assert rows[3] == docs.where("doc_id = 3").first()
    assert redact_secrets(docs.limit(0)).isEmpty() and secret_report(docs.limit(0)).isEmpty()


def test_texts_with_very_many_secrets(spark):
    draw = random.Random(8)
    parts = [draw.choice([f"{draw.getrandbits(128):032x}", f"token={made_up_key(draw)}.{HEX}", "customer_account_identifier"])
             for _ in range(20_000)]
    docs = spark.createDataFrame([(1, " ".join(parts)), (2, parts[0])], "doc_id long, text string")
    found = {row["doc_id"]: row for row in secret_report(docs).collect()}
    assert found[1]["base_sha256"] == hashlib.sha256(plain(" ".join(parts)).encode()).hexdigest()
    masked = redact_secrets(docs).where("doc_id = 1").first()["text"]
    assert masked == " ".join(part if part.startswith("customer") else "[secret]" for part in parts)
