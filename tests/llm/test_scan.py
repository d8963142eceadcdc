"""Secrets, URL lists and benchmark items in small inputs made up for these tests."""

from __future__ import annotations

import base64
import datetime
import json
import random

from pyspark.sql import functions as F

from oddsframe.llm import decontamination
from oddsframe.llm.decontamination import drop_benchmark_items, find_benchmark_items, normal_words, shingles
from oddsframe.llm.secret_scan import KINDS, find_spans, scan_secrets
from oddsframe.llm.url_filter import filter_captures


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else bytes([0x82]) + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


# None of these keys and tokens is real: they are built here from fixed bytes.
RSA_KEY = der(0x30, der(2, b"\0"), *[der(2, bytes(range(1, 60)))] * 8)
WRAPPED_KEY = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x03")), der(4, bytes(80)))
OPENSSH_KEY = b"openssh-key-v1\0" + b"".join(len(p).to_bytes(4, "big") + p for p in (b"none", b"none", b"")) + (1).to_bytes(4, "big") + b"".join(
    len(p).to_bytes(4, "big") + p for p in (bytes(50), bytes(90)))


def part(value: object) -> str:
    return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")


TOKEN = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"


def found(text: str) -> list[tuple[str, str]]:
    return [(KINDS[kind], text[start:end]) for start, kind, end in find_spans(text)]


def test_plain_kinds():
    assert found('x Token = "abcdefgh" y') == [("assign", 'Token = "abcdefgh')]
    assert found("secret: short") == []
    assert found("token:token:abcdefghi") == []  # the first match takes the second word
    assert found("é AKIA" + "A1" * 6) == [("access", "AKIA" + "A1" * 6)]
    assert found("AKIA" + "A" * 11) == []
    assert found("z" + "0a" * 16) == [("hex", "0a" * 16)]
    assert found("paſſword=abcdefgh") == []


def test_keys_are_confirmed_by_nested_lengths():
    for key in (RSA_KEY, WRAPPED_KEY, OPENSSH_KEY):
        code = base64.b64encode(key).decode()
        assert ("private_key", code) in found(f"see {code} there")
        lines = "\n".join(code[i : i + 64] for i in range(0, len(code), 64))
        assert ("private_key", lines) in found(f"-----BEGIN KEY-----\n{lines}\n-----END KEY-----")
        assert ("private_key", key.hex()) in found(f"hex {key.hex()}.")
        assert not [k for k, _ in found(f"see {code[:-24]} there") if k == "private_key"]
        for above in ("MAIL", "see MAP", "MIND\r\nMOOD"):
            assert ("private_key", lines) in found(f"{above}\n{lines}\nMORE") if key != OPENSSH_KEY else True
    assert found("M" + "A" * 300) == []
    assert found(("MIIE" + "A" * 60 + "\n") * 20_000) == []


def test_tokens_are_confirmed_by_their_header():
    assert ("signed_token", TOKEN) in found(f"bearer {TOKEN} end")
    assert found("eyabcdefghijkl.abcdef.abc") == []


def test_scan_of_odd_rows(spark):
    long = "word " * 100_000 + "password=12345678"
    rows = spark.createDataFrame([(1, None, 0), (None, "", 0), (2, long, 0), (2, long, 0)], "doc_id long, text string, spans int")
    got = scan_secrets(rows).collect()
    assert sorted((r["n_assign"], r["base_spans"]) for r in got) == [(0, ""), (0, ""), *[(1, "assign:500000:500017")] * 2]
    assert scan_secrets(rows.limit(0)).count() == 0


def day(n: int) -> datetime.datetime:
    return datetime.datetime(2024, 1, n)


def test_captures_are_judged_by_entries_of_their_time(spark):
    entries = spark.createDataFrame([
        ("bad.example", "spam", "block", "add", day(3)), ("bad.example", "spam", "block", "remove", day(6)),
        ("bad.example", "spam", "block", "add", day(9)), ("good.bad.example", "", "allow", "add", day(1)),
        ("ok.example/ads/1", "ads", "block", "add", day(1)), ("bad.example", "spam", "block", "add", day(4)),
        (None, "spam", "block", "add", day(1)), ("ok.example", "x", "block", "add", None),
    ], "rule string, category string, verdict string, action string, dated_at timestamp")
    cases = [
        ("http://a.BAD.example/x", 2, False), ("http://a.bad.example/x", 3, True), ("https://u@bad.example:80", 5, True),
        ("http://bad.example", 6, False), ("http://bad.example.", 20, True), ("http://x.good.bad.example/", 4, False),
        ("http://notbad.example/", 4, False), ("http://ok.example/ads/1?q=2#f", 2, True), ("http://ok.example/ads/12", 2, False),
        (None, 4, False), ("", 4, False), ("not a url", 4, False),
    ]
    captures = spark.createDataFrame(
        [(i, u, day(d)) for i, (u, d, _) in enumerate(cases)] + [(99, "http://bad.example", None)] * 2, "page_id long, url string, fetched_at timestamp")
    got = {r["page_id"]: r["blocked"] for r in filter_captures(captures.withColumn("rule", F.lit(1)), entries).collect()}
    assert got == {**{i: blocked for i, (_, _, blocked) in enumerate(cases)}, 99: False}
    assert filter_captures(captures, entries.limit(0)).filter("blocked").count() == 0


def test_pages_are_told_apart_by_the_case_of_their_path(spark):
    entries = spark.createDataFrame(
        [("OK.example/Ads/1", "ads", "block", "add", day(1)), ("ok.example/ads/2", "ads", "block", "add", day(1))],
        "rule string, category string, verdict string, action string, dated_at timestamp")
    cases = [("http://ok.EXAMPLE/Ads/1", True), ("http://ok.example/ads/1", False), ("http://ok.example/ads/2", True), ("http://ok.example/Ads/2", False)]
    captures = spark.createDataFrame([(i, u, day(2)) for i, (u, _) in enumerate(cases)], "page_id long, url string, fetched_at timestamp")
    got = {r["page_id"]: r["blocked"] for r in filter_captures(captures, entries).collect()}
    assert got == {i: blocked for i, (_, blocked) in enumerate(cases)}


def test_benchmark_items_against_every_pair(spark):
    rng = random.Random(3)
    words = ["w" + str(i) for i in range(300)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(3, 40))), " ".join(rng.choices(words, k=rng.randint(1, 6)))) for i in range(60)]
    items += [(60, None, "only an answer here"), (61, "", None), (62, "what is asked without an answer", None)]
    docs = [(0, None), (1, "")]
    for n in range(2, 90):
        text = rng.choices(words, k=rng.randint(0, 400))
        for i in rng.sample(range(63), 2):
            leak = f"{items[i][1] or ''} {items[i][2] or ''}".upper().split()
            for _ in range(rng.choice([0, 0, 1, 6]) if leak else 0):
                leak[rng.randrange(len(leak))] = "other,"
            at = rng.randrange(len(text) + 1)
            text[at:at] = leak
        docs.append((n, " ".join(text)))
    want = set()
    for doc, text in docs:
        body = normal_words(text)
        for item, question, answer in items:
            q, a = normal_words(question), normal_words(answer)
            if not q and not a:
                continue
            # An item given away within its own length and a little more must be found.
            for at in range(len(body)):
                near = body[at : at + len(q) + len(a)]
                if (not q or len(shingles(q, 5) & shingles(near, 5)) >= 0.8 * len(shingles(q, 5))) and sum(
                        min(a.count(w), near.count(w)) for w in set(a)) >= 0.8 * len(a):
                    want.add((doc, item))
                    break
    source = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, question string, answer string")
    got = find_benchmark_items(source, asked).collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in got}
    assert want and want <= pairs
    assert all(r["question_overlap"] >= 0.8 and r["answer_overlap"] >= 0.8 for r in got)
    clean = {r["doc_id"] for r in drop_benchmark_items(source, asked).collect()}
    assert clean == {doc for doc, _ in docs} - {doc for doc, _ in pairs}
    assert find_benchmark_items(source, asked.limit(0)).count() == 0
    assert drop_benchmark_items(source.limit(0), asked).count() == 0


def test_scores_do_not_depend_on_indexes_or_stretches(spark, monkeypatch):
    rng = random.Random(11)
    words = ["v" + str(i) for i in range(200)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(5, 20))), " ".join(rng.choices(words, k=4))) for i in range(40)]
    text = rng.choices(words, k=6000)
    for i in range(40):
        text[i * 150 : i * 150] = f"{items[i][1]} {items[i][2]}".split()
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text[:700])), (3, None)], "doc_id long, text string")
    asked = spark.createDataFrame(items, "item_id long, question string, answer string")
    whole = sorted(map(tuple, find_benchmark_items(docs, asked).collect()))
    assert {i for d, i, *_ in whole if d == 1} == set(range(40))
    for name, value in (("INDEX_ITEMS", 10), ("BATCH_WORDS", 300), ("PIECE_BYTES", 50), ("CELLS", 100)):
        monkeypatch.setattr(decontamination, name, value)
        again = sorted(map(tuple, find_benchmark_items(docs, asked).collect()))
        assert [row[:2] for row in again] == [row[:2] for row in whole]
        assert all(abs(a[2] - b[2]) < 1e-9 and a[3:] == b[3:] for a, b in zip(again, whole))
