"""Search for credentials, confirmed by their inner structure.

Plain patterns find assignments, access keys and long hexadecimal strings.
Beyond those, base64 and hexadecimal candidates are decoded and reported only
if they parse: private keys by their nested lengths, signed tokens by their
header.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.llm.texts import slices

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "private_key", "signed_token"]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# Encoded keys open with a DER sequence (0x30) or the OpenSSH mark.
BASE64_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])(?:M[A-P]|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/_\r\n-]{40}")
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_\r\n-]+={0,2}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee])[0-9A-Fa-f]{80,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])ey[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")
OPENSSH_MARK = b"openssh-key-v1\0"
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30

SCHEMA = ("n_assign long, n_access long, n_hex long, n_confirmed long, base_spans string, spans string")


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int]:
    """Tag, start and end of the content of the DER element at ``at``."""
    if at + 2 > end:
        raise ValueError("no element")
    tag, size, at = data[at], data[at + 1], at + 2
    if size >= 0x80:
        count = size & 0x7F
        if not 1 <= count <= 4 or at + count > end:
            raise ValueError("bad length")
        size, at = int.from_bytes(data[at : at + count], "big"), at + count
    if at + size > end:
        raise ValueError("longer than its container")
    return tag, at, at + size


def _der_key_size(data: bytes) -> int:
    """Bytes of the private key that ``data`` opens with, by its nested lengths; 0 if none."""
    try:
        tag, at, total = _element(data, 0, len(data))
        if tag != SEQUENCE:
            return 0
        end, parts = total, []
        while at < end:
            tag, start, at = _element(data, at, end)
            parts.append((tag, start, at))
        tags = [tag for tag, _, _ in parts]
        if tags[:1] != [INTEGER] or parts[0][2] - parts[0][1] != 1:
            return 0
        if tags == [INTEGER] * 9 or tags == [INTEGER] * 6:  # RSA, DSA
            return total
        if tags[1:3] == [SEQUENCE, OCTETS]:  # PKCS 8: the algorithm is named first
            return total if _element(data, parts[1][1], parts[1][2])[0] == OBJECT_ID else 0
        if tags[1:2] == [OCTETS] and parts[1][2] - parts[1][1] >= 16:  # elliptic curve
            return total
    except ValueError:
        pass
    return 0


def _openssh_key_size(data: bytes) -> int:
    """As above for OpenSSH's format: length-prefixed fields, public keys, the private part."""
    if not data.startswith(OPENSSH_MARK):
        return 0
    at, fields = len(OPENSSH_MARK), 0
    while fields < 5:
        if fields == 3:  # the number of keys stands between the fields
            at += 4
        size = int.from_bytes(data[at : at + 4], "big")
        if at + 4 + size > len(data):
            return 0
        at, fields = at + 4 + size, fields + 1
    return at


def _key_size(data: bytes) -> int:
    return _der_key_size(data) or _openssh_key_size(data)


def _base64_key_end(text: str, start: int, end: int) -> int:
    """Where the key ends that the base64 text between ``start`` and ``end`` opens with; 0 if it is none.

    No more is decoded than the key's outer length asks for.
    """
    head = base64.b64decode(text[start : start + 8])
    needed = end - start
    if head[:1] == bytes([SEQUENCE]):
        long = head[1] & 0x7F if head[1] >= 0x80 else 0
        size = 2 + long + (int.from_bytes(head[2 : 2 + long], "big") if long else head[1])
        needed = -(-size * 4 // 3)
    if needed > end - start:
        return 0
    digits = list(islice((i for i in range(start, end) if text[i] not in "\r\n="), needed))
    body = "".join(text[i] for i in digits).replace("-", "+").replace("_", "/")
    size = _key_size(base64.b64decode(body[: len(body) // 4 * 4] + (body[len(body) // 4 * 4 :] + "==")[:4] * (len(body) % 4 > 1)))
    if not size:
        return 0
    last = digits[-(-size * 4 // 3) - 1] + 1
    while size % 3 and last < end and text[last] == "=":
        last += 1
    return last


def _base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of private keys in base64.  A word in the line above can look
    like the beginning; then the following lines are tried as well."""
    at = until = 0
    while m := BASE64_KEY.search(text, at):
        if m.start() >= until:
            until = BASE64_RUN.match(text, m.start()).end()
        try:
            end = _base64_key_end(text, m.start(), until)
        except (ValueError, binascii.Error):
            end = 0
        if end:
            yield m.start(), end
        at = end or m.start() + 1


def _is_signed_token(found: str) -> bool:
    def part(text: str) -> object:
        return json.loads(base64.urlsafe_b64decode(text + "=" * (-len(text) % 4)))

    try:
        header = part(found.split(".")[0])
        return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(part(found.split(".")[1]), dict)
    except (ValueError, RecursionError):
        return False


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of everything found, sorted."""
    spans = []
    low = text.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans += [(start, 3, end) for start, end in _base64_keys(text)]
    for m in HEX_KEY.finditer(text):
        if size := _key_size(bytes.fromhex(m[0][: len(m[0]) // 2 * 2])):
            spans.append((m.start(), 3, m.start() + 2 * size))
    spans += [(m.start(), 4, m.end()) for m in SIGNED_TOKEN.finditer(text) if _is_signed_token(m[0])]
    return sorted(spans)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: how many secrets of each plain kind it holds, how
    many were confirmed by structure, and the spans as ``kind:start:end`` in
    code points.

    A null text counts as empty and has none.  Repeated rows are each scanned.
    """
    schema = docs.select(F.col(key)).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [find_spans(t or "") for t in batch.column(1).to_pylist()]
            base = [[s for s in spans if s[1] < 3] for spans in found]
            counts = [pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64()) for kind in range(3)]
            more = pa.array([len(f) - len(b) for f, b in zip(found, base)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, more, pa.array(map(_listed, base), pa.string()), pa.array(map(_listed, found), pa.string())],
                names=[key, "n_assign", "n_access", "n_hex", "n_confirmed", "base_spans", "spans"])

    for field in SCHEMA.split(", "):
        name, kind = field.split()
        schema = schema.add(name, kind)
    return docs.select(F.col(key), F.col(text)).mapInArrow(scan, schema)
