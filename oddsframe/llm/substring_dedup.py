"""Removal of passages that an earlier document already holds.

Documents are parsed relative to a reference: the word windows of the whole
corpus, indexed in blocks by hash, each with the first document it starts in.
A factor is the longest run of text whose windows all start in earlier
documents; factors of at least one window are duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.llm.texts import slices, window_hashes, word_hashes

# Text per reference block; a block is indexed in the memory of one task.
BLOCK_BYTES = 8 << 20
TASK_BLOCKS = 4
# Words whose windows are merged before they are sent to the blocks.
BATCH_WORDS = 1 << 20

# Matched windows travel as columns: the documents, where in them the windows
# start, and the first documents that hold the same words.
MATCHES = ["docs", "starts", "origins"]


def pack(values: np.ndarray) -> bytes:
    """Compressed integers: their differences, with bytes of like rank together."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    planes = steps.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(parts: Iterable[bytes], kind: type) -> np.ndarray:
    """The integers of several :func:`pack` results, one after the other."""
    width, found = np.dtype(kind).itemsize, [np.zeros(0, kind)]
    for part in parts:
        planes = pa.decompress(part[8:], int.from_bytes(part[:8], "little"), codec="zstd", asbytes=True)
        found.append(np.frombuffer(planes, np.uint8).reshape(width, -1).T.copy().view(kind)[:, 0].cumsum(dtype=kind))
    return np.concatenate(found)


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits of each value, without gaps."""
    return np.packbits(np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)[:, :width], bitorder="little").tobytes()


def unpack_bits(parts: Iterable[bytes], width: int) -> np.ndarray:
    """The values of several :func:`pack_bits` results of 8 or more bits each, one after the other."""
    found = [np.zeros(0, np.uint64)]
    for part in parts:
        count = len(part) * 8 // width
        bits = np.zeros((count, 64), np.uint8)
        bits[:, :width] = np.unpackbits(np.frombuffer(part, np.uint8), count=count * width, bitorder="little").reshape(-1, width)
        found.append(np.packbits(bits, bitorder="little").view(np.uint64))
    return np.concatenate(found)


def _quotient_bits(blocks: int) -> int:
    """Bits of a 64-bit hash that its block does not tell: those of hash // blocks."""
    return ((2**64 - 1) // blocks).bit_length()


def _first_owners(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each entry the smallest owner of an equal hash."""
    out = np.empty_like(owners)
    if len(hashes):
        order = np.argsort(hashes)
        ranked = hashes[order]
        opens = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        out[order] = np.repeat(np.minimum.reduceat(owners[order], opens), np.diff(np.r_[opens, len(order)]))
    return out


def _split(keys: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple]:
    """(key, columns) for each distinct key; rows keep their order."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]) if len(keys) else np.zeros(1, int)
    for a, b in zip(cuts, cuts[1:]):
        yield int(keys[a]), [c[order[a:b]] for c in columns]


def _ask(size: int, blocks: int):
    """Windows of many documents as one row for each reference block.

    Of windows that repeat within the batch only the first goes to its block.
    The others are answered here and travel by document, so a passage that
    everyone quotes does not pile up in one place.
    """
    width = _quotient_bits(blocks)

    def rows(docs: list[int], words: list[np.ndarray]) -> Iterator[tuple]:
        windows = [window_hashes(w, size) for w in words]
        counts = [len(w) for w in windows]
        hashes = np.concatenate(windows)
        owners = np.repeat(np.array(docs, np.int64), counts)
        starts = np.concatenate([np.arange(n, dtype=np.int32) for n in counts])
        first = _first_owners(hashes, owners)
        known = first < owners
        for group, match in _split(owners[known] % blocks, [owners[known], starts[known], first[known]]):
            yield group, None, *map(pack, match)
        asked = ~known
        rest, block_of = np.divmod(hashes[asked], np.uint64(blocks))
        for block, (h, o, s) in _split(block_of, [rest, owners[asked], starts[asked]]):
            yield block, pack_bits(h, width), pack(o), pack(s), None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            kinds = [pa.int64(), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows(docs, words)), kinds)], names=["block", "hashes", *MATCHES])

        docs, words, held = [], [], 0
        for batch in slices(batches):
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashed = word_hashes((text or "").encode("utf-8", "surrogatepass"))
                if doc is None or len(hashed) < size:
                    continue
                docs.append(doc)
                words.append(hashed)
                held += len(hashed)
                if held >= BATCH_WORDS:
                    yield out()
                    docs, words, held = [], [], 0
        if docs:
            yield out()

    return run


def _answer(blocks: int):
    """Look up every window of one reference block; pass on what is known already."""
    width = _quotient_bits(blocks)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        asked, ready = rows[rows["hashes"].notna()], rows[rows["hashes"].isna()]
        hashes = unpack_bits(asked["hashes"], width)
        owners, starts = unpack(asked["docs"], np.int64), unpack(asked["starts"], np.int32)
        first = _first_owners(hashes, owners)
        earlier = first < owners
        found = [(group, *map(pack, match)) for group, match in _split(
            owners[earlier] % blocks, [owners[earlier], starts[earlier], first[earlier]])]
        found += ready[["block", *MATCHES]].itertuples(index=False, name=None)
        return pd.DataFrame(found, columns=["part", *MATCHES])

    return run


def _by_document(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each document with matched windows."""
    docs, starts, origins = unpack(rows["docs"], np.int64), unpack(rows["starts"], np.int32), unpack(rows["origins"], np.int64)
    return pd.DataFrame([(doc, pack(s), pack(o)) for doc, (s, o) in _split(docs, [starts, origins])], columns=["doc", "starts", "origins"])


def parse_factors(starts: np.ndarray, origins: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy factors (first word, end, document referred to) from matched windows.

    A factor goes on while the next window matches in the same document.  Where
    it ends, the window across the boundary is looked at: if that matches in
    another document, the next factor starts there and overlaps this one.
    """
    order = np.argsort(starts, kind="stable")
    starts, origins = starts[order], origins[order]
    if not len(starts):
        return []
    new = np.r_[True, (np.diff(starts) > 1) | (origins[1:] != origins[:-1])]
    opens = np.flatnonzero(new)
    closes = np.r_[opens[1:], len(starts)] - 1
    return [(int(starts[a]), int(starts[b]) + size, int(origins[a])) for a, b in zip(opens, closes)]


def duplicate_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 13) -> DataFrame:
    """Every document with its words counted, its duplicate passages as ``spans``
    (start and end in words, and the earliest document that holds the text) and
    ``kept_text``: the other words, joined by single spaces.

    A word is removed if it lies in ``size`` consecutive words that also occur
    in a document with a smaller key; all are judged on the input.  Keys are
    integers.  A null text has no words; documents without a key keep all of
    theirs and are no reference.  Rows that repeat a key count as one document
    for reference, and each loses the passages found in any of them.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(16, -(-total // BLOCK_BYTES))
    source = docs.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"))
    asked = source.mapInArrow(_ask(size, blocks), "block long, hashes binary, docs binary, starts binary, origins binary")
    # Tasks take as many blocks at any size of the input.
    tasks = -(-blocks // TASK_BLOCKS)
    answers = asked.repartition(tasks, "block").groupBy("block").applyInPandas(_answer(blocks), "part long, docs binary, starts binary, origins binary")
    found = answers.repartition(tasks, "part").groupBy("part").applyInPandas(_by_document, "doc long, starts binary, origins binary")
    joined = source.join(found, source["_key"] == found["doc"], "left").select("_key", "_text", "starts", "origins")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc, body, starts, origins in zip(*(c.to_pylist() for c in batch.columns)):
                words = (body or "").encode("utf-8", "surrogatepass").split()
                factors = []
                if starts:
                    factors = parse_factors(unpack([starts], np.int32), unpack([origins], np.int64), size)
                    factors = [f for f in factors if f[1] <= len(words)]
                kept, at = [], 0
                for start, end, _ in factors:
                    kept += words[at:start]
                    at = max(at, end)
                kept += words[at:]
                rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass"),
                             [{"start": a, "end": b, "origin": o} for a, b, o in factors]))
            span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("origin", pa.int64())])
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(span)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["_key", "n_words", "n_removed", "kept_text", "spans"])

    out = joined.mapInArrow(
        cut, "_key long, n_words long, n_removed long, kept_text string, "
             "spans array<struct<start: int, end: int, origin: long>>")
    return out.withColumnRenamed("_key", key)
