"""Near-duplicate detection by SimHash with covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.llm.components import connected_components
from oddsframe.llm.staging import Workspace
from oddsframe.llm.texts import slices

BITS = 64
SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """The majority of each bit over the XXH64 of all word shingles; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(run, SEED) for run in map(b" ".join, runs)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > len(hashes)))


def fingerprints(docs: DataFrame, text: str, shingle: int, carried: Column) -> DataFrame:
    """(carried, fingerprint as a signed 64-bit integer) of every document."""
    source = docs.select(carried.alias("carried"), F.col(text))
    schema = source.select("carried").schema.add("fingerprint", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(t or "", shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=schema.names)

    return source.mapInArrow(run, schema)


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which, for any ``radius`` differing bits, one avoids them all.

    Bit i gets a nonzero vector of radius + 1 binary digits, and mask v keeps
    the bits whose vector has an odd product with v.  ``radius`` vectors never
    span the space, so some v has an even product with each of them.
    """
    dims = radius + 1
    vectors = [1 + i % ((1 << dims) - 1) for i in range(BITS)]
    return [sum(1 << i for i, vector in enumerate(vectors) if (vector & v).bit_count() % 2) for v in range(1, 1 << dims)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(mask: int, count: int) -> Column:
    """All ways to flip ``count`` of the bits that ``mask`` leaves out."""
    free = [1 << i for i in range(BITS) if not mask >> i & 1]
    return F.expr("array(" + ",".join(f"{_signed(sum(c))}L" if sum(c) != 1 << 63 else "(-9223372036854775807L - 1L)"
                                      for c in combinations(free, count)) + ")")


def _ring(mask: int, count: int, close: bool) -> Column:
    """The values ``count`` flips away from the fingerprint."""
    return F.transform(_flips(mask, count), lambda flip: F.struct(
        F.col("fingerprint").bitwiseXOR(flip).alias("mid"), F.lit(close).alias("close")))


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect exactly what pairs within ``radius`` bits connect.

    ``prints`` has distinct fingerprints.  Each takes its masked value in every
    table; alone in all of them, it has no neighbour.  The others meet at
    midpoints: two values within the radius both lie within half of it (rounded
    up for one of them) of some third value that keeps the shared mask.  All
    values at a midpoint are linked to one that lies within the smaller half.
    So a crowded table entry costs rows in proportion to its members, never
    pairs, and a midpoint has no more members than a value has near neighbours.
    """
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("v"))
                       for i, m in enumerate(masks)])
    entries = prints.select("fingerprint", F.explode(tables).alias("e")).select("fingerprint", "e.t", "e.v")
    crowded = entries.groupBy("t", "v").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("t", "v")
    inside = entries.join(crowded, ["t", "v"]).groupBy("fingerprint").agg(F.collect_set("t").alias("tables"))
    near, far = radius // 2, radius - radius // 2
    own = F.array(F.struct(F.col("fingerprint").alias("mid"), F.lit(True).alias("close")))
    rings = [F.when(F.array_contains("tables", i), F.concat(*[_ring(mask, k, k <= near) for k in range(1, far + 1)]))
             for i, mask in enumerate(masks) if far]
    # A midpoint that several tables lead to counts once.
    meets = F.array_distinct(F.concat(own, F.flatten(F.array_compact(F.array(*rings))))) if rings else own
    spots = inside.select("fingerprint", F.explode(meets).alias("m")).select("fingerprint", "m.mid", "m.close")
    groups = (
        spots.groupBy("mid")
        .agg(F.min(F.when(F.col("close"), F.col("fingerprint"))).alias("b"), F.min("fingerprint").alias("low"),
             F.max("fingerprint").alias("high"), F.collect_set("fingerprint").alias("members"))
        .filter("b is not null and low != high")
    )
    return groups.select(F.explode("members").alias("a"), "b").filter("a != b").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, radius: int = 3,
                    whole: bool = False) -> DataFrame:
    """(key, fingerprint, component_id, kept) of every document; with ``whole``
    also the input row as a struct ``document``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and ``component_id`` is the smallest key among all that links reach, the
    document's own included.  One row of each component is ``kept``: that of the
    smallest key, the first delivered if keys repeat.  Texts without words, null
    ones too, have fingerprint zero and are linked like others.  Null keys come
    last; a component with no other key has none.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    carried = F.struct(F.col(key).alias("key"), *[F.struct("*").alias("document")] * whole)
    marked = fingerprints(docs, text, shingle, carried).withColumn("row", F.monotonically_increasing_id())
    marked = work.save(marked.select("carried.*", "fingerprint", "row"), "fingerprints")
    links = fingerprint_links(marked.select("fingerprint").distinct(), radius)
    parts = connected_components(links, work)
    place = F.struct(F.col("key").isNull().alias("unnamed"), "key", "row")
    firsts = marked.groupBy("fingerprint").agg(F.min(place).alias("first"))
    labelled = firsts.join(parts, firsts["fingerprint"] == parts["node"], "left").select(
        F.col("fingerprint").alias("print"), "first", F.coalesce("component", "fingerprint").alias("component"))
    heads = labelled.groupBy("component").agg(F.min("first").alias("head"))
    classes = labelled.join(heads, "component").select("print", "head")
    return marked.join(classes, marked["fingerprint"] == classes["print"]).select(
        F.col("key").alias(key), "fingerprint", F.col("head.key").alias("component_id"),
        (F.col("row") == F.col("head.row")).alias("kept"), *["document"] * whole)
