"""Stable assignment of rows to shards by jump consistent hashing.

The shard follows from the key and the number of shards alone; there is no
ring or table to keep.  When shards are appended, a row either stays or moves
to a new shard, and only the necessary fraction moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.llm.ranking import number_rows

# Multiplier of the generator in the published algorithm, 2862933555777941757,
# as four 16-bit digits, lowest first.
MULTIPLIER = [(2862933555777941757 >> shift) & 0xFFFF for shift in (0, 16, 32, 48)]
LOW32 = 0xFFFFFFFF


def _next_state(high: Column, low: Column) -> tuple[Column, Column]:
    """state * multiplier + 1 modulo 2**64, on two 32-bit halves, without overflow."""
    m0, m1, m2, m3 = (F.lit(m).cast("long") for m in MULTIPLIER)
    mask16, mask32 = F.lit(0xFFFF).cast("long"), F.lit(LOW32).cast("long")
    upper = low * m1
    bottom = low * m0 + F.shiftleft(upper.bitwiseAND(mask16), 16) + 1
    carry = F.shiftright(bottom, 32) + F.shiftright(upper, 16)
    cross = low * m2 + F.shiftleft((low * m3).bitwiseAND(mask16), 16)
    cross = cross.bitwiseAND(mask32) + (high * m0 + F.shiftleft((high * m1).bitwiseAND(mask16), 16)).bitwiseAND(mask32)
    return (cross + carry).bitwiseAND(mask32), bottom.bitwiseAND(mask32)


def jump_hash(key: Column, shards: int) -> Column:
    """Shard from 0 to ``shards`` - 1 of a 64-bit key.

    The walk jumps forward at every step, so it ends within ``shards`` steps;
    once it has passed the last shard its state no longer changes.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    start = F.struct(
        F.shiftrightunsigned(key, 32).alias("high"), key.bitwiseAND(F.lit(LOW32).cast("long")).alias("low"),
        F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"),
    )

    def step(state: Column, _: Column) -> Column:
        high, low = _next_state(state["high"], state["low"])
        # The top 31 bits of the state give the length of the jump.
        jump = (state["next"] + 1) * (F.lit(float(1 << 31)) / (F.shiftright(high, 1) + 1))
        moved = F.struct(
            high.alias("high"), low.alias("low"), state["next"].alias("shard"),
            F.least(F.floor(jump), F.lit(shards)).cast("long").alias("next"),
        )
        return F.when(state["next"] >= shards, state).otherwise(moved)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda state: state["shard"].cast("int"))


def assign_shards(df: DataFrame, key: str, shards: int, name: str = "shard") -> DataFrame:
    """Add the shard of each row; rows of equal keys, nulls included, share one."""
    return df.withColumn(name, jump_hash(F.xxhash64(F.col(key)), shards))


def shard_manifest(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 24) -> DataFrame:
    """One row per document: its size in UTF-8 bytes plus 8, the checksum of its
    text, its shard, its place in the shard and its shard were there one more.

    A null text counts as empty.  Repeated rows each get their own place.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key), (F.octet_length(body).cast("long") + 8).alias("size"), F.crc32(body).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = assign_shards(assign_shards(rows, key, shards), key, shards + 1, "grown_shard")
    placed = number_rows(rows, ["shard"], [key, "text_crc32"], "slot")
    return placed.select(key, "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")
