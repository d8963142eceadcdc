"""Removal of exact copies by a 128-bit content hash with a byte comparison."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", digest=F.md5,
                 keep: str = "smallest") -> DataFrame:
    """One row per document with its group of equal normalised texts.

    Documents are grouped by the 128-bit ``digest`` of the text; inside a
    digest the texts themselves are grouping keys, so their bytes are compared
    and texts that merely collide stay apart.  Copies are merged before the
    shuffle, so a text that fills a third of the table travels once per task.
    The document with the smallest id stays (or ``keep="largest"``).

    A null text counts as empty, and all empty texts are equal.  A null id
    never wins over another.  Rows that repeat the id that stays are all kept;
    remove repeated rows first if ids are not unique.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    body = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(F.col(key).alias("_id"), body.alias("_text"))
    rows = rows.select("_id", "_text", digest("_text").alias("_digest"))
    groups = (
        rows.groupBy("_digest", "_text")
        .agg(pick("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        # The longer checksum names the group from here on, in place of its text.
        .select(F.col("_digest").alias("_d"), F.sha2("_text", 256).alias("_sha"), "keep_id", "group_size")
    )
    members = rows.select("_id", "_digest", F.sha2("_text", 256).alias("text_sha256"))
    joined = members.join(groups, (F.col("_digest") == F.col("_d")) & (F.col("text_sha256") == F.col("_sha")))
    return joined.select(
        F.col("_id").alias(key), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )
