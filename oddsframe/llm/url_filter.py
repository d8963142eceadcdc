"""Filtering of web captures by dated URL lists.

List entries become intervals of validity, and every capture is judged by the
entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-case host without user, port and final dot; empty if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.lower(F.regexp_replace(host, r"\.+$", ""))


def url_rules(url: Column) -> Column:
    """Every rule that could cover a URL: its host, each parent domain, its page."""
    labels = F.split(url_host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^?#]+)", 1)
    page = F.when(F.length(path) > 0, F.array(F.concat(url_host(url), path))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(domains, page))


def listed_rule(rule: Column) -> Column:
    """A list entry's rule as :func:`url_rules` writes it: hosts ignore case, paths do not."""
    return F.concat(F.lower(F.regexp_extract(rule, "^[^/]*", 0)), F.regexp_replace(rule, "^[^/]*", ""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(rule, category, verdict, valid_from, valid_to) from dated list entries.

    ``entries`` has rule, category, verdict (``block`` or ``allow``), action
    (``add`` or ``remove``) and dated_at.  An entry holds until the next one of
    its rule and category; the last has no end.  Of entries with the same date a
    removal wins, then a block.  Entries without a rule or date are ignored.
    """
    dated = (
        entries.filter("rule is not null and dated_at is not null")
        .groupBy(listed_rule(F.col("rule")).alias("rule"), F.coalesce("category", F.lit("")).alias("category"), "dated_at")
        .agg(F.max(F.struct("action", "verdict")).alias("last"))
    )
    history = Window.partitionBy("rule", "category").orderBy("dated_at")
    return (
        dated.withColumn("valid_to", F.lead("dated_at").over(history))
        .filter("last.action = 'add'")
        .select("rule", "category", "last.verdict", F.col("dated_at").alias("valid_from"), "valid_to")
    )


def filter_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id") -> DataFrame:
    """One row per capture (key, url, fetched_at) with the rule that decides,
    whether it blocks, and all categories active at fetch time.

    The longest active rule decides; at equal length a block wins.  A capture
    that no rule covers, or without URL or fetch time, is not blocked.  Repeated
    rows are one capture.  A host with a large part of all captures is one key
    of a sort-merge join, which adaptive execution splits.
    """
    rows = captures.select(F.col(key), "url", "fetched_at")
    asked = rows.withColumn("asked", F.explode_outer(url_rules(F.col("url"))))
    active = (
        (F.col("asked") == F.col("rule")) & (F.col("fetched_at") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    )
    found = asked.join(validity_intervals(entries), active, "left")
    deciding = F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("length"), "verdict", "rule"))
    judged = found.groupBy(key, "url", "fetched_at").agg(
        F.max(deciding).alias("top"), F.array_sort(F.collect_set(F.when(F.col("verdict") == "block", F.col("category")))).alias("categories"))
    return judged.select(
        key, "url", "fetched_at", F.coalesce(F.col("top.verdict") == "block", F.lit(False)).alias("blocked"),
        F.col("top.rule").alias("rule"), "categories")
