"""Extraction of the main text of web pages.

The visible words of all pages of a host are joined and their suffixes sorted.
Words that many pages of the host have in common stand next to each other then;
they are its boilerplate, and what is left of a page is its own.  The pages'
markup settles what repetition cannot: a menu of its own on one page, or an
article that a host shows on several.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsframe.llm.html_text import ARTICLE, MAIN, OPEN, page_blocks
from oddsframe.llm.suffixes import SuffixArray
from oddsframe.llm.texts import portions, window_hashes, word_hashes
from oddsframe.llm.url_filter import url_host
from oddsframe.operators.joins import checked_broadcast

# Characters of markup whose words one task sorts together.
GROUP_CHARS = 2 << 20
# Pages with one article that a task sends to the same group; it deals any more of them evenly.
SAME_ARTICLE = 10
# Pages that must have a run at least for it to be boilerplate: outside articles, and in them.
LEAST_PAGES, LEAST_ARTICLES = 2, 10
# How a page takes part in the counts of a large host: not, with its group's, or by name of its article.
COPY, ONCE, SPREAD = 0, 1, 2


def found_in(listed: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values stand in a sorted list, and their places there."""
    if not len(listed):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    place = np.minimum(np.searchsorted(listed, values), len(listed) - 1)
    return listed[place] == values, place


def run_holders(words: np.ndarray, pages: np.ndarray, bodies: np.ndarray, least: int) -> np.ndarray:
    """For each word, how many bodies of text hold the run of ``least`` words that starts with it.

    ``words`` are codes or hashes in the order of the pages, ``pages`` the page of each
    word and ``bodies`` a number for each page, equal where articles are equal.
    A run that the end of its page cuts off has one holder.
    """
    count = np.ones(len(words), np.int64)
    # Only stretches of runs that occur more than once are sorted; all others have one holder.
    runs = window_hashes(words.astype(np.uint64), least)
    ordered, again = np.sort(runs), np.zeros(len(words), bool)
    again[: len(runs)] = found_in(ordered[1:][ordered[1:] == ordered[:-1]], runs)[0]
    at = np.flatnonzero(most_over(again, least))
    if not len(at):
        return count
    ends = np.flatnonzero(np.r_[(np.diff(at) > 1) | (np.diff(pages[at]) != 0), True])
    # Every stretch is closed by a code of its own, so no shared run crosses its end.
    codes = np.unique(words[at], return_inverse=True)[1]
    closed = np.insert(codes, ends + 1, len(codes) + np.arange(len(ends)))
    suffixes = SuffixArray(closed, depth=least)
    group = np.cumsum(suffixes.common < least)
    body = np.insert(bodies[pages[at]], ends + 1, 0)[suffixes.order]
    holders = np.unique(group * (int(bodies.max()) + 1) + body) // (int(bodies.max()) + 1)
    found = np.empty(len(closed), np.int64)
    found[suffixes.order] = np.bincount(holders)[group]
    count[at] = np.delete(found, ends + 1 + np.arange(len(ends)))
    return count


def most_over(count: np.ndarray, least: int) -> np.ndarray:
    """For each word, the highest count of the runs of ``least`` words that cover it."""
    covered = count.copy()
    for back in range(1, min(least, len(count))):
        np.maximum(covered[back:], count[:-back], out=covered[back:])
    return covered


def repeated_words(words: np.ndarray, pages: np.ndarray, bodies: np.ndarray, least: int) -> np.ndarray:
    """For each word, how many bodies of text hold a run of ``least`` words that covers it (see :func:`run_holders`)."""
    return most_over(run_holders(words, pages, bodies, least), least)


def main_part(marks: str, blocks: list[str]) -> tuple[str, str]:
    """The place that holds a page's main text, and all text in that place."""
    keep = next((p for p in (ARTICLE, MAIN) if p in marks), OPEN)
    return keep, "\n".join(b for p, b in zip(marks, blocks) if p == keep)


class PageWords:
    """Hashes of the words of several pages in one sequence."""

    def __init__(self, rows: pa.Table):
        self.places = rows["places"].to_pylist()
        self.blocks = [text.split("\n") if text else [] for text in rows["blocks"].to_pylist()]
        self.parts = [main_part(marks, page) for marks, page in zip(self.places, self.blocks)]
        self.bodies = pa.array([text for _, text in self.parts], pa.string()).dictionary_encode().indices.to_numpy().astype(np.int64)
        self.sizes = pc.add(pc.count_substring(pa.array([line for page in self.blocks for line in page], pa.string()), " "), 1).to_numpy().astype(np.int64)
        self.words = word_hashes("\n".join(rows["blocks"].to_pylist()).encode())
        self.pages = np.repeat(np.repeat(np.arange(len(self.blocks)), [len(page) for page in self.blocks]), self.sizes)


def page_runs(words: np.ndarray, pages: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``least`` words start that lie within a page, and a 64-bit hash of each."""
    hashes = window_hashes(words, least)
    starts = np.flatnonzero(pages[: len(hashes)] == pages[len(pages) - len(hashes) :])
    return starts, hashes[starts].view(np.int64)


def _own_text(pages: PageWords, holders: np.ndarray, distinct: int, share: float, article_share: float) -> list[str]:
    """The main text of each page, from the ``holders`` of the runs over each word
    and the number of ``distinct`` bodies of the host."""
    if not len(pages.words):
        return [whole for _, whole in pages.parts]
    opens = np.cumsum(pages.sizes) - pages.sizes

    def shared(least_holders: float) -> np.ndarray:
        return np.add.reduceat((holders >= least_holders).astype(np.int64), opens) * 2 > pages.sizes

    common, everywhere = shared(max(LEAST_PAGES, share * distinct)), shared(max(LEAST_ARTICLES, article_share * distinct))
    out, at = [], 0
    for marks, page, (keep, whole) in zip(pages.places, pages.blocks, pages.parts):
        boilerplate = (common if keep == OPEN else everywhere)[at : at + len(page)]
        own = [b for p, b, drop in zip(marks, page, boilerplate) if p == keep and not drop]
        # A page without any text of its own repeats another page, not the host's boilerplate.
        out.append("\n".join(own) or whole)
        at += len(page)
    return out


def _for_groups(found: DataFrame, share: float) -> DataFrame:
    """Runs that ``share`` of a host's bodies can have, for every group of its pages.

    ``found`` has the holders of runs by group.  Its rows without a run have the
    group's number of bodies, and the most holders that a run without a row has there.
    Rows with a ``body`` are of that one alone, which several groups can have.
    """
    host = Window.partitionBy("_host")
    once = lambda c: F.when(F.col("body").isNull(), F.sum(c)).otherwise(F.max(c)).alias(c)
    sums = found.groupBy("_host", "_groups", "run", "body").agg(once("holders"), once("bodies")).groupBy("_host", "_groups", "run").agg(F.sum("holders").alias("holders"), F.sum("bodies").alias("bodies"))
    known = sums.withColumns({"bodies": F.max("bodies").over(host), "_unseen": F.max(F.when(F.col("run").isNull(), F.col("holders"))).over(host)})
    possible = known.filter(F.col("run").isNull() | (F.col("holders") + F.col("_unseen") >= F.greatest(F.lit(float(LEAST_PAGES)), share * F.col("bodies"))))
    return possible.select("_host", F.explode(F.sequence(F.lit(0), F.col("_groups") - 1)).alias("_group"), "run", "holders", "bodies")


def extract_main_text(pages: DataFrame, keys: list[str], url: str = "url", html: str = "html", least: int = 6,
                      share: float = 0.05, article_share: float = 0.5) -> DataFrame:
    """``keys`` and ``text`` of every page: its blocks of main text, one to a line.

    A run of ``least`` words is boilerplate if ``share`` of the host's pages have
    it, two at least; pages with equal articles count once.  A block goes if more
    than half of it is boilerplate.  Text that the markup names as menu, header,
    footer, sidebar, notice, advert, form or comments goes too, however rare it
    is.  Where a page marks its article, only that is kept, and only runs that
    ``article_share`` of a host's pages have, ten at least, are boilerplate in it.

    A null or empty page has an empty text.  Pages without a host are compared
    with each other.  Repeated rows each have their text.

    Hosts with more than ``GROUP_CHARS`` of markup are dealt to several groups of
    pages, equal articles to the same one.  A run that a share of the host's pages
    have is as frequent in one group at least.  Such runs are counted in all groups,
    so a page is judged by its whole host, however large that is.  An article that
    very many pages have is spread over the groups, and its runs are counted by name.
    """
    host = F.coalesce(url_host(F.col(url)), F.lit(""))
    large = (
        pages.groupBy(host.alias("_host")).agg(F.ceil(F.sum(F.length(html)) / GROUP_CHARS).cast("int").alias("_groups")).filter("_groups > 1"))
    source = pages.select(F.struct(*keys).alias("page"), F.col(html).alias("_html"), host.alias("_host"), F.xxhash64(url, *keys).alias("_hash"))
    dealt = source.join(checked_broadcast(large), "_host", "left").select(
        "page", "_html", "_host", F.coalesce("_groups", F.lit(1)).alias("_groups"), "_hash")
    split_schema = dealt.select("page", "_host", "_groups").schema.add("_group", "integer").add("counts", "integer").add("places", "string").add("blocks", "string")
    found_schema = "_host string, _groups int, body long, run long, holders long, bodies long"
    names_of_found = ["_host", "_groups", "body", "run", "holders", "bodies"]
    lowest = min(share, article_share)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, articles = set(), Counter()
        for batch in portions(batches, 1):
            rows = []
            for text, name, groups, mark in zip(*(batch.column(i).to_pylist() for i in range(1, 5))):
                found = page_blocks(text or "")
                marks, blocks = "".join(p for p, _ in found), [b for _, b in found]
                lines, counts = "\n".join(blocks), ONCE
                if groups > 1:
                    body, content = main_part(marks, blocks)[1], hash((name, marks, lines))
                    article = hash((name, body))
                    # Copies add nothing to the counts, so any group can take them.
                    counts = COPY if content in seen else SPREAD if articles[article] >= SAME_ARTICLE else ONCE
                    seen.add(content)
                    articles[article] += counts == ONCE
                    mark = crc32(body.encode()) if counts == ONCE else mark
                rows.append((mark % groups, counts, marks, lines))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), pa.int32(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3), *columns], names=split_schema.names)

    def count_runs(rows: pa.Table, asked: np.ndarray | None) -> pa.Table:
        """The holders of runs in one group of a large host: of those asked for, or of all that are frequent in it."""
        group = PageWords(rows)
        spread = np.bincount(group.bodies) >= SAME_ARTICLE
        spread[group.bodies[rows["counts"].to_numpy() == SPREAD]] = True
        named, bodies = np.flatnonzero(spread), int((~spread).sum())
        first = np.unique(group.bodies, return_index=True)[1]
        names = np.zeros(len(spread), np.int64)
        names[named] = [int.from_bytes(blake2b(group.parts[first[b]][1].encode(), digest_size=8).digest(), "big", signed=True) for b in named]

        own = ~spread[group.bodies][group.pages]
        starts, runs = page_runs(group.words[own], group.pages[own], least)
        holders = run_holders(group.words[own], group.pages[own], group.bodies, least)[starts]
        runs, at = np.unique(runs, return_index=True)
        holders, unseen = holders[at], 0
        others, of = page_runs(group.words[~own], group.pages[~own], least)[::-1]
        pairs = np.unique(np.stack([others, names[group.bodies[group.pages[~own][of]]]]), axis=1)
        if asked is None:
            # What runs without a row may have here is added to all runs of the host later.
            unseen = max(0, math.ceil(lowest * bodies) - 1)
            runs, holders = runs[holders > unseen], holders[holders > unseen] - unseen
        else:
            inside = found_in(asked, runs)[0]
            runs, holders, pairs = runs[inside], holders[inside], pairs[:, found_in(asked, pairs[0])[0]]
        parts = [([None], [None], [unseen], [bodies]), (names[named], [None] * len(named), [0] * len(named), [1] * len(named)),
                 ([None] * len(runs), runs, holders, [0] * len(runs)), (pairs[1], pairs[0], [1] * pairs.shape[1], [0] * pairs.shape[1])]
        columns = [pa.concat_arrays([pa.array(part, pa.int64()) for part in column]) for column in zip(*parts)]
        return pa.table([pa.repeat(rows[c][0], len(columns[0])) for c in ("_host", "_groups")] + columns, names=names_of_found)

    def nothing() -> pa.Table:
        return pa.table([pa.array([], kind) for kind in (pa.string(), pa.int32(), *[pa.int64()] * 4)], names=names_of_found)

    def frequent(rows: pa.Table) -> pa.Table:
        rows = rows.filter(pc.and_(pc.greater(rows["_groups"], 1), pc.not_equal(rows["counts"], COPY)))
        return count_runs(rows, None) if rows.num_rows else nothing()

    def count(rows: pa.Table, asked: pa.Table) -> pa.Table:
        rows = rows.filter(pc.not_equal(rows["counts"], COPY))
        return count_runs(rows, np.sort(asked["run"].drop_null().to_numpy())) if rows.num_rows and asked.num_rows else nothing()

    def compare(rows: pa.Table, known: pa.Table) -> pa.Table:
        group = PageWords(rows)
        holders, distinct = np.zeros(len(group.words), np.int64), int(group.bodies.max(initial=0)) + 1
        if known.num_rows:
            distinct = known["bodies"][0].as_py()
            known = known.filter(pc.is_valid(known["run"])).sort_by("run")
            starts, runs = page_runs(group.words, group.pages, least)
            inside, place = found_in(known["run"].to_numpy(), runs)
            holders[starts[inside]] = known["holders"].to_numpy()[place[inside]]
        elif len(group.words):
            holders = run_holders(group.words, group.pages, group.bodies, least)
        text = _own_text(group, most_over(holders, least), distinct, share, article_share)
        return pa.table({"page": rows["page"], "text": pa.array(text, pa.string())})

    text_schema = dealt.select("page").schema.add("text", "string")
    groups = dealt.mapInArrow(split, split_schema).groupBy("_host", "_group")
    possible = _for_groups(groups.applyInArrow(frequent, found_schema), lowest).groupBy("_host", "_group")
    known = _for_groups(groups.cogroup(possible).applyInArrow(count, found_schema), lowest).groupBy("_host", "_group")
    return groups.cogroup(known).applyInArrow(compare, text_schema).select("page.*", "text")
