"""Detection of stretches in which the same words come round again and again.

Where two suffixes of a document share exactly ``p`` words and start ``p`` words
apart, the words between them stand twice in a row and the repetition ends
there.  All such pairs are read off the suffix array, and each is turned back
word by word to where the repetition began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from oddsframe.llm.suffixes import SuffixArray, nearest_smaller
from oddsframe.llm.texts import portions, window_hashes, word_hashes

# Pairs of suffixes that are tested at a time.
PAIRS = 1 << 22
RUNS = ArrayType(StructType().add("start", "long").add("length", "long").add("period", "long"))


def _square_ends(suffixes: SuffixArray, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(end, period) of every square that the next word does not continue.

    Neighbours in the suffix order that share ``depth`` words cut the interval
    of suffixes sharing at least as many in two.  Each suffix of the smaller part
    is tested against the other part: a partner ``depth`` words further on or
    back makes a square.  So a suffix is tested once for each halving at most.
    ``longest`` bounds the period at each place.
    """
    depth = suffixes.common
    n = len(depth)
    low = nearest_smaller(depth, or_equal=True)
    high = n - 1 - nearest_smaller(depth[::-1], or_equal=False)[::-1]
    cuts = np.flatnonzero((depth > 0) & (depth <= longest[suffixes.order]))
    low, high = np.maximum(low[cuts], 0), high[cuts]
    left = cuts - low <= high - cuts
    first, count = np.where(left, low, cuts), np.where(left, cuts - low, high - cuts)
    other, beyond = np.where(left, cuts, low), np.where(left, high, cuts)
    ends, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    total, at = np.cumsum(count), 0
    while at < len(cuts):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS, "right")))
        each = np.repeat(np.arange(at, to), count[at:to])
        rank = np.arange(len(each)) - np.repeat(np.cumsum(count[at:to]) - count[at:to], count[at:to])
        place, period = suffixes.order[first[each] + rank], depth[cuts[each]]
        for start, partner in ((place, place + period), (place - period, place - period)):
            inside = np.flatnonzero((partner >= 0) & (partner < n))
            where = suffixes.place[partner[inside]]
            inside = inside[(where >= other[each[inside]]) & (where < beyond[each[inside]])]
            ends.append(start[inside] + 2 * period[inside])
            periods.append(period[inside])
        at = to
    return np.concatenate(ends), np.concatenate(periods)


def find_runs(texts: list[np.ndarray], least: int, times: int) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each sequence of word codes, sorted.

    A run has its smallest period, is at least ``least`` words and ``times``
    periods long, and no neighbouring word continues it.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not sizes.sum():
        return found
    owner = np.repeat(np.arange(len(texts)), sizes)
    words = np.concatenate(texts).astype(np.int64)
    # Codes differ between sequences, so no suffixes of two of them share words.
    suffixes = SuffixArray(owner * (int(words.max()) + 1) + words)
    opens = (np.cumsum(sizes) - sizes)[owner]
    ends, periods = _square_ends(suffixes, sizes[owner] // times)
    needed = np.maximum(least, times * periods)
    starts = ends - needed
    fits = np.flatnonzero(starts >= opens[ends - 1])
    fits = fits[suffixes.shared(starts[fits], starts[fits] + periods[fits]) >= needed[fits] - periods[fits]]
    starts, ends, periods = starts[fits], ends[fits], periods[fits]
    limit = opens[ends - 1]
    for step in (1 << k for k in range(int(sizes.max()).bit_length(), -1, -1)):
        back = np.flatnonzero(starts - step >= limit)
        back = back[suffixes.shared(starts[back] - step, starts[back] - step + periods[back]) >= step]
        starts[back] -= step
    smallest: dict[tuple[int, int], int] = {}
    for start, end, period in zip(starts.tolist(), ends.tolist(), periods.tolist()):
        smallest[start, end] = min(period, smallest.get((start, end), period))
    for (start, end), period in sorted(smallest.items()):
        found[owner[start]].append((start - int(opens[start]), end - start, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def _may_repeat(bodies: list[bytes], least: int, times: int) -> np.ndarray:
    """Whether each text has some words twice that every run has twice.

    A run of period p repeats all but its last p words p words later: at least
    ``least - least // times`` in a row.
    """
    size = least - least // times
    hashes = [window_hashes(word_hashes(body), size) for body in bodies]
    owner = np.repeat(np.arange(len(bodies)), [len(h) for h in hashes])
    keys = np.concatenate(hashes) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    out = np.zeros(len(bodies), bool)
    out[owner[order[again]]] = True
    return out


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without what runs repeat after their first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)] if runs else words


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 24, times: int = 3) -> DataFrame:
    """(key, n_words, runs, collapsed_text) of every document.

    ``runs`` lists the stretches of consecutive words that repeat with a period:
    at least ``least`` words and ``times`` periods long, each with its smallest
    period and as far as it goes, by start and then period.  ``collapsed_text``
    keeps the first period of every run and all words outside, joined by single
    spaces.  A null or blank text has no words and no runs.  Repeated rows and
    null keys are handled like all others.  A text is held by one task, with about
    150 bytes for each word if it may have runs.
    """
    source = docs.select(F.col(key), F.col(text))
    schema = docs.select(F.col(key)).schema.add("n_words", "long").add("runs", RUNS).add("collapsed_text", "string")
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            bodies = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column(1).to_pylist()]
            words = [body.split() for body in bodies]
            counts = [len(w) for w in words]
            runs: list[list[tuple[int, int, int]]] = [[] for _ in words]
            chosen = np.flatnonzero(_may_repeat(bodies, least, times)).tolist()
            codes: dict[bytes, int] = {}
            coded = [np.fromiter((codes.setdefault(w, len(codes)) for w in words[i]), np.int64, counts[i]) for i in chosen]
            for i, found in zip(chosen, find_runs(coded, least, times)):
                runs[i] = found
            kept = [b" ".join(_collapse(w, r)).decode("utf-8", "surrogatepass") for w, r in zip(words, runs)]
            listed = [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(listed, run_type), pa.array(kept, pa.string())],
                names=schema.names)

    return source.mapInArrow(search, schema)


def strongest_run(runs: Column) -> Column:
    """The run with most periods; of equals the first, then that of the smallest
    period.  Null without runs.  Exact below 2**26 words."""
    ranked = F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    best = F.array_max(ranked)
    return F.when(F.size(runs) > 0, F.struct((-best["start"]).alias("start"), best["length"].alias("length"), (-best["period"]).alias("period")))
