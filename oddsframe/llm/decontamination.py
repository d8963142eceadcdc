"""Search of training text for benchmark items.

The items form a BM25 inverted index.  Every passage of every document queries
it; blocks of items whose largest possible score stays below the threshold are
skipped.  What is retrieved is verified word by word.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from oddsframe.llm.texts import portions

K1, B = 1.2, 0.75
# Items of one index; more items are searched in several indexes.
INDEX_ITEMS = 20_000
BLOCK_ITEMS = 8
# Words of the documents that are looked up together, and bytes that are split at a time.
BATCH_WORDS = 200_000
PIECE_BYTES = 1 << 20
# Scores that are held at a time.
CELLS = 1 << 22

BETWEEN_WORDS = string.punctuation + "\t\n\v\f\r"
CHANGED, NORMAL = string.ascii_uppercase + BETWEEN_WORDS, string.ascii_lowercase + " " * len(BETWEEN_WORDS)
_SPACED = bytes.maketrans(CHANGED.encode(), NORMAL.encode())


def normal_words(text: str | None) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SPACED).split()


def segments(text: str | None, half: int) -> Iterator[tuple[int, list[bytes]]]:
    """The words of :func:`normal_words` in stretches of about BATCH_WORDS, each
    with the place of its first word.  Stretches begin at multiples of ``half``
    and overlap by ``half`` words."""
    body = (text or "").encode("utf-8", "surrogatepass").translate(_SPACED)
    size, base, at, words = max(1, BATCH_WORDS // half) * half, 0, 0, []
    while at < len(body):
        end = body.find(b" ", at + PIECE_BYTES)
        end = end if end >= 0 else len(body)
        words += body[at:end].split()
        at = end
        while len(words) >= size + half:
            yield base, words[: size + half]
            del words[:size]
            base += size
    if words or not base:
        yield base, words


def shingles(words: list[bytes], size: int) -> set[bytes]:
    """Runs of ``size`` words; the whole sequence if it is shorter."""
    if not words:
        return set()
    return {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def _expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... for ``counts`` entries each."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class ItemIndex:
    """BM25 postings of benchmark items with the largest impact in each block."""

    def __init__(self, items: list[tuple], overlap: float, seen: dict[bytes, int], count: int, mean: float):
        """``seen`` has for each word how many of all ``count`` items hold it, and
        ``mean`` is the mean length of all, also if ``items`` are some of them."""
        self.items = [(i, normal_words(question), normal_words(answer)) for i, question, answer in items]
        self.items = [x for x in self.items if x[1] or x[2]]
        # Items of like vocabulary stand together, which tightens block bounds.
        self.items.sort(key=lambda x: [w for w, _ in Counter(x[1] + x[2]).most_common(3)])
        bags = [Counter(q + a) for _, q, a in self.items]
        self.terms = {t: n for n, t in enumerate(sorted(set().union(*bags)))}
        lengths = np.array([sum(b.values()) for b in bags], float)
        postings = []
        self.needed = np.zeros(len(bags))
        for i, bag in enumerate(bags):
            rows = []
            for term, often in bag.items():
                rarity = np.log(1 + (count - seen[term] + 0.5) / (seen[term] + 0.5))
                weight = often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[i] / mean))
                rows.append((self.terms[term], i, rarity * weight))
            postings += rows
            # Every absent word breaks a shingle or is missing from the answer, so
            # an item that would be verified lacks no more than this many words.
            absent = int((1 - overlap) * lengths[i] + 1e-9)
            impacts = sorted((x for _, _, x in rows), reverse=True)
            self.needed[i] = sum(impacts[absent:]) * (1 - 1e-9)
        postings.sort()
        self.item = np.array([p[1] for p in postings], np.int64)
        self.impact = np.array([p[2] for p in postings])
        self.first = np.searchsorted([p[0] for p in postings], np.arange(len(self.terms) + 1))
        term = np.array([p[0] for p in postings], np.int64)
        self.blocks = -(-len(bags) // BLOCK_ITEMS)
        pair, at = np.unique(term * self.blocks + self.item // BLOCK_ITEMS, return_index=True)
        self.block = pair % max(1, self.blocks)
        self.block_impact = np.maximum.reduceat(self.impact, at) if len(at) else self.impact
        self.block_first = np.searchsorted(pair // max(1, self.blocks), np.arange(len(self.terms) + 1))
        self.block_needed = np.array([self.needed[b : b + BLOCK_ITEMS].min() for b in range(0, len(bags), BLOCK_ITEMS)])

    @staticmethod
    def _scores(first, target, impact, width, passages, terms, count) -> np.ndarray:
        """Sum of impacts for each passage and each of ``width`` targets."""
        sizes = first[terms + 1] - first[terms]
        at = _expand(first[terms], sizes)
        return np.bincount(np.repeat(passages, sizes) * width + target[at], impact[at], count * width).reshape(count, width)

    def retrieve(self, passages: np.ndarray, terms: np.ndarray, count: int) -> Iterator[tuple[int, int, float]]:
        """(passage, item, score) of all that reach the item's threshold.

        ``passages`` (sorted) and ``terms`` list the distinct known terms of each
        passage.  Passages are taken in groups of bounded size: first the bounds
        of all blocks, then the items for those passages that a block is open to.
        """
        def groups(passages: np.ndarray, count: int, width: int) -> Iterator[tuple[int, int, slice]]:
            step = max(1, CELLS // width)
            for low in range(0, count, step):
                high = min(count, low + step)
                yield low, high - low, slice(*np.searchsorted(passages, [low, high]))

        for low, size, part in groups(passages, count, self.blocks):
            inner, known = passages[part] - low, terms[part]
            bounds = self._scores(self.block_first, self.block, self.block_impact, self.blocks, inner, known, size)
            chosen = np.flatnonzero((bounds >= self.block_needed).any(axis=1))
            renamed = np.full(size, -1)
            renamed[chosen] = np.arange(len(chosen))
            inside = renamed[inner] >= 0
            inner, known = renamed[inner[inside]], known[inside]
            for first, some, rows in groups(inner, len(chosen), len(self.items)):
                scores = self._scores(self.first, self.item, self.impact, len(self.items), inner[rows] - first, known[rows], some)
                for p, i in np.argwhere(scores >= self.needed):
                    yield low + int(chosen[first + p]), int(i), float(scores[p, i])


def _search(index: ItemIndex, overlap: float, shingle: int, half: int):
    """Search of stretches of text, in passages of two times ``half`` words."""
    parts = [(shingles(q, shingle), Counter(a)) for _, q, a in index.items]

    def verify(docs: list[tuple], known: list[np.ndarray]) -> Iterator[tuple]:
        counts = [max(1, -(-len(w) // half)) for *_, w in docs]
        bases = np.cumsum([0, *counts])
        where = [np.arange(len(k)) for k in known]
        halves = np.concatenate([base + w // half for base, w in zip(bases, where)])
        terms = np.concatenate(known)
        inside = terms >= 0
        halves, terms = halves[inside], terms[inside]
        # Half h belongs to passage h and, as second half, to the one before.
        pairs = np.unique(np.concatenate([halves, np.maximum(halves - 1, 0)]) * len(index.terms) + np.concatenate([terms, terms]))
        best: dict[tuple[int, int], tuple] = {}
        for passage, item, score in index.retrieve(pairs // len(index.terms), pairs % len(index.terms), int(bases[-1])):
            d = int(np.searchsorted(bases, passage, "right")) - 1
            start = (passage - int(bases[d])) * half
            row, base, text = docs[d]
            words = text[start : start + 2 * half]
            question, answer = parts[item]
            in_question = len(question & shingles(words, shingle)) / len(question) if question else 1.0
            in_answer = sum((answer & Counter(words)).values()) / sum(answer.values()) if answer else 1.0
            if in_question >= overlap and in_answer >= overlap:
                best[row, item] = max(best.get((row, item), (0.0,)), (score, in_question, in_answer, base + start))
        for (row, item), found in sorted(best.items()):
            yield row, index.items[item][0], *found

    return verify


def _indexes(items: DataFrame, overlap: float, shingle: int) -> Iterator:
    """(index, half a passage) of the items.

    Items are few beside the documents.  They are sent to the executors in
    indexes of about INDEX_ITEMS at most, to be searched one after the other.
    Word counts and lengths are those of all items, so scores do not depend on
    how many indexes there are."""
    text = F.translate(F.concat_ws(" ", "question", "answer"), CHANGED, NORMAL)
    named = items.select("item_id", "question", "answer").distinct().withColumn("words", F.filter(F.split(text, " "), lambda word: word != ""))
    count, mean, longest = named.filter(F.size("words") > 0).agg(F.count(F.lit(1)), F.avg(F.size("words")), F.max(F.size("words"))).first()
    terms = lambda rows: rows.select(F.explode(F.array_distinct("words")).alias("term"))
    everywhere = terms(named).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    groups = -(-count // (INDEX_ITEMS // 2))
    for group in range(groups):
        some = named.filter(F.pmod(F.xxhash64("item_id", "question"), F.lit(groups)) == group)
        seen = {term.encode("utf-8", "surrogatepass"): n for term, n in everywhere.join(terms(some).distinct(), "term").collect()}
        rows = some.select("item_id", "question", "answer").collect()
        index = ItemIndex(sorted(map(tuple, rows), key=repr), overlap, seen, count, mean)
        if index.items:
            # A passage of two halves holds any item whole.
            yield items.sparkSession.sparkContext.broadcast(index), max(2 * shingle, longest + shingle)


def _search_all(batches: Iterator[pa.RecordBatch], index: ItemIndex, overlap: float, shingle: int,
                half: int) -> Iterator[tuple[pa.Array, list[tuple]]]:
    """The first column of some documents, and (place among them, item, ...) of
    what they hold.  Long texts are searched stretch by stretch."""
    verify = _search(index, overlap, shingle, half)
    for batch in portions(batches, 1):
        found: dict[tuple, tuple] = {}
        texts, known, held = [], [], 0

        def search() -> None:
            for row, item, *hit in verify(texts, known):
                found[row, item] = max(found.get((row, item), (0.0,)), tuple(hit))
            texts.clear()
            known.clear()

        for row, body in enumerate(batch.column(1).to_pylist()):
            for base, words in segments(body, half):
                texts.append((row, base, words))
                known.append(np.fromiter((index.terms.get(w, -1) for w in words), np.int64, len(words)))
                held += len(words)
                if held >= BATCH_WORDS:
                    search()
                    held = 0
        if texts:
            search()
        yield batch.column(0), [(*place, *hit) for place, hit in sorted(found.items())]


def find_benchmark_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                         overlap: float = 0.8, shingle: int = 5) -> DataFrame:
    """(key, item_id, score, question_overlap, answer_overlap, at_word) for every
    document and benchmark item it gives away.

    ``items`` has item_id, question and answer.  A passage gives an item away if
    ``overlap`` of the question's shingles and of the answer's words occur in
    it.  The BM25 threshold of an item follows from that, so nothing that would
    be verified is skipped.  Null texts match nothing; an item without a
    question is judged by its answer alone and the other way round; an item
    without either is ignored.  Repeated rows are each reported.
    """
    source = docs.select(F.col(key), F.col(text))
    schema = docs.select(F.col(key)).schema.add("item_id", items.schema["item_id"].dataType)
    for name in ("score", "question_overlap", "answer_overlap"):
        schema = schema.add(name, "double")
    schema = schema.add("at_word", "long")
    arrow = to_arrow_schema(schema)
    found = docs.sparkSession.createDataFrame([], schema)
    for shared, half in _indexes(items, overlap, shingle):
        def run(batches: Iterator[pa.RecordBatch], shared=shared, half=half) -> Iterator[pa.RecordBatch]:
            for carried, hits in _search_all(batches, shared.value, overlap, shingle, half):
                keys = carried.take(pa.array([h[0] for h in hits], pa.int64()))
                rest = [pa.array([h[i] for h in hits], arrow.field(i).type) for i in range(1, len(arrow))]
                yield pa.RecordBatch.from_arrays([keys, *rest], names=arrow.names)

        found = found.union(source.mapInArrow(run, schema))
    return found


def drop_benchmark_items(docs: DataFrame, items: DataFrame, text: str = "text", overlap: float = 0.8,
                         shingle: int = 5) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_benchmark_items` finds nothing."""
    for shared, half in _indexes(items, overlap, shingle):
        def run(batches: Iterator[pa.RecordBatch], shared=shared, half=half) -> Iterator[pa.RecordBatch]:
            for carried, hits in _search_all(batches, shared.value, overlap, shingle, half):
                clean = np.ones(len(carried), bool)
                clean[[h[0] for h in hits]] = False
                yield pa.RecordBatch.from_arrays([carried.filter(pa.array(clean))], names=["document"])

        source = docs.select(F.struct("*").alias("document"), F.col(text))
        docs = source.mapInArrow(run, source.select("document").schema).select("document.*")
    return docs
