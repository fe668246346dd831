"""Find stretches of text that repeat with a period, and cut them to one copy.

A run is a stretch of consecutive words in which words one period apart are equal,
and which can't be longer. A run of period ``p`` holds a block of a power of two words
that occurs again ``p`` words later. So blocks of each size are looked up in the window
where their next occurrence would lie, by internal pattern matching:

- suffixes are sorted by doubling, which also ranks all blocks of each size. Suffixes
  that begin with the same block are neighbours in the suffix array;
- a wavelet tree over the suffix array finds a block's first occurrences after a
  position, and counts those up to another;
- occurrences within twice a block's size form an arithmetic progression, so the first
  two and the count give them all. Each distance to the block is a candidate period;
- a candidate is stretched to both sides by comparing ranks of ever smaller blocks.

A document is one row and is searched whole. Many documents are sorted together, with
the words of each told apart, so repeats are never found across documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.common import whole_text

#: Words sorted together in a task; a longer document is searched alone.
WORDS_TOGETHER = 400_000
#: Words of the smallest block. A run of at least 12 words holds one for every period.
SMALLEST_BLOCK = 4

_RUNS = "array<struct<start:long,length:long,period:long>>"


class WaveletTree:
    """Order statistics of any stretch of an array of distinct numbers, for many queries at once."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def below(self, left: np.ndarray, right: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values of each stretch are less than its bound."""
        count = np.zeros(len(left), dtype=np.int64)
        for bit, zeros in self.levels:
            before, until = zeros[left], zeros[right]
            one = (bound >> bit & 1).astype(bool)
            count += np.where(one, until - before, 0)
            left = np.where(one, zeros[-1] + left - before, before)
            right = np.where(one, zeros[-1] + right - until, until)
        return count

    def smallest(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of each stretch that has ``rank`` smaller ones in it."""
        value = np.zeros(len(left), dtype=np.int64)
        for bit, zeros in self.levels:
            before, until = zeros[left], zeros[right]
            one = rank >= until - before
            rank = np.where(one, rank - (until - before), rank)
            value |= one.astype(np.int64) << bit
            left = np.where(one, zeros[-1] + left - before, before)
            right = np.where(one, zeros[-1] + right - until, until)
        return value


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted ``keys``: the place where each one's group of equal keys starts, and the group's size."""
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.append(new, len(keys)))
    return np.repeat(new, sizes), np.repeat(sizes, sizes)


class BlockRanks:
    """Ranks of all blocks of 1, 2, 4... words, up to the longest that occurs twice."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        order = np.argsort(words, kind="stable")
        firsts, sizes = _groups(words[order])
        rank = np.empty(n + 1, dtype=np.int64)
        rank[order], rank[n] = firsts, -1
        self.ranks = [rank]
        #: The places of blocks that occur twice or more, sorted by the text from there on.
        active = order[sizes > 1]
        self.repeated = [active]
        size = 1
        while len(active):
            after = rank[np.minimum(active + size, n)]
            # Suffixes stay in their group; within it the next block decides.
            key = rank[active] * (n + 2) + after + 1
            by_key = np.argsort(key, kind="stable")
            active, key = active[by_key], key[by_key]
            firsts, sizes = _groups(key)
            group_firsts, _ = _groups(rank[active])
            rank = rank.copy()
            rank[active] += firsts - group_firsts
            active = active[sizes > 1]
            self.ranks.append(rank)
            self.repeated.append(active)
            size *= 2

    def extend(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words are equal before ``a`` and ``b``, and from ``a`` and ``b`` on."""
        n = len(self.ranks[0]) - 1
        back, ahead = np.zeros(len(a), dtype=np.int64), np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            rank, size = self.ranks[level], 1 << level
            x, y = a + ahead, b + ahead
            ahead += size * ((np.maximum(x, y) + size <= n) & (rank[np.minimum(x, n)] == rank[np.minimum(y, n)]))
            x, y = a - back - size, b - back - size
            back += size * ((np.minimum(x, y) >= 0) & (rank[np.maximum(x, 0)] == rank[np.maximum(y, 0)]))
        return back, ahead


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period; multiples of a period give the same stretch."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    same = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    return runs[np.concatenate([[True], ~same])[:len(runs)]]


def find_runs(words: np.ndarray, shortest: int = 12) -> np.ndarray:
    """``(start, length, period)`` rows of all runs in an array of word codes, by start, then period.

    A run's period is its smallest one, and it is at least ``shortest`` words and two
    periods long. ``shortest`` must be 12 or more.
    """
    blocks = BlockRanks(words)
    found = [np.zeros((0, 3), dtype=np.int64)]
    tree = None
    level = SMALLEST_BLOCK.bit_length() - 1
    if len(blocks.repeated) > level and len(blocks.repeated[level]):
        # The suffixes that begin with a repeated block are enough of the suffix array.
        suffixes = blocks.repeated[level]
        suffixes = suffixes[np.argsort(blocks.ranks[-1][suffixes], kind="stable")]
        tree = WaveletTree(suffixes, len(words).bit_length())
    while tree is not None and level < len(blocks.repeated) and len(blocks.repeated[level]):
        size = 1 << level
        rank = blocks.ranks[level][suffixes]
        firsts, sizes = _groups(rank)
        asked = np.flatnonzero((sizes > 1) & (suffixes % (size // 2) == 0))
        at, left, right = suffixes[asked], firsts[asked], firsts[asked] + sizes[asked]
        # Blocks start every half size, so one fits into any stretch of 1.5 sizes less a word.
        nearest = 1 if size == SMALLEST_BLOCK else 3 * size // 2 - 1
        middle, farthest = (nearest + 3 * size - 1) // 2, 3 * size - 1
        for low, high in ((nearest, middle), (middle, farthest)):
            skipped = tree.below(left, right, np.minimum(at + low, len(words)))
            count = tree.below(left, right, np.minimum(at + high, len(words))) - skipped
            hit = count > 0
            place, l, r, skip, many = at[hit], left[hit], right[hit], skipped[hit], count[hit]
            first = tree.smallest(l, r, skip)
            step = np.where(many > 1, tree.smallest(l, r, np.minimum(skip + 1, r - l - 1)) - first, 0)
            term = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            place, other = np.repeat(place, many), np.repeat(first, many) + term * np.repeat(step, many)
            back, ahead = blocks.extend(place, other)
            rows = np.column_stack([place - back, other - place + back + ahead, other - place])
            found.append(_smallest_periods(rows[rows[:, 1] >= np.maximum(shortest, 2 * rows[:, 2])]))
        level += 1
    runs = _smallest_periods(np.concatenate(found))
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that repeat an earlier period of a run, joined by one space."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def _search(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs and the collapsed text of each list of words."""
    lengths = np.array([len(words) for words in texts])
    codes: dict[bytes, int] = defaultdict(lambda: len(codes))
    words = np.concatenate([np.fromiter(map(codes.__getitem__, own), dtype=np.int64, count=len(own)) for own in texts])
    runs = find_runs(words + np.repeat(np.arange(len(texts)) * len(codes), lengths))
    starts = np.cumsum(lengths) - lengths
    bounds = np.searchsorted(runs[:, 0], np.append(starts, lengths.sum()))
    for own, start, first, last in zip(texts, starts, bounds, bounds[1:]):
        mine = runs[first:last] - [start, 0, 0]
        yield mine, _collapsed(own, mine)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every document, one row per input row.

    Words lie between ASCII white space. ``runs`` lists each run of at least 12 words
    and two periods as ``start`` (a word number from 0), ``length`` and ``period``, by
    start, then period. ``collapsed`` is the text with one period left of each run: its
    remaining words, joined by one space. A null or empty text has no words, no runs and
    an empty collapsed text. Rows and ids may repeat, and ids may be null. Other columns
    are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
            runs, collapsed = zip(*_search(texts))
            every = np.concatenate(runs)
            parts = [pa.array(every[:, i], pa.int64()) for i in range(3)]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), pa.array(map(len, texts), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
                                          pa.StructArray.from_arrays(parts, names=["start", "length", "period"])),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                words = text.as_py().encode().split()
                if texts and size + len(words) > WORDS_TOGETHER:
                    yield finish(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(doc_id.as_py())
                texts.append(words)
                size += len(words)
            if texts:
                yield finish(ids, texts)
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs {_RUNS}, collapsed string")
