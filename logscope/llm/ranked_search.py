"""Rank documents for each query text by the terms they share.

Every document is reduced once to the query terms it holds. A task then takes its
documents in blocks and, for each query, groups a block's documents by *presence
mask*: the bitmap of the query's terms that a document holds. All documents with one
mask share an upper bound of their score. Masks are evaluated from the highest bound
down until no remaining one can reach the query's best documents so far, so most
documents are never scored, and none that belongs in the result is missed.

Queries are taken in blocks of a bounded number of terms. For each, the driver holds
that block alone, and one pass over the documents answers it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.common import run_folder, stored, whole_text

#: Cells of the documents-by-terms table that a task holds at a time, 4 bytes each.
BLOCK_CELLS = 4_000_000

# Terms are runs of ASCII letters and digits and of non-ASCII characters, whose bytes
# in UTF-8 are all above 0x7F; A-Z are lower-cased and all else parts terms.
_FOLD = bytes(c if c > 0x7F or chr(c).isalnum() else 0x20 for c in range(256)).lower()

_VECTOR = "doc_id long, n long, terms array<int>, counts array<int>"


def terms_of(text: str) -> list[bytes]:
    """The terms of a text, in order, in UTF-8."""
    return text.encode().translate(_FOLD).split()


@dataclass(frozen=True)
class Ranking:
    """What the score of a document depends on beside its terms.

    A term's weight falls with the share of documents that hold it. Its part of the
    score grows with its count ``tf`` towards ``weight * 10**9 / 1000``, more slowly in
    documents longer than the average, by ``length_percent``.
    """

    documents: int
    terms: int
    length_percent: int = 90

    def weight(self, holders: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The parts of terms that occur ``counts`` times in documents of ``lengths`` terms."""
        slowness = 100 - self.length_percent + self.length_percent * lengths * self.documents // self.terms
        return 1_000_000_000 * counts // (1000 * counts + 8 * slowness)


@dataclass(frozen=True)
class Query:
    number: int
    terms: np.ndarray
    weights: np.ndarray


class _Best:
    """The best documents of one query so far: highest score first, then lowest id."""

    def __init__(self, top: int):
        self.top = top
        self.scores = np.zeros(0, dtype=np.int64)
        self.docs = np.zeros(0, dtype=np.int64)

    @property
    def least(self) -> int:
        """A document needs at least this score to count."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        order = np.lexsort((docs, -scores))[:self.top]
        self.scores, self.docs = scores[order], docs[order]


def rank_block(query: Query, impacts: np.ndarray, docs: np.ndarray, best: _Best) -> None:
    """Take a block's documents into the best ones of a query.

    ``impacts`` has a row for each term and a column for each document, 0 where the
    document lacks the term.
    """
    own = impacts[query.terms]
    masks = np.packbits(own > 0, axis=0).T.copy()
    _, first, group = np.unique(masks.view(f"V{masks.shape[1]}").ravel(), return_index=True, return_inverse=True)
    ceilings = query.weights * own.max(axis=1)
    bounds = ceilings @ (own[:, first] > 0)
    order = np.argsort(-bounds)
    members = np.argsort(group, kind="stable")
    ends = np.cumsum(np.bincount(group))
    step, at = 4, 0
    while at < len(order) and bounds[order[at]] >= best.least:
        masks_now = order[at:at + step]
        masks_now = masks_now[bounds[masks_now] >= best.least]
        chosen = np.concatenate([members[ends[m - 1] if m else 0:ends[m]] for m in masks_now])
        scores = query.weights @ own[:, chosen]
        enough = scores >= best.least
        best.add(scores[enough], docs[chosen[enough]])
        at, step = at + step, 2 * step


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which terms of the vocabulary it holds how often."""
    size = len(vocabulary)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, held, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found = np.fromiter(map(vocabulary.get, words, repeat(size)), dtype=np.int32, count=len(words))
                terms, times = np.unique(found, return_counts=True)
                known = len(terms) - (len(terms) > 0 and terms[-1] == size)
                lengths.append(len(words))
                held.append(terms[:known])
                counts.append(times[:known].astype(np.int32))
            ends = pa.array(np.cumsum([0, *map(len, held)]), pa.int32())
            none = [np.zeros(0, dtype=np.int32)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()),
                 *[pa.ListArray.from_arrays(ends, np.concatenate(none + part)) for part in (held, counts)]],
                names=["doc_id", "n", "terms", "counts"])
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(reduce, _VECTOR)


def _search(vectors: DataFrame, queries: list[Query], ranking: Ranking, n_terms: int, top: int) -> DataFrame:
    """Each task's best documents for each query: ``(query, doc_id, score)``."""
    width = max(BLOCK_CELLS // max(n_terms, 1), 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(top) for _ in queries]
        for batch in batches:
            for start in range(0, batch.num_rows, width):
                block = batch.slice(start, width)
                terms, counts = block.column("terms"), block.column("counts")
                sizes = np.diff(terms.offsets.to_numpy())
                columns = np.repeat(np.arange(len(sizes)), sizes)
                impacts = np.zeros((n_terms, len(sizes)), dtype=np.int32)
                impacts[terms.flatten().to_numpy(), columns] = ranking.impacts(
                    counts.flatten().to_numpy().astype(np.int64), block.column("n").to_numpy()[columns])
                ids = block.column("doc_id").to_numpy()
                for query, found in zip(queries, best):
                    rank_block(query, impacts, ids, found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([q.number for q in queries], [len(b.docs) for b in best]), pa.int64()),
             pa.array(np.concatenate([b.docs for b in best]), pa.int64()),
             pa.array(np.concatenate([b.scores for b in best]), pa.int64())], names=["query", "doc_id", "score"])
    return vectors.mapInArrow(search, "query long, doc_id long, score long")


def _blocks(texts: DataFrame, block_terms: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Numbered queries with their distinct terms, in blocks of about ``block_terms`` terms."""
    block, size = [], 0
    for row in texts.toLocalIterator():
        terms = sorted(set(terms_of(row["text"])))
        if block and size + len(terms) > block_terms:
            yield block
            block, size = [], 0
        if terms:
            block.append((row["query"], terms))
            size += len(terms)
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, top: int = 10, block_terms: int = 20_000) -> DataFrame:
    """The ``top`` best documents of each item: ``(item_id, rank, doc_id, score)``.

    ``items`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and ``text``. Ranks
    start at 1 and are unique within an item; equal scores rank by ascending ``doc_id``.
    Only documents that score above 0 are listed, so an item without terms, or without
    any document that shares one, has no row. Null texts have no terms. Documents
    without an id can't be listed but count in the statistics. Repeated documents are
    ranked each on their own, and so are repeated items. Other columns are ignored.
    """
    spark = docs.sparkSession
    numbered = stored(items.select(F.monotonically_increasing_id().alias("query"), "item_id", whole_text().alias("text")))
    found = run_folder(spark)
    schema = "query long, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(found)
    for block in _blocks(numbered.select("query", "text"), block_terms):
        vocabulary = {term: i for i, term in enumerate(sorted({t for _, terms in block for t in terms}))}
        vectors = stored(_vectors(docs, vocabulary))
        size = vectors.where("n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
        if not size["documents"]:
            break
        ranking = Ranking(size["documents"], size["terms"])
        holders = np.zeros(len(vocabulary), dtype=np.int64)
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[row["term"]] = row["count"]
        weights = np.array([ranking.weight(int(count)) for count in holders])
        queries = [Query(number, own, weights[own]) for number, own in
                   ((number, np.array([vocabulary[t] for t in terms])) for number, terms in block)]
        _search(vectors.where("doc_id is not null"), queries, ranking, len(vocabulary), top).write.mode("append").parquet(found)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (spark.read.schema(schema).parquet(found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).join(numbered.select("query", "item_id"), "query")
            .select("item_id", "rank", "doc_id", "score"))
