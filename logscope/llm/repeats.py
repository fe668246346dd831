"""Remove long passages that repeat across documents, by De Bruijn graph compaction.

Runs of ``window`` words are the edges of a De Bruijn graph over the corpus.
Only edges that several documents share matter. They are found in two steps:
a sample of short runs, chosen by content so that every window holds one,
shows where documents can share windows at all, and only the windows there
become edges. Joining each edge to its source, the first document that holds it,
turns neighbouring edges with one source into a path without branches, which
is compacted to a span. The text at the span's coordinates in both documents
must agree before words are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.common import stored, whole_text, words

#: Words of the short runs that are sampled.
SAMPLED_WORDS = 16
_FACTOR = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Runs:
    """Hashes of the word runs of texts, from their word hashes."""

    def __init__(self, window: int):
        self.window = window
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def _powers(self, count: int) -> None:
        if len(self._up) < count:
            inverse = pow(_FACTOR, -1, 1 << 64)
            self._up = np.cumprod(np.r_[np.uint64(1), np.full(count, _FACTOR, dtype=np.uint64)])
            self._down = np.cumprod(np.r_[np.uint64(1), np.full(count, inverse, dtype=np.uint64)])

    def hashes(self, tokens: np.ndarray, length: int) -> np.ndarray:
        """The hash of each run of ``length`` words, in order."""
        self._powers(len(tokens) + 1)
        sums = np.r_[np.uint64(0), np.cumsum(tokens * self._up[:len(tokens)])]
        return _mixed((sums[length:] - sums[:-length]) * self._down[:len(tokens) - length + 1])

    def samples(self, tokens: np.ndarray) -> np.ndarray:
        """For each window, the smallest hash of the short runs in it."""
        short = self.hashes(tokens, SAMPLED_WORDS)
        width = self.window - SAMPLED_WORDS + 1
        lowest = short
        reach = 1
        while reach < width:  # double the reach until it is the width
            step = min(reach, width - reach)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            reach += step
        return lowest


def _samples(tokens: Column, window: int) -> Column:
    @F.pandas_udf("array<long>")
    def sample(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        runs = _Runs(window)
        for batch in batches:
            yield pd.Series([np.unique(runs.samples(t.view(np.uint64))).view(np.int64)
                             if len(t) >= window else np.empty(0, np.int64) for t in batch])
    return sample(tokens)


def _edges(tokens: Column, shared: Column, window: int) -> Column:
    """Hash and place of each window whose sample is shared."""
    @F.pandas_udf("edges array<long>, places array<int>")
    def find(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        runs = _Runs(window)
        for batch, shares in batches:
            edges, places = [], []
            for t, s in zip(batch, shares):
                t = t.view(np.uint64)
                at = np.nonzero(np.isin(runs.samples(t), s.view(np.uint64)))[0]
                places.append(at.astype(np.int32))
                edges.append(runs.hashes(t, window)[at].view(np.int64))
            yield pd.DataFrame({"edges": edges, "places": places})
    return find(tokens, shared)


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda word: F.xxhash64(word))


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """``(doc_id, start, length, source, source_start)`` of passages that an earlier document holds.

    ``texts`` has one row ``(doc_id, text)`` for each different id and text.
    Places and lengths count words. Spans of one document can overlap.
    """
    samples = stored(texts.select("doc_id", F.explode(_samples(_word_hashes(F.col("text")), window)).alias("sample")))
    shared = samples.groupBy("sample").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    regions = stored(samples.join(shared.where("first != last").select("sample"), "sample")
                     .groupBy("doc_id").agg(F.collect_list("sample").alias("samples")))
    found = texts.join(regions.hint("shuffle_hash"), "doc_id").select(
        "doc_id", _edges(_word_hashes(F.col("text")), F.col("samples"), window).alias("found"))
    edges = stored(found.select("doc_id", F.inline(F.arrays_zip("found.edges", "found.places")))
                   .toDF("doc_id", "edge", "place"))
    sources = (edges.groupBy("edge").agg(F.min(F.struct("doc_id", "place")).alias("s"), F.max("doc_id").alias("last"))
               .where("s.doc_id != last")
               .select("edge", F.col("s.doc_id").alias("source"), F.col("s.place").alias("source_place")))
    repeated = edges.join(sources, "edge").where("source < doc_id").select(
        "doc_id", "place", "source", (F.col("source_place") - F.col("place")).alias("shift"))
    # Neighbouring edges with one source and one shift lie on a path without branches.
    order = Window.partitionBy("doc_id").orderBy("place")
    continues = ((F.lag("place").over(order) == F.col("place") - 1) & (F.lag("source").over(order) == F.col("source"))
                 & (F.lag("shift").over(order) == F.col("shift")))
    paths = repeated.withColumn("begins", F.when(continues, 0).otherwise(1)).withColumn("path", F.sum("begins").over(order))
    return paths.groupBy("doc_id", "path").agg(
        F.min("place").alias("start"), (F.count("*") + window - 1).cast("int").alias("length"),
        F.first("source").alias("source"), F.first("shift").alias("shift"),
    ).select("doc_id", "start", "length", "source", (F.col("start") + F.col("shift")).alias("source_start"))


def _without(text: Column, spans: Column, window: int, with_text: bool) -> Column:
    """The text's words outside the spans to remove, and a digest of every span's words."""
    @F.pandas_udf("kept string, kept_sha256 string, n_words long, n_removed long, digests array<string>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, requests in batches:
            rows = []
            for text, request in zip(texts, requests):
                tokens = text.encode().split()
                keep = np.ones(len(tokens), dtype=bool)
                digests = []
                for span in () if request is None else request:
                    start, end = span["start"], span["start"] + span["length"]
                    if span["length"] < 0:  # a copy of an earlier document
                        end = len(tokens) if len(tokens) >= window else 0
                    else:
                        digests.append(hashlib.sha256(b" ".join(tokens[start:end])).hexdigest())
                    if span["remove"]:
                        keep[start:end] = False
                kept = b" ".join([tokens[i] for i in np.nonzero(keep)[0]]) if not keep.all() else b" ".join(tokens)
                rows.append((kept.decode() if with_text else None, hashlib.sha256(kept).hexdigest(), len(tokens),
                             len(tokens) - int(keep.sum()), digests))
            yield pd.DataFrame(rows, columns=["kept", "kept_sha256", "n_words", "n_removed", "digests"])
    return cut(text, spans)


def remove_repeats(docs: DataFrame, window: int = 50, with_text: bool = True) -> DataFrame:
    """``doc_id, kept, kept_sha256, n_words, n_removed`` of every document, one row per input row.

    A word is removed if it lies in a run of ``window`` words that also starts
    in a document with a smaller ``doc_id``. Words are split at ASCII white
    space; ``kept`` joins those that stay with single spaces, and is null
    without ``with_text``. All runs are judged on the input. Null and empty texts have no words.

    A document without an id is neither a source nor changed. If different
    texts share one id, the one with the smallest digest is compared and the
    others stay whole; equal rows get equal results. Other columns are ignored.
    """
    content = F.unhex(F.sha2(whole_text(), 256))
    rows = docs.select("doc_id", whole_text().alias("text"), content.alias("content"))
    marked = stored(rows.where("doc_id is not null").groupBy("doc_id").agg(F.min("content").alias("content")))
    first = stored(marked.groupBy("content").agg(F.min("doc_id").alias("first")))
    # Copies of a whole text need no search: only its first document is compared.
    copies = marked.join(first, "content").where("doc_id != first").select(
        "doc_id", F.lit(0).alias("start"), F.lit(-1).alias("length"), F.lit(True).alias("remove"))
    compared = rows.join(first.hint("shuffle_hash"), (rows["content"] == first["content"])
                         & (F.col("doc_id") == F.col("first")), "left_semi").select("doc_id", "text").dropDuplicates(["doc_id"])
    spans = stored(repeated_spans(compared, window))

    def applied(spans: DataFrame, docs_part: DataFrame) -> DataFrame:
        own = spans.select("doc_id", "start", "length", F.lit(True).alias("remove"))
        sources = spans.select(F.col("source").alias("doc_id"), F.col("source_start").alias("start"), "length",
                               F.lit(False).alias("remove")).distinct()
        requests = (own.union(sources).union(copies).groupBy("doc_id")
                    .agg(F.collect_list(F.struct("start", "length", "remove")).alias("spans"))
                    .join(marked, "doc_id").toDF("_doc", "_spans", "_content"))
        joined = docs_part.join(stored(requests).hint("shuffle_hash"), (F.col("doc_id") == F.col("_doc"))
                                & (F.col("content") == F.col("_content")), "left")
        return stored(joined.select("doc_id", "content", F.col("_spans").alias("spans"),
                                    _without(F.col("text"), F.col("_spans"), window, with_text).alias("r"))
                      .select("doc_id", "content", "spans", "r.*"))

    result = applied(spans, rows)
    digests = stored(result.select("doc_id", F.inline(F.arrays_zip(
        F.filter("spans", lambda s: s["length"] >= 0).alias("span"), F.col("digests").alias("digest"))))
        .select("doc_id", "span.start", "span.length", "digest").distinct())
    there = digests.toDF("source", "source_start", "length", "source_digest")
    wrong = stored(spans.join(digests, ["doc_id", "start", "length"]).join(there, ["source", "source_start", "length"])
                   .where("digest != source_digest").select(*spans.columns))
    if not wrong.isEmpty():  # equal hashes of different windows: those spans stay
        again = wrong.select("doc_id").distinct()
        right = spans.join(wrong, spans.columns, "left_anti")
        result = result.join(again, "doc_id", "left_anti").union(applied(right, rows.join(again, "doc_id", "left_semi")))
    return result.select("doc_id", "kept", "kept_sha256", "n_words", "n_removed")
