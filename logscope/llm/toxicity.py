"""Score the toxicity of texts with subword embeddings.

A word is the bag of its character n-grams, each with a learned vector. The vectors of a
passage's words are averaged and a linear softmax turns the average into a probability.
Vectors and softmax are trained together. A misspelt or newly formed word shares most of
its n-grams with known ones, so it lies near them.

One insult is enough to make a long text toxic, and would vanish in an average over all
its words. So texts are read as overlapping passages, and the most toxic passage decides.
Training alternates between choosing each text's strongest passage and fitting to these.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.common import stored, whole_text

#: Words longer than this are read in pieces, as are texts in scripts without spaces.
_WORD = re.compile(r"\S{1,24}")
#: How far a training step moves each number, at most.
RATE = 0.05
#: Words whose score a worker keeps.
KEPT_WORDS = 300_000


@dataclass(frozen=True)
class TrainingLimits:
    """Bounds of what a fit gathers, whatever the size of the labelled table.

    Whole texts of ``documents`` labelled documents are taken, in the order of their
    ids' hashes, until they come to ``text_bytes``.
    """

    documents: int = 4_000
    text_bytes: int = 16 << 20


@dataclass(frozen=True)
class Shape:
    """Lengths of n-grams, number of their hash buckets and vector length; words in a passage."""

    shortest: int = 3
    longest: int = 5
    buckets: int = 1 << 17
    dimensions: int = 8
    passage: int = 2


@dataclass(frozen=True)
class ToxicityModel:
    """``parts`` holds what each n-gram adds to the log-odds of a passage of that n-gram alone."""

    shape: Shape
    parts: np.ndarray
    bias: float


def _grams(words: Iterable[str], shape: Shape) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all words, with the words' ends marked: each one's word number and hash bucket."""
    marked = [f"<{word}>" for word in words]
    sizes = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
    chars = np.frombuffer("".join(marked).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(marked)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(chars))
    owners, buckets = [], []
    for n in range(shape.shortest, shape.longest + 1):
        at = np.flatnonzero(left >= n)
        hashed = np.full(len(at), n, dtype=np.uint64)
        for i in range(n):  # wraps around at 64 bits
            hashed = (hashed ^ chars[at + i]) * np.uint64(0x100000001B3)
            hashed ^= hashed >> np.uint64(29)
        owners.append(word[at])
        buckets.append((hashed % np.uint64(shape.buckets)).astype(np.int32))
    return np.concatenate(owners), np.concatenate(buckets)


def _strongest(scores: np.ndarray, ends: np.ndarray, passage: int) -> tuple[np.ndarray, np.ndarray]:
    """For texts of word scores laid end to end: the best passage's first word and mean score.

    Passages start every half passage, and the last one ends with the text. A text
    without words has a mean of 0.
    """
    starts = np.concatenate([[0], ends[:-1]])
    steps = np.maximum(-(-(ends - starts - passage) // (passage // 2)), 0) + 1
    text = np.repeat(np.arange(len(ends)), steps)
    first = starts[text] + (np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)) * (passage // 2)
    first = np.maximum(np.minimum(first, ends[text] - passage), starts[text])
    last = np.minimum(first + passage, ends[text])
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    means = (sums[last] - sums[first]) / np.maximum(last - first, 1)
    order = np.lexsort((-means, text))[np.cumsum(steps) - steps]
    return first[order], means[order]


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of each stretch, one after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class _Bags:
    """Means of vectors over bags of ids, and the gradient back to the vectors."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, n: int):
        self.ids, self.starts, self.sizes, self.n = ids, np.cumsum(sizes) - sizes, sizes[:, None], n
        self.back = np.argsort(ids, kind="stable")
        self.used, self.firsts = np.unique(ids[self.back], return_index=True)
        self.bag = np.repeat(np.arange(len(sizes)), sizes)[self.back]

    def means(self, vectors: np.ndarray) -> np.ndarray:
        return np.add.reduceat(vectors[self.ids], self.starts) / self.sizes

    def gradient(self, of_means: np.ndarray) -> np.ndarray:
        grown = np.zeros((self.n, of_means.shape[1]), dtype=np.float32)
        grown[self.used] = np.add.reduceat((of_means / self.sizes)[self.bag], self.firsts)
        return grown


def train(texts: list[str], toxic: np.ndarray, shape: Shape = Shape(), rounds: int = 6, steps: int = 20,
          decay: float = 0.3, seed: int = 7) -> ToxicityModel:
    """Fit to texts with labels 1 (toxic) or 0. Texts without words are ignored."""
    codes: dict[str, int] = {}
    words = [np.array([codes.setdefault(w, len(codes)) for w in _WORD.findall(text.lower())], dtype=np.int32)
             for text in texts]
    usable = np.array([len(own) > 0 for own in words], dtype=bool)
    toxic = np.asarray(toxic, dtype=np.float32)[usable]
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (shape.buckets, shape.dimensions)).astype(np.float32)
    softmax = random.normal(0, 0.1, (shape.dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    if not len(toxic):
        return ToxicityModel(shape, np.zeros(shape.buckets, dtype=np.float32), 0.0)
    words = [own for own in words if len(own)]
    flat, ends = np.concatenate(words), np.cumsum([len(own) for own in words])
    owners, flat_grams = _grams(codes, shape)
    flat_grams, gram_sizes = flat_grams[np.argsort(owners, kind="stable")], np.bincount(owners)
    gram_starts = np.cumsum(gram_sizes) - gram_sizes

    def of_each_word(parts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(parts[flat_grams], gram_starts) / gram_sizes

    # At first, an n-gram counts by how much more often toxic texts hold its words than others do.
    distinct = np.unique(np.repeat(np.arange(len(words)), np.diff(ends, prepend=0)) * len(codes) + flat)
    shares = []
    for kind in (0, 1):
        holders = np.bincount(distinct[toxic[distinct // len(codes)] == kind] % len(codes), minlength=len(codes))
        counts = np.bincount(flat_grams, np.repeat(holders, gram_sizes), minlength=shape.buckets) + 1
        shares.append(np.log(counts / counts.sum()))
    word_scores = of_each_word(shares[1] - shares[0])
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax, bias)]
    time = 0
    for _ in range(rounds):
        first, _ = _strongest(word_scores[flat], ends, shape.passage)
        sizes = np.minimum(ends - first, shape.passage)
        own_words, chosen = np.unique(flat[_stretches(first, sizes)], return_inverse=True)
        of_words = _Bags(flat_grams[_stretches(gram_starts[own_words], gram_sizes[own_words])], gram_sizes[own_words], shape.buckets)
        of_texts = _Bags(chosen, sizes, len(own_words))
        for _ in range(steps):
            hidden = of_texts.means(of_words.means(vectors))
            logits = hidden @ softmax + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = (chance - np.column_stack([1 - toxic, toxic])) / len(toxic)
            slopes = of_words.gradient(of_texts.gradient(error @ softmax.T)), hidden.T @ error, error.sum(axis=0)
            time += 1
            for value, slope, (mean, square) in zip((vectors, softmax, bias), slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= RATE * (mean / (1 - 0.9 ** time) / (np.sqrt(square / (1 - 0.999 ** time)) + 1e-8) + decay * value)
        parts = vectors @ (softmax[:, 1] - softmax[:, 0])
        word_scores = of_each_word(parts)
    return ToxicityModel(shape, parts, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()) -> ToxicityModel:
    """Train on documents whose ``labels`` row ``(doc_id, toxic)`` says 1 for toxic or 0.

    The sample is chosen before any text is read, and can be repeated. Labels other than
    0 and 1 and labels without a document are ignored, and so are documents without
    words. With no usable label every score is 0.5.
    """
    marks = (labels.where("toxic in (0, 1) and doc_id is not null")
             .select("doc_id", "toxic", F.xxhash64("doc_id").alias("_order")).orderBy("_order", "toxic").limit(limits.documents))
    # At most limits.documents short rows, so that the texts need not move to be joined.
    sample = stored(docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(marks), "doc_id")
                    .select("_order", "toxic", "text"))
    sizes = sample.select("_order", F.octet_length("text").alias("size")).collect()
    order, size = np.array(sorted(map(tuple, sizes)), dtype=np.int64).reshape(-1, 2).T
    within = order[np.cumsum(size) - size < limits.text_bytes]
    if not len(within):
        return train([], np.zeros(0))
    rows = sorted(sample.where(F.col("_order") <= int(within[-1])).select("_order", "toxic", "text").collect())
    return train([row["text"] for row in rows], np.array([row["toxic"] for row in rows]))


_word_scores: dict[int, dict[str, float]] = {}


def _probabilities(texts: pd.Series, model: ToxicityModel, known: dict[str, float]) -> np.ndarray:
    """The probability of each text's most toxic passage; ``known`` keeps scores of words."""
    words = [_WORD.findall(text.lower()) for text in texts]
    if len(known) > KEPT_WORDS:
        known.clear()
    new = list(set().union(*words).difference(known))
    if new:
        owners, grams = _grams(new, model.shape)
        known.update(zip(new, (np.bincount(owners, model.parts[grams]) / np.bincount(owners)).tolist()))
    ends = np.cumsum([len(own) for own in words])
    scores = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), dtype=np.float64, count=int(ends[-1]))
    _, means = _strongest(scores, ends, model.shape.passage)
    return 1 / (1 + np.exp(-np.clip(means + model.bias, -30, 30)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every document, one row per input row.

    The score is the probability, from 0 to 1, that the whole text is toxic. Null texts
    score as empty ones, which have the score of a text whose words say nothing. Only
    the text is read, so repeated texts get equal scores. Other columns are ignored.
    """
    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            # A few hundred texts at a time, so that the words of a large batch don't add up.
            parts = [_probabilities(texts.iloc[i:i + 500], model, known) for i in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate([np.zeros(0), *parts]))
    return docs.select("doc_id", probability(whole_text()).alias("score"))
