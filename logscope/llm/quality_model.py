"""Score text quality by how well known good and bad text compresses it.

Two zstandard dictionaries are built from labelled text, one good and one bad.
A text like the good one becomes smaller with the good dictionary. The
difference of both compressed sizes, normalised by the larger, together with how
well the text compresses at all, is calibrated to the probability that the
text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.common import whole_text

LEVEL = 3


@dataclass(frozen=True)
class SampleLimits:
    """Bounds of what a fit gathers, whatever the size of the labelled table.

    The dictionaries are filled from ``texts`` labelled documents of a class:
    first whole texts of at most ``text_bytes`` each, then, if there is room, a
    passage of as many characters from each longer text. ``calibrated`` further
    documents, of any length, set the calibration; only their measurements are
    gathered.
    """

    texts: int = 500
    text_bytes: int = 8_000
    dictionary_bytes: int = 500_000
    calibrated: int = 5_000


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def probability(self, sizes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_terms((sizes - self.centre) / self.scale) @ self.weights, -30, 30)))


def _dictionary(texts: list[str], limit: int) -> bytes:
    content = b""
    for text in texts:
        if len(content) >= limit:
            break
        content += text.encode() + b"\n"
    return content


def _measure(texts: pd.Series, good: bytes, bad: bytes) -> np.ndarray:
    """Per text: the normalised size difference, then each compressed share and the log length."""
    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        if len(content) < 8:  # too short to be a dictionary
            return zstandard.ZstdCompressor(level=LEVEL)
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=known)
    with_good, with_bad, alone = compressor(good), compressor(bad), zstandard.ZstdCompressor(level=LEVEL)
    rows = np.empty((len(texts), 5))
    for i, text in enumerate(texts):
        data = text.encode()
        sizes = [len(c.compress(data)) for c in (with_good, with_bad, alone)]
        length = len(data) + 20
        rows[i] = ((sizes[1] - sizes[0]) / max(sizes[:2]), *(size / length for size in sizes), np.log(length))
    return rows


def _terms(x: np.ndarray) -> np.ndarray:
    """A constant, the measurements and their products."""
    pairs = [x[:, i] * x[:, j] for i in range(x.shape[1]) for j in range(i, x.shape[1])]
    return np.column_stack([np.ones(len(x)), x, *pairs])


def _calibrate(sizes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ridge-penalised logistic regression by Newton steps."""
    centre, scale = sizes.mean(axis=0), sizes.std(axis=0) + 1e-9
    terms = _terms((sizes - centre) / scale)
    weights, ridge = np.zeros(terms.shape[1]), 0.5 * np.eye(terms.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))
        curve = (terms * (chance * (1 - chance))[:, None]).T @ terms + ridge
        weights = weights + np.linalg.solve(curve, terms.T @ (labels - chance) - ridge @ weights)
    return centre, scale, weights


def fit(docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()) -> QualityModel:
    """Fit to documents whose ``labels`` row ``(doc_id, quality)`` says 1 for good text or 0 for bad.

    The samples are the labels whose ids have the smallest hashes, so a fit can be
    repeated; they are chosen before any text is read. Labels other than 0 and 1
    and labels without a document are ignored, and null texts are empty. With no
    usable label every score is 0.5.
    """
    marks = labels.where("quality in (0, 1) and doc_id is not null").select(
        "doc_id", "quality", F.xxhash64("doc_id").alias("_order"))
    texts = docs.select("doc_id", whole_text().alias("text"))

    def sampled(chosen: DataFrame, count: int) -> DataFrame:
        # At most count short rows, so that the texts need not move to be joined.
        return texts.join(F.broadcast(chosen.orderBy("_order", "quality").limit(count)), "doc_id")

    text, longest = F.col("text"), limits.text_bytes
    begin = F.pmod(F.col("_order"), F.greatest(F.char_length(text) - longest, F.lit(0)) + 1).cast("int") + 1
    long = F.octet_length(text) > longest
    passage = F.when(long, F.substring(text, begin, F.lit(longest))).otherwise(text)
    dictionaries = {}
    for quality in (0, 1):
        sample = (sampled(marks.where((F.col("quality") == quality) & (F.col("_order") % 2 == 0)), limits.texts)
                  .select(long, "_order", passage).collect())
        dictionaries[quality] = _dictionary([row[2] for row in sorted(sample)], limits.dictionary_bytes)
    good, bad = dictionaries[1], dictionaries[0]
    others = sampled(marks.where(F.col("_order") % 2 != 0), limits.calibrated)
    measured = others.select("quality", sizes(F.col("text"), good, bad).alias("sizes")).collect()
    if not measured:
        return QualityModel(good, bad, np.zeros(5), np.ones(5), np.zeros(21))
    return QualityModel(good, bad, *_calibrate(np.array([row["sizes"] for row in measured]),
                                               np.array([row["quality"] for row in measured])))


def sizes(text: Column, good: bytes, bad: bytes) -> Column:
    """The compressed-size measurements of each text."""
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_measure(texts, good, bad)))
    return measure(text)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every document, one row per input row.

    The score is the probability, from 0 to 1, that the whole text is good; null
    texts score as empty ones. Only the text is read, so repeated texts get equal
    scores. Other columns are ignored.
    """
    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.probability(_measure(texts, model.good, model.bad)), dtype="float64")
    return docs.select("doc_id", probability(whole_text()).alias("score"))
