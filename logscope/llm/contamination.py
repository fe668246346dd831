"""Benchmark decontamination over a distributed positional inverted index.

The index stores a posting ``(term, doc_id, position)`` for every training
token that is a benchmark term. A benchmark window is looked up from its two
rarest terms: their postings, shifted by their offsets in the window, must meet
at one start. What meets is an exact phrase match if the document's words there
equal the window, and otherwise a proximity match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.common import let, stored, whole_text

#: Words are runs of ASCII letters and digits and of non-ASCII characters.
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _BREAKS, -1), "")


def _lower(text: Column) -> Column:
    """Lower-case A-Z only; a text of ASCII alone can take the faster function."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct window ``phrase`` with an id, its length ``n`` and the ``items`` that hold it."""
    tokens = F.col("tokens")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"),
                             _words(_lower(whole_text())).alias("tokens")).where(F.size(tokens) > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - window_words + 1, F.lit(1)))
    windows = (items.select("item", F.explode(F.transform(
                   starts, lambda s: F.slice(tokens, s, F.lit(window_words)))).alias("phrase"))
               .groupBy("phrase").agg(F.collect_set("item").alias("items")))
    return stored(windows.select(F.monotonically_increasing_id().alias("window"), "phrase",
                                 F.size("phrase").alias("n"), "items"))


def posting_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Stored postings ``(term, doc_id, position)`` in all documents.

    ``vocabulary`` numbers the words to index: ``(word, term)``.
    """
    tokens = docs.select("doc_id", F.posexplode(_words(whole_text())).alias("position", "word"))
    return stored(tokens.select(_lower(F.col("word")).alias("word"), "doc_id", "position")
                  .join(vocabulary, "word").select("term", "doc_id", "position"))


def _meeting_points(index: DataFrame, terms: DataFrame, slop: int) -> DataFrame:
    """``(doc_id, start, window)`` where a window's two rarest terms meet.

    ``terms`` lists the windows' terms: ``(window, n, offset, term)``.
    """
    counts = index.groupBy("term").count()
    rarest = F.array_sort(F.collect_list(F.struct("count", "offset", "term")))
    # A window with a term that no document has is dropped: it can't occur.
    anchors = stored(
        terms.join(counts, "term").groupBy("window", "n").agg(rarest.alias("r")).where(F.size("r") == F.col("n"))
        .select("window", F.get("r", F.lit(0)).alias("a"), F.coalesce(F.get("r", F.lit(1)), F.get("r", F.lit(0))).alias("b"))
        .select("window", F.col("a.term").alias("term"), F.col("a.offset").alias("offset"),
                F.col("b.term").alias("second"), F.col("b.offset").alias("second_offset")))
    starts = index.join(anchors, "term").select(
        "doc_id", "window", (F.col("position") - F.col("offset")).alias("start"), "second", "second_offset",
    ).where("start >= 0")
    place = F.col("start") + F.col("second_offset")
    expected = starts.select("doc_id", "window", "start", F.col("second").alias("term"),
                             F.explode(F.sequence(place - slop, place + slop)).alias("position"))
    others = index.join(anchors.select(F.col("second").alias("term")).distinct(), "term", "left_semi").toDF(
        "_term", "_doc", "_position")
    return expected.join(others, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("term") == F.col("_term"))
                         & (F.col("position") == F.col("_position"))).select("doc_id", "start", "window").distinct()


def _covered(spans: Column) -> Column:
    """Positions inside any of the ``(start, n)`` spans, which are in order."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(spans, start, lambda seen, s: F.struct(
        F.greatest(seen.end, s.start + s.n).alias("end"),
        (seen.total + F.greatest(s.start + s.n - F.greatest(seen.end, s.start), F.lit(0))).alias("total"),
    ), lambda seen: seen.total)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 2,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Benchmark passages in every document, one row per input row.

    ``n_hit`` counts the document's words inside exact occurrences of a
    benchmark window and ``items`` lists the items these windows belong to, as
    sorted strings. ``near_items`` lists items with a proximity match only: the
    two rarest terms of a window within ``slop`` words of their places. Items
    shorter than the window are looked for whole.

    Null and empty texts have no words, on either side. An item without an id
    can make words hit but is not listed. Each row is checked against its own
    text, so rows may repeat and ids may repeat or be null. Columns in ``keep``
    pass through; others are ignored.
    """
    windows = benchmark_windows(benchmark, window_words)
    terms = windows.select("window", "n", F.posexplode("phrase").alias("offset", "word"))
    vocabulary = stored(terms.select("word").distinct().select("word", F.monotonically_increasing_id().alias("term")))
    points = _meeting_points(posting_index(docs, vocabulary), terms.join(vocabulary, "word"), slop)
    phrases = windows.select("window", F.concat_ws(" ", "phrase").alias("phrase"), "n", "items")
    matches = stored(points.join(phrases, "window").groupBy(F.col("doc_id").alias("_doc")).agg(
        F.array_sort(F.collect_list(F.struct("start", "n", "phrase", "items"))).alias("_points")))
    # Texts meet their matches in one sorted join at every size. They are cut into
    # words after it, as word arrays are several times larger; the generator keeps
    # filters on the result from cutting them again.
    rows = docs.select("doc_id", "text", *[column for column in keep if column != "text"])
    joined = rows.join(matches.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        "doc_id", *keep, "_points", F.explode(F.array(_words(whole_text()))).alias("_tokens"))
    tokens = F.col("_tokens")
    exact = F.filter(F.col("_points"), lambda p: _lower(
        F.concat_ws(" ", F.slice(tokens, p.start + 1, p.n))) == p.phrase)
    empty = F.array().cast("array<string>")

    def items(points: Column) -> Column:
        return F.coalesce(F.array_sort(F.array_distinct(F.flatten(
            F.transform(points, lambda p: p["items"])))), empty)

    checked = joined.select("doc_id", *keep, F.size(tokens).cast("long").alias("n_words"), "_points",
                            F.when(F.col("_points").isNotNull(), exact).alias("_exact"))
    return checked.select(
        "doc_id", *keep, "n_words",
        F.coalesce(_covered(F.col("_exact")), F.lit(0)).cast("long").alias("n_hit"),
        items(F.col("_exact")).alias("items"),
        F.array_except(items(F.col("_points")), items(F.col("_exact"))).alias("near_items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The input rows, unchanged, that hold no benchmark window."""
    names = [F.col(f"`{c}`") for c in docs.columns]
    row = docs.select("doc_id", "text", F.struct(*[c for c, name in zip(names, docs.columns) if name != "text"]).alias("_input"))
    found = find_contamination(row, benchmark, window_words, keep=("_input", "text"))
    return found.where("n_hit = 0").select("_input.*", "text").select(*names)
