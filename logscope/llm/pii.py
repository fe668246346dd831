"""Sanitise personal data: direct identifiers, and terms that give them away.

Direct identifiers (e-mail and IP addresses, card and phone numbers) are found
by pattern. Each distinct one is a protected entity. A term that keeps
appearing beside an entity can reveal it even when the entity itself is
removed, so corpus co-occurrence measures how much of an entity's information
a term discloses:

    disclosure(term, entity) = PMI(term; entity) / IC(entity)

which is 1 when the term occurs only with the entity and 0 when they are
independent. Above one threshold the term is removed from the entity's
documents, above a lower one it is generalised.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.common import let, stored, walk, whole_text

# A match starts where a run of its first characters starts, or where the last
# match ended (\G); later starts in a run can't match if the first one doesn't.
# Possessive quantifiers keep the search linear on very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)

_OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# A term is a run of letters, their combining marks and digits, with a letter in it.
_TERM = r"(?<![\p{L}\p{M}\p{N}])(?=[\p{M}\p{N}]*+\p{L})[\p{L}\p{M}\p{N}]++"
_SPAN_ITEM = "struct<start:int,end:int,value:string>"
_SPAN = f"array<{_SPAN_ITEM}>"

#: Characters in a chunk of text.
CHUNK = 1000


@dataclass(frozen=True)
class Disclosure:
    """When a term gives an entity away.

    ``contexts`` is the number of documents that must hold both in different
    surroundings, so that copies of one passage prove nothing. ``reach`` is how
    many characters on either side are an entity's surroundings, ``near_words``
    how many words are a term's.
    """

    remove: float = 0.9
    generalise: float = 0.75
    contexts: int = 3
    reach: int = 80
    near_words: int = 12


def _located(text: Column, pattern: Column, valid: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """The valid matches of a pattern, in order, with their places in code points."""
    def places(found: Column) -> Column:
        def walked(between: Column) -> Column:
            def step(at: Column, i: Column) -> tuple[Column, Column]:
                value = F.get(found, i)
                begin = at + F.char_length(F.get(between, i))
                end = begin + F.char_length(value)
                return end, F.when(valid(value), F.struct(begin.alias("start"), end.alias("end"), value.alias("value")))
            return walk(F.sequence(F.lit(0), F.size(found) - 1), F.lit(0), step, _SPAN_ITEM)
        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), walked)).otherwise(F.array().cast(_SPAN))
    return let(F.regexp_extract_all(text, pattern, F.lit(0)), places)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15)


def identifiers(text: Column) -> dict[str, Column]:
    """For each kind, the spans of the direct identifiers in a text."""
    must_have = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    return {kind: F.when(text.contains(must_have[kind]), _located(text, F.lit(pattern), partial(_valid, kind)))
            .otherwise(F.array().cast(_SPAN))
            for kind, pattern in PATTERNS.items()}


def _chunks(text: Column) -> Column:
    """The text in chunks of equal length, so that a part far inside is reached without reading up to it."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))


def _part(chunks: Column, start: Column, length: Column) -> Column:
    """``length`` characters from ``start`` on, or as many as there are."""
    first, last = F.floor(start / CHUNK).cast("int"), F.floor((start + length) / CHUNK).cast("int")
    return F.substring(F.array_join(F.slice(chunks, first + 1, last - first + 1), ""), start % CHUNK + 1, length)


def _surroundings(chunks: Column, span: Column, reach: int) -> Column:
    """The text up to ``reach`` characters before and after a span, without cut-off words.

    Where no space ends the cut-off word, as in scripts without spaces, it is kept.
    """
    first = F.greatest(span.start - reach, F.lit(0))
    before = _part(chunks, first, span.start - first)
    after = _part(chunks, span.end, F.lit(reach + 1))
    return F.concat_ws(" ",
                       F.when(first > 0, F.regexp_replace(before, r"^\S+(?=\s)", "")).otherwise(before),
                       F.when(F.char_length(after) > reach, F.regexp_replace(after, r"(?<=\s)\S+$", "")).otherwise(after))


def _without_emails(text: Column) -> Column:
    return F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)


def _all_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))


def _terms(text: Column) -> Column:
    return F.array_distinct(_all_terms(_without_emails(text)))


def _mentions(text: Column, near_words: int) -> Column:
    """Every occurrence of a term, with a hash ``place`` of the words around it."""
    def placed(words: Column) -> Column:
        return F.flatten(F.transform(words, lambda word, i: let(
            F.xxhash64(F.slice(words, F.greatest(i - near_words, F.lit(0)) + 1, F.lit(2 * near_words + 1))),
            lambda place: F.transform(_all_terms(word), lambda t: F.struct(t.alias("term"), place.alias("place"))))))
    return let(F.split(_without_emails(text), r"\s+", -1), placed)


def disclosing_terms(docs: DataFrame, limits: Disclosure = Disclosure()) -> DataFrame:
    """``(doc_id, terms)``: the terms that give away an entity of the document.

    Terms count wherever they stand in the entity's documents, and every count
    covers all documents. Terms are structs of the lower-case ``term`` and
    whether to ``remove`` it. Only documents with such terms have a row.
    """
    text = F.col("_text")
    texts = docs.select("doc_id", whole_text().alias("_text"))
    spans = F.filter(F.array(F.concat(*identifiers(text).values())), lambda s: F.size(s) > 0)
    holders = stored(
        texts.select("doc_id", "_text", F.explode(spans).alias("spans"))
        .select("doc_id", "_text", let(_chunks(text), lambda chunks: F.transform("spans", lambda s: F.struct(
            F.lower(s["value"]).alias("entity"), _surroundings(chunks, s, limits.reach).alias("context")))).alias("found")))
    seen = stored(holders.select("doc_id", F.xxhash64("_text").alias("copy"), F.inline("found"))
                  .withColumn("place", F.xxhash64("context")))
    # Fewer different texts and surroundings than this can't support any term.
    recurring = stored(
        seen.groupBy("entity").agg(F.countDistinct("copy").alias("texts"), F.countDistinct("place").alias("places"))
        .where(F.greatest("texts", "places") >= limits.contexts).select("entity", "places"))
    owners = stored(seen.join(recurring, "entity").groupBy("doc_id", "entity").agg(
        F.xxhash64(F.array_sort(F.collect_set("place"))).alias("beside")))
    n_entity = owners.groupBy("entity").agg(F.count("*").alias("n_entity"))

    ids = owners.select(F.col("doc_id").alias("_doc")).distinct()
    mentions = (holders.join(ids, F.col("doc_id").eqNullSafe(F.col("_doc")), "left_semi")
                .select(F.col("doc_id").alias("_doc"), F.inline(_mentions(text, limits.near_words)))
                .groupBy("_doc", "term").agg(F.xxhash64(F.array_sort(F.collect_set("place"))).alias("around")))
    together = (owners.join(mentions, F.col("doc_id").eqNullSafe(F.col("_doc"))).groupBy("entity", "term")
                .agg(F.count("*").alias("n_both"), F.countDistinct(F.xxhash64("beside", "around")).alias("contexts")))
    # One document can support a term too, if it stands beside the entity in different places.
    beside = (seen.join(recurring.where(F.col("places") >= limits.contexts), "entity", "left_semi")
              .select("entity", "place", F.explode(_terms(F.col("context"))).alias("term"))
              .groupBy("entity", "term").agg(F.countDistinct("place").alias("places")))
    pairs = stored(together.join(beside, ["entity", "term"], "left")
                   .where(F.greatest("contexts", "places") >= limits.contexts).select("entity", "term", "n_both"))
    # The whole vocabulary is counted and stored before the join. Otherwise Spark may move
    # the join below the count, and every single word of the corpus is shuffled.
    vocabulary = stored(texts.select(F.explode(_terms(text)).alias("term")).groupBy("term").agg(F.count("*").alias("n_term")))
    n_term = vocabulary.join(pairs.select("term").distinct(), "term", "left_semi")
    total = docs.count()
    information = F.log2(F.lit(float(max(total, 1))) / F.col("n_entity"))
    shared = F.log2(F.col("n_both") * float(total) / (F.col("n_term") * F.col("n_entity")))
    telling = stored(
        pairs.join(n_term, "term").join(n_entity, "entity")
        .select("entity", "term", F.when(information > 0, shared / information).alias("disclosure"))
        .where(F.col("disclosure") >= limits.generalise)
        .select("entity", F.struct("term", (F.col("disclosure") >= limits.remove).alias("remove")).alias("t")))
    return stored(owners.join(telling, "entity").groupBy("doc_id").agg(F.array_sort(F.collect_set("t")).alias("terms")))


def _term_spans(text: Column, terms: Column, taken: Column) -> Column:
    """Places of the given terms in a text, outside the spans already taken.

    E-mail addresses are blanked first, so that a term may touch one.
    """
    blanks = F.transform("email", lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), F.repeat(F.lit(" "), s.end - s.start).alias("put")))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}\p{N}])(?:"),
                       F.concat_ws("|", F.transform(terms, lambda t: t["term"])), F.lit(r")(?![\p{L}\p{M}\p{N}])"))
    return F.when(terms.isNotNull(), F.filter(_located(_replaced(text, blanks), pattern), lambda s: ~F.exists(
        taken, lambda t: (t.start < s.end) & (s.start < t.end)))).otherwise(F.array().cast(_SPAN))


def _replaced(text: Column, spans: Column) -> Column:
    """The text with each ``(start, end, put)`` span replaced; of overlapping ones the first counts."""
    def joined(chunks: Column) -> Column:
        def step(at: Column, s: Column) -> tuple[Column, Column]:
            return F.greatest(at, s.end), F.when(s.start >= at, F.concat(_part(chunks, at, s.start - at), s.put))
        last = F.coalesce(F.array_max(F.transform(spans, lambda s: s.end)), F.lit(0))
        return F.concat(F.array_join(walk(F.array_sort(spans), F.lit(0), step, "string"), ""),
                        F.substring(text, last + 1, F.lit(2**31 - 1)))
    return let(_chunks(text), joined)


def sanitise(docs: DataFrame, limits: Disclosure = Disclosure(), keep: tuple[str, ...] = ()) -> DataFrame:
    """Personal-data spans and the sanitised text of every document, one row per input row.

    Columns: ``doc_id``, ``keep``, one span array for each kind (``email``,
    ``ip``, ``card``, ``phone``), ``term`` for disclosing terms, and ``clean``.
    In ``clean`` identifiers become their kind in brackets, generalised terms
    ``[TERM]``, and removed terms vanish. Spans count code points, end
    exclusive. A null text has no spans and stays null; an empty one stays
    empty. Rows with equal or null ids share their disclosing terms. Other
    columns are ignored.
    """
    telling = disclosing_terms(docs, limits).select(F.col("doc_id").alias("_doc"), F.col("terms").alias("_terms"))
    text = F.col("_text")
    rows = docs.select("doc_id", *keep, F.col("text").isNull().alias("_null"), whole_text().alias("_text"))
    found = (rows.join(telling, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
             .select("doc_id", *keep, "_null", "_text", "_terms",
                     *[spans.alias(kind) for kind, spans in identifiers(text).items()]))
    found = found.select("*", _term_spans(text, F.col("_terms"), F.concat(*KINDS)).alias("term"))
    marks = [F.transform(kind, lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), F.lit(f"[{kind.upper()}]").alias("put")))
        for kind in KINDS]
    gone = F.transform(F.filter("_terms", lambda t: t["remove"]), lambda t: t["term"])
    marks.append(F.transform("term", lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"),
        F.when(F.array_contains(gone, F.lower(s["value"])), "").otherwise("[TERM]").alias("put"))))
    clean = let(F.concat(*marks), lambda spans: F.when(F.size(spans) > 0, _replaced(text, spans)).otherwise(text))
    return found.select("doc_id", *keep, *KINDS, "term", F.when(~F.col("_null"), clean).alias("clean"))


def sanitised_documents(docs: DataFrame, limits: Disclosure = Disclosure()) -> DataFrame:
    """The input rows with their text sanitised; all other columns are unchanged."""
    row = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_input"))
    clean = sanitise(row, limits, keep=("_input",))
    return clean.select("_input.*", F.col("clean").alias("text")).select(*[F.col(f"`{c}`") for c in docs.columns])
