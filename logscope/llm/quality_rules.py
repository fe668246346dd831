"""Rule-based quality filtering with a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so that a new policy version or an ablation
("what would this rule alone remove?") reads the ledger and never the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.common import SPACES, let, whole_text, words

WINDOW = 3

#: Bit of each rule, in the order of the ledger's ``failed_bits``.
RULES = (
    "too_few_words",
    "repeated_windows",
    "symbols",
    "duplicate_lines",
    "word_length",
    "shouting",
)


@dataclass(frozen=True)
class Policy:
    """A version of the filter: the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULES.index(rule) for rule in self.rules)


BASE = Policy("base", ("too_few_words", "repeated_windows"))
STANDARD = Policy("standard", RULES)


def _repeated_window_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    A window's hash and position share one long: the low bits that the text's
    length needs hold the position. Sorting these longs puts equal windows
    side by side, so the work is n log n for texts of any length. In a very long
    text few bits are left for the hash and different windows can share one, so
    the words of the windows found are compared too.
    """
    last = F.size(tokens) - WINDOW

    def covered(low: Column) -> Column:
        keys = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)
        ).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))

        def positions(ordered: Column) -> Column:
            def same(a: Column, b: Column) -> Column:
                return F.coalesce(a.bitwiseXOR(b).between(0, low), F.lit(False))

            alike = F.filter(ordered, lambda key, i: same(key, F.get(ordered, i + 1))
                             | F.when(i > 0, same(key, F.get(ordered, i - 1))).otherwise(False))
            windows = F.transform(alike, lambda key: let(key.bitwiseAND(low).cast("int"), lambda at: F.struct(
                F.struct(*[F.get(tokens, at + k).alias(f"w{k}") for k in range(WINDOW)]).alias("words"), at.alias("at"))))
            return let(F.sort_array(windows), equal_windows)

        def equal_windows(ordered: Column) -> Column:
            def same(a: Column, b: Column) -> Column:
                return F.coalesce(a.words == b.words, F.lit(False))

            repeated = F.filter(ordered, lambda w, i: same(w, F.get(ordered, i + 1))
                                | F.when(i > 0, same(w, F.get(ordered, i - 1))).otherwise(False))
            return F.sort_array(F.transform(repeated, lambda w: w["at"].cast("long")))

        def spread(at: Column) -> Column:
            gaps = F.transform(at, lambda p, i: F.least(
                F.lit(WINDOW).cast("long"), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

        return let(let(F.sort_array(keys), positions), spread)

    bits = F.ceil(F.log2(F.size(tokens) + 1.0)).cast("int")
    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    return F.when(last >= 0, let(low, covered)).otherwise(F.lit(0).cast("long"))


def rule_ledger(docs: DataFrame, *keep: str) -> DataFrame:
    """Measurements and ``failed_bits`` of every document, one row per input row.

    Reads ``doc_id`` and ``text`` and passes the columns named in ``keep``
    through. A null text is an empty one; an empty text has no words and fails
    ``too_few_words``. Repeated rows are measured separately, an empty table
    gives an empty ledger, and other columns are ignored.
    """
    text = F.col("_text")
    measured = docs.select(
        F.struct("doc_id", *keep).alias("_row"), whole_text().alias("_text"),
    ).select("_row", "_text", words(text).alias("_words"))
    tokens = F.col("_words")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACES}]"))
    # A generator, unlike a projection, is not copied into the filters above it,
    # so a policy's filter reads the measurements instead of taking them again.
    measured = measured.select("_row", F.inline(F.array(F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.char_length(F.concat_ws("", tokens)).cast("long").alias("word_chars"),
        (F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[#*$%&|<>]+", "")))
        .cast("long").alias("n_symbols"),
        let(lines, lambda rows: F.size(rows) - F.size(F.array_distinct(rows)))
        .cast("long").alias("n_dup_lines"),
        let(lines, F.size).cast("long").alias("n_lines"),
        _repeated_window_words(tokens).alias("n_repeat_words"),
        F.size(F.filter(tokens, lambda word: word.rlike(r"^\p{Lu}[\p{Lu}\p{P}]+$")))
        .cast("long").alias("n_upper_words"),
    ))))
    n = F.col("n_words")
    failed = {
        "too_few_words": n < 50,
        "repeated_windows": 100 * F.col("n_repeat_words") > 50 * n,
        "symbols": 10 * F.col("n_symbols") > n,
        "duplicate_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "word_length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n),
        "shouting": 10 * F.col("n_upper_words") > 3 * n,
    }
    bits = sum((F.when(failed[rule], F.lit(1 << bit)).otherwise(F.lit(0))
                for bit, rule in enumerate(RULES)), F.lit(0))
    return measured.select("_row.*", *measured.columns[1:], bits.cast("long").alias("failed_bits"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents failing it, and failing nothing else.

    ``only`` is what the policy would keep if the rule were dropped. An empty
    ledger gives zero counts.
    """
    bits = F.col("failed_bits").bitwiseAND(F.lit(policy.mask))
    counts = ledger.select(bits.alias("bits")).agg(*[
        F.struct(F.count_if(F.col("bits").bitwiseAND(F.lit(1 << RULES.index(rule))) != 0).alias("failed"),
                 F.count_if(F.col("bits") == (1 << RULES.index(rule))).alias("only")).alias(rule)
        for rule in policy.rules])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(policy.version).alias("policy"), F.lit(rule).alias("rule"),
                 F.col(f"{rule}.failed").alias("failed"), F.col(f"{rule}.only").alias("only"))
        for rule in policy.rules])).alias("r")).select("r.*")


def keep_good(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The input rows, unchanged, whose text passes the policy."""
    names = docs.columns
    row = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in names]).alias("_input"))
    return rule_ledger(row, "_input").where(passes(policy)).select("_input.*")
