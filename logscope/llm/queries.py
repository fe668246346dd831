"""Corpus jobs over a folder of tables, each returning one digest row per input row.

Each job reads its whole table, applies its operator and derives from the
operator's output the columns that a run is checked by.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm import (
    contamination,
    packing,
    pii,
    quality_model,
    quality_rules,
    ranked_search,
    repeats,
    sharding,
    simhash,
    toxicity,
    warc,
)
from logscope.llm import periodic_runs as runs
from logscope.llm import token_counts as tokens
from logscope.llm.common import run_folder
from logscope.sources.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """A tokenizer's JSON text, by default from the folder named by TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and place the personal data of every document.

    ``spans`` lists all spans as ``kind:start:end``; ``base_sha256`` digests
    those of the direct identifiers.
    """
    found = pii.sanitise(read_table(spark, tables_dir, "documents"))

    def listed(kinds: tuple[str, ...]) -> Column:
        return F.concat_ws(",", *[F.transform(kind, lambda s: F.concat_ws(
            ":", F.lit(kind), s.start.cast("string"), s.end.cast("string"))) for kind in kinds])
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in pii.KINDS],
                        F.sha2(listed(pii.KINDS), 256).alias("base_sha256"),
                        listed((*pii.KINDS, "term")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_definition(PACKING_TOKENIZER))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose fingerprints are linked within two bits."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document once and apply the base and the standard policy."""
    ledger = quality_rules.rule_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STANDARD).alias("kept"), "failed_bits")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the benchmark passages of ten words or more in every document."""
    found = contamination.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").alias("n_near_items"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives in shared storage and list the records read back."""
    manifest = warc.write_archives(read_table(spark, tables_dir, "pages"), run_folder(spark))
    return warc.read_archives(manifest).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of all documents with a new cache, and flag those over 512."""
    counts = tokens.count_tokens(read_table(spark, tables_dir, "documents"),
                                 tokenizer_definition(COUNTING_TOKENIZER), run_folder(spark))
    return counts.select("*", (F.col("n_tokens") > 512).alias("over_limit"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model fitted to four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = quality_model.score(docs, quality_model.fit(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def sized_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign all documents to shards of at most 64 MiB of text."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"), 64 << 20)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the 50-word passages that an earlier document holds from all documents."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents"), with_text=False).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def ranked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document: their number, the longest one, and digests of all and of the text without repeats."""
    found = runs.collapse_runs(docs)
    # The longest run; of equally long ones the first, then the one of the shortest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(
        r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","), r.period.cast("string"), F.lit("\n"))))
    top = F.col("top")
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-top.start).alias("start"), top.length.alias("length"),
        (-top.period).alias("period"), F.floor(1000 * top.length / -top.period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model trained on four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = toxicity.score(docs, toxicity.fit(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
