"""Turn the documents table into packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)``
and returns a DataFrame; all but the last return the columns of ``documents``.
``run`` writes each step's result to shared storage and reads it back as the
next step's input, so that a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logscope.llm import contamination, packing, pii, quality_rules, simhash
from logscope.llm.common import stored
from logscope.llm.queries import PACKING_TOKENIZER, tokenizer_definition
from logscope.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the standard quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def sanitise_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data, and the terms that give it away, in the texts."""
    return pii.sanitised_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents, with their token ids, into training sequences."""
    return packing.pack(docs, tokenizer_definition(PACKING_TOKENIZER), with_ids=True)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", sanitise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
