"""Prepares a corpus for training: drops toxic texts, shared lines,
near-duplicates and documents that hold benchmark passages, then mixes the
sources to their target weights.

Each stage takes (spark, docs, folder) and returns documents with the same
columns. ``run`` writes the result of each stage as Parquet on the shared
storage and starts the next one from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.llm import decontamination, line_dedup, mixing, near_dedup, toxicity
from bidlens.llm.queries import table
from bidlens.llm.tables import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Learns from the labelled documents and drops those that score as toxic."""
    machine = toxicity.fit_machine(docs, table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, machine)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return line_dedup.drop_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared corpus made from the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
