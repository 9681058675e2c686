"""Dropping lines that many documents share.

A line is compared by its key: without whitespace at both ends and with A-Z in
lower case. Keys that are long enough and occur in enough documents keep their
lines only in the document with the largest id. All other lines stay where
they were.

A null or empty text is one empty line. Rows that share a doc_id are one
document. A null doc_id counts as one more document, which is never the one
that keeps its lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.tables import WHITESPACE, join_totals, saved, with_row

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_positions(docs: DataFrame, min_characters: int) -> DataFrame:
    """(doc_id, text_key, position, key): the lines that are long enough to be
    compared. Two 64-bit hashes with different seeds stand for a key."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(split_lines(lower)))
    key = F.btrim("col", F.lit(WHITESPACE))
    return (
        lines.select("doc_id", "text_key", F.col("pos").alias("position"), key.alias("line"))
        .where(F.length("line") >= min_characters)
        .select(
            "doc_id", "text_key", "position",
            F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")).alias("key"),
        )
    )


def shared_line_report(
    docs: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """(row, n_lines, n_dropped, kept) for every row of ``docs``: the row itself
    as a struct, its number of lines, how many of them go, and the text that
    stays.

    Only positions and hashes are compared; a text moves once, to meet the
    positions it loses. Documents are counted per line with partial counts, and
    the counts of very frequent lines are broadcast, so a line found in a third of
    all documents does not gather in one task."""
    lines = saved(line_positions(docs.select("doc_id", "text"), min_characters), "lines")
    shared = (
        lines.groupBy("key")
        .agg(
            F.count_distinct(F.struct("doc_id")).alias("documents"),
            F.max("doc_id").alias("keeper"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("documents") >= min_documents)
    )
    dropped = (
        join_totals(lines, saved(shared, "shared-lines"), "key", "copies")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.struct("doc_id", "text_key").alias("of"))
        .agg(F.collect_set("position").alias("dropped"))
    )
    rows = with_row(docs, F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("id"))
    lines_of = split_lines(F.col("row.text"))
    places = F.sequence(F.lit(0), F.size(lines_of) - 1)
    kept = F.transform(F.array_except(places, F.col("dropped")), lambda i: F.get(lines_of, i))
    return rows.join(dropped.hint("shuffle_hash"), F.col("id") == F.col("of"), "left").select(
        "row",
        F.size(lines_of).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("kept"),
    )


def drop_shared_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the lines that other documents keep. A text that loses
    nothing stays as it is, also null."""
    report = shared_line_report(docs, **options)
    return report.select(
        *[F.col("kept").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    )
