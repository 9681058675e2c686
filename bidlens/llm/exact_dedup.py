"""Exact deduplication in two passes over a Bloom filter.

Texts are equal if they are the same after deleting whitespace. The first pass
marks the slots of a fixed-size filter that more than one row falls into. The
second pass looks every row up: a row with a slot of its own has no equal and
passes straight through. Only the others are shuffled to meet their group.
The filter never misses a repeated text. If the corpus outgrows it, more
rows are shuffled, and the result stays the same.

A null text counts as empty, and all empty texts are equal. Of equal texts, the
row with the most characters before deleting stays, then the smallest doc_id
(a null doc_id is smaller than all others). If several rows share that id too, they
stay only where their texts are the same to the character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.tables import join_totals, saved, without_whitespace

#: Slots for each of the two hash functions. The filter is broadcast and takes
#: an eighth of this in bytes for each function: 16 MB together.
SLOTS = 1 << 26

#: Slots in one row of the filter table, fixed by Spark's bitmap functions.
BITMAP = 32768


def text_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, characters, spacing, fingerprint): a hash of the text as it is, and
    SHA-256 of the text without whitespace."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        F.length(text).alias("characters"),
        F.xxhash64(text).alias("spacing"),
        F.unhex(F.sha2(without_whitespace(text), 256)).alias("fingerprint"),
    )


def slot(which: int, slots: int) -> Column:
    """The slot of a row for one hash function."""
    return F.pmod(F.xxhash64(F.lit(which), "fingerprint"), F.lit(slots))


def crowded_slots(rows: DataFrame, which: int, slots: int) -> DataFrame:
    """(bucket, bits): a bitmap of the slots that at least two rows fall into.
    Repeats are counted before the shuffle, which carries slot numbers only."""
    crowded = rows.groupBy(slot(which, slots).alias("slot")).count().where("count > 1")
    return crowded.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )


def is_marked(bits: Column, position: Column) -> Column:
    """Whether the bit at ``position`` of a bitmap is set; a missing bitmap has none."""
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def possibly_repeated(rows: DataFrame, slots: int) -> DataFrame:
    """``rows`` with the column ``repeated``: false only if no other row has the
    same fingerprint."""
    marked = F.lit(True)
    columns = rows.columns
    for which in (1, 2):
        bitmap = crowded_slots(rows.select("fingerprint"), which, slots)
        bitmap = bitmap.select(F.col("bucket").alias(f"bucket_{which}"), F.col("bits").alias(f"bits_{which}"))
        place = slot(which, slots)
        rows = rows.join(
            F.broadcast(bitmap), F.bitmap_bucket_number(place) == F.col(f"bucket_{which}"), "left"
        )
        marked = marked & is_marked(F.col(f"bits_{which}"), F.bitmap_bit_position(place))
    return rows.select(*columns, marked.alias("repeated"))


def duplicate_groups(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, fingerprint) for every row of
    ``docs``. Rows that repeat the kept row in full (same id, same text) are all
    marked as kept."""
    rows = saved(text_fingerprints(docs), "fingerprints")
    rows = saved(possibly_repeated(rows, slots), "repeated")
    single = rows.where(~F.col("repeated")).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "fingerprint",
    )
    repeated = rows.where("repeated")
    place = F.struct((-F.col("characters")).alias("shorter"), F.col("doc_id").alias("id"), "spacing")
    groups = repeated.groupBy("fingerprint").agg(F.min(place).alias("best"), F.count(F.lit(1)).alias("group_size"))
    grouped = join_totals(repeated, saved(groups, "groups"), "fingerprint", "group_size").select(
        "doc_id",
        F.col("best.id").alias("keep_id"),
        "group_size",
        place.eqNullSafe(F.col("best")).alias("kept"),
        "fingerprint",
    )
    return single.unionByName(grouped)
