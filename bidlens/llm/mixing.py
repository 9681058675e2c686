"""Mixing sources to target weights by pivotal dependent rounding.

Every document should appear ``target / source size`` times in the mix, which
is rarely a whole number. The whole part is taken as is. The fractional parts
of a source are rounded together: two documents at a time trade words until
one of them is in or out, and the other carries the rest on to the next
document. A trade keeps the expected words of the pair, so the words taken
from a source end within one document of its target, while every document
keeps its own probability.

Documents are dealt to small blocks by a hash of their id and each block is
rounded on its own. What the blocks carry over is dealt to fewer blocks, and
so on up a tree, so a source that holds most of the corpus is still rounded in
many small tasks.

Null texts have no words. Rows with the same doc_id and source count as one
document and get the same number of copies. A null source is a source of its
own, the last one. Documents without words are rounded on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.tables import WORD, saved, unit_hash

#: Documents rounded together in one block of the tree.
BLOCK = 64

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3

CARRY = "struct<doc_id:{id},size:bigint,share:double>"
DONE = "array<struct<doc_id:{id},size:bigint,extra:int>>"


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): the words of each document."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", words.alias("size")).groupBy("doc_id", "source").agg(
        F.sum("size").alias("size")
    )


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, most_copies: int = MOST_COPIES
) -> DataFrame:
    """(source, source_size, documents, target): how many words the mix takes
    from each source.

    Sources in code point order take the weights in turn. Together they share
    all words of the corpus, but none takes more than ``most_copies`` times its
    own; what is cut off there is shared by weight among the others. The share
    of a source is then min(cap, level * weight) for one common level. A source
    is capped if filling all sources up to its own cap needs no more words than
    there are. The windows run over one row for each source.
    """
    ordered = Window.orderBy(F.asc_nulls_last("source"))
    by_cap = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("cap", (F.col("source_size") * most_copies).cast("double"))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("caps_below", F.sum("cap").over(by_cap))
        .withColumn("weights_above", F.sum("weight").over(everything) - F.sum("weight").over(by_cap))
        .withColumn("capped", F.col("caps_below") + F.col("full_at") * F.col("weights_above") <= F.col("total"))
    )
    capped_words = F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weights = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything)
    level = (F.col("total") - capped_words) / F.nullif(open_weights, F.lit(0.0))
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least("cap", level * F.col("weight")))
    return sources.select("source", "source_size", "documents", target.alias("target"))


def trade(state: Column, other: Column, id_type: str) -> Column:
    """One pivotal step between the carried document and the next one.

    The carried document either gains share until it is in or the other is out,
    or loses share until it is out or the other is in. The chances of the two
    moves keep both expected shares, and the words that one gains the other
    loses."""
    mine = state["carry"]
    ratio = other["size"] / mine["size"]
    gain = F.least(1 - mine["share"], other["share"] * ratio)
    loss = F.least(mine["share"], (1 - other["share"]) * ratio)
    up = unit_hash(mine["doc_id"], other["doc_id"], F.lit("trade")) * (gain + loss) < loss
    i_am_done = F.when(up, 1 - mine["share"] <= other["share"] * ratio).otherwise(
        mine["share"] <= (1 - other["share"]) * ratio
    )
    mine_after = mine["share"] + F.when(up, gain).otherwise(-loss)
    other_after = other["share"] + F.when(up, -gain).otherwise(loss) / ratio

    def carried(x: Column, share: Column) -> Column:
        inside = F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))
        return F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), inside.alias("share"))

    def settled(x: Column, extra: Column) -> Column:
        return F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), extra.cast("int").alias("extra"))

    carry = F.when(i_am_done, carried(other, other_after)).otherwise(carried(mine, mine_after))
    done = F.when(i_am_done, settled(mine, up)).otherwise(settled(other, ~up))
    return F.struct(
        carry.cast(CARRY.format(id=id_type)).alias("carry"),
        F.concat(state["done"], F.array(done)).cast(DONE.format(id=id_type)).alias("done"),
    )


def round_blocks(shares: DataFrame, level: int) -> DataFrame:
    """(source, documents, carry, done): each block of documents rounded, with
    the one document that is still open."""
    id_type = shares.schema["doc_id"].dataType.simpleString()
    blocks = F.ceil(F.col("documents") / F.pow(F.lit(float(BLOCK)), F.lit(level + 1)))
    # Largest first: short documents come last, so what is left open is short.
    member = F.struct((-F.col("size")).alias("order"), F.xxhash64("doc_id").alias("tie"), "doc_id", "size", "share")
    members = F.col("members")
    first = F.struct(*[members[0][c].alias(c) for c in ("doc_id", "size", "share")])
    start = F.struct(
        first.cast(CARRY.format(id=id_type)).alias("carry"),
        F.array().cast(DONE.format(id=id_type)).alias("done"),
    )
    rest = F.slice(members, F.lit(2), F.size(members))
    return (
        shares.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(level)), F.greatest(blocks, F.lit(1))))
        .groupBy("source", "documents", "block")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .select(
            "source", "documents", F.aggregate(rest, start, lambda s, x: trade(s, x, id_type)).alias("state")
        )
        .select("source", "documents", "state.carry", "state.done")
    )


def mix_copies(
    docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, most_copies: int = MOST_COPIES
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every document:
    how often the mix repeats it (0: left out)."""
    sizes = saved(document_sizes(docs), "mix-sizes")
    targets = saved(source_targets(sizes, weights, most_copies), "mix-targets")
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    shares = (
        sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "documents", (rate - F.floor(rate)).alias("share"))
    )
    alone = (F.col("size") == 0) | (F.col("share") == 0)
    extra = (unit_hash(F.col("doc_id"), F.lit("alone")) < F.col("share")).cast("int")
    rounded = shares.where(alone).select("doc_id", "source", "size", extra.alias("extra"))

    most = targets.agg(F.max("documents")).first()[0] or 0
    level, open_blocks, shares = 0, most, shares.where(~alone)
    while open_blocks:
        blocks = saved(round_blocks(shares, level), "mix-blocks")
        done = blocks.select("source", F.explode("done").alias("d")).select("d.doc_id", "source", "d.size", "d.extra")
        rounded = rounded.unionByName(done)
        shares = blocks.select("carry.doc_id", "source", "carry.size", "documents", "carry.share")
        level, open_blocks = level + 1, 0 if open_blocks <= BLOCK else -(-open_blocks // BLOCK)
    if most:
        last = (unit_hash(F.col("doc_id"), F.lit("last")) < F.col("share")).cast("int")
        rounded = rounded.unionByName(shares.select("doc_id", "source", "size", last.alias("extra")))
    return rounded.join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    ).select(
        "doc_id", "source", "size", "source_size", "target", (F.floor(rate) + F.col("extra")).cast("long").alias("copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it,
    with the same columns."""
    copies = mix_copies(docs, **options).where("copies > 0").select(
        F.struct("doc_id", "source").alias("key"), "copies"
    )
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", "source").alias("of"))
    return (
        rows.join(copies, F.col("of") == F.col("key"))
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("row.*")
    )
