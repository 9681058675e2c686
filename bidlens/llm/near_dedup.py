"""Near-duplicate texts by ProbMinHash signatures.

Texts are compared by their runs of five words, with A-Z in lower case. Two
texts are near-duplicates if they share at least 80% of their distinct runs
(Jaccard similarity), and so are texts linked by a chain of such pairs.

1. Equal word sequences become one text.
2. Each distinct run of words arrives in a signature at the times of a Poisson
   process, at the same times in every text that holds it. A register keeps the first run that
   arrives. A run stops once it can no longer be first anywhere. Two signatures
   agree in a register with the probability Jaccard similarity of the texts.
3. Texts that agree in a whole band of registers are candidates. Each bucket
   links its texts to its smallest one, so a bucket costs one row for each text.
   The links join all candidates of a text into one group.
4. Groups are cut into blocks of bounded size. A task compares the texts of one
   or two blocks exactly and returns only the links that connect texts that were
   not connected yet. No link is lost, see ``verified_classes``.

Texts without words (also null) are never near-duplicates. Texts of fewer than
five words count as one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.components import connected_components
from bidlens.llm.tables import saved
from bidlens.llm.textarrays import LOWER, Texts, find_words, mix, range_hashes, sequence_hashes, text_blocks

RUN = 5
SIMILARITY = 0.8

#: A pair at the threshold shares none of 24 bands of 5 registers once in 14,000 times.
BANDS, ROWS = 24, 5

#: Texts in a block, on average. A task compares one block or two.
BLOCK = 256


def runs_of_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every run of words and the text it is in; a hash of each
    text's whole word sequence, and its number of words."""
    lower = LOWER[texts.data]
    words = find_words(Texts(0, lower, texts.bounds))
    values = range_hashes(lower, words.start, words.end)
    count = np.bincount(words.text, minlength=texts.rows)
    end = np.cumsum(count)
    whole = sequence_hashes(values, end - count, end)
    stop = np.minimum(np.arange(len(values)) + RUN, end[words.text])
    start = np.arange(len(values))
    full = (stop - start == RUN) | (start == (end - count)[words.text])
    return sequence_hashes(values, start[full], stop[full]), words.text[full], whole, count


def signatures(runs: np.ndarray, text: np.ndarray, rows: int) -> np.ndarray:
    """Texts x registers: the run that arrives first."""
    registers = BANDS * ROWS
    _, first = np.unique(runs ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)
    run, text = runs[first], text[first]
    best = np.full(rows * registers, np.inf)
    winner = np.zeros(rows * registers, np.uint64)
    arrival = np.zeros(len(run))
    point = 0
    while len(run):
        point += 1
        random = mix(run + np.uint64(point * 0x632BE59BD9B4E019 % (1 << 64)))
        arrival = arrival - np.log(((random >> np.uint64(11)).astype(float) + 0.5) / (1 << 53))
        place = text * registers + (mix(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(best, place, arrival)
        won = best[place] == arrival
        winner[place[won]] = run[won]
        latest = best.reshape(rows, registers).max(1)
        going = arrival < latest[text]
        run, text, arrival = run[going], text[going], arrival[going]
    return winner.reshape(rows, registers)


def band_keys(signature: np.ndarray) -> np.ndarray:
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for row in range(ROWS):
        key = mix(key * np.uint64(31) + signature.reshape(-1, BANDS, ROWS)[:, :, row])
    return key


def sign(docs: DataFrame) -> DataFrame:
    """(doc_id, words, bands) for every text with words: 128 bits that name its
    word sequence, and the keys of its bands."""
    schema = docs.select("doc_id", F.lit(b"").alias("words"), F.array(F.lit(0).cast("long")).alias("bands")).schema

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                runs, text, whole, count = runs_of_words(texts)
                some = np.flatnonzero(count)
                # The second half comes from the runs, which are hashed on their own.
                name = np.zeros((texts.rows, 2), np.uint64)
                name[:, 0] = whole
                np.add.at(name[:, 1], text, mix(runs))
                bands = band_keys(signatures(runs, text, texts.rows)[some]).astype(np.int64)
                lists = pa.ListArray.from_arrays(
                    np.arange(len(some) + 1, dtype=np.int32) * BANDS, pa.array(bands.reshape(-1))
                )
                ids = batch.column("doc_id").take(pa.array(some + texts.first_row))
                names = pa.array([x.tobytes() for x in name[some]], pa.binary())
                yield pa.RecordBatch.from_arrays([ids, names, lists], ["doc_id", "words", "bands"])

    return docs.select("doc_id", "text").mapInArrow(of_batches, schema)


def candidate_groups(texts: DataFrame) -> DataFrame:
    """(node, component): texts that share a band with another one, directly or
    through others."""
    keys = texts.select("doc_id", F.explode("bands").alias("band"))
    pivots = keys.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
    links = keys.join(pivots.where("pivot < last"), "band").where("doc_id > pivot")
    return connected_components(links.select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")))


def similar_links(block: pa.Table) -> pa.Table:
    """Links (a, b) between similar texts of a task, enough to connect all
    that are connected."""
    ids = block.column("doc_id").to_numpy()
    parts = [runs_of_words(texts)[:2] + (texts,) for texts in text_blocks(block.column("text").combine_chunks(), 1 << 40)]
    runs, text, _ = parts[0]
    _, run = np.unique(runs, return_inverse=True)
    pairs = np.unique(text * (run.max() + 1) + run)
    text, run = pairs // (run.max() + 1), pairs % (run.max() + 1)
    size = np.bincount(text, minlength=len(ids))
    start = np.concatenate(([0], np.cumsum(size)))
    order = np.argsort(run, kind="stable")
    found = np.bincount(run)
    first = np.concatenate(([0], np.cumsum(found)))
    holders = text[order]
    root = np.arange(len(ids))
    links = []
    for i in range(len(ids)):
        if (root == root[0]).all():
            break
        mine = run[start[i] : start[i + 1]]
        if not (found[mine] > 1).any():
            continue
        shared = np.bincount(np.concatenate([holders[first[r] : first[r + 1]] for r in mine]), minlength=len(ids))
        near = np.flatnonzero((shared >= SIMILARITY * (size[i] + size - shared) - 1e-9) & (root != root[i]))
        for other in near:
            if root[other] != root[i]:
                links.append((ids[i], ids[other]))
                root[root == root[other]] = root[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def links_within(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """(a, b): links between similar texts that share a task. ``placed`` has the
    tasks (i, j) of each doc_id in its component."""
    return (
        docs.select("doc_id", "text")
        .join(placed.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "text", "component", F.inline("tasks"))
        .groupBy("component", "i", "j")
        .applyInArrow(similar_links, "a long, b long")
    )


def task(i: Column, j: Column) -> Column:
    return F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"))


def dealt(blocks: Column, seed: int) -> Column:
    """The block that a text is dealt to."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), blocks).cast("int")


def verified_classes(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, component): the texts of each group that similar pairs connect.

    A group that fits in one block is compared there. A larger one is dealt to
    blocks twice, by different hashes. Copies of one text that meet in a block of
    either deal are connected, and the two deals together connect all blocks, so
    a family of copies costs two moves of each text. Only texts outside the
    largest class of their group are then compared with the whole group."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = saved(groups.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "blocks"), "members")
    blocks = F.col("blocks")
    once, again = (task(dealt(blocks, seed), F.lit(-seed)) for seed in (1, 2))
    tasks = F.when(blocks > 1, F.array(once, again)).otherwise(F.array(once))
    first = connected_components(links_within(docs, members.select("doc_id", "component", tasks.alias("tasks"))))

    known = first.select(F.col("node").alias("doc_id"), F.col("component").alias("found"))
    large = saved(
        members.where(blocks > 1)
        .join(known, "doc_id", "left")
        .select("doc_id", "component", "blocks", F.coalesce("found", "doc_id").alias("class")),
        "large-groups",
    )
    rest = F.sum("count") - F.max("count")
    divided = (
        large.groupBy("component", "class")
        .count()
        .groupBy("component")
        .agg(F.max_by("class", "count").alias("largest"), F.ceil(rest / BLOCK).alias("rest_blocks"))
        .where("rest_blocks > 0")
    )
    rest_blocks = F.col("rest_blocks")
    as_any = F.transform(F.sequence(F.lit(0), rest_blocks - 1), lambda i: task(i, dealt(blocks, 1)))
    as_rest = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: task(dealt(rest_blocks, 2), j))
    tasks = F.when(F.col("class") == F.col("largest"), as_any).otherwise(F.array_union(as_any, as_rest))
    more = links_within(docs, large.join(divided, "component").select("doc_id", "component", tasks.alias("tasks")))
    return connected_components(first.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) for every row of ``docs``, which needs whole-number
    ids. A class is named by its smallest doc_id; a text without near-duplicates
    is a class of its own."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(sign(docs), "signatures")
    texts = saved(signed.groupBy("words").agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("doc_id")), "texts")
    groups = saved(candidate_groups(texts), "candidates")
    classes = verified_classes(docs, groups)
    named = texts.join(classes, F.col("doc_id") == F.col("node"), "left").select(
        "words", F.coalesce("component", "doc_id").alias("class_id")
    )
    members = signed.select("doc_id", "words").join(named, "words").select("doc_id", "class_id")
    ids = docs.select("doc_id", F.col("doc_id").alias("own"))
    member = members.select(F.col("doc_id").alias("of"), "class_id").distinct()
    return ids.join(member, F.col("doc_id") == F.col("of"), "left").select(
        "doc_id", F.coalesce("class_id", "own").alias("class_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id. Rows
    that share a doc_id are one document, so they stay or go together."""
    extra = near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
