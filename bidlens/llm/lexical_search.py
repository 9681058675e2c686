"""Ranked lexical search by sequential reads of impact-sorted lists (NRA).

``search`` finds, for every item of a query set, the documents that score highest on
its terms. A first pass over the documents counts the items' terms; the totals of the
corpus (documents, terms, and documents for each term) follow from those counts by
ordinary aggregates. The second pass puts each batch of documents into one list for
each term, ordered by impact: how much the term adds to a document's score.

An item's lists are read from the top, some postings at a time, and never looked up by
document. What was read of a document is the lower end of its score; the upper end adds
the greatest impact that each list, in which it wasn't seen, can still hold. Reading goes
on until the best documents, the order of equal scores, and their final scores are
certain. The scores found in earlier batches of a task count from the start, so later
batches are mostly left early. Every task passes on its best documents for each item.

Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII; A-Z are
lower-cased. They are compared by 64-bit hashes. The query set is worked on in blocks of
bounded size, so what a task holds of it doesn't grow with the set. Rows of one item_id
make one item. Null and empty texts have no terms. A document without an id counts in the
corpus but isn't returned. An item without a match gives no row.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.tables import saved
from bidlens.llm.textarrays import LOWER, Texts, find_words, gather, range_hashes, text_blocks

#: Documents returned for each item.
TOP = 50

#: Characters of items worked on at once.
ITEM_BLOCK = 4_000_000

#: Postings read of each list at first; every further read takes twice as many.
FIRST_READ = 64

#: Bytes as they count in terms: those outside of terms become spaces.
TERM_BYTE = LOWER.copy()
TERM_BYTE[:128][[not chr(b).isalnum() for b in range(128)]] = 32


def hashed_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every term of the texts."""
    texts = Texts(texts.first_row, TERM_BYTE[texts.data], texts.bounds)
    words = find_words(texts)
    return range_hashes(texts.data, words.start, words.end), words.text


def item_terms(rows: list) -> tuple[list, np.ndarray, list[np.ndarray]]:
    """(item ids, all terms in ascending order, places of each item's terms there)."""
    hashes = defaultdict(list)
    column = pa.array([row["text"] for row in rows], pa.string())
    for texts in text_blocks(column):
        terms, text = hashed_terms(texts)
        for i in range(texts.rows):
            hashes[rows[texts.first_row + i]["item_id"]].append(terms[text == i])
    each = [np.unique(np.concatenate(parts)) for parts in hashes.values()]
    terms = np.unique(np.concatenate(each))
    return list(hashes), terms, [np.searchsorted(terms, own) for own in each]


def count_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc_id, length, terms, counts) of every document with terms: how many it has,
    and which of the given ones, by place, how often."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                found, text = hashed_terms(texts)
                length = np.bincount(text, minlength=texts.rows)
                place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                known = terms[place] == found
                pairs, counts = np.unique(text[known] * len(terms) + place[known], return_counts=True)
                some = np.flatnonzero(length)
                ends = np.concatenate(([0], np.searchsorted(pairs, (some + 1) * len(terms)))).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (pairs % len(terms), counts)]
                ids = batch.column("doc_id").take(pa.array(some + texts.first_row))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(length[some]), *lists], ["doc_id", "length", "terms", "counts"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        of_batches, "doc_id long, length long, terms array<int>, counts array<int>"
    )


@dataclass
class Lists:
    """The postings of a batch of documents: those of term t are
    ``start[t]:start[t + 1]``, the greatest impact first."""

    start: np.ndarray
    doc: np.ndarray
    impact: np.ndarray


def impact_lists(batch: pa.RecordBatch, weights: np.ndarray, documents: int, length: int) -> Lists:
    counts, terms = batch.column("counts"), batch.column("terms").flatten().to_numpy()
    doc = np.repeat(np.arange(batch.num_rows), counts.value_lengths().to_numpy())
    often = counts.flatten().to_numpy().astype(np.int64)
    damping = 50 + 50 * batch.column("length").to_numpy() * documents // length
    impact = weights[terms] * (1_000_000_000 * often // (1000 * often + 20 * damping[doc]))
    order = np.lexsort((-impact, terms))
    return Lists(np.searchsorted(terms[order], np.arange(len(weights) + 1)), doc[order], impact[order])


def best_documents(lists: Lists, terms: np.ndarray, documents: int, known: np.ndarray, top: int) -> tuple:
    """(doc, score) of the documents that can be among the ``top`` best, beside
    those with the scores ``known``. At least the true ones are there, with final scores."""
    at, end = lists.start[terms], lists.start[terms + 1]
    lower = np.zeros(documents, np.int64)
    ruled_out = np.zeros(documents, bool)
    seen_doc, seen_list = np.zeros(0, np.int64), np.zeros(0, np.int64)
    size = FIRST_READ
    while True:
        take = np.minimum(end - at, size)
        place, of = gather(at, take), np.repeat(np.arange(len(terms)), take)
        live = ~ruled_out[lists.doc[place]]
        place, of = place[live], of[live]
        np.add.at(lower, lists.doc[place], lists.impact[place])
        seen_doc, seen_list = np.concatenate((seen_doc, lists.doc[place])), np.concatenate((seen_list, of))
        at, size = at + take, size * 2
        ahead = np.where(at < end, lists.impact[np.minimum(at, len(lists.impact) - 1)], 0)
        docs = np.flatnonzero(lower)
        scores = np.concatenate((known, lower[docs]))
        enough = max(1, np.partition(scores, -top)[-top]) if len(scores) >= top else 1
        missing = np.full(documents, ahead.sum())
        np.subtract.at(missing, seen_doc, ahead[seen_list])
        out = lower + missing < enough
        if ahead.sum() < enough:  # documents not seen yet can't reach the best any more
            docs = docs[~out[docs]]
            if not missing[docs].any():
                return docs, lower[docs]
        lower[out & (lower > 0)] = 0
        ruled_out |= out
        live = ~out[seen_doc]
        seen_doc, seen_list = seen_doc[live], seen_list[live]


def rank_block(counted: DataFrame, weights: np.ndarray, items: list[np.ndarray], documents: int, length: int, top: int) -> DataFrame:
    """(item, doc_id, score): the best documents of every task for each item."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        for batch in batches:
            lists = impact_lists(batch, weights, documents, length)
            if not len(lists.doc):
                continue
            ids = batch.column("doc_id").to_numpy()
            for item, terms in enumerate(items):
                docs, scores = best_documents(lists, terms, batch.num_rows, best[item][1], top)
                some, score = np.concatenate((best[item][0], ids[docs])), np.concatenate((best[item][1], scores))
                first = np.lexsort((some, -score))[:top]
                best[item] = some[first], score[first]
        item = np.repeat(np.arange(len(items)), [len(docs) for docs, _ in best])
        columns = [np.concatenate([b[i] for b in best]) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (item, *columns)], ["item", "doc_id", "score"])

    found = counted.where("doc_id is not null and size(terms) > 0").mapInArrow(of_batches, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with the highest scores
    above 0 for each item, equal scores by ascending doc_id."""
    spark = docs.sparkSession
    items = items.select("item_id", "text").where(F.length("text") > 0)
    id_type = items.schema["item_id"].dataType.simpleString()
    ranked = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_BLOCK)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        ids, terms, places = item_terms(rows)
        if not len(terms):
            continue
        counted = saved(count_terms(docs, terms), "term-counts")
        documents, length = counted.agg(F.count(F.lit(1)), F.sum("length")).first()
        holders = np.zeros(len(terms))
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[row["term"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders], np.int64)
        best = rank_block(counted, weights, places, documents, length or 1, top)
        names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {id_type}")
        ranked = ranked.unionByName(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return ranked
