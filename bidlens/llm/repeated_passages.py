"""Removal of passages that an earlier document holds, with suffix automata.

A passage is repeated if a document with a smaller doc_id holds at least ``WINDOW`` of its
words in the same order. Documents are streamed past suffix automata of the texts before
them. The automaton gives, at every word, how many of the last words stand together in an
earlier text; where that is long enough, the words are removed.

One automaton over a whole corpus fits in no task, and sending the automata of all its
shards to all documents would read the corpus once for each shard. So a document meets
only the texts that can matter to it:

1. Every window of words is filed under its anchor: of the runs of ``RUN`` words in it, the
   one with the smallest hash. Equal windows have equal anchors. Neighbouring windows
   mostly share theirs, and together they make a piece of text.
2. Anchors of a single document hold nothing repeated. Only pieces under the others leave
   their document, once for each different piece, with the first document that holds it.
3. The pieces of an anchor pass its automaton in the order of their documents, and are then
   added to it. Later holders of a piece lose it whole.
4. An anchor with very many different pieces, such as a common phrase, would be too much for
   one task. The windows of its pieces are looked up one by one instead.

Words are runs of characters other than ASCII whitespace. Passages are judged on the
texts as given, not on what is left of them. Null and empty texts have no words. Rows that
share a doc_id count as one document, and so do all rows without one, which come last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.tables import join_totals, remove_saved, saved, saved_to
from bidlens.llm.textarrays import Texts, Words, find_words, gather, mix, range_hashes, sequence_hashes, text_blocks
from bidlens.sources.storage import run_folder

#: Words that must stand together in an earlier document.
WINDOW = 13

#: Words of an anchor. A shorter one is shared by more windows, but also by more unrelated texts.
RUN = 5

#: Different pieces of an anchor that one automaton takes.
CROWD = 10_000

LAST_ID = (1 << 63) - 1


class Automaton:
    """The suffix automaton of the word sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def state(self, length: int, following: dict[str, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def target(self, state: int, word: str) -> int:
        """The state that ``word`` leads to and that stands for this longest
        sequence alone; it is split off if it stood for longer ones too."""
        after = self.next[state][word]
        if self.length[after] == self.length[state] + 1:
            return after
        own = self.state(self.length[state] + 1, dict(self.next[after]), self.link[after])
        self.link[after] = own
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = own
            state = self.link[state]
        return own

    def add(self, words: list[str]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self.target(last, word)
                continue
            new, state = self.state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self.target(state, word)
            last = new

    def matches(self, words: list[str]) -> Iterator[int]:
        """At each word, how many of the last words stand together in an added sequence."""
        state = matched = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            yield matched


@dataclass
class Pieces:
    """Stretches of words ``start[i]:end[i]`` whose windows have the same anchor."""

    words: Words
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    anchor: np.ndarray
    piece: np.ndarray


def find_pieces(texts: Texts) -> Pieces:
    words = find_words(texts)
    names = range_hashes(texts.data, words.start, words.end)
    run = np.arange(max(0, len(names) - RUN + 1))
    runs = sequence_hashes(names, run, run + RUN)
    window = np.arange(max(0, len(names) - WINDOW + 1))
    window = window[words.text[window] == words.text[window + WINDOW - 1]]
    smallest, place = runs[window], window.copy()
    for later in range(1, WINDOW - RUN + 1):
        smaller = runs[window + later] < smallest
        smallest[smaller], place[smaller] = runs[window + later][smaller], window[smaller] + later
    new = np.ones(len(window), bool)
    new[1:] = (place[1:] != place[:-1]) | (window[1:] != window[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(window))[: len(first)] - 1
    start, end = window[first], window[last] + WINDOW
    return Pieces(words, start, end, words.text[start], smallest[first], sequence_hashes(names, start, end))


def in_text(text: np.ndarray, *names: np.ndarray) -> np.ndarray:
    """One name for a text's row and the given names."""
    key = text.astype(np.uint64)
    for name in names:
        key = mix(key * np.uint64(31) + name.astype(np.uint64) + np.uint64(1))
    return key


def spaced(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, bounds): the words of a block with one space after each."""
    length = words.end - words.start + 1
    data = np.append(texts.data, np.uint8(32))[gather(words.start, length)]
    bounds = np.concatenate(([0], np.cumsum(length)))
    data[bounds[1:] - 1] = 32
    return data, bounds


def strings(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(length)))
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[gather(start, length)])]
    return pa.Array.from_buffers(pa.large_string(), len(start), buffers).cast(pa.string())


def lists_of_block(column: pa.ListArray, texts: Texts) -> tuple[np.ndarray, pa.Array]:
    """(text, values): the list elements of the rows of a block."""
    part = column.slice(texts.first_row, texts.rows)
    return np.repeat(np.arange(texts.rows), part.value_lengths().fill_null(0).to_numpy()), part.flatten()


def document_anchors(docs: DataFrame) -> DataFrame:
    """(id, anchors): the different anchors of every document."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                pieces = find_pieces(texts)
                _, one = np.unique(in_text(pieces.text, pieces.anchor), return_index=True)
                one = np.sort(one)
                ends = np.searchsorted(pieces.text[one], np.arange(texts.rows + 1)).astype(np.int32)
                anchors = pa.ListArray.from_arrays(ends, pa.array(pieces.anchor[one].astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(texts.first_row, texts.rows), anchors], ["id", "anchors"]
                )

    return docs.mapInArrow(of_batches, "id long, anchors array<long>")


def pieces_under(docs: DataFrame) -> DataFrame:
    """(id, anchor, piece, words): the different pieces of each document under its
    ``anchors``. ``anchor`` and ``piece`` together name the words."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                pieces = find_pieces(texts)
                text, anchors = lists_of_block(batch.column("anchors"), texts)
                wanted = np.isin(in_text(pieces.text, pieces.anchor), in_text(text, anchors.to_numpy()))
                _, one = np.unique(in_text(pieces.text, pieces.anchor, pieces.piece), return_index=True)
                one = one[wanted[one]]
                data, bounds = spaced(texts, pieces.words)
                start, end = bounds[pieces.start[one]], bounds[pieces.end[one]] - 1
                ids = batch.column("id").take(pa.array(pieces.text[one] + texts.first_row))
                names = [pa.array(name[one].astype(np.int64)) for name in (pieces.anchor, pieces.piece)]
                yield pa.RecordBatch.from_arrays(
                    [ids, *names, strings(data, start, end - start)], ["id", "anchor", "piece", "words"]
                )

    return docs.mapInArrow(of_batches, "id long, anchor long, piece long, words string")


def repeated_by_automaton(pieces: DataFrame) -> DataFrame:
    """(anchor, piece, first, holders, windows) from (anchor, piece, first, holders,
    words): bit i of ``windows`` is set if a document before ``first`` holds window i
    of the piece."""

    def judged(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, of_anchor in groupby(rows, lambda row: row[0]):
            automaton = Automaton()
            for _, own in groupby(of_anchor, lambda row: row[2]):
                own = [(names, words.split(" ")) for *names, words in own]
                for names, words in own:
                    found = enumerate(automaton.matches(words), 1 - WINDOW)
                    yield *names, sum(1 << i for i, matched in found if matched >= WINDOW)
                for _, words in own:
                    automaton.add(words)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        results = judged(rows)
        while block := [row for _, row in zip(range(10_000), results)]:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*block)], names)

    names = ["anchor", "piece", "first", "holders", "windows"]
    ordered = pieces.repartition("anchor").sortWithinPartitions("anchor", "first")
    return ordered.mapInArrow(of_batches, ", ".join(f"{name} long" for name in names))


def repeated_by_window(pieces: DataFrame) -> DataFrame:
    """The same as ``repeated_by_automaton``, from the first document of each window."""
    words = F.split("words", " ")
    each = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.array_join(F.slice(words, i + 1, WINDOW), " "))
    windows = saved(pieces.select("anchor", "piece", "first", "holders", F.posexplode(each).alias("i", "window")), "windows")
    earliest = windows.groupBy("window").agg(F.min("first").alias("earliest"), F.count(F.lit(1)).alias("pieces"))
    found = join_totals(windows, saved(earliest, "earliest"), "window", "pieces")
    bit = F.when(F.col("earliest") < F.col("first"), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("i")))
    return found.groupBy("anchor", "piece", "first", "holders").agg(F.sum(F.coalesce(bit, F.lit(0))).alias("windows"))


def repeated_windows(docs: DataFrame, crowd: int) -> DataFrame:
    """(id, pieces): the pieces (anchor, piece, windows) of each document with
    windows that an earlier document holds. Tables are removed once no later step
    reads them."""
    spark = docs.sparkSession
    folder = run_folder(spark, "passages")
    anchors = saved_to(f"{folder}/anchors", document_anchors(docs)).select("id", F.explode("anchors").alias("anchor"))
    holders = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    holders = saved_to(f"{folder}/holders", holders)
    shared = join_totals(anchors, holders, "anchor", "holders").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    shared = saved_to(f"{folder}/shared", shared)
    remove_saved(spark, f"{folder}/anchors", f"{folder}/holders")
    pieces = saved_to(f"{folder}/pieces", pieces_under(docs.join(shared, "id")), compression="zstd")
    remove_saved(spark, f"{folder}/shared")

    named = F.struct("anchor", "piece").alias("name")
    first = pieces.groupBy("anchor", "piece", "words").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("holders"))
    first = first.select("anchor", "piece", "first", "holders", "words")
    first = saved_to(f"{folder}/first", first, compression="zstd")
    crowds = saved(first.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor"), "crowds")
    judged = repeated_by_automaton(first.join(crowds, "anchor", "left_anti"))
    judged = judged.unionByName(repeated_by_window(first.join(crowds, "anchor", "left_semi")))
    judged = saved(judged.where("holders > 1 or windows > 0").select(named, "first", "windows", "holders"), "judged")
    remove_saved(spark, f"{folder}/first")

    held = join_totals(pieces.select("id", named), judged, "name", "holders")
    windows = F.when(F.col("id") > F.col("first"), F.lit(-1)).otherwise(F.col("windows"))
    found = held.select("id", "name.*", windows.alias("windows")).where("windows <> 0")
    return found.groupBy("id").agg(F.collect_list(F.struct("anchor", "piece", "windows")).alias("pieces"))


def without_windows(docs: DataFrame) -> DataFrame:
    """(row, n_words, n_removed, kept) from (row, pieces)."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("row").field("text")):
                pieces = find_pieces(texts)
                text, found = lists_of_block(batch.column("pieces"), texts)
                anchor, piece, windows = (x.to_numpy() for x in found.flatten())
                names, one = np.unique(in_text(text, anchor, piece), return_index=True)
                own = in_text(pieces.text, pieces.anchor, pieces.piece)
                place = np.minimum(np.searchsorted(names, own), max(0, len(names) - 1))
                hit = np.flatnonzero(names[place] == own) if len(names) else np.zeros(0, np.int64)
                bits = windows[one][place[hit]] if len(hit) else hit
                change = np.zeros(len(pieces.words.text) + 1, np.int64)
                for i in range(WINDOW - RUN + 1):
                    start = pieces.start[hit] + i
                    start = start[(bits >> i & 1 == 1) & (start + WINDOW <= pieces.end[hit])]
                    np.add.at(change, start, 1)
                    np.add.at(change, start + WINDOW, -1)
                stays = np.cumsum(change[:-1]) == 0
                count = np.bincount(pieces.words.text, minlength=texts.rows)
                kept = np.bincount(pieces.words.text[stays], minlength=texts.rows)
                data, bounds = spaced(texts, pieces.words)
                length = np.diff(bounds)
                data = data[np.repeat(stays, length)]
                end = np.cumsum(np.bincount(pieces.words.text[stays], length[stays], texts.rows).astype(np.int64))
                start = np.concatenate(([0], end[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").slice(texts.first_row, texts.rows),
                        pa.array(count), pa.array(count - kept),
                        strings(data, start, np.maximum(end - start - 1, 0)),
                    ],
                    ["row", "n_words", "n_removed", "kept"],
                )

    row = docs.schema["row"].dataType.simpleString()
    return docs.mapInArrow(of_batches, f"row {row}, n_words long, n_removed long, kept string")


def document_order(docs: DataFrame) -> Column:
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST_ID))


def passage_report(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(row, n_words, n_removed, kept) for every row of ``docs``: its columns, its words,
    those that repeated passages cover, and the others joined by single spaces."""
    texts = docs.select(document_order(docs).alias("id"), "text")
    rows = docs.select(document_order(docs).alias("id"), F.struct("*").alias("row"))
    return without_windows(rows.join(repeated_windows(texts, crowd), "id", "left").select("row", "pieces"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with what is left of each text; texts without repeats stay as they are."""
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text")).alias("text")
    return passage_report(docs).select(*[text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
