"""Finding benchmark passages in documents by the q-gram lemma.

Texts are compared in lower case and with every run of whitespace as one
space. A passage of n characters that occurs in a document with at most k edits
shares at least n + 1 - q - k*q of its q-grams with it, all of them on
neighbouring diagonals (position in the document minus position in the passage).

A q-gram that a passage repeats is looked up at its first place only. The same bound
then holds for the number of different q-grams, and long rules of dashes or table
lines cost no more than other text.

So a task counts shared q-grams in overlapping bands of diagonals, keeps the
bands that reach this number, and verifies them by an alignment that stays
within the band; neighbouring bands are aligned together. An edit is a changed, missing or added byte.

A document can also hold most of a passage, for example if lines were cut out of
it. So passages are searched in short overlapping pieces as well, each with edits
of its own. The pieces found tell of the passage if together they cover most of
it, or ``TELLING`` characters of a long one. Pieces that mostly repeat what came
before them in the passage don't tell anything and are left out.

The benchmark is searched in blocks of bounded size, each in one pass over the
documents, so what is sent to the executors does not grow with it. Passages
shorter than q characters are found where they stand unchanged between word
boundaries. Such a short phrase says little about where a text comes from, so it does
not make ``drop_contaminated`` drop a document. Null and blank passages are not
searched. Null documents hold no passage.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.llm.textarrays import SPACE, Texts, gather, mix, range_hashes, text_blocks

Q = 12

#: Edits allowed for each character of a passage, not counting what it repeats.
EDIT_RATE = 0.05

#: Characters of a piece, and about how many from one to the next.
PIECE, STEP = 50, 10

#: A document holds a passage in part if it has this share of its characters, or
#: so many.
TELLING_SHARE, TELLING = 0.6, 100

#: Most characters of passages searched in one pass.
BENCHMARK_BLOCK = 2_000_000

#: Bands with at most so many diagonals between them are aligned together.
NEAR = 64

FILTER_BITS = 22

#: Letters, digits and all bytes of other scripts.
WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def squeezed(texts: Texts) -> Texts:
    """The texts with single spaces, also between words on two lines, and none at
    both ends."""
    space = SPACE[texts.data]
    keep = ~space
    keep[1:] |= ~space[:-1]
    edges = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    keep[edges] = ~space[edges]
    single = only(Texts(texts.first_row, np.where(space, np.uint8(32), texts.data), texts.bounds), keep)
    last = single.bounds[1:][np.diff(single.bounds) > 0] - 1
    keep = np.ones(len(single.data), bool)
    keep[last] = single.data[last] != 32
    return only(single, keep)


def only(texts: Texts, keep: np.ndarray) -> Texts:
    return Texts(texts.first_row, texts.data[keep], np.concatenate(([0], np.cumsum(keep)))[texts.bounds])


@dataclass
class Stretches:
    """Passages or pieces of them, in the order of their place in the joined
    passages: the most edits, and the q-grams that are shared at least."""

    item: np.ndarray
    start: np.ndarray
    end: np.ndarray
    edits: np.ndarray
    needed: np.ndarray


def stretches(item: np.ndarray, start: np.ndarray, length: np.ndarray, places: np.ndarray) -> Stretches:
    """``places`` are those of the q-grams that are looked up, ascending."""
    grams = np.searchsorted(places, start + np.maximum(0, length + 1 - Q)) - np.searchsorted(places, start)
    # As many edits as the rate allows, but never so many that no q-gram is left.
    different = np.minimum(length, grams + Q - 1)
    edits = np.minimum((different * EDIT_RATE).astype(int), np.maximum(0, grams - 1) // Q)
    return Stretches(item, start, start + length, edits, np.maximum(1, grams - edits * Q))


def pieces_of(bounds: np.ndarray, places: np.ndarray) -> Stretches:
    """Evenly spaced pieces of each passage, from its start to its end, without those
    of which over half is repeated."""
    room = np.diff(bounds) - PIECE
    steps = -(-room // STEP)
    count = np.where(room > 0, steps + 1, 0)
    item = np.repeat(np.arange(len(room)), count)
    shift = gather(np.zeros(len(room), int), count) * room[item] // steps[item]
    start = bounds[item] + shift
    telling = np.searchsorted(places, start + PIECE + 1 - Q) - np.searchsorted(places, start) > (PIECE + 1 - Q) // 2
    return stretches(item[telling], start[telling], np.full(telling.sum(), PIECE), places)


@dataclass
class Passages:
    """Passages end to end, and an index of where each q-gram occurs."""

    ids: list
    texts: Texts
    whole: Stretches
    pieces: Stretches
    grams: np.ndarray
    first: np.ndarray
    places: np.ndarray
    marked: np.ndarray


def index_passages(ids: list, passages: list[str]) -> Passages:
    (block,) = text_blocks(pa.array(passages, pa.large_string()), 1 << 40)
    texts = squeezed(block)
    length = np.diff(texts.bounds)
    count = np.maximum(0, length + 1 - Q)
    places = gather(texts.bounds[:-1], count)
    hashes = range_hashes(texts.data, places, places + Q)
    owner = np.repeat(np.arange(len(ids), dtype=np.uint64), count)
    first = np.sort(np.unique(hashes ^ mix(owner + np.uint64(1)), return_index=True)[1])
    places, hashes = places[first], hashes[first]
    order = np.argsort(hashes, kind="stable")
    grams, first = np.unique(hashes[order], return_index=True)
    marked = np.zeros(1 << FILTER_BITS, bool)
    marked[grams >> np.uint64(64 - FILTER_BITS)] = True
    whole = stretches(np.arange(len(ids)), texts.bounds[:-1], length, places)
    return Passages(ids, texts, whole, pieces_of(texts.bounds, places), grams, np.append(first, len(order)), places[order], marked)


def shared_grams(texts: Texts, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Where each shared q-gram is in the joined documents and passages."""
    none = np.zeros(0, np.int64)
    if len(texts.data) < Q or not len(passages.grams):
        return none, none
    at = np.arange(len(texts.data) - Q + 1)
    hashes = range_hashes(texts.data, at, at + Q)
    at = np.flatnonzero(passages.marked[hashes >> np.uint64(64 - FILTER_BITS)])
    gram = np.minimum(np.searchsorted(passages.grams, hashes[at]), len(passages.grams) - 1)
    same = passages.grams[gram] == hashes[at]
    at, gram = at[same], gram[same]
    copies = passages.first[gram + 1] - passages.first[gram]
    return np.repeat(at, copies), passages.places[gather(passages.first[gram], copies)]


def candidate_bands(at: np.ndarray, place: np.ndarray, among: Stretches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stretch, first diagonal, last diagonal) of the bands with enough shared q-grams,
    those near each other as one. Diagonals refer to the joined document and passage bytes."""
    if not len(at) or not len(among.item):
        return at[:0], at[:0], at[:0]
    first = np.searchsorted(among.end - Q, place)
    holding = np.maximum(0, np.searchsorted(among.start, place, "right") - first)
    stretch, origin = gather(first, holding), int(among.end[-1])
    diagonal = np.repeat(at - place, holding) + origin
    width = 2 * (among.edits.max() + 1)
    found = []
    for shift in (0, width // 2):
        band = (diagonal + shift) // width
        key, count = np.unique(band * len(among.item) + stretch, return_counts=True)
        key = key[count >= among.needed[key % len(among.item)]]
        found.append((key % len(among.item), key // len(among.item) * width - shift - origin))
    stretch, low = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((low, stretch))
    stretch, low = stretch[order], low[order]
    apart = np.flatnonzero((np.diff(stretch) != 0) | (np.diff(low) > width + NEAR)) + 1
    first = np.concatenate((np.zeros(min(1, len(low)), int), apart))
    return stretch[first], low[first], low[np.append(first[1:], len(low))[: len(first)] - 1] + width - 1


def align(passage: np.ndarray, text: np.ndarray, low: int, high: int, most: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best occurrence of the passage in the text
    among those on the diagonals low..high and ``most`` around them, or None if
    it needs more than ``most`` edits."""
    low, high = max(low - most, -most), min(high, len(text)) + most
    if low > high:
        return None
    lanes = np.arange(low, high + 1)
    far = len(passage) + 1
    edits = np.where((lanes >= 0) & (lanes <= len(text)), 0, far)
    start = lanes.copy()
    for i, letter in enumerate(passage, 1):
        column = lanes + i
        inside = (column >= 0) & (column <= len(text))
        there = (column >= 1) & (column <= len(text))
        same = np.zeros(len(lanes), bool)
        same[there] = text[column[there] - 1] == letter
        kept = np.where(there, edits + ~same, far)
        skipped = np.append(edits[1:] + 1, far)
        best = np.where(inside, np.minimum(kept, skipped), far)
        origin = np.where(kept <= skipped, start, np.append(start[1:], 0))
        # Added text bytes: the cheapest lane to the left, plus the distance.
        offset = best - np.arange(len(lanes))
        lowest = np.minimum.accumulate(offset)
        source = np.maximum.accumulate(np.where(offset == lowest, np.arange(len(lanes)), 0))
        edits = np.where(inside, lowest + np.arange(len(lanes)), far)
        start = origin[source]
        if edits.min() > most:
            return None
    lane = int(edits.argmin())
    return int(edits[lane]), int(start[lane]), int(lanes[lane] + len(passage))


def find_passages(texts: Texts, passages: Passages) -> list[tuple[int, int, int | None]]:
    """(text, passage, edits), once for each pair. There are no edits if the text
    holds the passage only in part."""
    texts = squeezed(texts)
    grams = shared_grams(texts, passages)
    found: dict[tuple[int, int], int | None] = {}
    for row, item, edits in occurrences(texts, passages, passages.whole, grams, set()):
        found[row, item] = min(edits, found.get((row, item), edits))
    covered, reached = Counter(), {}
    pieces = {(row, piece) for row, piece, _ in occurrences(texts, passages, passages.pieces, grams, set(found))}
    for row, piece in sorted(pieces):
        pair, end = (row, int(passages.pieces.item[piece])), int(passages.pieces.end[piece])
        covered[pair] += min(PIECE, end - reached.get(pair, 0))
        reached[pair] = end
    for row, item in short_matches(texts, passages):
        found[row, item] = 0
    for (row, item), characters in covered.items():
        if characters >= min(TELLING, TELLING_SHARE * (passages.whole.end[item] - passages.whole.start[item])):
            found[row, item] = None
    return [(row + texts.first_row, item, edits) for (row, item), edits in found.items()]


def short_matches(texts: Texts, passages: Passages) -> set[tuple[int, int]]:
    """(text, passage) for the passages shorter than q, unchanged and as whole words."""
    length, found = np.diff(passages.texts.bounds), set()
    inner = WORD_BYTE[texts.data]
    for size in np.unique(length[(length > 0) & (length < Q)]).tolist():
        items = np.flatnonzero(length == size)
        start = passages.texts.bounds[:-1][items]
        names = range_hashes(passages.texts.data, start, start + size)
        order = np.argsort(names, kind="stable")
        names, items = names[order], items[order]
        at = np.arange(max(0, len(texts.data) - size + 1))
        row = np.searchsorted(texts.bounds, at, "right") - 1
        begin, end = texts.bounds[row], texts.bounds[row + 1]
        fits = at + size <= end
        fits &= (at == begin) | ~(inner[at - 1] & inner[at])
        fits &= (at + size == end) | ~(inner[np.minimum(at + size, len(inner) - 1)] & inner[at + size - 1])
        at, row = at[fits], row[fits]
        hashes = range_hashes(texts.data, at, at + size)
        first, last = np.searchsorted(names, hashes), np.searchsorted(names, hashes, "right")
        same = items[gather(first, last - first)]
        found.update(zip(np.repeat(row, last - first).tolist(), same.tolist()))
    return found


def occurrences(
    texts: Texts, passages: Passages, among: Stretches, grams: tuple[np.ndarray, np.ndarray], known: set[tuple[int, int]]
) -> Iterator[tuple[int, int, int]]:
    """(text, stretch, edits) of each stretch that a text holds, without the
    known pairs of text and passage."""
    for stretch, low, high in zip(*(x.tolist() for x in candidate_bands(*grams, among))):
        item, first, last = int(among.item[stretch]), int(among.start[stretch]), int(among.end[stretch])
        # A band can touch the end of one text and the start of the next.
        owners = np.searchsorted(texts.bounds, [max(0, low + first), min(high + last, len(texts.data)) - 1], "right") - 1
        for row in range(owners[0], owners[1] + 1):
            if (row, item) in known:
                continue
            begin, end = texts.bounds[row : row + 2]
            hit = align(
                passages.texts.data[first:last], texts.data[begin:end],
                int(low + first - begin), int(high + first - begin), int(among.edits[stretch]),
            )
            if hit:
                yield row, stretch, hit[0]


def passage_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits): every benchmark passage that a document holds.
    ``edits`` is null if it holds the passage only in part."""
    items = benchmark.select("item_id", F.lower("text").alias("text")).where("text is not null")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-characters // BENCHMARK_BLOCK)
    schema = T.StructType([docs.schema["doc_id"], items.schema["item_id"], T.StructField("edits", T.IntegerType())])
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            passages = index_passages([r["item_id"] for r in rows], [r["text"] for r in rows])
            found = found.unionByName(matches_of(docs, passages, schema))
    return found


def matches_of(docs: DataFrame, passages: Passages, schema) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [hit for texts in text_blocks(batch.column("text")) for hit in find_passages(texts, passages)]
            docs = batch.column("doc_id").take(pa.array([h[0] for h in hits], pa.int64()))
            items = pa.array([passages.ids[h[1]] for h in hits])
            yield pa.RecordBatch.from_arrays(
                [docs, items.cast(pa.int64()) if not hits else items, pa.array([h[2] for h in hits], pa.int32())],
                ["doc_id", "item_id", "edits"],
            )

    return docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(of_batches, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, whole or in part.
    Passages shorter than q characters don't count."""
    single = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    found = passage_matches(docs, benchmark.where(F.octet_length(single) >= Q)).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
