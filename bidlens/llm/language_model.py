"""Scoring texts with a Katz backoff model of word pairs.

The tokens of a text are its words, with A-Z in lower case, and one end. The
model predicts each token from the one before it; the first follows an end.

* A pair that was seen has its count, discounted by Good and Turing's estimate,
  over the count of its first token. One more count is held back for pairs that
  were not seen.
* For any other pair the model backs off to the single token, with the weight
  that makes the probabilities after each token sum to exactly one.
* Every word has pairs of its own. One place is kept for words that were never
  seen.

Counts of words and pairs and the backoff weights grow with the corpus and stay
in tables. Texts are scored by sending the pairs and words of each batch, packed
by part, to the part of the table that holds their counts. The ``CACHED`` most
frequent words are known in every task, and so are pairs so frequent that they
would crowd a part. There can be at most 65,536 of them, since each makes up that
fraction of all tokens. What is known where does not change any score.

Null and empty texts have one token, the end. Rows with the same doc_id are
scored as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.tables import release_shuffles, saved, saved_in_buckets
from bidlens.llm.textarrays import LOWER, Texts, find_words, mix, range_hashes, text_blocks

#: Words are named by 62 bits of their hash, with the next bit set. The end and
#: the cached words have short names instead, from 0 to 65,535.
LONG = 1 << 62
SHORT = 1 << 16
CACHED = SHORT - 1
END = 0

#: Stands for the second name of what has only one.
ALONE = 1 << 17

#: Counts above this are reliable and not discounted.
RELIABLE = 5
FREQUENT_SHARE = 1 << 16
TOKENS_IN_PART = 1_500_000

#: Buckets for each part, so that few parts share one, and buckets at most. With
#: more parts than that, all buckets hold about the same number.
SPREAD, MOST_BUCKETS = 4, 20_000

#: The documents are scored in so many turns. The lookups of one turn are on disk
#: at a time.
TURNS = 2
PRIME = 1_000_003
NO_ID = -(1 << 63)


def word_names(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The long name of each word and the text it is in."""
    lower = LOWER[texts.data]
    words = find_words(Texts(0, lower, texts.bounds))
    return (range_hashes(lower, words.start, words.end) >> np.uint64(2)).astype(np.int64) | LONG, words.text


def token_pairs(texts: Texts, cached: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token before each token, the token itself, and its text."""
    names, text = word_names(texts)
    if len(cached):
        at = np.minimum(np.searchsorted(cached, names), len(cached) - 1)
        names = np.where(cached[at] == names, at + 1, names)
    tokens = np.full(len(names) + texts.rows, END)
    tokens[np.arange(len(names)) + text] = names
    before = np.concatenate(([END], tokens[:-1]))[: len(tokens)]
    return before, tokens, np.repeat(np.arange(texts.rows), np.bincount(text, minlength=texts.rows) + 1)


def keys_of(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each pair: both names if they are short, else a hash below
    zero. A word by itself keeps its name."""
    hashed = mix(mix(first.astype(np.uint64)) + second.astype(np.uint64)) | np.uint64(1 << 63)
    short = (first < SHORT) & (second < SHORT)
    return np.where(second == ALONE, first, np.where(short, first << 16 | second, hashed.astype(np.int64)))


def part_of(first, second, parts: int):
    """The part that holds a pair or word, for columns and arrays alike."""
    return (first % PRIME * 31 + second % PRIME) % PRIME % parts


def counted(docs: DataFrame, tokens_of) -> DataFrame:
    """(first, second, n): how often each block of the training texts holds each
    pair of names in ``tokens_of``."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                first, second = tokens_of(texts)
                _, at, counts = np.unique(keys_of(first, second), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (first[at], second[at], counts)], ["first", "second", "n"])

    return docs.where("training").select("text").mapInArrow(of_batches, "first long, second long, n long")


def stored_by_part(counts: DataFrame, parts: int) -> DataFrame:
    """The sums of ``counts`` with the part that holds each pair or word, stored so
    that a part is read as it lies. They are shuffled by part alone, which also
    serves to add them up."""
    is_short = (F.col("first") < SHORT) & (F.col("second") < SHORT)
    first = F.when(is_short, F.col("first") * SHORT + F.col("second")).otherwise(F.col("first"))
    second = F.when(is_short, F.lit(ALONE)).otherwise(F.col("second"))
    buckets = min(SPREAD * parts, MOST_BUCKETS)
    placed = counts.withColumn("part", part_of(first, second, parts)).repartition(buckets, "part")
    summed = placed.groupBy("part", "first", "second").agg(F.sum("n").alias("n"))
    return saved_in_buckets(summed, "counts", "part", buckets)


def words_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = np.concatenate((word_names(texts)[0], np.full(texts.rows, END)))
    return words, np.full(len(words), ALONE)


def good_turing(found: dict[int, int]) -> np.ndarray:
    """The factor for each count up to ``RELIABLE``, from how many pairs have
    each count. Where too few pairs are known to tell, half a count is taken."""
    factors = np.ones(RELIABLE + 1)
    n = [0] + [found.get(r, 0) for r in range(1, RELIABLE + 2)]
    beyond = (RELIABLE + 1) * n[-1] / n[1] if n[1] else 1
    for r in range(1, RELIABLE + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if n[r] and beyond < 1 else 0
        factors[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return factors


@dataclass
class Model:
    """What every task needs: arrays by short name, and the frequent pairs."""

    places: int
    cached: np.ndarray
    counts: np.ndarray
    unseen: np.ndarray
    factors: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / self.places)

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the discounted counts."""
        return np.log10(counts * self.factors[np.minimum(counts, RELIABLE + 1)])


def most_frequent(words: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words in the order of their names, and their counts."""
    rows = words.where(F.col("first") != END).orderBy(F.desc("n"), "first").limit(size).collect()
    found = np.array(sorted((r["first"], r["n"]) for r in rows), np.int64).reshape(-1, 2)
    return found[:, 0].copy(), found[:, 1].copy()


def contexts_of(pairs: DataFrame, words: DataFrame, counts: np.ndarray, factors: np.ndarray, places: int) -> DataFrame:
    """(word, n, unseen) of every token: its count, and log10 of its count times
    its backoff weight, with the count that is held back."""
    short = pairs.sparkSession.createDataFrame(list(enumerate(counts.tolist())), "second long, count long")
    long = words.select(F.col("first").alias("second"), F.col("n").alias("count"))
    is_short = F.col("second") < SHORT
    known = pairs.where(is_short).join(F.broadcast(short), "second").unionByName(pairs.where(~is_short).join(long, "second"))
    factor = F.element_at(F.array(*map(F.lit, factors.tolist())), F.least("n", F.lit(RELIABLE + 1)).cast("int") + 1)
    sums = known.groupBy("first").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * factor).alias("kept"), F.sum(F.col("count") + 1).alias("seen")
    )
    unseen = (F.col("n") + 1 - F.col("kept")) * places / (places - F.col("seen"))
    return sums.select(F.col("first").alias("word"), "n", F.log10(unseen).alias("unseen"))


LOOKUPS = "part long, kind int, docs binary, content binary"

#: Kinds of lookups: the sums of each document that need no table, words with a
#: long name, pairs with one, and pairs of short names, which fit in 32 bits.
OWN, WORDS, PAIRS, SHORT_PAIRS = range(4)


def lookups(docs: DataFrame, model: Model, parts: int) -> DataFrame:
    """For every batch and part: the keys and pairs whose counts are still
    needed, with their documents. Rows of the kind ``OWN`` hold what is known
    without them: (base, pairs, tokens, known tokens) of each document."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for texts in text_blocks(batch.column("text")):
                docs = ids[texts.first_row : texts.first_row + texts.rows]
                before, tokens, owner = token_pairs(texts, model.cached)
                short = tokens < SHORT
                counts = model.counts[tokens[short]]
                keys = keys_of(before, tokens)
                at = np.minimum(np.searchsorted(model.frequent, keys), max(0, len(model.frequent) - 1))
                here = model.frequent[at] == keys if len(model.frequent) else np.zeros(len(keys), bool)
                sums = np.zeros((texts.rows, 4))
                sums[:, 0] = np.bincount(owner[short], model.base(counts), texts.rows)
                sums[:, 1] = np.bincount(owner[here], model.kept(model.frequent_counts[at[here]]), texts.rows)
                sums[:, 2] = np.bincount(owner, minlength=texts.rows)
                sums[:, 3] = np.bincount(owner[short], counts > 0, texts.rows)
                rows = [(int(docs[0]) % PRIME % parts, OWN, docs.tobytes(), sums.tobytes())]
                common, rare = ~here & (keys >= 0), ~here & (keys < 0)
                rows += packed(WORDS, docs[owner[~short]], parts, tokens[~short])
                rows += packed(SHORT_PAIRS, docs[owner[common]], parts, keys[common])
                rows += packed(PAIRS, docs[owner[rare]], parts, before[rare], tokens[rare])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                    ["part", "kind", "docs", "content"],
                )

    return docs.select("doc_id", "text").mapInArrow(of_batches, LOOKUPS)


def packed(kind: int, docs: np.ndarray, parts: int, first: np.ndarray, *second: np.ndarray) -> list[tuple]:
    part = part_of(first, *(second or [np.int64(ALONE)]), parts)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    docs, names = docs[order], np.stack((first, *second))[:, order]
    if kind == SHORT_PAIRS:
        names = names.astype(np.uint32)
    some = np.flatnonzero(np.diff(cuts)).tolist()
    return [(p, kind, docs[cuts[p] : cuts[p + 1]].tobytes(), names[:, cuts[p] : cuts[p + 1]].tobytes()) for p in some]


SCORES = ("base_score", "score", "n_tokens", "n_known")

#: How often the score of a document needs a word that is not cached: as the
#: first token of an unseen pair, and as the second.
NEEDS = ("as_first", "as_second")


def score(docs: DataFrame, cached: int = CACHED) -> tuple[DataFrame, int]:
    """(doc_id, base_score, score, n_tokens, n_known) of every document, and the
    number of training tokens. ``docs`` has doc_id, text and training, which
    marks the texts to learn from. ``base_score`` takes each token by itself,
    with one added to its count."""
    words = saved(counted(docs, words_of).groupBy("first", "second").agg(F.sum("n").alias("n")), "word-counts")
    names, counts = most_frequent(words, cached)
    release_shuffles(docs.sparkSession)
    tokens, kinds, ends = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.col("first") == END, F.col("n"))), F.lit(0))
    ).first()
    places, parts = tokens + kinds + 1, tokens // TOKENS_IN_PART + 1
    pairs = counted(docs, lambda texts: token_pairs(texts, names)[:2])
    stored = stored_by_part(pairs.unionByName(words.where(F.col("first") != END)), parts)
    release_shuffles(docs.sparkSession)

    pairs = stored.where(F.col("second") != ALONE)
    counts = np.concatenate(([ends], counts))
    few = pairs.where(F.col("n") <= RELIABLE + 1).groupBy("n").count().collect()
    factors = np.append(good_turing({r["n"]: r["count"] for r in few}), 1)
    contexts = saved(contexts_of(pairs, words, counts, factors, places), "contexts")
    release_shuffles(docs.sparkSession)
    unseen = np.zeros(len(counts))
    for r in contexts.where(F.col("word") < SHORT).collect():
        unseen[r["word"]] = r["unseen"]
    often = pairs.where(F.col("n") >= max(1, tokens // FREQUENT_SHARE + 1)).collect()
    often = np.array([(r["first"], r["second"], r["n"]) for r in often], np.int64).reshape(-1, 3)
    frequent = keys_of(often[:, 0], often[:, 1])
    order = np.argsort(frequent)
    model = Model(places, names, counts, unseen, factors, frequent[order], often[order, 2])
    return add_up(docs, model, stored, contexts, parts), tokens


def needed(docs: np.ndarray, words: np.ndarray, times: tuple[int, int]) -> np.ndarray:
    return np.column_stack((docs, words, np.tile(times, (len(docs), 1))))


def add_up(docs: DataFrame, model: Model, stored: DataFrame, contexts: DataFrame, parts: int) -> DataFrame:
    """The scores of all documents. Only the lookups move to the ``stored`` counts.

    Every token is the first of one pair and the second of another, so the
    counts that divide the pairs of a text are those in its base score."""

    def of_part(asked: pa.Table, known: pa.Table) -> pa.Table:
        names = keys_of(known.column("first").to_numpy(), known.column("second").to_numpy())
        order = np.argsort(names)
        names, found = names[order], known.column("n").to_numpy()[order]
        ids, sums = [np.zeros(0, np.int64)], [np.zeros((0, 4))]
        needs = [np.zeros((0, 4), np.int64)]
        for kind, docs, content in zip(asked.column("kind"), asked.column("docs"), asked.column("content")):
            kind, docs, content = kind.as_py(), np.frombuffer(docs.as_buffer(), np.int64), content.as_buffer()
            if kind == OWN:
                values = np.frombuffer(content, float).reshape(-1, 4)
            else:
                size, columns = (np.uint32, 1) if kind == SHORT_PAIRS else (np.int64, kind)
                first, *second = np.frombuffer(content, size).astype(np.int64).reshape(columns, -1)
                keys = keys_of(first, second[0]) if second else first
                at = np.minimum(np.searchsorted(names, keys), max(0, len(names) - 1))
                n = np.where(names[at] == keys, found[at], 0) if len(names) else np.zeros(len(keys), np.int64)
                values, word = np.zeros((len(keys), 4)), keys >= LONG
                values[word, 0], values[word, 3] = model.base(n[word]), n[word] > 0
                seen, new = ~word & (n > 0), np.flatnonzero(~word & (n == 0))
                values[seen, 1] = model.kept(n[seen])
                before, token = (first[new], second[0][new]) if second else (first[new] >> 16, first[new] & 0xFFFF)
                short = before < SHORT
                values[new[short], 1] += model.unseen[before[short]]
                needs.append(needed(docs[new[~short]], before[~short], (1, 0)))
                short = token < SHORT
                values[new[short], 1] += model.base(model.counts[token[short]])
                needs.append(needed(docs[new[~short]], token[~short], (0, 1)))
            chosen, place = np.unique(docs, return_inverse=True)
            ids.append(chosen)
            sums.append(np.column_stack([np.bincount(place, values[:, c], len(chosen)) for c in range(4)]))
        ids, place = np.unique(np.concatenate(ids), return_inverse=True)
        sums, needs = np.concatenate(sums), np.concatenate(needs)
        result = {"doc_id": np.concatenate((ids, needs[:, 0])), "word": np.concatenate((np.full(len(ids), END), needs[:, 1]))}
        for k, c in enumerate(SCORES):
            result[c] = np.concatenate((np.bincount(place, sums[:, k], len(ids)), np.zeros(len(needs))))
        for k, c in enumerate(NEEDS, 2):
            result[c] = np.concatenate((np.zeros(len(ids), np.int64), needs[:, k]))
        return pa.table(result)

    filled = docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    schema = "doc_id long, word long, " + ", ".join([f"{c} double" for c in SCORES] + [f"{c} long" for c in NEEDS])
    turns = []
    for turn in range(TURNS):
        of_turn = filled.where(F.pmod(F.xxhash64("doc_id"), F.lit(TURNS)) == turn)
        sums = lookups(of_turn, model, parts).groupBy("part").cogroup(stored.groupBy("part")).applyInArrow(of_part, schema)
        turns.append(saved(sums.groupBy("doc_id", "word").agg(*[F.sum(c).alias(c) for c in SCORES + NEEDS]), "sums"))
        release_shuffles(docs.sparkSession)
    summed = reduce(DataFrame.unionByName, turns)
    base = F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(model.places)))
    missing = F.col("as_first") * F.coalesce("unseen", F.lit(0.0)) + F.col("as_second") * base
    rare = summed.where(F.col("word") != END).join(contexts, "word", "left").withColumn("score", missing)
    total = summed.where(F.col("word") == END).select("doc_id", *SCORES).unionByName(rare.select("doc_id", *SCORES))
    total = total.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in SCORES])
    divided = F.col("score") - F.col("base_score") - F.col("n_tokens") * float(np.log10(model.places))
    whole = [F.round(c).cast("long").alias(c) for c in SCORES[2:]]
    return total.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "base_score", divided.alias("score"), *whole)
