"""Toxicity scores from a subsequence string kernel.

Two words are similar if they share short subsequences of letters, also with
letters between them, so an insult is still recognised with a changed ending
or inserted letters. Characters that are not letters are skipped ("i-d-i-o-t"),
and letters that stand alone are read as one word ("i d i o t").

A support vector machine works in the space spanned by a few landmark words
(Nyström's method). Labels are known per text only. A sentence is judged by its
most toxic word and a text by its most toxic sentence, so training alternates
between picking the word that decides each text and fitting the machine to
those words.

The machine is fitted on the driver on at most ``SAMPLE`` labelled texts of
each class, picked by a hash of their id. Every text is then scored whole, in
the executors. Null and empty texts get the score of a text without any
suspicious word. Without labelled texts of both classes all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.textarrays import LOWER, Texts, find_words, gather, range_hashes, text_blocks

#: Most labelled texts of each class that the machine is fitted on.
SAMPLE = 1500
LANDMARKS = 192

#: Texts with at least this score are called toxic.
THRESHOLD = 0.7
ROUNDS = 12

#: Distances from the first letter of a subsequence to the others.
SUBSEQUENCES = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4), (1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4))
DECAY = 0.6
WORDS_AT_ONCE = 10_000

#: Bytes of the labelled sample whose words are looked up at once.
SAMPLE_BYTES = 250_000
FEATURES = 1 << 15

LETTER = np.zeros(256, bool)
LETTER[97:123] = LETTER[128:] = True
EDGE = 1
POSITION_VALUE = np.random.default_rng(11).integers(0, FEATURES, (4, 256), dtype=np.int32)


@dataclass
class Spellings:
    """Distinct words, end to end with an edge mark around each, and the
    (text, word) pairs in which they occur."""

    letters: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    word: np.ndarray


def spellings(texts: Texts) -> Spellings:
    """The distinct words of each text, as the kernel reads them."""
    lower = LOWER[texts.data]
    words = find_words(Texts(0, lower, texts.bounds))
    is_letter = LETTER[lower]
    before = np.concatenate(([0], np.cumsum(is_letter)))
    letters = lower[is_letter]
    start, end = before[words.start], before[words.end]
    full = end > start
    start, end, text = start[full], end[full], words.text[full]
    single = end - start == 1
    joined = np.zeros(len(start), bool)
    joined[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
    first = np.flatnonzero(~joined)
    last = np.concatenate((first[1:], [len(start)])) - 1 if len(first) else first
    start, end, text = start[first], end[last], text[first]
    _, chosen, word = np.unique(range_hashes(letters, start, end), return_index=True, return_inverse=True)
    pairs = np.unique(text * max(1, len(chosen)) + word)
    length = end[chosen] - start[chosen]
    bounds = np.concatenate(([0], np.cumsum(length + 2)))
    spelled = np.full(bounds[-1], EDGE, np.uint8)
    spelled[gather(bounds[:-1] + 1, length)] = letters[gather(start[chosen], length)]
    return Spellings(spelled, bounds, pairs // max(1, len(chosen)), pairs % max(1, len(chosen)))


def sample_spellings(texts: list[str]) -> Spellings:
    """``spellings`` of all texts together, read in short stretches to save memory."""
    parts = [(block.first_row, spellings(block)) for block in text_blocks(pa.array(texts, pa.large_string()), SAMPLE_BYTES)]
    length = np.concatenate([np.diff(part.bounds) for _, part in parts])
    bounds = np.concatenate(([0], np.cumsum(length)))
    letters = np.concatenate([part.letters for _, part in parts])
    before = np.cumsum([0] + [len(part.bounds) - 1 for _, part in parts])
    text = np.concatenate([part.text + row for row, part in parts])
    word = np.concatenate([part.word + first for first, (_, part) in zip(before, parts)])
    _, chosen, same = np.unique(range_hashes(letters, bounds[:-1] + 1, bounds[1:] - 1), return_index=True, return_inverse=True)
    distinct = pick(Spellings(letters, bounds, text, word), chosen)
    return Spellings(distinct.letters, distinct.bounds, text, same[word])


def subsequences(words: Spellings) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern: the word, the feature and the weight of every match."""
    length = np.diff(words.bounds)
    owner = np.repeat(np.arange(len(length)), length)
    left = np.repeat(words.bounds[1:], length) - np.arange(len(words.letters))
    for pattern in SUBSEQUENCES:
        at = np.flatnonzero(left > pattern[-1])
        feature = POSITION_VALUE[0][words.letters[at]] + 7919 * len(pattern)
        for k, step in enumerate(pattern, 1):
            feature = feature * 31 + POSITION_VALUE[k][words.letters[at + step]]
        yield owner[at], feature & (FEATURES - 1), DECAY ** (pattern[-1] - len(pattern))


def kernel_values(words: Spellings, weights: np.ndarray) -> np.ndarray:
    """The kernel of each word with what ``weights`` (features x columns) stand for."""
    n = len(words.bounds) - 1
    if n > WORDS_AT_ONCE:
        parts = [np.arange(i, min(n, i + WORDS_AT_ONCE)) for i in range(0, n, WORDS_AT_ONCE)]
        return np.concatenate([kernel_values(pick(words, part), weights) for part in parts])
    total, norm = np.zeros((n, weights.shape[1])), np.full(n, 1e-9)
    for owner, feature, decay in subsequences(words):
        norm += np.bincount(owner, minlength=n) * decay**2
        for column in range(weights.shape[1]):
            total[:, column] += np.bincount(owner, weights[feature, column], n) * decay
    return total / np.sqrt(norm)[:, None]


def landmark_features(landmarks: Spellings) -> np.ndarray:
    """The feature vectors of the landmark words, one in each column."""
    n = len(landmarks.bounds) - 1
    out, norm = np.zeros((FEATURES, n), np.float32), np.full(n, 1e-9)
    for owner, feature, decay in subsequences(landmarks):
        norm += np.bincount(owner, minlength=n) * decay**2
        np.add.at(out, (feature, owner), decay)
    return out / np.sqrt(norm).astype(np.float32)


@dataclass
class Machine:
    """A fitted scorer: kernel weights by feature, and the line from the
    decision of a text to its log-odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def decisions(self, texts: Texts) -> np.ndarray:
        """The decision of the most toxic word of each text, 0 if there is none."""
        words = spellings(texts)
        out = np.zeros(texts.rows)
        np.maximum.at(out, words.text, kernel_values(words, self.weights)[words.word, 0])
        return out

    def scores(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.decisions(texts) + self.offset, -30, 30)))


def fit(texts: list[str], toxic: np.ndarray) -> Machine:
    """Fits the machine to labelled texts. Texts and labels are short lists on
    the driver; see ``SAMPLE``."""
    if toxic.all() or not toxic.any():
        return Machine(np.zeros((FEATURES, 1)), 0.0, -30.0)
    words = sample_spellings(texts)
    n = len(words.bounds) - 1
    in_toxic = np.bincount(words.word, toxic[words.text], n)
    in_clean = np.bincount(words.word, ~toxic[words.text], n)
    odds = np.log((in_toxic + 0.1) / toxic.sum()) - np.log((in_clean + 0.1) / (~toxic).sum())
    evidence = np.where(in_toxic > 0, in_toxic * odds, 0)
    suspects = np.argsort(-evidence, kind="stable")[: LANDMARKS * 2 // 3]
    common = np.argsort(-in_clean, kind="stable")[: LANDMARKS // 3]
    landmarks = np.unique(np.concatenate((suspects, common)))
    features = landmark_features(pick(words, landmarks))
    values, vectors = np.linalg.eigh(features.T @ features)
    strong = values > 1e-4 * values[-1]
    basis = features @ (vectors[:, strong] / np.sqrt(values[strong])).astype(np.float32)

    y = np.where(toxic, 1.0, -1.0)
    order = np.argsort(words.text, kind="stable")
    pair_text, pair_word = words.text[order], words.word[order]
    held = np.unique(pair_text)
    first = np.searchsorted(pair_text, held)
    current = evidence.copy()
    against = np.zeros(n)
    for _ in range(ROUNDS):
        # The word that decides each text under the current scores.
        top = np.maximum.reduceat(current[pair_word], first)
        is_top = current[pair_word] == np.repeat(top, np.diff(np.append(first, len(pair_text))))
        deciding = pair_word[is_top][np.unique(pair_text[is_top], return_index=True)[1]]
        for_it = np.bincount(deciding[y[held] > 0], minlength=n)
        against += np.bincount(deciding[y[held] < 0], minlength=n)
        positives, negatives = np.flatnonzero(for_it), np.flatnonzero(against)
        z = kernel_values(pick(words, np.concatenate((positives, negatives))), basis)
        label = np.concatenate((np.ones(len(positives)), -np.ones(len(negatives))))
        share = np.concatenate((for_it[positives] / for_it.sum(), against[negatives] / max(1, against.sum())))
        weights = basis @ support_vector_machine(z, label, share)[:-1, None]
        current = kernel_values(words, weights)[:, 0]
    top = np.zeros(len(toxic))
    np.maximum.at(top, words.text, current[words.word])
    return Machine(weights, *log_odds_line(top, toxic))


def pick(words: Spellings, chosen: np.ndarray) -> Spellings:
    length = np.diff(words.bounds)[chosen]
    letters = words.letters[gather(words.bounds[chosen], length)]
    return Spellings(letters, np.concatenate(([0], np.cumsum(length))), chosen, chosen)


def support_vector_machine(
    z: np.ndarray, y: np.ndarray, share: np.ndarray, penalty: float = 1e-3, steps: int = 400
) -> np.ndarray:
    """Weights and offset of a linear machine with squared hinge loss, each row
    weighing its share, by accelerated gradient steps."""
    z = np.column_stack((z, np.ones(len(z))))
    rate = 1 / (2 * np.linalg.norm(z * np.sqrt(share)[:, None], 2) ** 2 + penalty)
    w = ahead = np.zeros(z.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (z @ ahead))
        after = ahead - rate * (penalty * ahead - 2 * z.T @ (share * y * slack))
        w, ahead = after, after + step / (step + 3) * (after - w)
    return w


def log_odds_line(decision: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the decisions (Platt's
    targets, Newton's method)."""
    n, p = (~toxic).sum(), toxic.sum()
    target = np.where(toxic, (p + 1) / (p + 2), 1 / (n + 2))
    x = np.column_stack((decision, np.ones(len(decision))))
    line = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = x.T @ (x * (chance * (1 - chance))[:, None]) + 1e-6 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, x.T @ (chance - target)), -5, 5)
    return float(line[0]), float(line[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, sample: int = SAMPLE) -> DataFrame:
    """(text, label) of at most ``sample`` labelled texts of each class. The
    labels are narrowed first, so only few texts move."""
    known = labels.where(F.col(label).isNotNull()).select("doc_id", (F.col(label) == 1).alias("label"))
    chosen = None
    for value in (True, False):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_machine(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Machine:
    rows = labelled_sample(docs, labels, "toxic", sample).orderBy(F.xxhash64("text")).collect()
    return fit([r["text"] for r in rows], np.array([r["label"] for r in rows], bool))


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """(doc_id, score) for every row of ``docs``."""
    schema = docs.select("doc_id", F.lit(0.0).alias("score")).schema

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [machine.scores(texts) for texts in text_blocks(batch.column("text"))]
            scores = pa.array(np.concatenate(scores) if scores else np.zeros(0))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(of_batches, schema)


def drop_toxic(docs: DataFrame, machine: Machine, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores as toxic. The rows stay in
    their partitions; nothing is shuffled."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [machine.scores(texts) < threshold for texts in text_blocks(batch.column("text"))]
            yield batch.filter(pa.array(np.concatenate(clean) if clean else np.zeros(0, bool)))

    return docs.mapInArrow(of_batches, docs.schema)
