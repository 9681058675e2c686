"""Quality scores by a vote of similar labelled texts.

A text is described by how often it holds each pair of neighbouring bytes, and
by how often a word repeats the one before it. Latent semantic analysis of the
labelled texts turns these counts into short vectors. Every text is compared
with every labelled vector (cosine, in blocks), and its nearest neighbours vote
with their similarity as weight.

The vectors come from at most ``SAMPLE`` labelled texts of each label, picked
by a hash of their id, so what is broadcast has a fixed size. Every text is
described and scored whole. Null and empty texts have no neighbours and get the
share of good texts in the vote as their score; without any labelled text all
scores are 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.textarrays import Texts, find_words, range_hashes, text_blocks
from bidlens.llm.toxicity import labelled_sample

#: Most labelled texts of each label that vote.
SAMPLE = 1500
TERMS = 2048
DIMENSIONS = 48
NEIGHBOURS = 15
SHARPNESS = 8


def term_counts(texts: Texts) -> np.ndarray:
    """Texts x terms. The last term counts words that repeat the one before."""
    data = texts.data.astype(np.int64)
    pair = (data[:-1] * 197 + data[1:] * 31) % (TERMS - 1)
    text = np.repeat(np.arange(texts.rows), np.diff(texts.bounds))
    inside = text[:-1] == text[1:]
    counts = np.bincount(text[:-1][inside] * TERMS + pair[inside], minlength=texts.rows * TERMS)
    counts = counts.reshape(texts.rows, TERMS).astype(np.float32)
    words = find_words(texts)
    hashes = range_hashes(texts.data, words.start, words.end)
    repeats = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    counts[:, -1] = np.bincount(words.text[1:][repeats], minlength=texts.rows)
    return counts


@dataclass
class Voters:
    """Labelled vectors, and what turns term counts into such vectors."""

    term_weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    weight: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        prior = np.average(self.good, weights=self.weight) if len(self.good) else 0.5
        near = latent(term_counts(texts), self.term_weights, self.axes) @ self.vectors.T
        if not near.shape[1]:
            return np.full(texts.rows, prior)
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        say = np.clip(np.take_along_axis(near, best, 1), 0, 1) ** SHARPNESS * self.weight[best]
        return ((say * self.good[best]).sum(1) + 1e-9 * prior) / (say.sum(1) + 1e-9)


def weighted(counts: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
    share = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    return np.sqrt(share) * term_weights


def latent(counts: np.ndarray, term_weights: np.ndarray, axes: np.ndarray) -> np.ndarray:
    vectors = weighted(counts, term_weights) @ axes
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit(texts: list[str], good: np.ndarray, good_share: float) -> Voters:
    """Latent vectors of labelled texts. ``good_share`` is the share of good
    texts among all labelled ones, which the vote keeps."""
    column = pa.array(texts, pa.large_string())
    counts = [term_counts(block) for block in text_blocks(column)]
    counts = np.concatenate(counts) if counts else np.zeros((0, TERMS), np.float32)
    found = (counts > 0).sum(0)
    term_weights = np.log((len(texts) + 1) / (found + 1)).astype(np.float32) + 1
    term_weights[found == 0] = 0
    x = weighted(counts, term_weights)
    values, vectors = np.linalg.eigh(x.T @ x)
    axes = vectors[:, ::-1][:, :DIMENSIONS].astype(np.float32)
    weight = np.where(good, good_share / max(1, good.sum()), (1 - good_share) / max(1, (~good).sum()))
    return Voters(term_weights, axes, latent(counts, term_weights, axes), good.astype(float), weight * len(good))


def fit_voters(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Voters:
    rows = labelled_sample(docs, labels, "quality", sample).orderBy(F.xxhash64("text")).collect()
    share = labels.agg(F.avg("quality")).first()[0]
    return fit([r["text"] for r in rows], np.array([r["label"] for r in rows], bool), 0.5 if share is None else share)


def score(docs: DataFrame, voters: Voters) -> DataFrame:
    """(doc_id, score) for every row of ``docs``."""
    schema = docs.select("doc_id", F.lit(0.0).alias("score")).schema

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [voters.scores(texts) for texts in text_blocks(batch.column("text"))]
            scores = pa.array(np.concatenate(scores).astype(float) if scores else np.zeros(0))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(of_batches, schema)
