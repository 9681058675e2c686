"""Counting tokens by scanning flat token blocks for separators.

A token shard holds the token ids of many texts written end to end, with an
end-of-text id after each, and is cut into blocks of a fixed number of tokens
wherever that falls. There is no index of where texts begin.

The scan searches each block for separators on its own. A text that began in an
earlier block is stitched together by a running sum over the blocks of its
shard: the tokens before a block, less the position after the last separator
that came earlier.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How the vocabulary expects text to be split before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_TOKENS = 1 << 18


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a vocabulary file: base64 and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def write_token_blocks(docs: DataFrame, vocabulary: dict[bytes, int], block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(shard, block, tokens, doc_ids): the tokens of all texts as 16-bit ids,
    and the ids of the texts that end in the block, in order. Every partition of
    ``docs`` is a shard. A null text has no tokens but its separator."""
    end = max(vocabulary.values()) + 1
    if end >= 1 << 16:
        raise ValueError("token ids need more than 16 bits")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={"<end>": end})
        shard, number = TaskContext.get().partitionId(), count()
        waiting, length, ended = [], 0, []

        def cut(tokens: np.ndarray, ids: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.array([next(number)]), pa.array([tokens.tobytes()]), pa.array([ids], pa.list_(id_arrow))],
                ["shard", "block", "tokens", "doc_ids"],
            )

        id_arrow = pa.int64()
        for batch in batches:
            id_arrow = batch.column("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                tokens = np.array(encoder.encode_ordinary(text.as_py() or "") + [end], np.uint16)
                waiting.append(tokens)
                length += len(tokens)
                if length >= block_tokens:
                    joined = np.concatenate(waiting)
                    while len(joined) >= block_tokens:
                        # The text that was added last ends in a later block unless nothing is left of it.
                        whole = len(joined) == block_tokens
                        yield cut(joined[:block_tokens], ended + [doc_id] if whole else ended)
                        joined, ended = joined[block_tokens:], []
                        if whole:
                            break
                    waiting, length = [joined], len(joined)
                    if not length:
                        continue
                ended.append(doc_id)
        if length:
            yield cut(np.concatenate(waiting), ended)

    schema = f"shard long, block long, tokens binary, doc_ids array<{id_type}>"
    return docs.select("doc_id", "text").mapInArrow(of_batches, schema)


def scan_separators(blocks: DataFrame, separator: int) -> DataFrame:
    """``blocks`` with ``length`` (its tokens) and ``ends`` (the positions of its
    separators) in place of the tokens."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(x.as_buffer(), np.uint16) for x in batch.column("tokens")]
            ends = [np.flatnonzero(x == separator) for x in tokens]
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("block"), batch.column("doc_ids"),
                 pa.array([len(x) for x in tokens], pa.int64()), pa.array(ends, pa.list_(pa.int64()))],
                ["shard", "block", "doc_ids", "length", "ends"],
            )

    ids = blocks.schema["doc_ids"].dataType.simpleString()
    return blocks.select("shard", "block", "tokens", "doc_ids").mapInArrow(
        of_batches, f"shard long, block long, doc_ids {ids}, length long, ends array<long>"
    )


def count_tokens(blocks: DataFrame, separator: int) -> DataFrame:
    """(doc_id, n_tokens): the tokens of each text, without its separator."""
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = scan_separators(blocks, separator).withColumn("before", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    after_last = F.when(F.size("ends") > 0, F.col("before") + F.element_at("ends", -1) + 1)
    scanned = scanned.withColumn("open_since", F.coalesce(F.max(after_last).over(earlier), F.lit(0)))
    place = F.posexplode(F.arrays_zip("doc_ids", "ends")).alias("nth", "text")
    began = F.when(F.col("nth") == 0, F.col("open_since") - F.col("before")).otherwise(F.get("ends", F.col("nth") - 1) + 1)
    return scanned.select("before", "open_since", "ends", place).select(
        F.col("text.doc_ids").alias("doc_id"), (F.col("text.ends") - began).alias("n_tokens")
    )
