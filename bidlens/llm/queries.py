"""The corpus operators applied to the tables of one folder.

Every function takes (spark, folder), reads ``<folder>/<table>.parquet`` and
returns one row for each document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import decontamination, exact_dedup, language_model, lexical_search, line_dedup, mixing, near_dedup
from bidlens.llm import personal_data, quality, repeated_passages, token_counts, toxicity, vector_codes
from bidlens.llm.tables import saved

#: A byte-pair vocabulary of about 50,000 tokens, in the folder TOKENIZER_DIR.
VOCABULARY = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, by remainder."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    copies = mixing.mix_copies(table(spark, folder, "documents"))
    taken = F.col("copies") * F.col("size")
    return copies.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "copies")


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after dropping those that other documents keep."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    kept = F.sha2(F.coalesce("kept", F.lit("")), 256)
    return line_dedup.shared_line_report(docs).select(
        "row.doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays for each text, and the size of its group."""
    groups = exact_dedup.duplicate_groups(table(spark, folder, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("fingerprint")).alias("text_sha256")
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each benchmark passage that a document holds."""
    return decontamination.passage_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is a good one, learnt from two of three folds."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scores = quality.score(docs, quality.fit_voters(docs, labels.where(fold(3) != 1)))
    return predictions(scores, 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is toxic, learnt from two of three folds."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scores = toxicity.score(docs, toxicity.fit_machine(docs, labels.where(fold(3) != 1)))
    return predictions(scores, toxicity.THRESHOLD)


def predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", predicted.alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicate_classes(table(spark, folder, "documents"))


def token_counts_by_text(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document, counted in the flat token blocks of the corpus."""
    tokens = token_counts.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    blocks = saved(token_counts.write_token_blocks(table(spark, folder, "documents"), tokens), "tokens")
    return token_counts.count_tokens(blocks, max(tokens.values()) + 1)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: how much of each kind, and where."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[number(kind) for kind, _, _ in personal_data.BASE_KINDS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "secrets")).alias("spans"),
        F.size("secrets").cast("long").alias("n_secret"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each text, learnt from six of seven folds."""
    docs = table(spark, folder, "documents").select("doc_id", "text", (fold(7) != 2).alias("training"))
    scores, tokens = language_model.score(docs)
    return scores.select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def short_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of each vector, its error, and that of all vectors with its label."""
    codes, codebooks = vector_codes.encode(table(spark, folder, "embeddings"))
    digest = F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256")
    return codes.select("vec_id", "code", "error", "label_error", digest)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that score highest on the terms of each benchmark item."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words before and after removing passages that an earlier document holds."""
    report = repeated_passages.passage_report(table(spark, folder, "documents").select("doc_id", "text"))
    return report.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
