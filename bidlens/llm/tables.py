"""Small shared steps of the corpus operators: saved intermediate tables,
whitespace, and rows kept whole beside working columns."""

from __future__ import annotations

import gc
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.sources.storage import run_folder

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

#: A run of characters that are not whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder on the shared storage and reads it back.
    Later steps then start from that table, also after an executor is lost."""
    return saved_to(run_folder(df.sparkSession, name), df)


def saved_to(path: str, df: DataFrame, **options: str) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_in_buckets(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Like ``saved``, with all rows of a key in one bucket. Later steps can group the
    table by the key without shuffling it."""
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    entry = path.rsplit("/", 1)[-1].replace("-", "_")
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(entry, format="parquet")
    table = spark.table(entry)
    # Only the catalog's entry goes. The files lie outside the warehouse and stay.
    spark.sql(f"DROP TABLE {entry}")
    return table


def remove_saved(spark: SparkSession, *paths: str) -> None:
    """Removes tables that this run saved and no later step reads, and the shuffle
    files behind them."""
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    release_shuffles(spark)


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark remove the shuffle files of finished steps. It does so when the JVM
    of its driver collects garbage, which may otherwise not happen for long. Spark's
    listeners hold on to the last query for a moment, so that one needs a second pass."""
    gc.collect()
    spark._jvm.System.gc()
    time.sleep(0.5)
    spark._jvm.System.gc()


def with_row(docs: DataFrame, *working: Column) -> DataFrame:
    """All columns of ``docs`` packed into the struct ``row``, beside the
    working columns, so that no name of the input can clash with them."""
    return docs.select(F.struct("*").alias("row"), *working)


def without_whitespace(text: Column) -> Column:
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def unit_hash(*columns: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the given columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


#: A key with more than one in HOT of all rows is hot; there are fewer than HOT such keys.
HOT = 1000


def join_totals(rows: DataFrame, totals: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their key's row in ``totals``; null meets null.
    ``size`` is the column of ``totals`` with the number of rows of a key. Hot keys are
    broadcast, so that their rows stay where they are; only the others are shuffled.
    Both tables are read more than once and should be saved ones."""
    limit = (totals.agg(F.sum(size)).first()[0] or 0) / HOT
    named = totals.withColumnRenamed(key, "_key")
    hot, rest = F.broadcast(named.where(F.col(size) > limit)), named.where(F.col(size) <= limit)
    same = F.col(key).eqNullSafe(F.col("_key"))
    others = rows.join(hot, same, "left_anti")
    return rows.join(hot, same).drop("_key").unionByName(others.join(rest, same).drop("_key"))
