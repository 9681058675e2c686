"""The incentive table stored by the last digit of the bid number.

A rollout switches bids on by that digit. Stored this way, a write-back reads and replaces
only the files of the digits that it touches; with one digit on, nine tenths of the table
stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import publish
from bidlens.settings import DEFAULT_ROLLOUT, Rollout
from bidlens.sources.schemas import BID
from bidlens.sources.storage import run_folder, stored

DIGIT = "Last_Digit"


def _write(cells: DataFrame, path: str, mode: str) -> None:
    writer = cells.withColumn(DIGIT, F.substring(BID, -1, 1)).write.mode(mode)
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(DIGIT).parquet(path)


def create_store(cells: DataFrame, path: str) -> None:
    """Writes the incentive table to the new folder ``path``."""
    _write(cells, path, "errorifexists")


def read_store(spark: SparkSession, path: str, digits: list[str] | None = None) -> DataFrame:
    """The incentive table, or the rows of some digits, read from their files alone."""
    cells = spark.read.option("recursiveFileLookup", False).parquet(path)
    if digits is not None:
        cells = cells.where(F.col(DIGIT).cast("string").isin(digits))
    return cells.drop(DIGIT)


def publish_to_store(
    spark: SparkSession, path: str, response: DataFrame, accessorial: DataFrame, rollout: Rollout | DataFrame | None = DEFAULT_ROLLOUT
) -> list[str]:
    """Applies the priced response to the stored table and returns the digits whose
    files were replaced. The next state is complete in a folder of its own before it
    replaces anything, so a run that stops can be repeated: its updates give the same
    values again."""
    folder = run_folder(spark, "incentive_store_next")
    updates = stored(publish.incentive_updates(response, accessorial, rollout, with_count=False), f"{folder}/updates")
    digits = sorted(row[0] for row in updates.select(F.substring(BID, -1, 1)).distinct().collect())
    if digits:
        _write(stored(publish.apply_updates(read_store(spark, path, digits), updates), f"{folder}/cells"), path, "overwrite")
    return digits
