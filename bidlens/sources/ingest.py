"""Loading a folder of CSV files into tables named after the files.

Each ``*.csv`` entry of the folder (a file, or a folder of part files as
Spark writes them) becomes the table named by its name up to the first dot
(``incentive_cap.v2.csv`` loads ``incentive_cap``) and
replaces any earlier table of that name in the target folder. Columns keep
their header names; tables with a declared schema get their declared types,
others are typed by inference. No row-index column is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.sources.readers import csv_reader
from bidlens.sources.schemas import SCHEMAS


def csv_entries(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(table name, path) of each CSV entry directly inside ``folder``,
    sorted by entry name. An entry is a file ending in ``.csv``, or a folder
    ending in ``.csv`` that holds the part files Spark's CSV writer makes.
    Only file paths are listed: the binary-file source skips the contents
    when the content column is not selected, and hidden files (``_SUCCESS``,
    ``.crc``) are never listed."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path")
    )
    base = folder.rstrip("/")
    entries = set()
    for row in listing.collect():
        path = row["path"]
        at = path.find(base + "/")
        if at < 0:
            raise ValueError(f"{path} is not inside {folder}")
        top = path[at + len(base) + 1 :].split("/", 1)[0]
        if top.endswith(".csv"):
            entries.add(top)
    return [(table_name_of(entry), f"{base}/{entry}") for entry in sorted(entries)]


def table_name_of(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1].split(".", 1)[0]


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A headed CSV file; declared tables are read as text and cast by
    header name, other tables are typed by inference."""
    reader = csv_reader(spark, path)
    schema = SCHEMAS.get(name)
    if schema is not None:
        raw = reader.option("inferSchema", False).csv(path)
        if set(f.name for f in schema.fields) == set(raw.columns):
            return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return reader.option("inferSchema", True).csv(path)


def ingest_csv_directory(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Loads every CSV file of ``folder`` into ``<target>/<table>`` (Parquet)
    and returns (table_name, row_count) per loaded table, counted from the
    written table. Loading the same folder twice leaves the same tables."""
    loaded: dict[str, str] = {}
    for name, path in csv_entries(spark, folder):
        out = f"{target.rstrip('/')}/{name}"
        read_csv_table(spark, path, name).write.mode("overwrite").parquet(out)
        loaded[name] = out
    counts = [
        spark.read.parquet(out).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, out in sorted(loaded.items())
    ]
    if not counts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
