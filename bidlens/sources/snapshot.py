"""Extract of the raw bid views, their snapshot and its validation.

The extract reads the eight views for all bids (or a bid list, pushed down
to the scans), writes each to its own Parquet folder inside a snapshot
folder and checks every table per bid. Writing a snapshot replaces the
tables of that folder; it never appends, so a rerun after a stop leaves
exactly one copy of each table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.sources.readers import read_table, restrict_to_bids, scan_target_prices, scan_zone_weight
from bidlens.sources.schemas import BID, EXTRACT_TABLES, GRP


def extract_tables(spark: SparkSession, folder: str, bids=None) -> dict[str, DataFrame]:
    """Lazy scans of the eight views with declared schemas. zone_weight
    drops the all-zones and zone-less rows and gains WEIGHT; target_price
    keeps its eight named columns; everything else is read as is."""
    tables = {}
    for name in EXTRACT_TABLES:
        df = restrict_to_bids(read_table(spark, folder, name), bids)
        if name == "zone_weight":
            df = scan_zone_weight(df)
        elif name == "target_price":
            df = scan_target_prices(df)
        tables[name] = df
    return tables


def snapshot_path(snapshot: str, name: str) -> str:
    return f"{snapshot.rstrip('/')}/{name}.parquet"


def write_snapshot(tables: dict[str, DataFrame], snapshot: str) -> None:
    """Writes each table to its own folder, replacing an earlier copy.

    Within each write task the rows are sorted by bid (and group), so every
    Parquet row group covers a narrow range of bids and a later read
    filtered to some bids skips most row groups by their statistics. The
    sort is local to each task (no shuffle) and spills to disk when large.
    """
    for name, df in tables.items():
        keys = [c for c in (BID, GRP) if c in df.columns]
        ordered = df.sortWithinPartitions(*keys) if keys else df
        ordered.write.mode("overwrite").parquet(snapshot_path(snapshot, name))


def read_snapshot(spark: SparkSession, snapshot: str, names=EXTRACT_TABLES) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(snapshot_path(snapshot, n)) for n in names}


def validate_extract(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (bid of the bid view, extracted table): the bid's row
    count there and whether it is empty. Counts are per-table aggregates
    unioned together; each bid is expanded to one row per table name
    without a cross join."""
    counts = reduce(
        DataFrame.unionByName,
        [
            df.groupBy(BID).agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(n))
            for n, df in tables.items()
        ],
    )
    bids = tables["bid"].select(BID).distinct()
    names = F.array(*[F.lit(n) for n in tables])
    grid = bids.select(BID, F.explode(names).alias("table_name"))
    return grid.join(counts, on=[BID, "table_name"], how="left").select(
        BID,
        "table_name",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        (F.coalesce(F.col("row_count"), F.lit(0)) == 0).alias("is_empty"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, bid_count) per table, one aggregate each."""
    return reduce(
        DataFrame.unionByName,
        [
            df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(BID).alias("bid_count")).select(
                F.lit(n).alias("table_name"), "row_count", "bid_count"
            )
            for n, df in tables.items()
        ],
    )


def extract_bid_tables(spark: SparkSession, source: str, snapshot: str, bids=None) -> DataFrame:
    """Extracts the eight views to ``snapshot``, writes the per-bid
    validation beside them (``_validation``) and returns the row and bid
    counts of the tables as read back from the snapshot."""
    write_snapshot(extract_tables(spark, source, bids), snapshot)
    saved = read_snapshot(spark, snapshot)
    validate_extract(saved).write.mode("overwrite").parquet(snapshot_path(snapshot, "_validation"))
    return table_counts(saved)


def nested_text(value: Column, kind: T.DataType) -> Column:
    """Text that is the same for equal values of a type and different for others."""
    if isinstance(kind, T.MapType):
        entry = T.StructType().add("key", kind.keyType).add("value", kind.valueType)
        entries = F.transform(F.map_entries(value), lambda x: nested_text(x, entry))
        text = F.array_join(F.array_sort(entries), ",")
    elif isinstance(kind, T.ArrayType):
        text = F.array_join(F.transform(value, lambda x: nested_text(x, kind.elementType)), ",")
    elif isinstance(kind, T.StructType):
        text = F.concat_ws(",", *[nested_text(value[f.name], f.dataType) for f in kind.fields])
    elif isinstance(kind, (T.StringType, T.BinaryType)):
        text = F.hex(value)
    elif isinstance(kind, (T.FloatType, T.DoubleType)):
        text = (value + F.lit(0.0).cast(kind)).cast("string")
    elif isinstance(kind, T.TimestampType):
        text = F.unix_micros(value).cast("string")
    else:
        text = value.cast("string")
    return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.lit("("), text, F.lit(")")))


def checksum(df: DataFrame) -> DataFrame:
    """One row: the number of rows and the sums of two 64-bit hashes of each, in parts of 16
    bits that can't overflow. It doesn't depend on the order of the rows and counts
    repeated ones each time. The hashes pass over NULL, so they also get which values are."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    columns = [(df[f"`{f.name}`"], f.dataType) for f in df.schema.fields]
    values = [nested_text(c, kind) if isinstance(kind, nested) else c for c, kind in columns]
    values.append(F.concat(*[F.when(c.isNull(), F.lit("-")).otherwise(F.lit("+")) for c, _ in columns]))
    hashed = df.select(F.xxhash64(F.lit(1), *values).alias("first"), F.xxhash64(F.lit(2), *values).alias("second"))
    parts = [F.shiftrightunsigned(h, bits).bitwiseAND(F.lit(0xFFFF)) for h in ("first", "second") for bits in (0, 16, 32, 48)]
    return hashed.agg(F.count(F.lit(1)).alias("row_count"), *[F.sum(p).alias(f"part{i}") for i, p in enumerate(parts)])


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when both tables have the same columns, types and multiset of
    rows (NULL equals NULL, NaN equals NaN).

    Every value of every row enters the checksum of its table; for other rows to give
    the same one, 128 bits would have to agree by chance. Each task adds up its own rows, so
    no row is shuffled, however large the tables are."""
    if [(f.name, f.dataType) for f in a.schema.fields] != [(f.name, f.dataType) for f in b.schema.fields]:
        return False
    return checksum(a).first() == checksum(b).first()


def snapshot_roundtrip(spark: SparkSession, tables: dict[str, DataFrame], snapshot: str) -> DataFrame:
    """Writes the tables to ``snapshot``, reads them back and reports per
    table the reloaded row count and whether the reload is identical."""
    write_snapshot(tables, snapshot)
    reloaded = read_snapshot(spark, snapshot, list(tables))
    counts = {r["table_name"]: r["row_count"] for r in table_counts(reloaded).collect()}
    rows = [(n, counts[n], same_multiset(tables[n], reloaded[n])) for n in tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, same_rows boolean")
