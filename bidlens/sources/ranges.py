"""Ranges of bid numbers with similar numbers of rows, for reading the bid views in parallel.

A few bids are very large, so equal numbers of bids make very unequal reads. The rows are
counted by bid; where each bid lies among all rows follows from running totals within
sorted partitions and the partitions' own totals. That divides the bids into small cells,
at most a few thousand however many bids there are, which are then joined to ranges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.sources.schemas import BID
from bidlens.sources.storage import run_folder, stored

RANGES = 16

#: Cells for each range. A bid larger than a cell is a cell of its own.
CELLS = 64

RANGE_SCHEMA = "range_nr int, first_bid string, last_bid string, bid_count long, row_count long"


def rows_by_bid(tables: dict[str, DataFrame]) -> DataFrame:
    """(NVP_BID_NR, row_count) over all tables together."""
    counts = [df.groupBy(BID).agg(F.count(F.lit(1)).alias("row_count")) for df in tables.values()]
    return reduce(DataFrame.unionByName, counts).groupBy(BID).agg(F.sum("row_count").alias("row_count"))


def bid_cells(counts: DataFrame, cells: int) -> DataFrame:
    """(first_bid, last_bid, bid_count, row_count) of consecutive bids, in ascending order."""
    spark = counts.sparkSession
    placed = counts.repartitionByRange(BID).withColumn("part", F.spark_partition_id())
    placed = stored(placed, run_folder(spark, "bid_rows"))
    parts = sorted((row["part"], row["rows"]) for row in placed.groupBy("part").agg(F.sum("row_count").alias("rows")).collect())
    total = sum(rows for _, rows in parts)
    before = {part: sum(rows for _, rows in parts[:i]) for i, (part, _) in enumerate(parts)}
    offsets = spark.createDataFrame(list(before.items()), "part int, before long")
    order = Window.partitionBy("part").orderBy(BID)
    start = F.col("before") + F.sum("row_count").over(order) - F.col("row_count")
    bids = placed.join(F.broadcast(offsets), "part").select(BID, "row_count", start.alias("start"))
    large = F.col("row_count") * cells > total
    return (
        bids.groupBy(F.floor(F.col("start") * cells / total).alias("cell"), F.when(large, F.col(BID)).alias("large"))
        .agg(
            F.min(BID).alias("first_bid"),
            F.max(BID).alias("last_bid"),
            F.count(F.lit(1)).alias("bid_count"),
            F.sum("row_count").alias("row_count"),
        )
        .orderBy("first_bid")
        .drop("cell", "large")
    )


def extract_ranges(tables: dict[str, DataFrame], ranges: int = RANGES) -> DataFrame:
    """At most ``ranges`` ranges of bid numbers that hold each bid once. A range has at
    most twice its even share of the rows, unless it is a single larger bid: cells are
    added while they fit, so two neighbouring ranges together always exceed that."""
    spark = next(iter(tables.values())).sparkSession
    counts = rows_by_bid(tables)
    cells = [list(row) for row in bid_cells(counts, ranges * CELLS).collect()]
    most = 2 * sum(rows for *_, rows in cells) / ranges
    found: list[list] = []
    for first, last, bids, rows in cells:
        if found and found[-1][3] + rows <= most:
            found[-1] = [found[-1][0], last, found[-1][2] + bids, found[-1][3] + rows]
        else:
            found.append([first, last, bids, rows])
    return spark.createDataFrame([(i + 1, *row) for i, row in enumerate(found)], RANGE_SCHEMA)


def range_conditions(ranges: DataFrame) -> list[str]:
    """One SQL condition for each range, such as the ``predicates`` of a database read."""

    def text(bid: str) -> str:
        return "'" + bid.replace("'", "''") + "'"

    rows = ranges.orderBy("range_nr").collect()
    return [f"{BID} >= {text(r['first_bid'])} AND {BID} <= {text(r['last_bid'])}" for r in rows]
