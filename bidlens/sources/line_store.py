"""Line tables stored in buckets of (bid, group), so that joining them needs no shuffle.

Service groups, their shipper rows and their target prices are joined on (bid,
group) by every build. Stored once by ``write_line_store``, rows of one group lie in
the same bucket of each table, and a later build reads matching buckets together.
Only the target prices may still move once, because the factor in force is found
per bid.

A bid's groups are spread over all buckets, so a very large bid doesn't fill one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bidlens.sources.schemas import BID, GRP
from bidlens.sources.storage import file_system

LINE_TABLES = ("service_group", "shipper_service", "target_price")


def bucketed(spark: SparkSession, path: str, schema, buckets: int) -> DataFrame:
    """The files in ``path`` as a bucketed table. Spark takes the buckets from its
    catalog, so there is an entry for a moment; dropping it leaves the files."""
    entry = f"line_store_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {entry} ({columns}) USING parquet CLUSTERED BY ({BID}, {GRP}) SORTED BY ({BID}, {GRP}) "
        f"INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    try:
        return spark.table(entry)
    finally:
        spark.sql(f"DROP TABLE {entry}")


def write_line_store(tables: dict[str, DataFrame], store: str, buckets: int) -> None:
    """Writes the line tables among ``tables`` to the new folder ``store``. Choose
    ``buckets`` so that one bucket of the largest table fits a task, about 200 MB.
    The number is kept in the folder's names, since files read with another number
    of buckets would lose rows."""
    for name in LINE_TABLES:
        df = tables[name]
        entry = f"line_store_{uuid.uuid4().hex}"
        placed = df.repartition(buckets, BID, GRP)
        writer = placed.write.mode("errorifexists").bucketBy(buckets, BID, GRP).sortBy(BID, GRP)
        writer.option("path", f"{store.rstrip('/')}/buckets={buckets}/{name}").saveAsTable(entry, format="parquet")
        df.sparkSession.sql(f"DROP TABLE {entry}")


def read_line_store(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The line tables of ``store``, for ``BidData(tables=...)``."""
    files, root = file_system(spark, store)
    (folder,) = [f.getPath() for f in files.listStatus(root) if f.getPath().getName().startswith("buckets=")]
    buckets = int(folder.getName().partition("=")[2])
    paths = {name: f"{folder.toString()}/{name}" for name in LINE_TABLES}
    return {name: bucketed(spark, path, spark.read.parquet(path).schema, buckets) for name, path in paths.items()}
