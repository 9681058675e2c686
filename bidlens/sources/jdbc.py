"""Reading the bid views from a database and writing tables back over JDBC.

Spark's JDBC source runs the reads inside the executors: each partition
opens its own connection and reads its share of the rows. Filters on the
result (such as a bid list) are pushed into the query's WHERE clause, and
only the selected columns are fetched. ``predicates`` splits one view into
several parallel reads, one WHERE clause per partition, for example ranges
of bid numbers. The declared schemas are applied by column name, so the
readers downstream see the same types as from Parquet.

The write-back never changes the table being read: the next state of the
incentive table is written as a new table of the run, which the database
can then swap in. A failed task is retried by Spark; a rerun of the whole
job writes to a new table of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.sources.readers import restrict_to_bids
from bidlens.sources.schemas import SCHEMAS


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    view: str,
    name: str,
    properties: dict[str, str] | None = None,
    predicates: Sequence[str] | None = None,
    bids=None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The database view ``view`` read as the table ``name``, with the
    declared schema of ``name`` applied by column name, narrowed to
    ``bids`` (a literal list is pushed into the query)."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if predicates:
        raw = spark.read.jdbc(url, view, predicates=list(predicates), properties=props)
    else:
        raw = spark.read.jdbc(url, view, properties=props)
    return restrict_to_bids(apply_declared_schema(raw, name), bids)


def apply_declared_schema(raw: DataFrame, name: str) -> DataFrame:
    """The declared columns of table ``name`` taken from ``raw`` by name,
    case ignored (databases often return upper-case names), each cast to
    its declared type. A table without a declared schema passes unchanged;
    a missing declared column is an error."""
    schema = SCHEMAS.get(name)
    if schema is None:
        return raw
    by_name = {c.upper(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.upper() not in by_name]
    if missing:
        raise ValueError(f"{name} lacks columns {missing}")
    return raw.select(*[F.col(by_name[f.name.upper()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Writes ``df`` as the new database table ``table`` in batched inserts
    from every partition in parallel. The table must not exist yet: each run
    names its own table, and an existing table is never replaced."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="errorifexists", properties=props)
