"""Raw rows that the later stages can't use as they stand, with what is wrong with them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions import parse_timestamp_text
from bidlens.settings import ZONES
from bidlens.sources.schemas import BID, GRP

ACCOUNT = "SHR_AC_NR"

#: Keys that must exist elsewhere: the problem, the table that has to know the key, the
#: key, and the tables it is checked in.
KNOWN_KEYS = (
    ("unknown_bid", "bid", (BID,), None),
    (
        "unknown_group",
        "service_group",
        (BID, GRP),
        ("ceiling_service", "shipper_service", "target_price", "zone_weight", "accessorial"),
    ),
    ("unknown_account", "bid_shipper", (BID, ACCOUNT), ("shipper_service",)),
)

RAW_DATES = ("BID_STS_EFF_DT", "NVP_BID_PRP_DT", "NVP_BID_INI_DT")


def value_problems(name: str) -> dict[str, Column]:
    """Problems that show in the row alone."""
    if name == "bid":
        unread = [F.col(c).isNotNull() & parse_timestamp_text(c).isNull() for c in RAW_DATES]
        return {"bad_date": unread[0] | unread[1] | unread[2]}
    if name == "zone_weight":
        return {
            "bad_weight": F.col("WGT_CGY_WGY_QY").isNotNull() & F.col("WEIGHT").isNull(),
            "unknown_zone": ~F.col("DEL_ZN_NR").isin(*ZONES),
        }
    return {}


def is_checked(name: str, owner: str, checked: tuple[str, ...] | None) -> bool:
    return name != owner and (checked is None or name in checked)


def unknown_keys(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each problem of ``KNOWN_KEYS`` the distinct keys that cause it, over all tables
    that are checked. They are few next to the rows and should be stored before use, so
    that Spark knows how few."""
    found = {}
    for problem, owner, key, checked in KNOWN_KEYS:
        used = [df.select(*key).distinct() for n, df in tables.items() if is_checked(n, owner, checked)]
        found[problem] = reduce(DataFrame.union, used).distinct().join(tables[owner].select(*key), list(key), "left_anti")
    return found


def rows_with_problems(tables: dict[str, DataFrame], name: str, unknown: dict[str, DataFrame]) -> DataFrame:
    """The rows of one extracted table that have a problem, with the list ``problems``.
    ``unknown`` holds the ``unknown_keys`` of the tables; a key with a NULL is always unknown."""
    rows, tests = tables[name], value_problems(name)
    columns = rows.columns
    for problem, owner, key, checked in KNOWN_KEYS:
        if is_checked(name, owner, checked):
            rows = rows.join(unknown[problem].withColumn(f"_{problem}", F.lit(True)), list(key), "left")
            tests[problem] = reduce(Column.__or__, [F.col(c).isNull() for c in key], F.col(f"_{problem}").isNotNull())
    problems = F.array_compact(F.array(*[F.when(test, F.lit(problem)) for problem, test in tests.items()]))
    return rows.withColumn("problems", problems).where(F.size("problems") > 0).select(*columns, "problems")


def count_problems(rows: DataFrame, name: str) -> DataFrame:
    """(table_name, problem, row_count, bid_count) of rows with problems."""
    each = rows.select(BID, F.explode("problems").alias("problem"))
    counts = each.groupBy("problem").agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(BID).alias("bid_count"))
    return counts.select(F.lit(name).alias("table_name"), "*")
