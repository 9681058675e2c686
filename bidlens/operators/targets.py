"""Target prices in force for each service group.

The target factor in force is the highest one of the bid. Each group is
reduced to its own highest factor in one grouped pass, then groups below the
bid's highest factor are filtered out. Spark sees that the result has one row
per (bid, group) and drops the join where no target column is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions import nan_to_null
from bidlens.settings import BY_BID, WHOLE, checked_scope
from bidlens.sources.schemas import BID, GRP

FACTOR = "TRG_PSE_FCR_NR"
PRICE_COLUMNS = ("CPE_ETM_RPP_A", "SVC_GRP_TRG_PSE_A", "SVC_TRG_LOW_RNG_A", "SVC_TRG_HI_RNG_A")


def bid_max_factor(target_price: DataFrame) -> DataFrame:
    return target_price.groupBy(BID).agg(F.max(FACTOR).alias("_max_factor"))


def collapse_target_prices(target_price: DataFrame, scope: str = BY_BID) -> DataFrame:
    """One row per (bid, group) from the target rows at the bid's highest
    factor: each price column (and PND_STS_CD, the factor) is its own
    maximum. Groups with only lower factors get no row, and rows with a
    NULL factor never count. With ``scope="all"`` only the highest factor
    of all bids together is in force.
    """
    in_force = target_price.where(F.col(FACTOR).isNotNull())

    def at_highest(column: str, value: Column) -> Column:
        return F.max(F.struct(F.col(FACTOR), value.alias("value")))["value"].alias(column)

    collapsed = in_force.groupBy(BID, GRP).agg(
        at_highest("PND_STS_CD", F.col("PND_STS_CD")),
        *[at_highest(c, nan_to_null(c)) for c in PRICE_COLUMNS],
        F.max(FACTOR).cast("int").alias(FACTOR),
    )
    if checked_scope(scope) == WHOLE:
        highest, keys = in_force.agg(F.max(FACTOR).alias(FACTOR)), [FACTOR]
    else:
        highest, keys = bid_max_factor(in_force).withColumnRenamed("_max_factor", FACTOR), [BID, FACTOR]
    return collapsed.join(highest, on=keys, how="left_semi").select(BID, GRP, "PND_STS_CD", *PRICE_COLUMNS, FACTOR)
