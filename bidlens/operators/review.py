"""Reviewing the pricing model's answer before it is written back: what its
prices would earn, which priced groups need a look, and what each rollout digit
would touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions import nan_to_null, safe_div
from bidlens.operators.publish import (
    CELL_VALUES,
    PRICES,
    exclude_accessorial_groups,
    rounded_candidates,
    split_accessorials,
    winning_triples,
)
from bidlens.settings import PRICED_CELL_TYPE
from bidlens.sources.schemas import BID, GRP


def offered_revenue(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Per bid and product: list revenue, offered net revenue, margin and
    incentive of the priced lines. ``lines`` has the bid, group, product, price,
    cost and volume of each service-group row; ``updates`` one price per group."""
    volume = nan_to_null("BID_UPS_PJT_WVL_QY")
    priced = lines.join(updates.select(BID, GRP, "Incentive_Freight"), [BID, GRP]).select(
        F.col(BID).alias("BidNumber"),
        "Product",
        "Incentive_Freight",
        (nan_to_null("UPS_PRJ_GRS_RPP_A") * volume).alias("_list"),
        (nan_to_null("BID_MRG_CPP_A") * volume).alias("_cost"),
    )
    counts = F.col("_list").isNotNull() & F.col("_cost").isNotNull()
    sums = priced.groupBy("BidNumber", "Product").agg(
        F.sum(F.when(counts, F.col("_list"))).alias("List_Rev_Freight_wkly"),
        F.sum(F.when(counts, F.col("_list") * (1 - F.col("Incentive_Freight")))).alias("Off_Net_Rev_wkly"),
        F.sum(F.when(counts, F.col("_cost"))).alias("_cost"),
        F.count_if(~counts).alias("lines_left_out"),
    )
    bid = Window.partitionBy("BidNumber")
    whole = safe_div(F.sum("Off_Net_Rev_wkly").over(bid), F.sum("List_Rev_Freight_wkly").over(bid))
    return sums.select(
        "BidNumber",
        "Product",
        "List_Rev_Freight_wkly",
        "Off_Net_Rev_wkly",
        (F.col("Off_Net_Rev_wkly") - F.col("_cost")).alias("Margin_wkly"),
        (1 - safe_div("Off_Net_Rev_wkly", "List_Rev_Freight_wkly")).alias("Incentive_Freight"),
        (1 - whole).alias("Bid_Incentive_Freight"),
        "lines_left_out",
    )


def priced_group_problems(
    response: DataFrame, accessorial: DataFrame, cells: DataFrame, group_caps: DataFrame
) -> DataFrame:
    """One row per priced service group and problem. ``group_caps`` has the
    smallest cap (``cap``) of each (bid, group)."""
    lines = exclude_accessorial_groups(split_accessorials(response)[1], accessorial)
    missing = F.lit(False)
    for price in PRICES:
        missing = missing | F.col(price).isNull()
    groups = lines.groupBy(BID, GRP).agg(F.max(missing).alias("missing_price"))
    winners = winning_triples(rounded_candidates(lines), with_count=True)
    priced_cells = cells.where(F.col("NCV_DTR_DAT_TYP_CD") == PRICED_CELL_TYPE).select(BID, GRP).distinct()
    joined = (
        groups.join(winners, [BID, GRP], "left")
        .join(priced_cells.withColumn("_cell", F.lit(True)), [BID, GRP], "left")
        .join(group_caps, [BID, GRP], "left")
    )
    incentive = F.col("Incentive_Freight")
    problems = {
        "missing_price": F.col("missing_price"),
        "conflicting_price": F.col("candidate_count") > 1,
        "no_cell": F.col("_cell").isNull(),
        "out_of_range": (incentive < F.col("Target_Low")) | (incentive > F.col("Target_High")),
        "above_cap": incentive > F.col("cap"),
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in problems.items()]))
    return joined.select(BID, GRP, F.explode(found).alias("problem"), "Incentive_Freight")


def rollout_impact(cells: DataFrame, updates: DataFrame, rollout: DataFrame) -> DataFrame:
    """Per digit 0 to 9: whether it is switched on, and the bids, groups and
    cells that the updates of its bids touch. ``updates`` covers all bids."""
    digit = F.substring(BID, -1, 1)
    updates = updates.where(digit.rlike("[0-9]")).withColumn("Digit", digit.cast("int"))
    priced = updates.groupBy("Digit").agg(
        F.count_distinct(BID).alias("priced_bids"), F.count(F.lit(1)).alias("priced_groups")
    )
    differs = F.lit(False)
    for value, price in zip(CELL_VALUES, PRICES):
        differs = differs | ~F.col(value).eqNullSafe(F.col(price))
    touched = (
        cells.where(F.col("NCV_DTR_DAT_TYP_CD") == PRICED_CELL_TYPE)
        .join(updates, [BID, GRP])
        .groupBy("Digit")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.count_if(differs).alias("changed_cells"),
            F.avg(F.col("Incentive_Freight") - F.col("RCM_NCV_QY")).alias("mean_change"),
        )
    )
    on = rollout.where("On").select(F.col("Digit").cast("int").alias("Digit"), F.lit(True).alias("on")).distinct()
    digits = cells.sparkSession.range(10).select(F.col("id").cast("int").alias("Digit"))
    joined = digits.join(on, "Digit", "left").join(priced, "Digit", "left").join(touched, "Digit", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("priced_bids", "priced_groups", "cells", "changed_cells")]
    return joined.select("Digit", F.coalesce("on", F.lit(False)).alias("switched_on"), *counts, "mean_change")
