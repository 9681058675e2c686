"""Choosing the incentive of each product: the highest expected margin within the
product's target range and cap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.operators.win_model import OFFERED, WinModel
from bidlens.sources.schemas import ACCESSORIAL_CODES, BID, GRP

PRICE_COLUMNS = ("Incentive_Freight", "Target_Low", "Target_High", "win_probability", "expected_margin")

#: Steps between the ends of the range. The best one is searched again between its neighbours.
STEPS = 100


def best_between(low: Column, high: Column, probability, gain) -> Column:
    """(margin, incentive, probability) of the best step from ``low`` to ``high``. Each
    list starts from the one before, so nothing is computed twice for a step."""
    incentives = F.transform(
        F.sequence(F.lit(0), F.lit(STEPS)),
        lambda step: F.when(step == STEPS, high).otherwise(low + (high - low) * step / STEPS),
    )
    chances = F.transform(incentives, lambda i: F.struct(i.alias("incentive"), probability(i).alias("probability")))

    def option(chance: Column) -> Column:
        margin = chance["probability"] * gain(chance["incentive"])
        return F.struct(margin.alias("margin"), chance["incentive"].alias("incentive"), chance["probability"].alias("probability"))

    return F.array_max(F.transform(chances, option))


def recommend_incentives(products: DataFrame, model: WinModel) -> DataFrame:
    """(BidNumber, Product, incentive, its range, win probability, expected margin).

    ``products`` has the product's target incentives, cap, freight revenue and marginal
    cost, and the features of its bid in the struct ``bid``. The margin falls off on both
    sides of its maximum, so a second search between the neighbours of the best step
    finds it. Only the incentive changes from step to step: what the other features add to
    the score of the model is computed once for each product. A missing target, revenue,
    cost or probability leaves all prices NULL."""

    def bounded(target: Column) -> Column:
        return F.greatest(F.least(target, F.coalesce("Off_Inc_Cap", F.lit(1.0))), F.lit(0.0))

    values = {name: F.col(f"bid.{name}") for name in model.features}
    others = model.score(values, [name for name in model.features if name != OFFERED])

    def probability(incentive: Column) -> Column:
        return model.probability(score=model.score(values | {OFFERED: incentive}, [OFFERED], F.col("_others")))

    def gain(incentive: Column) -> Column:
        return F.col("List_Rev_Freight_wkly") * (1 - incentive) - F.col("Marginal_Cost_wkly")

    low, high = F.col("TargetLow_Inc"), F.col("TargetHigh_Inc")
    known = low.isNotNull() & high.isNotNull() & F.col("List_Rev_Freight_wkly").isNotNull()
    known = known & F.col("Marginal_Cost_wkly").isNotNull() & probability(F.lit(0.0)).isNotNull()
    ranged = products.withColumn("_others", others).withColumns(
        {"Target_Low": F.when(known, bounded(F.least(low, high))), "Target_High": F.when(known, bounded(F.greatest(low, high)))}
    )
    low, high = F.col("Target_Low"), F.col("Target_High")
    first = ranged.withColumn("_best", F.when(known, best_between(low, high, probability, gain)))
    near, step = F.col("_best.incentive"), (high - low) / STEPS
    second = first.withColumn(
        "_near",
        F.when(known, best_between(F.greatest(low, near - step), F.least(high, near + step), probability, gain)),
    ).withColumn("_best", F.greatest("_best", "_near"))
    return second.select(
        "BidNumber",
        "Product",
        F.col("_best.incentive").alias("Incentive_Freight"),
        "Target_Low",
        "Target_High",
        F.col("_best.probability").alias("win_probability"),
        F.col("_best.margin").alias("expected_margin"),
    )


def priced_response(prices: DataFrame, group_products: DataFrame, modes: Column) -> DataFrame:
    """The prices as lines for each service group, in the columns that the write-back
    reads. Products without a price give no line."""
    lines = group_products.distinct().join(prices.where("Incentive_Freight is not null"), ["BidNumber", "Product"])
    codes = [F.lit(None).cast("string").alias(code) for code in ACCESSORIAL_CODES]
    prices = ("Incentive_Freight", "Target_Low", "Target_High")
    return lines.select(F.col("BidNumber").alias(BID), GRP, modes.alias("Product_Mode"), *codes, *prices)
