"""Reports on the business as a whole: where bids are won, and where revenue drops out
between the raw extract and the master table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions import nan_to_null, safe_div
from bidlens.operators.cleaning import attach_product
from bidlens.operators.win_model import outcomes
from bidlens.settings import UNRELIABLE_PRODUCTS
from bidlens.sources.schemas import BID, GRP

UNKNOWN, TOTAL = "Not known", "ALL"
RATE_KEYS = ("Proposed_Year", "Region", "Category")


def win_rates(clean_bids: DataFrame, product_revenue: DataFrame) -> DataFrame:
    """Number of bids and share won, by bids and by revenue, for every year, region and
    category that occur together and for all their subtotals, which read 'ALL'. Bids
    without an outcome count as bids only; a bid without revenue adds none."""
    keys = clean_bids.groupBy("BidNumber").agg(
        F.year(F.min("ProposedDate")).cast("string").alias("Proposed_Year"),
        F.min("Region").cast("string").alias("Region"),
        F.min("Category").alias("Category"),
    )
    revenue = product_revenue.groupBy("BidNumber").agg(F.sum("List_Rev_Wkly").alias("revenue"))
    bids = keys.fillna(UNKNOWN, list(RATE_KEYS)).join(outcomes(clean_bids), "BidNumber").join(revenue, "BidNumber", "left")
    won = F.sum(F.when(F.col("won") == 1, F.col("revenue")).otherwise(0.0))
    decided = F.sum(F.when(F.col("won").isNotNull(), F.coalesce("revenue", F.lit(0.0))).otherwise(0.0))
    rates = bids.cube(*RATE_KEYS).agg(
        F.count(F.lit(1)).alias("bids"),
        F.count_if(F.col("won") == 1).alias("won_bids"),
        F.count_if(F.col("won") == 0).alias("lost_bids"),
        F.coalesce(won, F.lit(0.0)).alias("_won"),
        decided.alias("_decided"),
    )
    return rates.fillna(TOTAL, list(RATE_KEYS)).select(
        *RATE_KEYS,
        "bids",
        "won_bids",
        "lost_bids",
        safe_div("won_bids", F.col("won_bids") + F.col("lost_bids")).alias("win_rate"),
        safe_div("_won", "_decided").alias("revenue_win_rate"),
    )


def line_outcome() -> Column:
    product = F.col("Product")
    return (
        F.when(F.col("has_header").isNull(), "no_header")
        .when(product.isNull(), "unmapped")
        .when(product.isin(*UNRELIABLE_PRODUCTS), "unreliable")
        .otherwise("priced")
    )


def line_outcomes(service_group: DataFrame, shipper_service: DataFrame, headers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every service-group row with what became of it, its weekly list revenue and the
    number of times the master table counts it (once for each shipper row of its group)."""
    copies = shipper_service.groupBy(BID, GRP).agg(F.count(F.lit(1)).alias("copies"))
    known = headers.select(F.col("BidNumber").alias(BID)).distinct().withColumn("has_header", F.lit(True))
    lines = attach_product(service_group.withColumnRenamed("SVC_TYP_CD", "SVM_TYP_CD"), lookup)
    lines = lines.join(copies, [BID, GRP], "left").join(known, BID, "left")
    revenue = nan_to_null("NVP_BID_FRT_GRR_A") * nan_to_null("BID_UPS_PJT_WVL_QY")
    return lines.select(
        *[c for c in lines.columns if c not in ("copies", "has_header")],
        line_outcome().alias("outcome"),
        revenue.alias("revenue"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def reconcile_revenue(lines: DataFrame) -> DataFrame:
    """Per bid and outcome of ``line_outcomes``: lines, those without revenue, their
    revenue, and what of it the master table counts."""
    counted = F.when(F.col("outcome") == "priced", F.col("revenue") * F.col("copies")).otherwise(0.0)
    return lines.groupBy(F.col(BID).alias("BidNumber"), "outcome").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("revenue").isNull()).alias("lines_without_revenue"),
        F.sum("revenue").alias("List_Rev_Wkly"),
        F.sum(counted).alias("Master_Rev_Wkly"),
    )
