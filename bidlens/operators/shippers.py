"""Aggregates over shipper rows: account revenue, prior revenue, modal
region/district/tier and the lead account.

All of them are plain ``groupBy`` aggregates, which Spark runs as a partial
(map-side) aggregate followed by a final one, so a bid with a very large
share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions import best_by, nan_to_null
from bidlens.settings import WEEKS_PER_QUARTER
from bidlens.sources.schemas import BID, GRP

ACCOUNT = "SHR_AC_NR"


def shipper_list_revenue(shipper_service: DataFrame) -> DataFrame:
    """Per (bid, account): LIST_REV = Σ projected volume × gross revenue per piece.
    Rows with a missing factor add nothing; NULL when no row has both."""
    rev = nan_to_null("SHR_PJT_WVL_QY") * nan_to_null("SHR_PJT_GRS_RPP_A")
    return shipper_service.groupBy(BID, ACCOUNT).agg(F.sum(rev).alias("LIST_REV"))


def prior_revenue(shipper_service: DataFrame, count_rows: bool = False) -> DataFrame:
    """Per (bid, group): quarterly prior gross and net revenue and their
    weekly values. ``count_rows=True`` adds ``shipper_rows``, the number of
    shipper rows of the group, from the same aggregate."""
    qty = nan_to_null("SHR_PJT_WVL_QY")
    counted = [F.count(F.lit(1)).alias("shipper_rows")] if count_rows else []
    return (
        shipper_service.groupBy(BID, GRP)
        .agg(
            F.sum(qty * nan_to_null("SHR_PRR_GRS_RVN_A")).alias("PRIOR_GRS_REV"),
            F.sum(qty * nan_to_null("SHR_PRR_NET_RVN_A")).alias("PRIOR_NET_REV"),
            *counted,
        )
        .withColumns(
            {
                "PriorGrossRevenue": F.col("PRIOR_GRS_REV") / F.lit(float(WEEKS_PER_QUARTER)),
                "PriorNetRevenue": F.col("PRIOR_NET_REV") / F.lit(float(WEEKS_PER_QUARTER)),
            }
        )
    )


def modal_region_district(bid_shipper: DataFrame) -> DataFrame:
    """Per bid: the most frequent region and, independently, the most frequent
    district. Every row counts (repeats too); NULLs are not candidates;
    ties go to the smallest value."""
    return bid_shipper.groupBy(BID).agg(
        F.mode("REG_NR", True).alias("Region"),
        F.mode("DIS_NR", True).alias("District"),
    )


def lead_account_lowest(shipper_service: DataFrame) -> DataFrame:
    """Per bid: the smallest account number among its shipper rows."""
    return shipper_service.groupBy(BID).agg(F.min(ACCOUNT).alias("LeadAccount"))


def lead_account_by_revenue(shipper_service: DataFrame) -> DataFrame:
    """Per bid: the account with the greatest projected list revenue; NULL
    revenue ranks lowest, ties go to the smallest account number."""
    revenue = shipper_list_revenue(shipper_service)
    best = revenue.groupBy(BID).agg(
        F.min(
            F.struct(
                F.col("LIST_REV").isNull().alias("missing"),
                (-F.col("LIST_REV")).alias("neg"),
                F.col(ACCOUNT).alias("account"),
                F.col("LIST_REV").alias("rev"),
            )
        ).alias("best")
    )
    return best.select(BID, F.col("best.account").alias("LeadAccount"), F.col("best.rev").alias("LIST_REV"))


def lead_account(shipper_service: DataFrame, rule: str = "lowest") -> DataFrame:
    """Lead account per bid: ``'lowest'`` takes the smallest account number,
    ``'revenue'`` the account with the most projected list revenue."""
    if rule == "lowest":
        return lead_account_lowest(shipper_service)
    if rule == "revenue":
        return lead_account_by_revenue(shipper_service).select(BID, "LeadAccount")
    raise ValueError(f"unknown lead-account rule {rule!r}")


def rank_accounts_by_revenue(revenue: DataFrame) -> DataFrame:
    """Adds ``rank_in_bid``: accounts of a bid ordered by LIST_REV descending
    (NULL last), ties by account number."""
    w = Window.partitionBy(BID).orderBy(F.col("LIST_REV").desc_nulls_last(), F.col(ACCOUNT).asc())
    return revenue.withColumn("rank_in_bid", F.row_number().over(w))


def top_accounts(shipper_service: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` accounts with the highest projected list revenue per bid.

    The rank filter lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most ``n`` rows per bid.
    """
    ranked = rank_accounts_by_revenue(shipper_list_revenue(shipper_service))
    return ranked.filter(F.col("rank_in_bid") <= n).select(BID, "rank_in_bid", ACCOUNT, "LIST_REV")


def modal_billing_tier(service_group: DataFrame, shipper_service: DataFrame) -> DataFrame:
    """One billing tier per service group without multiplying lines: the most
    frequent tier among its shipper rows (ties to the smallest), with the
    number of shipper rows behind it."""
    groups = service_group.select(BID, GRP).distinct()
    tiers = shipper_service.groupBy(BID, GRP).agg(
        F.count(F.lit(1)).alias("shipper_rows"),
        F.mode("RA_TRI_NR", True).alias("Billing_Tier"),
    )
    return groups.join(tiers, on=[BID, GRP], how="left").select(
        BID,
        GRP,
        F.coalesce(F.col("shipper_rows"), F.lit(0)).cast("bigint").alias("shipper_rows"),
        F.col("Billing_Tier").cast("int").alias("Billing_Tier"),
    )


__all__ = [
    "best_by",
    "lead_account",
    "lead_account_by_revenue",
    "lead_account_lowest",
    "modal_billing_tier",
    "modal_region_district",
    "prior_revenue",
    "rank_accounts_by_revenue",
    "shipper_list_revenue",
    "top_accounts",
]
