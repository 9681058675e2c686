"""The bid header table: one row per bid row, with shipper attributes.

Region, district and lead account are per-bid aggregates of the shipper
tables; joining them is an inner join, so bids without shipper rows or
without shipper services drop out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.operators.shippers import lead_account, modal_region_district
from bidlens.settings import CATEGORY_NAMES
from bidlens.sources.schemas import BID


def decode_category(code: str | Column = "NVP_BID_CGY_TYP_CD") -> Column:
    """Category name of the code written as '0' + code: '01' National,
    '02' Major, '03' Key, '04' Small, anything else 'Not known'."""
    c = F.col(code) if isinstance(code, str) else code
    text = F.concat(F.lit("0"), c.cast("string"))
    expr = F.lit("Not known")
    for number, name in sorted(CATEGORY_NAMES.items(), reverse=True):
        expr = F.when(text == F.lit(f"0{number}"), F.lit(name)).otherwise(expr)
    return expr


BID_TABLE_COLUMNS = (
    "BidNumber",
    "Status",
    "StatusDate",
    "ProposedDate",
    "InitiationDate",
    "Category",
    "Region",
    "District",
    "LeadAccount",
    "RequestReason",
)


def bid_table(
    bid: DataFrame,
    bid_shipper: DataFrame,
    shipper_service: DataFrame,
    lead_rule: str = "lowest",
) -> DataFrame:
    """Bid header rows under friendly names with modal region and district,
    lead account and decoded category. Text dates stay text here; cleaning
    parses them. ``RequestReason`` is passed through when the bid view has it."""
    lead = lead_account(shipper_service, lead_rule)
    region = modal_region_district(bid_shipper)
    reason = ["RequestReason"] if "RequestReason" in bid.columns else []
    return (
        bid.join(lead, on=BID, how="inner")
        .join(region, on=BID, how="inner")
        .select(
            F.col(BID).alias("BidNumber"),
            F.col("NVP_BID_STS_CD").alias("Status"),
            F.col("BID_STS_EFF_DT").alias("StatusDate"),
            F.col("NVP_BID_PRP_DT").alias("ProposedDate"),
            F.col("NVP_BID_INI_DT").alias("InitiationDate"),
            decode_category().alias("Category"),
            F.col("Region").cast("int").alias("Region"),
            F.col("District").cast("int").alias("District"),
            "LeadAccount",
            *reason,
        )
    )
