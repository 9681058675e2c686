"""Service-line expressions and the service table.

The service table has one row per service-group row and each shipper row
of the same (bid, group), carrying that shipper row's billing tier. Every
join here is keyed on (bid, group), so Spark hash-partitions each input once
on that key and chains the joins without further shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions import nan_to_null
from bidlens.operators.shippers import prior_revenue
from bidlens.operators.targets import collapse_target_prices
from bidlens.settings import BY_BID, FEDEX_CARRIERS, FEDEX_NAME, OTHER_NAME
from bidlens.sources.schemas import BID, GRP


def competitor_name(carrier: str | Column = "CPE_CRR_NR") -> Column:
    """'FedEx' for the FedEx carrier codes, 'Other' for every other code or NULL."""
    c = F.col(carrier) if isinstance(carrier, str) else carrier
    return F.when(c.isin(*FEDEX_CARRIERS), F.lit(FEDEX_NAME)).otherwise(F.lit(OTHER_NAME))


def competitor_net_price(keyed: str | Column = "CPE_SVC_RPP_A", estimate: str | Column = "CPE_ETM_RPP_A") -> Column:
    """The keyed competitor price, or the estimate where nothing was keyed (0).
    A NULL keyed price stays NULL."""
    k = F.col(keyed) if isinstance(keyed, str) else keyed
    e = F.col(estimate) if isinstance(estimate, str) else estimate
    return F.when(k == 0, e).otherwise(k)


SERVICE_TABLE_COLUMNS = (
    "BidNumber",
    "SVC_GRP_NR",
    "MVM_DRC_CD",
    "SVM_TYP_CD",
    "PKG_CHA_TYP_CD",
    "SVC_FEA_TYP_CD",
    "CPE_CRR_NR",
    "True_Density",
    "Competitor",
    "Volume",
    "Prior_Volume",
    "List_Rev_PP",
    "List_Rev_PP_Freight",
    "Marginal_Cost_PP",
    "Fully_Allocated_Cost_PP",
    "Comp_Keyed_Rev_PP",
    "Comp_Est_Rev_PP",
    "Comp_Net_Rev_PP",
    "PriorGrossRevenue",
    "PriorNetRevenue",
    "Target_Nominal_Rev_PP",
    "Target_Low_Rev_PP",
    "Target_High_Rev_PP",
    "Billing_Tier",
)


# Column of the weighted service lines: how many service-table rows a
# service-group row stands for.
LINE_COPIES = "Line_Copies"


def target_columns(target_price: DataFrame, scope: str = BY_BID) -> DataFrame:
    """Target prices in force per (bid, group) under the line-table names."""
    return collapse_target_prices(target_price, scope).select(
        BID,
        GRP,
        F.col("CPE_ETM_RPP_A").alias("Comp_Est_Rev_PP"),
        F.col("SVC_GRP_TRG_PSE_A").alias("Target_Nominal_Rev_PP"),
        F.col("SVC_TRG_LOW_RNG_A").alias("Target_Low_Rev_PP"),
        F.col("SVC_TRG_HI_RNG_A").alias("Target_High_Rev_PP"),
    )


def friendly_line_columns(lines: DataFrame, extra: tuple[Column, ...] = ()) -> DataFrame:
    """The service-group columns of joined lines under friendly names, NaN read as NULL."""
    keyed = nan_to_null("CPE_SVC_RPP_A")
    return lines.select(
        F.col(BID).alias("BidNumber"),
        GRP,
        "MVM_DRC_CD",
        F.col("SVC_TYP_CD").alias("SVM_TYP_CD"),
        "PKG_CHA_TYP_CD",
        "SVC_FEA_TYP_CD",
        "CPE_CRR_NR",
        nan_to_null("CALC_CUBE_PACKAGE_DENSITY").alias("True_Density"),
        competitor_name().alias("Competitor"),
        nan_to_null("BID_UPS_PJT_WVL_QY").alias("Volume"),
        nan_to_null("BID_CUS_PRR_WVL_QY").alias("Prior_Volume"),
        nan_to_null("NVP_BID_FRT_GRR_A").alias("List_Rev_PP"),
        nan_to_null("UPS_PRJ_GRS_RPP_A").alias("List_Rev_PP_Freight"),
        nan_to_null("BID_MRG_CPP_A").alias("Marginal_Cost_PP"),
        nan_to_null("BID_FA_CPP_A").alias("Fully_Allocated_Cost_PP"),
        keyed.alias("Comp_Keyed_Rev_PP"),
        "Comp_Est_Rev_PP",
        competitor_net_price(keyed, F.col("Comp_Est_Rev_PP")).alias("Comp_Net_Rev_PP"),
        "PriorGrossRevenue",
        "PriorNetRevenue",
        "Target_Nominal_Rev_PP",
        "Target_Low_Rev_PP",
        "Target_High_Rev_PP",
        *extra,
    )


def service_table(
    service_group: DataFrame,
    shipper_service: DataFrame,
    target_price: DataFrame,
    fanout: bool = True,
    scope: str = BY_BID,
) -> DataFrame:
    """The service-line table under friendly names.

    With ``fanout=True`` (the default) each shipper row of a group gives its
    own copy of the line, so later sums count a group once per shipper row.
    ``fanout=False`` keeps one line per service-group row with the group's
    most frequent tier instead. ``scope`` is that of the highest target factor.
    """
    prior = prior_revenue(shipper_service).select(BID, GRP, "PriorGrossRevenue", "PriorNetRevenue")
    if fanout:
        tiers = shipper_service.select(BID, GRP, F.col("RA_TRI_NR").alias("Billing_Tier"))
    else:
        tiers = shipper_service.groupBy(BID, GRP).agg(F.mode("RA_TRI_NR", True).alias("Billing_Tier"))
    lines = (
        service_group.join(target_columns(target_price, scope), on=[BID, GRP], how="left")
        .join(prior, on=[BID, GRP], how="left")
        .join(tiers, on=[BID, GRP], how="left")
    )
    return friendly_line_columns(lines, (F.col("Billing_Tier").cast("int").alias("Billing_Tier"),))


def weighted_service_lines(
    service_group: DataFrame, shipper_service: DataFrame, target_price: DataFrame, scope: str = BY_BID
) -> DataFrame:
    """One line per service-group row, standing for its copies in the
    service table: ``Line_Copies`` is the number of shipper rows of its
    group (1 when it has none), and every other column equals the copies'.

    A sum over the service table is the sum of ``Line_Copies × value`` here,
    so the product rollups never build the (service-group row × shipper row)
    pairs. The shipper rows are reduced to one row per group before the
    join, and the group's billing tiers are left to a separate per-tier
    count. The output has no ``Billing_Tier`` column.
    """
    groups = prior_revenue(shipper_service, count_rows=True).select(
        BID, GRP, "PriorGrossRevenue", "PriorNetRevenue", "shipper_rows"
    )
    lines = service_group.join(target_columns(target_price, scope), on=[BID, GRP], how="left").join(
        groups, on=[BID, GRP], how="left"
    )
    copies = F.coalesce(F.col("shipper_rows"), F.lit(1)).cast("bigint").alias(LINE_COPIES)
    return friendly_line_columns(lines, (copies,))
