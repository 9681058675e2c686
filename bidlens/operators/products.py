"""Product-level features: one row per (bid, product).

Lines are cleaned service lines with a product. Every product feature is a
``groupBy('BidNumber', 'Product')`` aggregate (partial aggregation first, so
a huge bid is spread over many tasks) followed by expressions on the small
per-product result. Bid-level totals over product rows use windows
partitioned by bid; at that point a bid has only a dozen product rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions import (
    best_by,
    best_of_named,
    flag,
    floor_at_zero,
    named_sum_and_presence,
    nan_to_null,
    safe_div,
    zero_to_cent,
)
from bidlens.operators.cleaning import drop_unmapped_products, lookup_product
from bidlens.operators.services import competitor_name
from bidlens.settings import (
    AIR_PRODUCTS,
    BY_BID,
    COMPETITOR_NAMES,
    DEFAULT_THRESHOLDS,
    GROUND_PRODUCTS,
    INTL_PRODUCTS,
    PRODUCT_MODE,
    UNRELIABLE_PRODUCTS,
    WHOLE,
    Thresholds,
    checked_scope,
)
from bidlens.sources.schemas import BID, GRP

KEYS = ("BidNumber", "Product")

# Weekly measures summed per product, in output order.
WEEKLY_SUMS = (
    "List_Rev_Wkly",
    "List_Rev_Freight_wkly",
    "Marginal_Cost_wkly",
    "Total_Volume_wkly",
    "Total_prior_Volume_wkly",
    "Comp_Net_Rev_wkly",
    "Target_High_Rev_wkly",
    "Target_Low_Rev_wkly",
    "PriorNetRevenue_wkly",
    "PriorGrossRevenue_wkly",
    "Comp_Keyed_Rev_wkly",
    "Comp_Est_Rev_wkly",
)
PRODUCT_SUMS = WEEKLY_SUMS + ("Density_Sum",)


WEEKLY_MEASURE_COLUMNS = (
    "BidNumber",
    "SVC_GRP_NR",
    "Product",
    "List_Rev_Wkly",
    "List_Rev_Freight_wkly",
    "FedEx_Rev_wkly",
    "Marginal_Cost_wkly",
    "Total_Volume_wkly",
    "Total_prior_Volume_wkly",
    "Comp_Net_Rev_wkly",
    "Target_High_Rev_wkly",
    "Target_Low_Rev_wkly",
    "PriorNetRevenue_wkly",
    "PriorGrossRevenue_wkly",
    "Comp_Keyed_Rev_wkly",
    "Comp_Est_Rev_wkly",
    "Density_Sum",
)


def weekly_measures(clean_lines: DataFrame) -> DataFrame:
    """Weekly revenue, cost, volume, target and competitor measures of every
    priced line (a line with a product; shipper copies each count)."""
    return line_measures(clean_lines).select(*WEEKLY_MEASURE_COLUMNS)


def line_measures(clean_lines: DataFrame, carry: tuple[str, ...] = ("Competitor", "Billing_Tier")) -> DataFrame:
    """The weekly measures of each line plus the ``carry`` columns: by
    default the competitor and billing tier, which the winner and tier
    aggregates need; for weighted lines the competitor and ``Line_Copies``."""
    lines = drop_unmapped_products(clean_lines)
    volume = F.col("Volume")
    rev = zero_to_cent(F.col("List_Rev_PP") * volume)
    return lines.select(
        "BidNumber",
        "SVC_GRP_NR",
        "Product",
        rev.alias("List_Rev_Wkly"),
        zero_to_cent(F.col("List_Rev_PP_Freight") * volume).alias("List_Rev_Freight_wkly"),
        F.when(F.col("Competitor") == "FedEx", rev).otherwise(F.lit(0.0)).alias("FedEx_Rev_wkly"),
        (F.col("Marginal_Cost_PP") * volume).alias("Marginal_Cost_wkly"),
        volume.alias("Total_Volume_wkly"),
        F.col("Prior_Volume").alias("Total_prior_Volume_wkly"),
        (F.col("Comp_Net_Rev_PP") * volume).alias("Comp_Net_Rev_wkly"),
        (F.col("Target_High_Rev_PP") * volume).alias("Target_High_Rev_wkly"),
        (F.col("Target_Low_Rev_PP") * volume).alias("Target_Low_Rev_wkly"),
        F.col("PriorNetRevenue").alias("PriorNetRevenue_wkly"),
        F.col("PriorGrossRevenue").alias("PriorGrossRevenue_wkly"),
        (F.col("Comp_Keyed_Rev_PP") * volume).alias("Comp_Keyed_Rev_wkly"),
        (F.col("Comp_Est_Rev_PP") * volume).alias("Comp_Est_Rev_wkly"),
        (F.col("True_Density") * rev).alias("Density_Sum"),
        *carry,
    )


def weighted(c: str | Column, weight: str | None = None) -> Column:
    """A line value counted ``weight`` times (as is without a weight)."""
    x = F.col(c) if isinstance(c, str) else c
    return x if weight is None else x * F.col(weight)


def product_sums(measures: DataFrame, weight: str | None = None) -> DataFrame:
    """Per (bid, product): the weekly sums plus the FedEx revenue used for
    the revenue-weighted FedEx share. One pass over the lines; with
    ``weight`` each line counts that many times."""
    return measures.groupBy(*KEYS).agg(
        *[F.sum(weighted(c, weight)).alias(c) for c in PRODUCT_SUMS],
        F.sum(weighted("FedEx_Rev_wkly", weight)).alias("FedEx_Rev_wkly"),
    )


def product_rollup(measures: DataFrame, weight: str | None = None) -> DataFrame:
    """Sums of the weekly line measures by (bid, product); with ``weight``
    each line counts that many times."""
    return measures.groupBy(*KEYS).agg(*[F.sum(weighted(c, weight)).alias(c) for c in PRODUCT_SUMS])


def product_weighted_means(sums: DataFrame) -> DataFrame:
    """Revenue-weighted FedEx share and package density per product."""
    return sums.select(
        *KEYS,
        safe_div("FedEx_Rev_wkly", "List_Rev_Wkly").alias("Pct_FedEx"),
        safe_div("Density_Sum", "List_Rev_Wkly").alias("True_Density"),
    )


def competitor_revenue(
    measures: DataFrame, keys=KEYS, competitor: str = "Competitor", weight: str | None = None
) -> DataFrame:
    return measures.groupBy(*keys, competitor).agg(F.sum(weighted("List_Rev_Wkly", weight)).alias("_rev"))


def product_major_competitor(measures: DataFrame, weight: str | None = None) -> DataFrame:
    """The competitor with the most weekly list revenue in each (bid, product);
    a NULL sum ranks lowest, ties to the smallest name."""
    per_competitor = competitor_revenue(measures, weight=weight)
    return per_competitor.groupBy(*KEYS).agg(best_by("Competitor", "_rev").alias("Major_Competitor"))


def product_billing_tier(measures: DataFrame) -> DataFrame:
    """The most frequent billing tier among a product's lines (ties to the smallest)."""
    return measures.groupBy(*KEYS).agg(F.mode("Billing_Tier", True).cast("int").alias("Billing_Tier"))


def product_billing_tier_by_group(group_products: DataFrame, shipper_service: DataFrame) -> DataFrame:
    """The most frequent billing tier of each (bid, product) over its service
    lines with their shipper copies, without building the copies.

    ``group_products`` has one row per service-group row (BidNumber,
    SVC_GRP_NR, Product). The shipper rows are first counted per (bid,
    group, tier). Each service-group row then contributes its group's count
    for every tier, which is as many rows as the group has distinct tiers.
    A NULL tier is no candidate; ties go to the smallest tier; a product
    without any tier gets NULL.
    """
    tier_counts = (
        shipper_service.filter(F.col("RA_TRI_NR").isNotNull())
        .groupBy(F.col(BID).alias("BidNumber"), GRP, F.col("RA_TRI_NR").cast("int").alias("Billing_Tier"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_tier = (
        group_products.join(tier_counts, on=["BidNumber", GRP], how="left")
        .groupBy(*KEYS, "Billing_Tier")
        .agg(F.sum("_rows").alias("_rows"))
    )
    return per_tier.groupBy(*KEYS).agg(best_by("Billing_Tier", "_rows").alias("Billing_Tier"))


def class_revenue(products: Column, classes: tuple[str, ...], rev: str = "List_Rev_Wkly") -> Column:
    return F.when(products.isin(*classes), F.col(rev)).otherwise(F.lit(0.0))


def mode_revenue_totals(sums: DataFrame) -> DataFrame:
    """Per bid: weekly list revenue of the ground, air and international
    classes (0 when a class has none) and overall."""
    p = F.col("Product")
    return sums.groupBy("BidNumber").agg(
        F.coalesce(F.sum(class_revenue(p, GROUND_PRODUCTS)), F.lit(0.0)).alias("Mode_GND_ListRev"),
        F.coalesce(F.sum(class_revenue(p, AIR_PRODUCTS)), F.lit(0.0)).alias("Mode_Air_ListRev"),
        F.coalesce(F.sum(class_revenue(p, INTL_PRODUCTS)), F.lit(0.0)).alias("Mode_Imp_Exp_ListRev"),
        F.sum("List_Rev_Wkly").alias("Bid_List_Rev_Wkly"),
    )


def _bid_window() -> Window:
    return Window.partitionBy("BidNumber")


def with_bid_totals(sums: DataFrame) -> DataFrame:
    """Adds the class totals and the bid total to each product row, as
    windows over the bid's product rows."""
    p = F.col("Product")
    w = _bid_window()
    return sums.withColumns(
        {
            "Mode_GND_ListRev": F.coalesce(F.sum(class_revenue(p, GROUND_PRODUCTS)).over(w), F.lit(0.0)),
            "Mode_Air_ListRev": F.coalesce(F.sum(class_revenue(p, AIR_PRODUCTS)).over(w), F.lit(0.0)),
            "Mode_Imp_Exp_ListRev": F.coalesce(F.sum(class_revenue(p, INTL_PRODUCTS)).over(w), F.lit(0.0)),
            "Bid_List_Rev_Wkly": F.sum("List_Rev_Wkly").over(w),
        }
    )


def revenue_share() -> Column:
    return safe_div("List_Rev_Wkly", "Bid_List_Rev_Wkly")


def mode_weight() -> Column:
    """Product revenue over its class total; every product outside the ground
    and air classes is divided by the international total."""
    p = F.col("Product")
    return (
        F.when(p.isin(*GROUND_PRODUCTS), safe_div("List_Rev_Wkly", "Mode_GND_ListRev"))
        .when(p.isin(*AIR_PRODUCTS), safe_div("List_Rev_Wkly", "Mode_Air_ListRev"))
        .otherwise(safe_div("List_Rev_Wkly", "Mode_Imp_Exp_ListRev"))
    )


def product_mode(product: str | Column = "Product") -> Column:
    p = F.col(product) if isinstance(product, str) else product
    expr = F.lit("Unknown")
    for name, mode in PRODUCT_MODE.items():
        expr = F.when(p == F.lit(name), F.lit(mode)).otherwise(expr)
    return expr


def bid_product_key() -> Column:
    return F.concat(F.col("BidNumber"), F.lit("_"), F.col("Product"))


def new_volume_share(prior_volume: str | Column, volume: str | Column) -> Column:
    """max(1 − prior / volume, 0); for zero volume 0 when the prior volume is
    positive and NULL otherwise; NULL inputs give NULL."""
    pv = F.col(prior_volume) if isinstance(prior_volume, str) else prior_volume
    v = F.col(volume) if isinstance(volume, str) else volume
    return F.when(v == 0, F.when(pv > 0, F.lit(0.0))).otherwise(floor_at_zero(F.lit(1.0) - pv / v))


def revenue_ratio_columns() -> dict[str, Column]:
    """Prior incentive, new-volume share, cost ratio and freight ratio from
    weekly sums; the same formulas serve products and bids."""
    return {
        "Prior_Incentive": F.lit(1.0) - safe_div("PriorNetRevenue_wkly", "PriorGrossRevenue_wkly"),
        "Pct_New_Vol": new_volume_share("Total_prior_Volume_wkly", "Total_Volume_wkly"),
        "Gross_OR_Ratio": safe_div("Marginal_Cost_wkly", "List_Rev_Wkly"),
        "Pct_Rev_Freight": safe_div("List_Rev_Freight_wkly", "List_Rev_Wkly"),
    }


def target_incentive_columns() -> dict[str, Column]:
    high = F.lit(1.0) - safe_div("Target_High_Rev_wkly", "List_Rev_Freight_wkly")
    return {
        "TargetHigh_Inc": high,
        "TargetLow_Inc": F.lit(1.0) - safe_div("Target_Low_Rev_wkly", "List_Rev_Freight_wkly"),
        "Target_High_Incentive": high,
    }


def competitor_flag_columns(thresholds: Thresholds = DEFAULT_THRESHOLDS, as_type: str = "int") -> dict[str, Column]:
    share = F.col("Pct_FedEx")
    return {
        "Comp_FedEx": flag(share > thresholds.fedex_dominant).cast(as_type),
        "Comp_3rdparty": flag(share < thresholds.third_party_dominant).cast(as_type),
    }


def competitor_incentive_columns() -> dict[str, Column]:
    keyed_flag = flag(F.col("Comp_Keyed_Rev_wkly") > 0)
    return {
        "Comp_Incentive": floor_at_zero(F.lit(1.0) - safe_div("Comp_Net_Rev_wkly", "List_Rev_Freight_wkly")),
        "Comp_AE_Keyed_Flag": keyed_flag,
        "Comp_AE_Keyed_Incentive": F.when(
            keyed_flag == 1, floor_at_zero(F.lit(1.0) - safe_div("Comp_Keyed_Rev_wkly", "List_Rev_Freight_wkly"))
        ),
    }


# Column order of the product feature table.
PRODUCT_FEATURE_COLUMNS = (
    "BidNumber",
    "Product",
    "List_Rev_Wkly",
    "List_Rev_Freight_wkly",
    "Pct_FedEx",
    "Marginal_Cost_wkly",
    "Total_Volume_wkly",
    "Total_prior_Volume_wkly",
    "Comp_Net_Rev_wkly",
    "Target_High_Rev_wkly",
    "Target_Low_Rev_wkly",
    "PriorNetRevenue_wkly",
    "PriorGrossRevenue_wkly",
    "Comp_Keyed_Rev_wkly",
    "Comp_Est_Rev_wkly",
    "Density_Sum",
    "TargetHigh_Inc",
    "TargetLow_Inc",
    "Prior_Incentive",
    "Pct_New_Vol",
    "Gross_OR_Ratio",
    "Pct_Rev_Freight",
    "Pct_Rev_Freight_Centered",
    "Target_High_Incentive",
    "True_Density",
    "Comp_FedEx",
    "Comp_3rdparty",
    "Comp_Incentive",
    "Comp_AE_Keyed_Flag",
    "Comp_AE_Keyed_Incentive",
    "Major_Competitor",
    "Billing_Tier",
    "Mode_GND_ListRev",
    "Mode_Air_ListRev",
    "Mode_Imp_Exp_ListRev",
    "Pct_Product_Rev",
    "Mode_Weight",
    "Product_Mode",
    "BidNumberProduct",
)


def product_line_aggregates(weight: str | None = None, with_tier: bool = True) -> dict[str, Column]:
    """Every per-(bid, product) aggregate of the lines, for one ``groupBy``:
    the weekly sums, the FedEx revenue, the revenue of each competitor name
    (for the winner) and, ``with_tier``, the most frequent billing tier.
    All of them merge partial results, so Spark combines them map-side
    before the shuffle. With ``weight`` each line counts that many times."""
    tier = {"Billing_Tier": F.mode("Billing_Tier", True).cast("int")} if with_tier else {}
    return {
        **{c: F.sum(weighted(c, weight)) for c in PRODUCT_SUMS},
        "FedEx_Rev_wkly": F.sum(weighted("FedEx_Rev_wkly", weight)),
        **named_sum_and_presence(
            "Competitor", weighted("List_Rev_Wkly", weight), COMPETITOR_NAMES, "_competitor"
        ),
        **tier,
    }


def product_features(
    measures: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    weight: str | None = None,
    tiers: DataFrame | None = None,
    scope: str = BY_BID,
) -> DataFrame:
    """The product feature table: one row per (bid, product) with weekly
    sums, ratios, flags, shares, winners and class labels.

    ``measures`` are line measures (``line_measures``), read once and
    aggregated in a single ``groupBy``: sums, and the competitor winner over
    the known competitor names, together. Only partial aggregates cross the
    shuffle. For weighted lines, ``weight`` names the copy count and
    ``tiers`` gives the tier per (bid, product), from
    ``product_billing_tier_by_group``. Otherwise the tier mode is taken from
    the lines in the same aggregate. The bid-level columns that follow are
    windows over a bid's few product rows. With ``scope="all"`` the freight
    ratio is centred on the mean over all bids instead of the bid's own.
    """
    aggregates = product_line_aggregates(weight, with_tier=tiers is None)
    products = measures.groupBy(*KEYS).agg(*[a.alias(n) for n, a in aggregates.items()])
    if tiers is not None:
        products = products.join(tiers.select(*KEYS, "Billing_Tier"), on=list(KEYS), how="left")
    products = products.withColumn("Major_Competitor", best_of_named(COMPETITOR_NAMES, "_competitor"))
    w = _bid_window()
    products = products.withColumns(
        {
            "Pct_FedEx": safe_div("FedEx_Rev_wkly", "List_Rev_Wkly"),
            "True_Density": safe_div("Density_Sum", "List_Rev_Wkly"),
            **target_incentive_columns(),
            **revenue_ratio_columns(),
        }
    )
    center = F.avg("Pct_Rev_Freight")
    if checked_scope(scope) == WHOLE:
        products = products.crossJoin(F.broadcast(products.agg(center.alias("_center"))))
        center = F.col("_center")
    else:
        center = center.over(w)
    products = products.withColumn("Pct_Rev_Freight_Centered", F.col("Pct_Rev_Freight") - center)
    products = products.withColumns({**competitor_flag_columns(thresholds), **competitor_incentive_columns()})
    products = with_bid_totals(products).withColumns(
        {
            "Pct_Product_Rev": revenue_share(),
            "Mode_Weight": mode_weight(),
            "Product_Mode": product_mode(),
            "BidNumberProduct": bid_product_key(),
        }
    )
    return products.select(*PRODUCT_FEATURE_COLUMNS)


def product_revenue_competitor(service_group: DataFrame, service_product: DataFrame) -> DataFrame:
    """Weekly list revenue, its share of the bid and the main competitor per
    (bid, product), from service-group rows without shipper copies.

    Only lines with a reliable product count. The competitor revenue is
    aggregated per (bid, product, competitor) and the winner picked per
    (bid, product); the share is a window over the bid's few product rows.
    """
    lines = service_group.select(
        F.col("NVP_BID_NR").alias("BidNumber"),
        F.col("SVC_TYP_CD").alias("SVM_TYP_CD"),
        "MVM_DRC_CD",
        "SVC_FEA_TYP_CD",
        zero_to_cent(nan_to_null("NVP_BID_FRT_GRR_A") * nan_to_null("BID_UPS_PJT_WVL_QY")).alias("List_Rev_Wkly"),
        competitor_name().alias("Competitor"),
    )
    lines = lookup_product(lines, service_product)
    lines = lines.filter(F.col("Product").isNotNull() & ~F.col("Product").isin(*UNRELIABLE_PRODUCTS))
    per_competitor = competitor_revenue(lines)
    per_product = per_competitor.groupBy(*KEYS).agg(
        F.sum("_rev").alias("List_Rev_Wkly"), best_by("Competitor", "_rev").alias("Major_Competitor")
    )
    return per_product.select(
        *KEYS,
        "List_Rev_Wkly",
        safe_div("List_Rev_Wkly", F.sum("List_Rev_Wkly").over(_bid_window())).alias("Pct_Product_Rev"),
        "Major_Competitor",
    )
