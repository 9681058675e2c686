"""Bid-level features, aggregated from the product feature rows.

Product rows are already one per (bid, product), so every aggregate here is
a small ``groupBy('BidNumber')`` over at most a dozen rows per bid. The same
aggregates also run as windows over the bid (``with_bid_summary``), which
gives every product row its bid's summary without a second pass over the
products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions import best_by, best_of_named, flag, named_sum_and_presence, safe_div
from bidlens.operators.products import WEEKLY_SUMS, competitor_flag_columns, revenue_ratio_columns
from bidlens.settings import (
    AIR_PRODUCTS,
    COMPETITOR_NAMES,
    DEFAULT_THRESHOLDS,
    GROUND_PRODUCTS,
    INTL_PRODUCTS,
    RESI_USPS_PRODUCTS,
    Thresholds,
)

# Product classes behind each bid-level revenue share.
MIX_CLASSES = (
    ("Dom_GND_Pct_Rev", GROUND_PRODUCTS),
    ("Dom_AIR_Pct_Rev", AIR_PRODUCTS),
    ("Dom_GND_Resi_USPS_Pct_Rev", RESI_USPS_PRODUCTS),
    ("Imp_Exp_Pct_Rev", INTL_PRODUCTS),
    ("AIR_CWT_Pct_Rev", ("Air_CWT",)),
    ("GND_CWT_Pct_Rev", ("GND_CWT",)),
)


def centric_flag_columns(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    return {
        "Dom_GND_Centric_Flag": flag(F.col("Dom_GND_Pct_Rev") > thresholds.ground_centric),
        "Dom_AIR_Centric_Flag": flag(F.col("Dom_AIR_Pct_Rev") > thresholds.air_centric),
        "Dom_GND_Resi_USPS_Centric_Flag": flag(F.col("Dom_GND_Resi_USPS_Pct_Rev") > thresholds.resi_usps_centric),
        "Imp_Exp_Centric_Flag": flag(F.col("Imp_Exp_Pct_Rev") > thresholds.intl_centric),
    }


def bid_rollup(products: DataFrame) -> DataFrame:
    """Per bid: sums of the product weekly measures and the revenue-weighted
    FedEx share Σ(share × revenue) / Σ revenue."""
    return (
        products.groupBy("BidNumber")
        .agg(
            *[F.sum(c).alias(c) for c in WEEKLY_SUMS],
            F.sum(F.col("Pct_FedEx") * F.col("List_Rev_Wkly")).alias("_fedex_rev"),
        )
        .withColumn("Pct_FedEx", safe_div("_fedex_rev", "List_Rev_Wkly"))
        .drop("_fedex_rev")
    )


def class_share_sums(products: DataFrame) -> list[Column]:
    """Aggregates: class revenue (NULL when the class has none) per mix class."""
    p = F.col("Product")
    return [F.sum(F.when(p.isin(*members), F.col("List_Rev_Wkly"))).alias(f"_{name}") for name, members in MIX_CLASSES]


def mix_share_columns() -> dict[str, Column]:
    """Class revenue over bid revenue; a class without revenue gives 0."""
    return {
        name: F.when(F.col(f"_{name}").isNull(), F.lit(0.0)).otherwise(safe_div(f"_{name}", "_bid_rev"))
        for name, _ in MIX_CLASSES
    }


def bid_product_mix(products: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Share of each bid's weekly list revenue by product class, with the
    class-centric flags. Shares are class revenue / bid revenue."""
    mix = products.groupBy("BidNumber").agg(F.sum("List_Rev_Wkly").alias("_bid_rev"), *class_share_sums(products))
    mix = mix.withColumns(mix_share_columns())
    return mix.withColumns(centric_flag_columns(thresholds)).select(
        "BidNumber", *[n for n, _ in MIX_CLASSES], *centric_flag_columns(thresholds).keys()
    )


def bid_concentration(products: DataFrame) -> DataFrame:
    """Herfindahl index of the bid's product revenue shares."""
    return products.groupBy("BidNumber").agg(
        F.sum(F.col("Pct_Product_Rev") * F.col("Pct_Product_Rev")).alias("Product_Concentration")
    )


def bid_major_competitor(products: DataFrame) -> DataFrame:
    """Credits each product's whole revenue to that product's major
    competitor and takes the competitor with the most credited revenue."""
    credited = products.groupBy("BidNumber", "Major_Competitor").agg(F.sum("List_Rev_Wkly").alias("_rev"))
    return credited.groupBy("BidNumber").agg(best_by("Major_Competitor", "_rev").alias("Major_Competitor"))


def request_label(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    share = F.col("Pct_New_Vol")
    return (
        F.when(share > thresholds.conversion_new_volume, F.lit("CONVERSION_Prod"))
        .when(share <= thresholds.retention_new_volume, F.lit("RETENTION_Prod"))
        .otherwise(F.lit("PENETRATION_Prod"))
    )


def bid_revenue_ratios(products: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Prior incentive, new-volume share with its label, cost ratio and
    freight ratio per bid."""
    sums = bid_rollup(products)
    return sums.withColumns(revenue_ratio_columns()).select(
        "BidNumber",
        "Prior_Incentive",
        "Pct_New_Vol",
        "Gross_OR_Ratio",
        "Pct_Rev_Freight",
        request_label(thresholds).alias("Product_ReqReason_Desc"),
    )


def bid_competitor_flags(products: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Flags bids almost entirely against FedEx or mostly against other carriers."""
    share = bid_rollup(products).select("BidNumber", "Pct_FedEx")
    return share.withColumns(competitor_flag_columns(thresholds, as_type="double"))


def keyed_flag_columns(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    keyed = F.col("Comp_Keyed_Rev_wkly")
    estimate = F.col("Comp_Est_Rev_wkly")
    return {
        "Comp_Rev_Keyed_Flag": F.when(
            keyed.isNull() | ((keyed == 0) & (estimate > thresholds.keyed_estimate_floor)), F.lit(0)
        ).otherwise(F.lit(1)),
        "Comp_Rev_Keyed_Higher_Flag": flag(keyed > estimate * thresholds.keyed_higher),
        "Comp_Rev_Keyed_Lower_Flag": flag(keyed < estimate * thresholds.keyed_lower),
        "List_Rev_Wkly_LessThan200": flag(F.col("List_Rev_Wkly") < thresholds.small_bid_revenue),
    }


def keyed_revenue_flags(products: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Whether competitor prices were keyed, keyed against estimated
    competitor revenue, and the small-bid flag."""
    sums = bid_rollup(products)
    flags = keyed_flag_columns(thresholds)
    return sums.withColumns(flags).select("BidNumber", *flags.keys())


# Bid-level summary columns before the header attributes are attached.
BID_SUMMARY_COLUMNS = (
    "BidNumber",
    *WEEKLY_SUMS[:1],
    "List_Rev_Freight_wkly",
    "Pct_FedEx",
    *WEEKLY_SUMS[2:],
    *[n for n, _ in MIX_CLASSES],
    "Product_Concentration",
    "Prior_Incentive",
    "Pct_New_Vol",
    "Product_ReqReason_Desc",
    "Gross_OR_Ratio",
    "Pct_Rev_Freight",
    "Comp_FedEx",
    "Comp_3rdparty",
    "Dom_GND_Centric_Flag",
    "Dom_AIR_Centric_Flag",
    "Dom_GND_Resi_USPS_Centric_Flag",
    "Imp_Exp_Centric_Flag",
    "Major_Competitor",
)


def bid_aggregates() -> dict[str, Column]:
    """Every bid-level aggregate of the product rows: weekly sums, the FedEx
    revenue behind the weighted share, class revenue per mix class, the
    concentration index and the revenue credited to each product winner.
    They are plain aggregates, usable in ``agg`` and as windows alike."""
    p = F.col("Product")
    return {
        **{c: F.sum(c) for c in WEEKLY_SUMS},
        "_fedex_rev": F.sum(F.col("Pct_FedEx") * F.col("List_Rev_Wkly")),
        "_bid_rev": F.sum("List_Rev_Wkly"),
        **{f"_{name}": F.sum(F.when(p.isin(*members), F.col("List_Rev_Wkly"))) for name, members in MIX_CLASSES},
        "Product_Concentration": F.sum(F.col("Pct_Product_Rev") * F.col("Pct_Product_Rev")),
        **named_sum_and_presence("Major_Competitor", "List_Rev_Wkly", COMPETITOR_NAMES, "_credited"),
    }


def finish_bid_summary(aggregated: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Ratios, shares, labels, flags and the major competitor from the
    columns of ``bid_aggregates``."""
    summary = aggregated.withColumn("Pct_FedEx", safe_div("_fedex_rev", "List_Rev_Wkly"))
    summary = summary.withColumns({**mix_share_columns(), **revenue_ratio_columns()})
    return summary.withColumns(
        {
            "Product_ReqReason_Desc": request_label(thresholds),
            **competitor_flag_columns(thresholds),
            **centric_flag_columns(thresholds),
            "Major_Competitor": best_of_named(COMPETITOR_NAMES, "_credited"),
        }
    )


def bid_summary(products: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """All bid-level aggregates of the product rows in one ``groupBy`` pass."""
    aggregated = products.groupBy("BidNumber").agg(*[a.alias(n) for n, a in bid_aggregates().items()])
    return finish_bid_summary(aggregated, thresholds).select(*BID_SUMMARY_COLUMNS)


PRODUCT_ROW = "_product"


def with_bid_summary(products: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Each product row (packed in the struct ``_product``) beside its bid's
    summary columns. The aggregates are windows over the bid, so the product
    rows, already partitioned by bid, are read once and not shuffled again."""
    w = Window.partitionBy("BidNumber")
    product_columns = [c for c in products.columns if c != "BidNumber"]
    packed = products.select(
        "BidNumber",
        F.struct(*product_columns).alias(PRODUCT_ROW),
        *[a.over(w).alias(n) for n, a in bid_aggregates().items()],
    )
    return finish_bid_summary(packed, thresholds).select(PRODUCT_ROW, *BID_SUMMARY_COLUMNS)


def prefix_bid_columns(df: DataFrame, prefix: str = "Bid_", keep: tuple[str, ...] = ("BidNumber",)) -> DataFrame:
    """Prefixes every column but those in ``keep``."""
    return df.toDF(*[c if c in keep else prefix + c for c in df.columns])


BID_PLACEHOLDERS = ("Bid_AE_Hist_Num_Bids", "Bid_Overall_Incentive", "Bid_Incentive_Freight")


def attach_bid_header(
    summary: DataFrame,
    clean_bids: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    keep: tuple[str, ...] = ("BidNumber",),
) -> DataFrame:
    """Left-joins the cleaned header rows to bid summary rows (a bid without
    header keeps one row of NULL attributes), adds the keyed-revenue and
    small-bid flags, prefixes all but the ``keep`` columns with ``Bid_`` and
    adds the three bid placeholders."""
    joined = summary.join(clean_bids, on="BidNumber", how="left")
    joined = joined.withColumns(keyed_flag_columns(thresholds))
    prefixed = prefix_bid_columns(joined, keep=keep)
    return prefixed.withColumns({c: F.lit("1") for c in BID_PLACEHOLDERS})


def bid_features(
    clean_bids: DataFrame, products: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """The bid feature table: one row per bid header row with the bid
    summary, the cleaned header attributes and the flags, all columns but
    BidNumber prefixed ``Bid_``."""
    return attach_bid_header(bid_summary(products, thresholds), clean_bids, thresholds)


def products_with_bid_features(
    clean_bids: DataFrame, products: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Every product row beside every bid feature row of its bid: the same
    rows and values as joining ``products`` to ``bid_features`` on the bid,
    computed in one pass over the products."""
    summary = with_bid_summary(products, thresholds)
    wide = attach_bid_header(summary, clean_bids, thresholds, keep=("BidNumber", PRODUCT_ROW))
    product_columns = [c for c in products.columns if c != "BidNumber"]
    bid_columns = [c for c in wide.columns if c not in ("BidNumber", PRODUCT_ROW)]
    return wide.select("BidNumber", *[F.col(f"{PRODUCT_ROW}.{c}").alias(c) for c in product_columns], *bid_columns)
