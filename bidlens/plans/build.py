"""Composite builds from the raw bid tables to the master pricing table.

``BidData`` names the raw tables of one source folder; each build below is a
lazy DataFrame plan over them, so Catalyst sees the whole chain (scan to
result) and prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import bids as bid_ops
from bidlens.operators import changes, cleaning, headers, inferred, products, services, win_model
from bidlens.settings import BY_BID, DEFAULT_THRESHOLDS, WEIGHT_BANDS, ZONES, Thresholds, checked_scope
from bidlens.sources.readers import read_table, restrict_to_bids
from bidlens.sources.schemas import BID, GRP

ZONE_MIX_COLUMNS = tuple(f"{band}_lbs_pct" for band, _ in WEIGHT_BANDS) + tuple(f"{z}_pct" for z in ZONES)
PRODUCT_PLACEHOLDERS = ("Off_Net_Rev_wkly", "Overall_Incentive", "Incentive_Freight", "Act_Rev_Wkly", "Act_Vol_Wkly")


class BidData:
    """The raw bid tables and lookups of one folder, optionally narrowed to a
    list (or DataFrame) of bids. Tables are read on first use. ``lookups`` names
    another folder for the lookups, such as for a snapshot, which has none;
    ``prefix`` comes before the names of the bid tables; ``tables`` holds tables that are
    read from elsewhere, such as those of a line store. Maxima and means over "the
    rows" (highest target factor, latest status date, mean freight ratio) are those of
    each bid, or with ``scope="all"`` those of all bids together."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bids=None,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        lookups: str | None = None,
        prefix: str = "",
        scope: str = BY_BID,
        tables: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.bids = bids
        self.lookups = lookups or folder
        self.prefix = prefix
        self.scope = checked_scope(scope)
        self.thresholds = thresholds
        self._tables = {name: restrict_to_bids(df, bids) for name, df in (tables or {}).items()}

    def table(self, name: str) -> DataFrame:
        """The table ``name``, narrowed to the bids. Each table is set up
        once (one file listing), however many stages read it."""
        if name not in self._tables:
            if name in ("service_product", "incentive_cap"):
                df = read_table(self.spark, self.lookups, name)
            else:
                df = restrict_to_bids(read_table(self.spark, self.folder, self.prefix + name), self.bids)
            self._tables[name] = df
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def bid_table(self) -> DataFrame:
        return headers.bid_table(self.table("bid"), self.table("bid_shipper"), self.table("shipper_service"))

    @cached_property
    def service_table(self) -> DataFrame:
        return services.service_table(
            self.table("service_group"), self.table("shipper_service"), self.table("target_price"), scope=self.scope
        )

    @cached_property
    def clean_bids(self) -> DataFrame:
        latest = cleaning.latest_status_dates(self.table("bid"))
        return cleaning.clean_bids(self.bid_table, self.thresholds, latest_status=latest, scope=self.scope)

    @cached_property
    def product_lookup(self) -> DataFrame:
        return cleaning.product_lookup(self.table("service_product"))

    @cached_property
    def clean_services(self) -> DataFrame:
        return cleaning.clean_services(self.service_table, self.table("service_product"), lookup=self.product_lookup)

    @cached_property
    def line_measures(self) -> DataFrame:
        """Measures of every service line, shipper copies included."""
        return products.line_measures(self.clean_services)

    @cached_property
    def weighted_measures(self) -> DataFrame:
        """Measures of one line per service-group row, with ``Line_Copies``
        saying how many service lines it stands for."""
        lines = services.weighted_service_lines(
            self.table("service_group"), self.table("shipper_service"), self.table("target_price"), self.scope
        )
        clean = cleaning.clean_services(lines, self.table("service_product"), lookup=self.product_lookup)
        return products.line_measures(clean, carry=("Competitor", services.LINE_COPIES))

    @cached_property
    def group_products(self) -> DataFrame:
        """(BidNumber, SVC_GRP_NR, Product) per service-group row with a reliable product."""
        rows = self.table("service_group").select(
            F.col(BID).alias("BidNumber"),
            GRP,
            F.col("SVC_TYP_CD").alias("SVM_TYP_CD"),
            "MVM_DRC_CD",
            "SVC_FEA_TYP_CD",
        )
        mapped = cleaning.drop_unmapped_products(
            cleaning.drop_unreliable_products(cleaning.attach_product(rows, self.product_lookup))
        )
        return mapped.select("BidNumber", GRP, "Product")

    @cached_property
    def product_tiers(self) -> DataFrame:
        return products.product_billing_tier_by_group(self.group_products, self.table("shipper_service"))

    @cached_property
    def product_sums(self) -> DataFrame:
        return products.product_sums(self.weighted_measures, weight=services.LINE_COPIES)

    @cached_property
    def product_features(self) -> DataFrame:
        return products.product_features(
            self.weighted_measures, self.thresholds, services.LINE_COPIES, self.product_tiers, self.scope
        )

    @cached_property
    def bid_features(self) -> DataFrame:
        return bid_ops.bid_features(self.clean_bids, self.product_features, self.thresholds)


def product_master(product_features: DataFrame, zone_mix: DataFrame | None = None) -> DataFrame:
    """Product features with the weight-band and zone shares (NULL
    placeholders when no mix is given) and the product placeholders."""
    if zone_mix is None:
        with_mix = product_features.withColumns({c: F.lit(None).cast("double") for c in ZONE_MIX_COLUMNS})
    else:
        with_mix = product_features.join(
            zone_mix.select("BidNumber", "Product", *ZONE_MIX_COLUMNS), on=["BidNumber", "Product"], how="left"
        )
    return with_mix.withColumns({c: F.lit(1) for c in PRODUCT_PLACEHOLDERS})


def impute_prior_incentive_column(master: DataFrame, include_bid: bool = False) -> DataFrame:
    """A missing product prior incentive becomes 0 on conversion bids;
    ``include_bid=True`` fills the bid-level value the same way."""
    conversion = F.col("Bid_Request_Reason_Descr") == "CONVERSION"

    def fill(c: str):
        return F.when(F.col(c).isNull() & conversion, F.lit(0.0)).otherwise(F.col(c))

    filled = {"Prior_Incentive": fill("Prior_Incentive")}
    if include_bid:
        filled["Bid_Prior_Incentive"] = fill("Bid_Prior_Incentive")
    return master.withColumns(filled)


def master_table(data: BidData, with_zone_mix: bool = False) -> DataFrame:
    """The master pricing table: one wide row per (bid, product, bid header
    row) with product features, bid features, placeholders and the prior
    incentive imputation. With ``with_zone_mix`` the weight-band and zone
    shares come from the zone/weight distribution."""
    zone_mix = None
    if with_zone_mix:
        zone_mix = inferred.zone_weight_mix(
            data.table("zone_weight"), data.table("service_group"), data.table("service_product")
        )
    prod = product_master(data.product_features, zone_mix)
    master = bid_ops.products_with_bid_features(data.clean_bids, prod, data.thresholds)
    return impute_prior_incentive_column(master)


def request_reasons(clean_bids: DataFrame) -> DataFrame:
    """One request reason per bid: conversion if any of its rows says so, else
    the smallest."""
    conversion = F.max(F.when(F.col("Request_Reason_Descr") == "CONVERSION", F.lit(1))) == 1
    reason = F.when(conversion, F.lit("CONVERSION")).otherwise(F.min("Request_Reason_Descr"))
    return clean_bids.groupBy("BidNumber").agg(reason.alias("Bid_Request_Reason_Descr"))


def open_bids(clean_bids: DataFrame) -> DataFrame:
    """The bids that are still proposals in all their header rows."""
    is_open = F.bool_and(F.col("Status_Updated").eqNullSafe("P"))
    return clean_bids.groupBy(F.col("BidNumber").alias(BID)).agg(is_open.alias("_open")).where("_open").select(BID)


def bids_with_outcome(data: BidData) -> DataFrame:
    """One row per bid with products: the features of the win model and the outcome."""
    summary = bid_ops.bid_summary(data.product_features, data.thresholds).select("BidNumber", *win_model.WIN_FEATURES)
    return summary.join(win_model.outcomes(data.clean_bids), "BidNumber", "left")


PRICING_COLUMNS = (
    "List_Rev_Wkly",
    "Pct_Product_Rev",
    "Prior_Incentive",
    "Pct_New_Vol",
    "Gross_OR_Ratio",
    "TargetLow_Inc",
    "TargetHigh_Inc",
    "Comp_Incentive",
)


def pricing_rows(data: BidData) -> DataFrame:
    """One row per bid and product with what the pricing of a bid looks at,
    and the cap on the offered incentive."""
    keys = ["BidNumber", "Product"]
    features = data.product_features.join(request_reasons(data.clean_bids), "BidNumber", "left")
    rows = impute_prior_incentive_column(features).select(*keys, *PRICING_COLUMNS)
    caps = inferred.incentive_cap_lookup(data.product_sums, data.table("incentive_cap"))
    return rows.join(caps.select(*keys, "Off_Inc_Cap"), keys, "left")


def comparable_features(data: BidData) -> DataFrame:
    """The bid-level features that two extracts can be compared by. They need
    no shipper accounts, which the previous extract lacks."""
    bids = data.table("bid")
    accounts = bids.select(BID, F.lit(None).cast("int").alias("REG_NR"), F.lit(None).cast("int").alias("DIS_NR"))
    table = headers.bid_table(bids, accounts, data.table("shipper_service"))
    clean = cleaning.clean_bids(table, data.thresholds, latest_status=cleaning.latest_status_dates(bids))
    return changes.comparable_features(clean, data.product_features, data.thresholds)
