"""The numeric input of the pricing model: one row per bid and product with every
product, bid and package-mix feature, averages in place of missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from bidlens.functions import nan_to_null
from bidlens.operators import bids as bid_ops
from bidlens.operators import inferred
from bidlens.operators.bids import PRODUCT_ROW
from bidlens.plans.build import ZONE_MIX_COLUMNS, BidData, impute_prior_incentive_column, request_reasons

KEYS = ("BidNumber", "Product")

#: Numbers of the product feature table that repeat bid-level values.
LEFT_OUT = ("Pct_Rev_Freight_Centered", "Mode_GND_ListRev", "Mode_Air_ListRev", "Mode_Imp_Exp_ListRev")


def doubles(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]


def wide_features(data: BidData) -> DataFrame:
    """One row per bid and product, one column per feature, missing values NULL."""
    products = data.product_features
    names = [c for c in doubles(products) if c not in LEFT_OUT]
    with_bid = bid_ops.with_bid_summary(products, data.thresholds)
    bid_names = [c for c in doubles(with_bid)]
    wide = with_bid.select(
        "BidNumber",
        *[F.col(f"{PRODUCT_ROW}.{c}").alias(c) for c in ("Product", *names)],
        *[F.col(c).alias(f"Bid_{c}") for c in bid_names],
    )
    wide = impute_prior_incentive_column(wide.join(request_reasons(data.clean_bids), "BidNumber", "left"))
    mix = inferred.zone_weight_mix(data.table("zone_weight"), data.table("service_group"), data.table("service_product"))
    features = [*names, *[f"Bid_{c}" for c in bid_names], *ZONE_MIX_COLUMNS]
    return wide.join(mix, list(KEYS), "left").select(*KEYS, *[nan_to_null(F.col(f"`{c}`")).alias(c) for c in features])


def feature_averages(wide: DataFrame) -> dict[str, float | None]:
    """The mean of each feature over the rows that have it: one number a feature."""
    return wide.agg(*[F.avg(f"`{c}`").alias(c) for c in wide.columns if c not in KEYS]).first().asDict()


def fill_with_averages(wide: DataFrame, averages: dict[str, float | None]) -> DataFrame:
    return wide.fillna({name: mean for name, mean in averages.items() if mean is not None})


def long_features(wide: DataFrame, averages: dict[str, float | None]) -> DataFrame:
    """(BidNumber, Product, feature, value, filled): one row per feature, from the
    table with gaps. ``filled`` marks the averages."""
    each = []
    for name, mean in averages.items():
        value, average = F.col(f"`{name}`"), F.lit(mean).cast("double")
        filled = value.isNull() & F.lit(mean is not None)
        each.append(F.struct(F.lit(name).alias("feature"), F.coalesce(value, average).alias("value"), filled.alias("filled")))
    return wide.select(*KEYS, F.inline(F.array(*each)))
