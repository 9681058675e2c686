"""Zone/weight mix, incentive caps, accessorial incentives and type conforming.

These stages complete features whose inputs (a distribution table, a band
table, a break table, a type list) exist without a rule in the pricing
process; the rules below are the plain reading of those inputs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType, StringType

from bidlens.functions import nan_to_null, parse_decimal_text, safe_div
from bidlens.operators.cleaning import UNRELIABLE_PRODUCTS
from bidlens.settings import ACCESSORIAL_BREAK_CODES, ACCESSORIAL_BREAKS, WEIGHT_BANDS, ZONES
from bidlens.sources.readers import scan_zone_weight
from bidlens.sources.schemas import BID, GRP

# ---------------------------------------------------------------- zone mix


def group_products(service_group: DataFrame, service_product: DataFrame) -> DataFrame:
    """Distinct products each (bid, group) maps to, reliable products only."""
    lookup = (
        service_product.select(
            F.col("SVM_TYP_CD").alias("SVC_TYP_CD"), "MVM_DRC_CD", "SVC_FEA_TYP_CD", "Product"
        ).distinct()
    )
    mapped = service_group.select(BID, GRP, "SVC_TYP_CD", "MVM_DRC_CD", "SVC_FEA_TYP_CD").join(
        lookup, on=["SVC_TYP_CD", "MVM_DRC_CD", "SVC_FEA_TYP_CD"], how="inner"
    )
    return mapped.filter(~F.col("Product").isin(*UNRELIABLE_PRODUCTS)).select(BID, GRP, "Product").distinct()


def band_conditions(weight: Column) -> list[tuple[str, Column]]:
    """(column name, condition) per weight band; bands are upper-inclusive."""
    out = []
    lower = None
    for name, upper in WEIGHT_BANDS:
        cond = weight.isNotNull()
        if lower is not None:
            cond = cond & (weight > lower)
        if upper is not None:
            cond = cond & (weight <= upper)
        out.append((f"{name}_lbs_pct", cond))
        lower = upper
    return out


def zone_conditions(zone: Column) -> list[tuple[str, Column]]:
    return [(f"{z}_pct", zone == F.lit(z)) for z in ZONES]


def zone_weight_mix(zone_weight: DataFrame, service_group: DataFrame, service_product: DataFrame) -> DataFrame:
    """Share of each (bid, product)'s packages by weight band and by zone.

    The distribution is first reduced to one row per (bid, group) with the
    package sums of every band and zone (a partial aggregate over the
    largest table), then spread to the group's products and summed again.
    """
    zw = scan_zone_weight(zone_weight)
    pkg = nan_to_null("PKGBOL")
    conditions = band_conditions(F.col("WEIGHT")) + zone_conditions(F.col("DEL_ZN_NR"))
    per_group = zw.groupBy(BID, GRP).agg(
        F.sum(pkg).alias("_total"),
        *[F.sum(F.when(cond, pkg)).alias(name) for name, cond in conditions],
    )
    products = group_products(service_group, service_product)
    joined = per_group.join(products, on=[BID, GRP], how="inner")
    names = [name for name, _ in conditions]
    per_product = joined.groupBy(F.col(BID).alias("BidNumber"), "Product").agg(
        F.sum("_total").alias("_total"), *[F.sum(n).alias(n) for n in names]
    )
    return per_product.select(
        "BidNumber",
        "Product",
        *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names],
        "_total",
    ).select(
        "BidNumber",
        "Product",
        *[safe_div(n, "_total").alias(n) for n in names],
    )


# ---------------------------------------------------------------- caps


def incentive_cap_lookup(product_rollup: DataFrame, incentive_cap: DataFrame) -> DataFrame:
    """Cap on the offered incentive per (bid, product) from the band of its
    weekly list revenue: Min ≤ revenue < Max for the same product. Several
    matching bands: the greatest Min wins, ties by smallest row_id.

    The bands are joined on the product, with the range as a condition of the
    join. The pick of the best band reuses the rollup's (bid, product)
    partitioning.
    """
    caps = (
        incentive_cap.select(
            F.col("Product").alias("_cap_product"),
            F.col("Min_List_Rev_Wkly").alias("_min"),
            F.col("Max_List_Rev_Wkly").alias("_max"),
            F.col("row_id").alias("_row_id"),
            F.col("Off_Inc_Cap").alias("_cap"),
        )
    )
    rev = F.col("List_Rev_Wkly")
    cond = (F.col("Product") == F.col("_cap_product")) & (F.col("_min") <= rev) & (rev < F.col("_max"))
    joined = product_rollup.select("BidNumber", "Product", "List_Rev_Wkly").join(caps, on=cond, how="left")
    best = F.min(
        F.when(
            F.col("_row_id").isNotNull(),
            F.struct((-F.col("_min")).alias("neg_min"), F.col("_row_id").alias("row_id"), F.col("_cap").alias("cap")),
        )
    )
    return joined.groupBy("BidNumber", "Product").agg(
        F.first("List_Rev_Wkly").alias("List_Rev_Wkly"), best["cap"].alias("Off_Inc_Cap")
    )


# ---------------------------------------------------------------- accessorials


def accessorial_breaks(spark: SparkSession, rows: Iterable[tuple[str, float, float]] = ACCESSORIAL_BREAKS) -> DataFrame:
    """The accessorial break table (Type, Breaks, Incentive)."""
    return spark.createDataFrame(list(rows), "Type string, Breaks double, Incentive double")


def break_ranges(breaks: DataFrame) -> DataFrame:
    """Turns breaks into half-open ranges [lo, hi) per type, plus a range
    below the first break with incentive 0."""
    w = Window.partitionBy("Type").orderBy("Breaks")
    ranges = breaks.select(
        "Type",
        F.col("Breaks").alias("lo"),
        F.lead("Breaks").over(w).alias("hi"),
        "Breaks",
        "Incentive",
    )
    floors = breaks.groupBy("Type").agg(F.min("Breaks").alias("hi")).select(
        "Type",
        F.lit(None).cast("double").alias("lo"),
        "hi",
        F.lit(None).cast("double").alias("Breaks"),
        F.lit(0.0).alias("Incentive"),
    )
    return ranges.unionByName(floors)


def accessorial_incentive(measures: DataFrame, breaks: DataFrame) -> DataFrame:
    """Incentive per (bid, accessorial type): that of the greatest break at
    or below the bid's measure for the type; 0 below every break; NULL when
    the type has no breaks or the measure is NULL.

    ``measures`` has columns (NVP_BID_NR, Type, measure).
    """
    ranges = (
        break_ranges(breaks).select(
            F.col("Type").alias("_type"), "lo", "hi", F.col("Breaks").alias("Break"), "Incentive"
        )
    )
    m = F.col("measure")
    cond = (
        (F.col("Type") == F.col("_type"))
        & (F.col("lo").isNull() | (F.col("lo") <= m))
        & (F.col("hi").isNull() | (m < F.col("hi")))
    )
    return measures.join(ranges, on=cond, how="left").select(BID, "Type", "measure", "Break", "Incentive")


def accessorial_measures(accessorial: DataFrame, mix: DataFrame, totals: DataFrame) -> DataFrame:
    """Per bid and accessorial code (``Type``): the value that its breaks are
    compared with. Residential lines go by the bid's residential revenue share
    (of ``mix``), delivery-area lines by its weekly ground revenue (of
    ``totals``). Other codes have no measure."""
    per_bid = mix.select("BidNumber", "Dom_GND_Resi_USPS_Pct_Rev").join(
        totals.select("BidNumber", "Mode_GND_ListRev"), "BidNumber"
    )
    code = F.col("ASY_SVC_TYP_CD")
    measure = F.when(code == ACCESSORIAL_BREAK_CODES["RES"], F.col("Dom_GND_Resi_USPS_Pct_Rev")).when(
        code == ACCESSORIAL_BREAK_CODES["GDL"], F.col("Mode_GND_ListRev")
    )
    offered = accessorial.select(F.col(BID).alias("BidNumber"), code).distinct()
    return offered.join(per_bid, "BidNumber", "left").select(
        F.col("BidNumber").alias(BID), code.alias("Type"), measure.alias("measure")
    )


# ---------------------------------------------------------------- types

TYPE_NAMES = {
    "text": StringType(),
    "string": StringType(),
    "double": DoubleType(),
    "float": FloatType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "smallint": ShortType(),
}

# Declared types of the bid view's columns used by the pricing stages.
BID_TYPE_LIST = (
    ("NVP_BID_NR", "text"),
    ("NVP_BID_CGY_TYP_CD", "bigint"),
    ("RequestReason", "double"),
    ("Bid_Crossware_Flag", "int"),
)


def _convert(c: Column, source, target) -> Column:
    if isinstance(source, StringType) and not isinstance(target, StringType):
        number = parse_decimal_text(c)
        if isinstance(target, (LongType, IntegerType, ShortType)):
            return F.when(number == F.floor(number), number.try_cast(target))
        return number.cast(target)
    if source == target:
        return c
    return c.try_cast(target)


def conform_types(df: DataFrame, type_list: Iterable[tuple[str, str]] = BID_TYPE_LIST) -> DataFrame:
    """Casts the listed columns to their declared types and appends listed
    columns that are missing as typed NULLs; other columns pass unchanged.
    Text read as a number must be a plain decimal (outer spaces ignored),
    otherwise it becomes NULL. Conforming twice equals conforming once."""
    declared = {name: TYPE_NAMES[t] for name, t in type_list}
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = [
        _convert(F.col(n), fields[n], declared[n]).alias(n) if n in declared else F.col(n) for n in df.columns
    ]
    cols += [F.lit(None).cast(t).alias(n) for n, t in declared.items() if n not in fields]
    return df.select(*cols)
