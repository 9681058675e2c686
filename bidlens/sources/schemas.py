"""Declared schemas of the raw bid views and the lookups.

Every raw table carries the bid number ``NVP_BID_NR``; most also carry the
service group ``SVC_GRP_NR``. Declaring the schemas (instead of inferring
them) keeps reads stable across sources and lets Spark prune columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BID = "NVP_BID_NR"
GRP = "SVC_GRP_NR"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, I, L = StringType(), DoubleType(), IntegerType(), LongType()

SCHEMAS: dict[str, StructType] = {
    "bid": _schema(
        (BID, S),
        ("NVP_BID_STS_CD", S),
        ("BID_STS_EFF_DT", S),
        ("NVP_BID_PRP_DT", S),
        ("NVP_BID_INI_DT", S),
        ("NVP_BID_CGY_TYP_CD", I),
        ("RequestReason", S),
    ),
    "bid_shipper": _schema((BID, S), ("SHR_AC_NR", S), ("REG_NR", I), ("DIS_NR", I)),
    "service_group": _schema(
        (BID, S),
        (GRP, S),
        ("MVM_DRC_CD", S),
        ("SVC_TYP_CD", S),
        ("PKG_CHA_TYP_CD", S),
        ("SVC_FEA_TYP_CD", S),
        ("CPE_CRR_NR", I),
        ("CALC_CUBE_PACKAGE_DENSITY", D),
        ("BID_UPS_PJT_WVL_QY", D),
        ("BID_CUS_PRR_WVL_QY", D),
        ("NVP_BID_FRT_GRR_A", D),
        ("UPS_PRJ_GRS_RPP_A", D),
        ("BID_MRG_CPP_A", D),
        ("BID_FA_CPP_A", D),
        ("CPE_SVC_RPP_A", D),
    ),
    "ceiling_service": _schema((BID, S), (GRP, S)),
    "shipper_service": _schema(
        (BID, S),
        (GRP, S),
        ("SHR_AC_NR", S),
        ("SHR_PJT_WVL_QY", D),
        ("SHR_PJT_GRS_RPP_A", D),
        ("SHR_PRR_GRS_RVN_A", D),
        ("SHR_PRR_NET_RVN_A", D),
        ("RA_TRI_NR", I),
    ),
    "target_price": _schema(
        (BID, S),
        (GRP, S),
        ("PND_STS_CD", S),
        ("CPE_ETM_RPP_A", D),
        ("SVC_GRP_TRG_PSE_A", D),
        ("SVC_TRG_LOW_RNG_A", D),
        ("SVC_TRG_HI_RNG_A", D),
        ("TRG_PSE_FCR_NR", I),
    ),
    "zone_weight": _schema(
        (BID, S),
        (GRP, S),
        ("SVC_GRP_SUF_NR", S),
        ("DEL_ZN_NR", S),
        ("WGT_MS_UNT_TYP_CD", S),
        ("WGT_CGY_WGY_QY", S),
        ("PKGBOL", D),
    ),
    "incentive_cell": _schema(
        (BID, S),
        (GRP, S),
        ("NCV_DTR_DAT_TYP_CD", S),
        ("RCM_NCV_QY", D),
        ("NCV_MIN_QY", D),
        ("NCV_MAX_QY", D),
    ),
    "accessorial": _schema(
        (BID, S),
        (GRP, S),
        ("MVM_DRC_CD", S),
        ("SVC_FEA_TYP_CD", S),
        ("SVM_TYP_CD", S),
        ("ASY_SVC_TYP_CD", S),
        ("PKG_CHA_TYP_CD", S),
        ("PKG_ACQ_MTH_TYP_CD", S),
    ),
    "response": _schema(
        (BID, S),
        (GRP, S),
        ("Product_Mode", S),
        ("MVM_DRC_CD", S),
        ("SVC_FEA_TYP_CD", S),
        ("SVM_TYP_CD", S),
        ("ASY_SVC_TYP_CD", S),
        ("PKG_CHA_TYP_CD", S),
        ("PKG_ACQ_MTH_TYP_CD", S),
        ("Incentive_Freight", D),
        ("Target_Low", D),
        ("Target_High", D),
    ),
    "service_product": _schema(("Product", S), ("SVM_TYP_CD", S), ("MVM_DRC_CD", S), ("SVC_FEA_TYP_CD", S)),
    "incentive_cap": _schema(
        ("row_id", L),
        ("Product", S),
        ("Min_List_Rev_Wkly", D),
        ("Max_List_Rev_Wkly", D),
        ("Off_Inc_Cap", D),
    ),
}

# The views as the previous extract saw them.
PREVIOUS_TABLES = ("bid", "service_group", "shipper_service", "target_price")
PREVIOUS = "prev_"
SCHEMAS |= {PREVIOUS + name: SCHEMAS[name] for name in PREVIOUS_TABLES}

# The eight views that the extract stage reads for every bid.
EXTRACT_TABLES = (
    "bid",
    "bid_shipper",
    "service_group",
    "ceiling_service",
    "shipper_service",
    "target_price",
    "zone_weight",
    "accessorial",
)

# Codes that identify an accessorial service, shared by response and accessorial.
ACCESSORIAL_CODES = (
    "MVM_DRC_CD",
    "SVC_FEA_TYP_CD",
    "SVM_TYP_CD",
    "ASY_SVC_TYP_CD",
    "PKG_CHA_TYP_CD",
    "PKG_ACQ_MTH_TYP_CD",
)

# Key of the service -> product lookup.
PRODUCT_KEY = ("SVM_TYP_CD", "MVM_DRC_CD", "SVC_FEA_TYP_CD")
