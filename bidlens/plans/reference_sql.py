"""Reference SQL (DuckDB dialect) for the named jobs.

Each constant states, independently of the DataFrame code, what one job
returns when the raw tables are registered as views under their own names.
The test suite runs both and compares them; the SQL is written for clarity,
not speed. ``nn(x)`` spells out the rule that NaN counts as a missing value.
"""

from __future__ import annotations

from bidlens.settings import ACCESSORIAL_BREAKS


def nn(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def div(n: str, d: str) -> str:
    return f"(({n}) / nullif({d}, 0))"


def floor0(x: str) -> str:
    return f"(CASE WHEN ({x}) < 0 THEN 0.0 ELSE ({x}) END)"


def flag(test: str) -> str:
    return f"(CASE WHEN {test} THEN 1 ELSE 0 END)"


SHIPPER_LIST_REVENUE = f"""
SELECT NVP_BID_NR, SHR_AC_NR, sum({nn('SHR_PJT_WVL_QY')} * {nn('SHR_PJT_GRS_RPP_A')}) AS LIST_REV
FROM shipper_service GROUP BY NVP_BID_NR, SHR_AC_NR
"""

PRIOR_REVENUE = f"""
WITH p AS (
  SELECT NVP_BID_NR, SVC_GRP_NR,
         sum({nn('SHR_PJT_WVL_QY')} * {nn('SHR_PRR_GRS_RVN_A')}) AS PRIOR_GRS_REV,
         sum({nn('SHR_PJT_WVL_QY')} * {nn('SHR_PRR_NET_RVN_A')}) AS PRIOR_NET_REV
  FROM shipper_service GROUP BY NVP_BID_NR, SVC_GRP_NR)
SELECT NVP_BID_NR, SVC_GRP_NR, PRIOR_GRS_REV, PRIOR_NET_REV,
       PRIOR_GRS_REV / 13.0 AS PriorGrossRevenue, PRIOR_NET_REV / 13.0 AS PriorNetRevenue
FROM p
"""

MODAL_REGION_DISTRICT = """
WITH r AS (
  SELECT NVP_BID_NR, REG_NR, row_number() OVER (PARTITION BY NVP_BID_NR ORDER BY count(*) DESC, REG_NR) AS k
  FROM bid_shipper WHERE REG_NR IS NOT NULL GROUP BY NVP_BID_NR, REG_NR),
d AS (
  SELECT NVP_BID_NR, DIS_NR, row_number() OVER (PARTITION BY NVP_BID_NR ORDER BY count(*) DESC, DIS_NR) AS k
  FROM bid_shipper WHERE DIS_NR IS NOT NULL GROUP BY NVP_BID_NR, DIS_NR),
b AS (SELECT DISTINCT NVP_BID_NR FROM bid_shipper)
SELECT b.NVP_BID_NR, CAST(r.REG_NR AS INTEGER) AS Region, CAST(d.DIS_NR AS INTEGER) AS District
FROM b LEFT JOIN r ON r.NVP_BID_NR = b.NVP_BID_NR AND r.k = 1
       LEFT JOIN d ON d.NVP_BID_NR = b.NVP_BID_NR AND d.k = 1
"""

LEAD_ACCOUNT_BY_REVENUE = f"""
WITH rev AS ({SHIPPER_LIST_REVENUE}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY NVP_BID_NR ORDER BY LIST_REV DESC NULLS LAST, SHR_AC_NR) AS k FROM rev)
SELECT NVP_BID_NR, SHR_AC_NR AS LeadAccount, LIST_REV FROM ranked WHERE k = 1
"""

TOP_ACCOUNTS = f"""
WITH rev AS ({SHIPPER_LIST_REVENUE}),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY NVP_BID_NR ORDER BY LIST_REV DESC NULLS LAST, SHR_AC_NR) AS INTEGER)
         AS rank_in_bid FROM rev)
SELECT NVP_BID_NR, rank_in_bid, SHR_AC_NR, LIST_REV FROM ranked WHERE rank_in_bid <= 5
"""

MODAL_BILLING_TIER = """
WITH g AS (SELECT DISTINCT NVP_BID_NR, SVC_GRP_NR FROM service_group),
n AS (SELECT NVP_BID_NR, SVC_GRP_NR, count(*) AS shipper_rows FROM shipper_service GROUP BY 1, 2),
t AS (
  SELECT NVP_BID_NR, SVC_GRP_NR, RA_TRI_NR,
         row_number() OVER (PARTITION BY NVP_BID_NR, SVC_GRP_NR ORDER BY count(*) DESC, RA_TRI_NR) AS k
  FROM shipper_service WHERE RA_TRI_NR IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.NVP_BID_NR, g.SVC_GRP_NR, coalesce(n.shipper_rows, 0) AS shipper_rows,
       CAST(t.RA_TRI_NR AS INTEGER) AS Billing_Tier
FROM g LEFT JOIN n ON n.NVP_BID_NR = g.NVP_BID_NR AND n.SVC_GRP_NR = g.SVC_GRP_NR
       LEFT JOIN t ON t.NVP_BID_NR = g.NVP_BID_NR AND t.SVC_GRP_NR = g.SVC_GRP_NR AND t.k = 1
"""

COLLAPSE_TARGET_PRICES = f"""
WITH m AS (SELECT NVP_BID_NR, max(TRG_PSE_FCR_NR) AS mf FROM target_price GROUP BY 1)
SELECT t.NVP_BID_NR, t.SVC_GRP_NR, max(t.PND_STS_CD) AS PND_STS_CD,
       max({nn('t.CPE_ETM_RPP_A')}) AS CPE_ETM_RPP_A, max({nn('t.SVC_GRP_TRG_PSE_A')}) AS SVC_GRP_TRG_PSE_A,
       max({nn('t.SVC_TRG_LOW_RNG_A')}) AS SVC_TRG_LOW_RNG_A, max({nn('t.SVC_TRG_HI_RNG_A')}) AS SVC_TRG_HI_RNG_A,
       CAST(max(t.TRG_PSE_FCR_NR) AS INTEGER) AS TRG_PSE_FCR_NR
FROM target_price t JOIN m ON t.NVP_BID_NR = m.NVP_BID_NR AND t.TRG_PSE_FCR_NR = m.mf
GROUP BY t.NVP_BID_NR, t.SVC_GRP_NR
"""

BID_TABLE = f"""
WITH lead AS (SELECT NVP_BID_NR, min(SHR_AC_NR) AS LeadAccount FROM shipper_service GROUP BY 1),
reg AS ({MODAL_REGION_DISTRICT})
SELECT b.NVP_BID_NR AS BidNumber, b.NVP_BID_STS_CD AS Status, b.BID_STS_EFF_DT AS StatusDate,
       b.NVP_BID_PRP_DT AS ProposedDate, b.NVP_BID_INI_DT AS InitiationDate,
       CASE b.NVP_BID_CGY_TYP_CD WHEN 1 THEN 'National' WHEN 2 THEN 'Major' WHEN 3 THEN 'Key'
            WHEN 4 THEN 'Small' ELSE 'Not known' END AS Category,
       reg.Region, reg.District, lead.LeadAccount, b.RequestReason
FROM bid b JOIN lead ON lead.NVP_BID_NR = b.NVP_BID_NR JOIN reg ON reg.NVP_BID_NR = b.NVP_BID_NR
"""


def _ts(c: str) -> str:
    t = f"trim({c})"
    return (
        "(CASE WHEN CAST(x AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN x END)".replace(
            "x",
            f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
            f" THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')"
            f" WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
            f" THEN try_strptime({t}, '%Y-%m-%d') END)",
        )
    )


def _days(a: str, b: str) -> str:
    return f"CAST(floor((epoch({b}) - epoch({a})) / 86400) AS BIGINT)"


def _win(s: str) -> str:
    return f"(CASE WHEN {s} IN ('A', 'C', 'O') THEN '1' WHEN {s} = 'R' THEN '0' ELSE 'Unclassified' END)"


CLEAN_BIDS = f"""
WITH t AS ({BID_TABLE}),
p AS (
  SELECT BidNumber, Status, {_ts('StatusDate')} AS StatusDate, {_ts('ProposedDate')} AS ProposedDate,
         {_ts('InitiationDate')} AS InitiationDate, Category, Region, District, RequestReason, LeadAccount,
         CASE WHEN regexp_full_match(trim(RequestReason), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(trim(RequestReason) AS DOUBLE) END AS reason_number
  FROM t),
l AS (SELECT *, {_days('ProposedDate', 'max(StatusDate) OVER (PARTITION BY BidNumber)')} AS Proposed_Lag FROM p),
u AS (SELECT *, CASE WHEN Status = 'P' AND Proposed_Lag > 90 THEN 'R' ELSE Status END AS Status_Updated FROM l)
SELECT BidNumber, Status, StatusDate, ProposedDate, InitiationDate, Category, Region, District, RequestReason,
       LeadAccount, Proposed_Lag, Status_Updated, CASE WHEN Status = 'P' THEN 1 ELSE 0 END AS ProposalBid_Flag,
       {_win('Status')} AS Win_Flag, {_win('Status_Updated')} AS Win_Flag_Updated,
       CASE reason_number WHEN 1 THEN 'RETENTION' WHEN 2 THEN 'PENETRATION' WHEN 3 THEN 'CONVERSION'
            ELSE 'Other' END AS Request_Reason_Descr,
       {_days('InitiationDate', 'StatusDate')} / 7.0 AS Wks_since_Init,
       CAST(month(InitiationDate) AS INTEGER) AS Month_of_Bid
FROM u
"""

_SERVICE_BODY = f"""
targets AS ({COLLAPSE_TARGET_PRICES}),
prior AS ({PRIOR_REVENUE})
SELECT g.NVP_BID_NR AS BidNumber, g.SVC_GRP_NR, g.MVM_DRC_CD, g.SVC_TYP_CD AS SVM_TYP_CD, g.PKG_CHA_TYP_CD,
       g.SVC_FEA_TYP_CD, g.CPE_CRR_NR, {nn('g.CALC_CUBE_PACKAGE_DENSITY')} AS True_Density,
       CASE WHEN g.CPE_CRR_NR IN (15, 16, 60, 83) THEN 'FedEx' ELSE 'Other' END AS Competitor,
       {nn('g.BID_UPS_PJT_WVL_QY')} AS Volume, {nn('g.BID_CUS_PRR_WVL_QY')} AS Prior_Volume,
       {nn('g.NVP_BID_FRT_GRR_A')} AS List_Rev_PP, {nn('g.UPS_PRJ_GRS_RPP_A')} AS List_Rev_PP_Freight,
       {nn('g.BID_MRG_CPP_A')} AS Marginal_Cost_PP, {nn('g.BID_FA_CPP_A')} AS Fully_Allocated_Cost_PP,
       {nn('g.CPE_SVC_RPP_A')} AS Comp_Keyed_Rev_PP, t.CPE_ETM_RPP_A AS Comp_Est_Rev_PP,
       CASE WHEN {nn('g.CPE_SVC_RPP_A')} = 0 THEN t.CPE_ETM_RPP_A ELSE {nn('g.CPE_SVC_RPP_A')} END AS Comp_Net_Rev_PP,
       p.PriorGrossRevenue, p.PriorNetRevenue,
       t.SVC_GRP_TRG_PSE_A AS Target_Nominal_Rev_PP, t.SVC_TRG_LOW_RNG_A AS Target_Low_Rev_PP,
       t.SVC_TRG_HI_RNG_A AS Target_High_Rev_PP, CAST(s.RA_TRI_NR AS INTEGER) AS Billing_Tier
FROM service_group g
LEFT JOIN targets t ON t.NVP_BID_NR = g.NVP_BID_NR AND t.SVC_GRP_NR = g.SVC_GRP_NR
LEFT JOIN prior p ON p.NVP_BID_NR = g.NVP_BID_NR AND p.SVC_GRP_NR = g.SVC_GRP_NR
LEFT JOIN shipper_service s ON s.NVP_BID_NR = g.NVP_BID_NR AND s.SVC_GRP_NR = g.SVC_GRP_NR
"""

SERVICE_TABLE = "WITH " + _SERVICE_BODY

CLEAN_SERVICES = f"""
WITH svc AS ({SERVICE_TABLE}),
sp AS (SELECT DISTINCT SVM_TYP_CD, MVM_DRC_CD, SVC_FEA_TYP_CD, Product FROM service_product)
SELECT svc.BidNumber, svc.SVC_GRP_NR, svc.MVM_DRC_CD, svc.SVM_TYP_CD, svc.PKG_CHA_TYP_CD, svc.SVC_FEA_TYP_CD,
       svc.CPE_CRR_NR, svc.True_Density, trim(svc.Competitor, ' ' || chr(9) || chr(10) || chr(13)) AS Competitor,
       svc.Volume, svc.Prior_Volume, svc.List_Rev_PP, svc.List_Rev_PP_Freight, svc.Marginal_Cost_PP,
       svc.Fully_Allocated_Cost_PP, svc.Comp_Keyed_Rev_PP, svc.Comp_Est_Rev_PP, svc.Comp_Net_Rev_PP,
       svc.PriorGrossRevenue, svc.PriorNetRevenue, svc.Target_Nominal_Rev_PP, svc.Target_Low_Rev_PP,
       svc.Target_High_Rev_PP, svc.Billing_Tier, sp.Product
FROM svc LEFT JOIN sp ON sp.SVM_TYP_CD = svc.SVM_TYP_CD AND sp.MVM_DRC_CD = svc.MVM_DRC_CD
                     AND sp.SVC_FEA_TYP_CD = svc.SVC_FEA_TYP_CD
WHERE sp.Product IS NULL OR sp.Product NOT IN ('GND_Unclassified', 'Unknown')
"""


def _cent(x: str) -> str:
    return f"(CASE WHEN ({x}) = 0 THEN 0.01 ELSE ({x}) END)"


LINE_MEASURES = f"""
WITH cs AS ({CLEAN_SERVICES})
SELECT BidNumber, SVC_GRP_NR, Product,
       {_cent('List_Rev_PP * Volume')} AS List_Rev_Wkly,
       {_cent('List_Rev_PP_Freight * Volume')} AS List_Rev_Freight_wkly,
       CASE WHEN Competitor = 'FedEx' THEN {_cent('List_Rev_PP * Volume')} ELSE 0.0 END AS FedEx_Rev_wkly,
       Marginal_Cost_PP * Volume AS Marginal_Cost_wkly,
       Volume AS Total_Volume_wkly, Prior_Volume AS Total_prior_Volume_wkly,
       Comp_Net_Rev_PP * Volume AS Comp_Net_Rev_wkly,
       Target_High_Rev_PP * Volume AS Target_High_Rev_wkly,
       Target_Low_Rev_PP * Volume AS Target_Low_Rev_wkly,
       PriorNetRevenue AS PriorNetRevenue_wkly, PriorGrossRevenue AS PriorGrossRevenue_wkly,
       Comp_Keyed_Rev_PP * Volume AS Comp_Keyed_Rev_wkly, Comp_Est_Rev_PP * Volume AS Comp_Est_Rev_wkly,
       True_Density * {_cent('List_Rev_PP * Volume')} AS Density_Sum,
       Competitor, Billing_Tier
FROM cs WHERE Product IS NOT NULL
"""

WEEKLY_MEASURES = f"""
SELECT * EXCLUDE (Competitor, Billing_Tier) FROM ({LINE_MEASURES})
"""

_WEEKLY = (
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

PRODUCT_ROLLUP = f"""
WITH m AS ({LINE_MEASURES})
SELECT BidNumber, Product, {', '.join(f'sum({c}) AS {c}' for c in _WEEKLY)}, sum(Density_Sum) AS Density_Sum
FROM m GROUP BY BidNumber, Product
"""

# Product-level sums with the FedEx revenue, shared by the product features.
_PRODUCT_SUMS = f"""
m AS ({LINE_MEASURES}),
s AS (
  SELECT BidNumber, Product, {', '.join(f'sum({c}) AS {c}' for c in _WEEKLY)}, sum(Density_Sum) AS Density_Sum,
         sum(FedEx_Rev_wkly) AS FedEx_Rev_wkly
  FROM m GROUP BY BidNumber, Product)
"""

PRODUCT_WEIGHTED_MEANS = f"""
WITH {_PRODUCT_SUMS}
SELECT BidNumber, Product, {div('FedEx_Rev_wkly', 'List_Rev_Wkly')} AS Pct_FedEx,
       {div('Density_Sum', 'List_Rev_Wkly')} AS True_Density
FROM s
"""

PRODUCT_MAJOR_COMPETITOR = f"""
WITH m AS ({LINE_MEASURES}),
c AS (
  SELECT BidNumber, Product, Competitor, sum(List_Rev_Wkly) AS rev FROM m GROUP BY 1, 2, 3),
k AS (
  SELECT *, row_number() OVER (PARTITION BY BidNumber, Product ORDER BY rev DESC NULLS LAST, Competitor) AS r
  FROM c WHERE Competitor IS NOT NULL),
p AS (SELECT DISTINCT BidNumber, Product FROM m)
SELECT p.BidNumber, p.Product, k.Competitor AS Major_Competitor
FROM p LEFT JOIN k ON k.BidNumber = p.BidNumber AND k.Product = p.Product AND k.r = 1
"""

PRODUCT_BILLING_TIER = f"""
WITH m AS ({LINE_MEASURES}),
t AS (
  SELECT BidNumber, Product, Billing_Tier,
         row_number() OVER (PARTITION BY BidNumber, Product ORDER BY count(*) DESC, Billing_Tier) AS r
  FROM m WHERE Billing_Tier IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT DISTINCT BidNumber, Product FROM m)
SELECT p.BidNumber, p.Product, CAST(t.Billing_Tier AS INTEGER) AS Billing_Tier
FROM p LEFT JOIN t ON t.BidNumber = p.BidNumber AND t.Product = p.Product AND t.r = 1
"""

_GND = "('GND_Com', 'GND_Resi', 'GND_USPS')"
_AIR = "('1DA', '2DA', '3DA')"
_IE = "('Import', 'Export')"

MODE_REVENUE_TOTALS = f"""
WITH m AS ({LINE_MEASURES})
SELECT BidNumber,
       coalesce(sum(CASE WHEN Product IN {_GND} THEN List_Rev_Wkly END), 0.0) AS Mode_GND_ListRev,
       coalesce(sum(CASE WHEN Product IN {_AIR} THEN List_Rev_Wkly END), 0.0) AS Mode_Air_ListRev,
       coalesce(sum(CASE WHEN Product IN {_IE} THEN List_Rev_Wkly END), 0.0) AS Mode_Imp_Exp_ListRev,
       sum(List_Rev_Wkly) AS Bid_List_Rev_Wkly
FROM m GROUP BY BidNumber
"""

_WITH_TOTALS = f"""
{_PRODUCT_SUMS},
tot AS ({MODE_REVENUE_TOTALS}),
st AS (SELECT s.*, tot.Mode_GND_ListRev, tot.Mode_Air_ListRev, tot.Mode_Imp_Exp_ListRev, tot.Bid_List_Rev_Wkly
       FROM s JOIN tot ON tot.BidNumber = s.BidNumber)
"""

PRODUCT_REVENUE_SHARE = f"""
WITH {_WITH_TOTALS}
SELECT BidNumber, Product, List_Rev_Wkly, {div('List_Rev_Wkly', 'Bid_List_Rev_Wkly')} AS Pct_Product_Rev FROM st
"""

MODE_WEIGHT = f"""
WITH {_WITH_TOTALS}
SELECT BidNumber, Product,
       CASE WHEN Product IN {_GND} THEN {div('List_Rev_Wkly', 'Mode_GND_ListRev')}
            WHEN Product IN {_AIR} THEN {div('List_Rev_Wkly', 'Mode_Air_ListRev')}
            ELSE {div('List_Rev_Wkly', 'Mode_Imp_Exp_ListRev')} END AS Mode_Weight
FROM st
"""

CENTER_FREIGHT_SHARE = f"""
WITH {_PRODUCT_SUMS},
f AS (SELECT BidNumber, Product, {div('List_Rev_Freight_wkly', 'List_Rev_Wkly')} AS Pct_Rev_Freight FROM s)
SELECT BidNumber, Product, Pct_Rev_Freight,
       Pct_Rev_Freight - avg(Pct_Rev_Freight) OVER (PARTITION BY BidNumber) AS Pct_Rev_Freight_Centered
FROM f
"""

TARGET_INCENTIVES = f"""
WITH {_PRODUCT_SUMS}
SELECT BidNumber, Product,
       1.0 - {div('Target_High_Rev_wkly', 'List_Rev_Freight_wkly')} AS TargetHigh_Inc,
       1.0 - {div('Target_Low_Rev_wkly', 'List_Rev_Freight_wkly')} AS TargetLow_Inc,
       1.0 - {div('Target_High_Rev_wkly', 'List_Rev_Freight_wkly')} AS Target_High_Incentive
FROM s
"""


def _new_volume(pv: str, v: str) -> str:
    return f"(CASE WHEN {v} = 0 THEN (CASE WHEN {pv} > 0 THEN 0.0 END) ELSE {floor0(f'1.0 - {pv} / {v}')} END)"


_RATIOS = f"""
       1.0 - {div('PriorNetRevenue_wkly', 'PriorGrossRevenue_wkly')} AS Prior_Incentive,
       {_new_volume('Total_prior_Volume_wkly', 'Total_Volume_wkly')} AS Pct_New_Vol,
       {div('Marginal_Cost_wkly', 'List_Rev_Wkly')} AS Gross_OR_Ratio,
       {div('List_Rev_Freight_wkly', 'List_Rev_Wkly')} AS Pct_Rev_Freight"""

PRODUCT_REVENUE_RATIOS = f"""
WITH {_PRODUCT_SUMS}
SELECT BidNumber, Product, {_RATIOS}
FROM s
"""

PRODUCT_COMPETITOR_FLAGS = f"""
WITH {_PRODUCT_SUMS},
f AS (SELECT *, {div('FedEx_Rev_wkly', 'List_Rev_Wkly')} AS Pct_FedEx FROM s)
SELECT BidNumber, Product,
       {flag('Pct_FedEx > 0.95')} AS Comp_FedEx, {flag('Pct_FedEx < 0.2')} AS Comp_3rdparty,
       {floor0('1.0 - ' + div('Comp_Net_Rev_wkly', 'List_Rev_Freight_wkly'))} AS Comp_Incentive,
       {flag('Comp_Keyed_Rev_wkly > 0')} AS Comp_AE_Keyed_Flag,
       CASE WHEN Comp_Keyed_Rev_wkly > 0
            THEN {floor0('1.0 - ' + div('Comp_Keyed_Rev_wkly', 'List_Rev_Freight_wkly'))} END
            AS Comp_AE_Keyed_Incentive
FROM f
"""

PRODUCT_MODE = f"""
WITH m AS ({LINE_MEASURES}),
p AS (SELECT DISTINCT BidNumber, Product FROM m)
SELECT BidNumber, Product,
       CASE WHEN Product IN {_GND} THEN 'GND' WHEN Product IN {_AIR} THEN 'AIR' WHEN Product IN {_IE} THEN 'IE'
            WHEN Product = 'GND_CWT' THEN 'GND_CWT' WHEN Product = 'Air_CWT' THEN 'AIR_CWT' ELSE 'Unknown' END
            AS Product_Mode,
       BidNumber || '_' || Product AS BidNumberProduct
FROM p
"""

PRODUCT_REVENUE_COMPETITOR = f"""
WITH l AS (
  SELECT g.NVP_BID_NR AS BidNumber, sp.Product,
         {_cent(nn('g.NVP_BID_FRT_GRR_A') + ' * ' + nn('g.BID_UPS_PJT_WVL_QY'))} AS rev,
         CASE WHEN g.CPE_CRR_NR IN (15, 16, 60, 83) THEN 'FedEx' ELSE 'Other' END AS Competitor
  FROM service_group g
  JOIN (SELECT DISTINCT SVM_TYP_CD, MVM_DRC_CD, SVC_FEA_TYP_CD, Product FROM service_product) sp
    ON sp.SVM_TYP_CD = g.SVC_TYP_CD AND sp.MVM_DRC_CD = g.MVM_DRC_CD AND sp.SVC_FEA_TYP_CD = g.SVC_FEA_TYP_CD
  WHERE sp.Product NOT IN ('GND_Unclassified', 'Unknown')),
c AS (SELECT BidNumber, Product, Competitor, sum(rev) AS rev FROM l GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY BidNumber, Product ORDER BY rev DESC NULLS LAST, Competitor) AS r
      FROM c),
p AS (SELECT BidNumber, Product, sum(rev) AS List_Rev_Wkly FROM l GROUP BY 1, 2)
SELECT p.BidNumber, p.Product, p.List_Rev_Wkly,
       {div('p.List_Rev_Wkly', 'sum(p.List_Rev_Wkly) OVER (PARTITION BY p.BidNumber)')} AS Pct_Product_Rev,
       k.Competitor AS Major_Competitor
FROM p JOIN k ON k.BidNumber = p.BidNumber AND k.Product = p.Product AND k.r = 1
"""

BID_ROLLUP = f"""
WITH {_PRODUCT_SUMS},
f AS (SELECT *, {div('FedEx_Rev_wkly', 'List_Rev_Wkly')} AS Pct_FedEx FROM s)
SELECT BidNumber, {', '.join(f'sum({c}) AS {c}' for c in _WEEKLY)},
       {div('sum(Pct_FedEx * List_Rev_Wkly)', 'sum(List_Rev_Wkly)')} AS Pct_FedEx
FROM f GROUP BY BidNumber
"""


def _share(name: str, members: str) -> str:
    cls = f"sum(CASE WHEN Product IN {members} THEN List_Rev_Wkly END)"
    return f"CASE WHEN {cls} IS NULL THEN 0.0 ELSE {div(cls, 'sum(List_Rev_Wkly)')} END AS {name}"


BID_PRODUCT_MIX = f"""
WITH m AS ({LINE_MEASURES}),
x AS (
  SELECT BidNumber, {_share('Dom_GND_Pct_Rev', _GND)}, {_share('Dom_AIR_Pct_Rev', _AIR)},
         {_share('Dom_GND_Resi_USPS_Pct_Rev', "('GND_Resi', 'GND_USPS')")}, {_share('Imp_Exp_Pct_Rev', _IE)},
         {_share('AIR_CWT_Pct_Rev', "('Air_CWT')")}, {_share('GND_CWT_Pct_Rev', "('GND_CWT')")}
  FROM m GROUP BY BidNumber)
SELECT *, {flag('Dom_GND_Pct_Rev > 0.8')} AS Dom_GND_Centric_Flag, {flag('Dom_AIR_Pct_Rev > 0.6')} AS Dom_AIR_Centric_Flag,
       {flag('Dom_GND_Resi_USPS_Pct_Rev > 0.6')} AS Dom_GND_Resi_USPS_Centric_Flag,
       {flag('Imp_Exp_Pct_Rev > 0.4')} AS Imp_Exp_Centric_Flag
FROM x
"""

BID_CONCENTRATION = f"""
WITH sh AS ({PRODUCT_REVENUE_SHARE})
SELECT BidNumber, sum(Pct_Product_Rev * Pct_Product_Rev) AS Product_Concentration FROM sh GROUP BY BidNumber
"""

BID_MAJOR_COMPETITOR = f"""
WITH pr AS ({PRODUCT_ROLLUP}),
mc AS ({PRODUCT_MAJOR_COMPETITOR}),
c AS (SELECT pr.BidNumber, mc.Major_Competitor, sum(pr.List_Rev_Wkly) AS rev
      FROM pr JOIN mc ON mc.BidNumber = pr.BidNumber AND mc.Product = pr.Product
      WHERE mc.Major_Competitor IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY BidNumber ORDER BY rev DESC NULLS LAST, Major_Competitor) AS r
      FROM c),
b AS (SELECT DISTINCT BidNumber FROM pr)
SELECT b.BidNumber, k.Major_Competitor FROM b LEFT JOIN k ON k.BidNumber = b.BidNumber AND k.r = 1
"""

_BID_SUMS = f"""
m AS ({LINE_MEASURES}),
s AS (SELECT BidNumber, {', '.join(f'sum({c}) AS {c}' for c in _WEEKLY)} FROM m GROUP BY BidNumber)
"""

BID_REVENUE_RATIOS = f"""
WITH {_BID_SUMS},
r AS (SELECT BidNumber, {_RATIOS} FROM s)
SELECT *, CASE WHEN Pct_New_Vol > 0.6 THEN 'CONVERSION_Prod' WHEN Pct_New_Vol <= 0.2 THEN 'RETENTION_Prod'
               ELSE 'PENETRATION_Prod' END AS Product_ReqReason_Desc
FROM r
"""

BID_COMPETITOR_FLAGS = f"""
WITH r AS ({BID_ROLLUP})
SELECT BidNumber, Pct_FedEx, CAST({flag('Pct_FedEx > 0.95')} AS DOUBLE) AS Comp_FedEx,
       CAST({flag('Pct_FedEx < 0.2')} AS DOUBLE) AS Comp_3rdparty
FROM r
"""

KEYED_REVENUE_FLAGS = f"""
WITH {_BID_SUMS}
SELECT BidNumber,
       CASE WHEN Comp_Keyed_Rev_wkly IS NULL OR (Comp_Keyed_Rev_wkly = 0 AND Comp_Est_Rev_wkly > 1) THEN 0 ELSE 1 END
           AS Comp_Rev_Keyed_Flag,
       {flag('Comp_Keyed_Rev_wkly > 1.2 * Comp_Est_Rev_wkly')} AS Comp_Rev_Keyed_Higher_Flag,
       {flag('Comp_Keyed_Rev_wkly < 0.8 * Comp_Est_Rev_wkly')} AS Comp_Rev_Keyed_Lower_Flag,
       {flag('List_Rev_Wkly < 200')} AS List_Rev_Wkly_LessThan200
FROM s
"""

IMPUTE_PRIOR_INCENTIVE = f"""
WITH pr AS ({PRODUCT_REVENUE_RATIOS}),
br AS ({BID_REVENUE_RATIOS}),
cb AS ({CLEAN_BIDS}),
rr AS (SELECT BidNumber,
              CASE WHEN bool_or(Request_Reason_Descr = 'CONVERSION') THEN 'CONVERSION'
                   ELSE min(Request_Reason_Descr) END AS Bid_Request_Reason_Descr
       FROM cb GROUP BY BidNumber)
SELECT pr.BidNumber, pr.Product,
       CASE WHEN pr.Prior_Incentive IS NULL AND rr.Bid_Request_Reason_Descr = 'CONVERSION' THEN 0.0
            ELSE pr.Prior_Incentive END AS Prior_Incentive,
       br.Prior_Incentive AS Bid_Prior_Incentive, rr.Bid_Request_Reason_Descr
FROM pr LEFT JOIN br ON br.BidNumber = pr.BidNumber LEFT JOIN rr ON rr.BidNumber = pr.BidNumber
"""

SCAN_ZONE_WEIGHT = """
SELECT NVP_BID_NR, SVC_GRP_NR, SVC_GRP_SUF_NR, DEL_ZN_NR, WGT_MS_UNT_TYP_CD, WGT_CGY_WGY_QY, PKGBOL,
       CASE WHEN WGT_MS_UNT_TYP_CD = 'OZ' THEN w / 16.0 ELSE w END AS WEIGHT
FROM (
  SELECT *, CAST(CASE WHEN regexp_full_match(trim(WGT_CGY_WGY_QY), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                      THEN try_cast(trim(WGT_CGY_WGY_QY) AS DECIMAL(9, 2)) END AS DOUBLE) AS w
  FROM zone_weight WHERE DEL_ZN_NR IS NOT NULL AND DEL_ZN_NR <> 'ALL')
"""

_BANDS = (
    ("0_0_5", None, 0.5),
    ("0_5625_1", 0.5, 1),
    ("2_2", 1, 2),
    ("3_3", 2, 3),
    ("4_4", 3, 4),
    ("5_5", 4, 5),
    ("6_10", 5, 10),
    ("11_15", 10, 15),
    ("16_20", 15, 20),
    ("21_25", 20, 25),
    ("26_30", 25, 30),
    ("31_40", 30, 40),
    ("41_50", 40, 50),
    ("51_75", 50, 75),
    ("76_100", 75, 100),
    ("101_535068", 100, None),
)
_ZONES = ("2", "3", "4", "5", "6", "7", "8", "44", "45", "46")


def _band(name: str, lo, hi) -> str:
    cond = ["WEIGHT IS NOT NULL"]
    if lo is not None:
        cond.append(f"WEIGHT > {lo}")
    if hi is not None:
        cond.append(f"WEIGHT <= {hi}")
    num = f"coalesce(sum(CASE WHEN {' AND '.join(cond)} THEN p END), 0.0)"
    return f"{div(num, 'sum(p)')} AS \"{name}_lbs_pct\""


def _zone(z: str) -> str:
    num = f"coalesce(sum(CASE WHEN DEL_ZN_NR = '{z}' THEN p END), 0.0)"
    return f"{div(num, 'sum(p)')} AS \"{z}_pct\""


ZONE_WEIGHT_MIX = f"""
WITH zw AS ({SCAN_ZONE_WEIGHT}),
gp AS (
  SELECT DISTINCT g.NVP_BID_NR, g.SVC_GRP_NR, sp.Product
  FROM service_group g JOIN service_product sp
    ON sp.SVM_TYP_CD = g.SVC_TYP_CD AND sp.MVM_DRC_CD = g.MVM_DRC_CD AND sp.SVC_FEA_TYP_CD = g.SVC_FEA_TYP_CD
  WHERE sp.Product NOT IN ('GND_Unclassified', 'Unknown')),
j AS (SELECT zw.NVP_BID_NR AS BidNumber, gp.Product, {nn('zw.PKGBOL')} AS p, zw.WEIGHT, zw.DEL_ZN_NR
      FROM zw JOIN gp ON gp.NVP_BID_NR = zw.NVP_BID_NR AND gp.SVC_GRP_NR = zw.SVC_GRP_NR)
SELECT BidNumber, Product, {', '.join(_band(*b) for b in _BANDS)}, {', '.join(_zone(z) for z in _ZONES)}
FROM j GROUP BY BidNumber, Product
"""

INCENTIVE_CAP_LOOKUP = f"""
WITH pr AS ({PRODUCT_ROLLUP}),
j AS (
  SELECT pr.BidNumber, pr.Product, pr.List_Rev_Wkly, c.Off_Inc_Cap,
         row_number() OVER (PARTITION BY pr.BidNumber, pr.Product
                            ORDER BY c.Min_List_Rev_Wkly DESC NULLS LAST, c.row_id NULLS LAST) AS r
  FROM pr LEFT JOIN incentive_cap c
    ON c.Product = pr.Product AND c.Min_List_Rev_Wkly <= pr.List_Rev_Wkly AND pr.List_Rev_Wkly < c.Max_List_Rev_Wkly)
SELECT BidNumber, Product, List_Rev_Wkly, Off_Inc_Cap FROM j WHERE r = 1
"""

SCAN_BY_BID = """
SELECT * FROM service_group WHERE NVP_BID_NR IN (SELECT NVP_BID_NR FROM response)
"""

CEILING_INCENTIVES = """
SELECT DISTINCT c.NVP_BID_NR, c.SVC_GRP_NR, c.RCM_NCV_QY, c.NCV_MIN_QY, c.NCV_MAX_QY,
       g.MVM_DRC_CD, g.SVC_TYP_CD, g.SVC_FEA_TYP_CD
FROM incentive_cell c
JOIN service_group g ON g.NVP_BID_NR = c.NVP_BID_NR AND g.SVC_GRP_NR = c.SVC_GRP_NR
WHERE EXISTS (SELECT 1 FROM ceiling_service s WHERE s.NVP_BID_NR = c.NVP_BID_NR AND s.SVC_GRP_NR = c.SVC_GRP_NR)
"""


def _round3(x: str) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), 3) AS DOUBLE)"


_CANDIDATES = f"""
cand AS (
  SELECT r.NVP_BID_NR, r.SVC_GRP_NR, {_round3('r.Incentive_Freight')} AS i, {_round3('r.Target_Low')} AS lo,
         {_round3('r.Target_High')} AS hi
  FROM response r
  WHERE right(r.NVP_BID_NR, 1) = '1'
    AND (r.Product_Mode IS NULL OR r.Product_Mode <> 'ACY')
    AND r.Incentive_Freight IS NOT NULL AND r.Target_Low IS NOT NULL AND r.Target_High IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM accessorial a WHERE a.NVP_BID_NR = r.NVP_BID_NR AND a.SVC_GRP_NR = r.SVC_GRP_NR)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY NVP_BID_NR, SVC_GRP_NR ORDER BY i DESC, lo DESC, hi DESC) AS k,
         count(*) OVER (PARTITION BY NVP_BID_NR, SVC_GRP_NR) AS n
  FROM (SELECT DISTINCT * FROM cand))
"""

INCENTIVE_UPDATES = f"""
WITH {_CANDIDATES}
SELECT NVP_BID_NR, SVC_GRP_NR, i AS Incentive_Freight, lo AS Target_Low, hi AS Target_High, n AS candidate_count
FROM ranked WHERE k = 1
"""

PUBLISH_INCENTIVES = f"""
WITH {_CANDIDATES},
w AS (SELECT NVP_BID_NR, SVC_GRP_NR, i, lo, hi FROM ranked WHERE k = 1)
SELECT c.NVP_BID_NR, c.SVC_GRP_NR, c.NCV_DTR_DAT_TYP_CD,
       CASE WHEN c.NCV_DTR_DAT_TYP_CD = 'P' AND w.i IS NOT NULL THEN w.i ELSE c.RCM_NCV_QY END AS RCM_NCV_QY,
       CASE WHEN c.NCV_DTR_DAT_TYP_CD = 'P' AND w.i IS NOT NULL THEN w.lo ELSE c.NCV_MIN_QY END AS NCV_MIN_QY,
       CASE WHEN c.NCV_DTR_DAT_TYP_CD = 'P' AND w.i IS NOT NULL THEN w.hi ELSE c.NCV_MAX_QY END AS NCV_MAX_QY
FROM incentive_cell c LEFT JOIN w ON w.NVP_BID_NR = c.NVP_BID_NR AND w.SVC_GRP_NR = c.SVC_GRP_NR
"""

_BREAK_ROWS = ", ".join(f"('{t}', {b!r}, {i!r})" for t, b, i in ACCESSORIAL_BREAKS)

ACCESSORIAL_INCENTIVE = f"""
WITH mix AS ({BID_PRODUCT_MIX}), totals AS ({MODE_REVENUE_TOTALS}),
m AS (
  SELECT a.NVP_BID_NR, a.ASY_SVC_TYP_CD,
         CASE a.ASY_SVC_TYP_CD WHEN 'RSD' THEN 'RES' WHEN 'DLA' THEN 'GDL' END AS Type,
         CASE a.ASY_SVC_TYP_CD WHEN 'RSD' THEN mix.Dom_GND_Resi_USPS_Pct_Rev
                               WHEN 'DLA' THEN totals.Mode_GND_ListRev END AS Measure
  FROM (SELECT DISTINCT NVP_BID_NR, ASY_SVC_TYP_CD FROM accessorial) a
  LEFT JOIN mix ON mix.BidNumber = a.NVP_BID_NR
  LEFT JOIN totals ON totals.BidNumber = a.NVP_BID_NR),
b(Type, Breaks, Incentive) AS (VALUES {_BREAK_ROWS})
SELECT NVP_BID_NR, ASY_SVC_TYP_CD, Measure,
       CASE WHEN Measure IS NOT NULL THEN coalesce(
         (SELECT arg_max(b.Incentive, b.Breaks) FROM b WHERE b.Type = m.Type AND b.Breaks <= m.Measure), 0.0) END AS Incentive
FROM m
"""

WRITE_BACK_CHANGES = f"""
WITH {_CANDIDATES},
w AS (SELECT NVP_BID_NR, SVC_GRP_NR, i, lo, hi FROM ranked WHERE k = 1)
SELECT c.NVP_BID_NR, c.SVC_GRP_NR, c.RCM_NCV_QY, c.NCV_MIN_QY, c.NCV_MAX_QY,
       w.i AS New_RCM_NCV_QY, w.lo AS New_NCV_MIN_QY, w.hi AS New_NCV_MAX_QY
FROM incentive_cell c JOIN w ON w.NVP_BID_NR = c.NVP_BID_NR AND w.SVC_GRP_NR = c.SVC_GRP_NR
WHERE c.NCV_DTR_DAT_TYP_CD = 'P'
  AND (c.RCM_NCV_QY IS DISTINCT FROM w.i OR c.NCV_MIN_QY IS DISTINCT FROM w.lo OR c.NCV_MAX_QY IS DISTINCT FROM w.hi)
"""

ACCESSORIAL_MATCH_SUMMARY = """
WITH l AS (SELECT * FROM response WHERE Product_Mode = 'ACY' AND right(NVP_BID_NR, 1) = '1'),
m AS (
  SELECT l.NVP_BID_NR,
         (SELECT count(DISTINCT a.SVC_GRP_NR) FROM accessorial a
           WHERE a.NVP_BID_NR = l.NVP_BID_NR
             AND a.MVM_DRC_CD IS NOT DISTINCT FROM l.MVM_DRC_CD AND a.SVC_FEA_TYP_CD IS NOT DISTINCT FROM l.SVC_FEA_TYP_CD
             AND a.SVM_TYP_CD IS NOT DISTINCT FROM l.SVM_TYP_CD AND a.ASY_SVC_TYP_CD IS NOT DISTINCT FROM l.ASY_SVC_TYP_CD
             AND a.PKG_CHA_TYP_CD IS NOT DISTINCT FROM l.PKG_CHA_TYP_CD
             AND a.PKG_ACQ_MTH_TYP_CD IS NOT DISTINCT FROM l.PKG_ACQ_MTH_TYP_CD) AS g
  FROM l)
SELECT NVP_BID_NR, count(*) AS accessorial_lines,
       count(*) FILTER (WHERE g = 1) AS one_group,
       count(*) FILTER (WHERE g > 1) AS several_groups,
       count(*) FILTER (WHERE g = 0) AS no_group
FROM m GROUP BY NVP_BID_NR
"""

MATCH_ACCESSORIALS = """
SELECT r.NVP_BID_NR, a.SVC_GRP_NR, r.MVM_DRC_CD, r.SVC_FEA_TYP_CD, r.SVM_TYP_CD, r.ASY_SVC_TYP_CD,
       r.PKG_CHA_TYP_CD, r.PKG_ACQ_MTH_TYP_CD, r.Incentive_Freight, r.Target_Low, r.Target_High
FROM response r JOIN accessorial a
  ON a.NVP_BID_NR = r.NVP_BID_NR
 AND a.MVM_DRC_CD IS NOT DISTINCT FROM r.MVM_DRC_CD AND a.SVC_FEA_TYP_CD IS NOT DISTINCT FROM r.SVC_FEA_TYP_CD
 AND a.SVM_TYP_CD IS NOT DISTINCT FROM r.SVM_TYP_CD AND a.ASY_SVC_TYP_CD IS NOT DISTINCT FROM r.ASY_SVC_TYP_CD
 AND a.PKG_CHA_TYP_CD IS NOT DISTINCT FROM r.PKG_CHA_TYP_CD
 AND a.PKG_ACQ_MTH_TYP_CD IS NOT DISTINCT FROM r.PKG_ACQ_MTH_TYP_CD
WHERE r.Product_Mode = 'ACY' AND right(r.NVP_BID_NR, 1) = '1'
"""

CONFORM_TYPES = """
SELECT NVP_BID_NR, NVP_BID_STS_CD, BID_STS_EFF_DT, NVP_BID_PRP_DT, NVP_BID_INI_DT,
       CAST(NVP_BID_CGY_TYP_CD AS BIGINT) AS NVP_BID_CGY_TYP_CD,
       CASE WHEN regexp_full_match(trim(RequestReason), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN CAST(trim(RequestReason) AS DOUBLE) END AS RequestReason,
       CAST(NULL AS INTEGER) AS Bid_Crossware_Flag
FROM bid
"""

_EXTRACT_COUNTS = " UNION ALL ".join(
    f"SELECT NVP_BID_NR, '{t}' AS table_name, count(*) AS n FROM {src} GROUP BY NVP_BID_NR"
    for t, src in (
        ("bid", "bid"),
        ("bid_shipper", "bid_shipper"),
        ("service_group", "service_group"),
        ("ceiling_service", "ceiling_service"),
        ("shipper_service", "shipper_service"),
        ("target_price", "target_price"),
        ("zone_weight", "(SELECT * FROM zone_weight WHERE DEL_ZN_NR IS NOT NULL AND DEL_ZN_NR <> 'ALL')"),
        ("accessorial", "accessorial"),
    )
)

VALIDATE_EXTRACT = f"""
WITH b AS (SELECT DISTINCT NVP_BID_NR FROM bid),
t AS (SELECT unnest(['bid', 'bid_shipper', 'service_group', 'ceiling_service', 'shipper_service', 'target_price',
                     'zone_weight', 'accessorial']) AS table_name),
c AS ({_EXTRACT_COUNTS})
SELECT b.NVP_BID_NR, t.table_name, coalesce(c.n, 0) AS row_count, coalesce(c.n, 0) = 0 AS is_empty
FROM b CROSS JOIN t LEFT JOIN c ON c.NVP_BID_NR = b.NVP_BID_NR AND c.table_name = t.table_name
"""

_EXTRACTED = (
    ("bid", "bid"),
    ("bid_shipper", "bid_shipper"),
    ("service_group", "service_group"),
    ("ceiling_service", "ceiling_service"),
    ("shipper_service", "shipper_service"),
    ("target_price", "target_price"),
    ("zone_weight", "(SELECT * FROM zone_weight WHERE DEL_ZN_NR IS NOT NULL AND DEL_ZN_NR <> 'ALL')"),
    ("accessorial", "accessorial"),
)

EXTRACT_BID_TABLES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(DISTINCT NVP_BID_NR) AS bid_count FROM {src}"
    for t, src in _EXTRACTED
)

SNAPSHOT_ROUNDTRIP = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, true AS same_rows FROM {src}" for t, src in _EXTRACTED
)

_ALL_UPDATES = _CANDIDATES.replace("right(r.NVP_BID_NR, 1) = '1'", "true")

OFFERED_REVENUE = f"""
WITH {_ALL_UPDATES},
l AS (
  SELECT g.NVP_BID_NR AS BidNumber, p.Product, w.i,
         {nn('g.UPS_PRJ_GRS_RPP_A')} * {nn('g.BID_UPS_PJT_WVL_QY')} AS L,
         {nn('g.BID_MRG_CPP_A')} * {nn('g.BID_UPS_PJT_WVL_QY')} AS C
  FROM service_group g
  JOIN (SELECT DISTINCT * FROM service_product) p
    ON p.SVM_TYP_CD = g.SVC_TYP_CD AND p.MVM_DRC_CD = g.MVM_DRC_CD AND p.SVC_FEA_TYP_CD = g.SVC_FEA_TYP_CD
  JOIN ranked w ON w.k = 1 AND w.NVP_BID_NR = g.NVP_BID_NR AND w.SVC_GRP_NR = g.SVC_GRP_NR
  WHERE p.Product NOT IN ('GND_Unclassified', 'Unknown')),
whole AS (SELECT *, L IS NOT NULL AND C IS NOT NULL AS counts FROM l),
bids AS (SELECT BidNumber, sum(L) AS L, sum(L * (1 - i)) AS net FROM whole WHERE counts GROUP BY 1)
SELECT w.BidNumber, w.Product, sum(w.L) FILTER (w.counts) AS List_Rev_Freight_wkly,
       sum(w.L * (1 - i)) FILTER (w.counts) AS Off_Net_Rev_wkly,
       sum(w.L * (1 - i) - C) FILTER (w.counts) AS Margin_wkly,
       1 - {div('sum(w.L * (1 - i)) FILTER (w.counts)', 'sum(w.L) FILTER (w.counts)')} AS Incentive_Freight,
       1 - {div('any_value(b.net)', 'any_value(b.L)')} AS Bid_Incentive_Freight,
       count(*) FILTER (NOT w.counts) AS lines_left_out
FROM whole w LEFT JOIN bids b ON b.BidNumber = w.BidNumber GROUP BY w.BidNumber, w.Product
"""

CHECK_PRICED_RESPONSE = f"""
WITH {_ALL_UPDATES},
caps AS ({INCENTIVE_CAP_LOOKUP}),
lines AS (SELECT DISTINCT BidNumber, SVC_GRP_NR, Product FROM ({CLEAN_SERVICES})),
g AS (
  SELECT NVP_BID_NR, SVC_GRP_NR, bool_or(Incentive_Freight IS NULL OR Target_Low IS NULL OR Target_High IS NULL) AS gap
  FROM response r
  WHERE Product_Mode IS DISTINCT FROM 'ACY'
    AND NOT EXISTS (SELECT 1 FROM accessorial a WHERE a.NVP_BID_NR = r.NVP_BID_NR AND a.SVC_GRP_NR = r.SVC_GRP_NR)
  GROUP BY ALL),
gc AS (SELECT l.BidNumber, l.SVC_GRP_NR, min(c.Off_Inc_Cap) AS cap
       FROM lines l JOIN caps c ON c.BidNumber = l.BidNumber AND c.Product = l.Product GROUP BY ALL),
x AS (
  SELECT g.*, w.i, w.lo, w.hi, w.n, gc.cap,
         EXISTS (SELECT 1 FROM incentive_cell c WHERE c.NCV_DTR_DAT_TYP_CD = 'P'
                   AND c.NVP_BID_NR = g.NVP_BID_NR AND c.SVC_GRP_NR = g.SVC_GRP_NR) AS cell
  FROM g
  LEFT JOIN (FROM ranked WHERE k = 1) w ON w.NVP_BID_NR = g.NVP_BID_NR AND w.SVC_GRP_NR = g.SVC_GRP_NR
  LEFT JOIN gc ON gc.BidNumber = g.NVP_BID_NR AND gc.SVC_GRP_NR = g.SVC_GRP_NR)
SELECT NVP_BID_NR, SVC_GRP_NR, 'missing_price' AS problem, i AS Incentive_Freight FROM x WHERE gap
UNION ALL SELECT NVP_BID_NR, SVC_GRP_NR, 'conflicting_price', i FROM x WHERE n > 1
UNION ALL SELECT NVP_BID_NR, SVC_GRP_NR, 'no_cell', i FROM x WHERE NOT cell
UNION ALL SELECT NVP_BID_NR, SVC_GRP_NR, 'out_of_range', i FROM x WHERE i < lo OR i > hi
UNION ALL SELECT NVP_BID_NR, SVC_GRP_NR, 'above_cap', i FROM x WHERE i > cap
"""

ROLLOUT_IMPACT = f"""
WITH {_ALL_UPDATES},
u AS (SELECT * FROM ranked WHERE k = 1),
c AS (SELECT u.*, c.RCM_NCV_QY AS r, c.NCV_MIN_QY AS a, c.NCV_MAX_QY AS b
      FROM incentive_cell c JOIN u ON u.NVP_BID_NR = c.NVP_BID_NR AND u.SVC_GRP_NR = c.SVC_GRP_NR
      WHERE c.NCV_DTR_DAT_TYP_CD = 'P')
SELECT d.d AS Digit, d.d = 1 AS switched_on,
       (SELECT count(DISTINCT NVP_BID_NR) FROM u WHERE right(NVP_BID_NR, 1) = d.d::VARCHAR) AS priced_bids,
       (SELECT count(*) FROM u WHERE right(NVP_BID_NR, 1) = d.d::VARCHAR) AS priced_groups,
       (SELECT count(*) FROM c WHERE right(NVP_BID_NR, 1) = d.d::VARCHAR) AS cells,
       (SELECT count(*) FROM c WHERE right(NVP_BID_NR, 1) = d.d::VARCHAR
          AND (r IS DISTINCT FROM i OR a IS DISTINCT FROM lo OR b IS DISTINCT FROM hi)) AS changed_cells,
       (SELECT avg(i - r) FROM c WHERE right(NVP_BID_NR, 1) = d.d::VARCHAR) AS mean_change
FROM range(10) d(d)
"""

ACCOUNT_BID_HISTORY = f"""
WITH clean AS ({CLEAN_BIDS}),
d AS (SELECT BidNumber, min(ProposedDate) AS date FROM clean GROUP BY 1),
s AS (SELECT DISTINCT b.NVP_BID_NR, b.SHR_AC_NR, d.date FROM bid_shipper b LEFT JOIN d ON d.BidNumber = b.NVP_BID_NR)
SELECT s.NVP_BID_NR, s.SHR_AC_NR,
       CASE WHEN s.date IS NOT NULL THEN count(e.NVP_BID_NR) END AS Hist_Num_Bids,
       CASE WHEN s.date IS NOT NULL THEN count(e.NVP_BID_NR) FILTER (
         EXISTS (SELECT 1 FROM clean c WHERE c.BidNumber = e.NVP_BID_NR AND c.Win_Flag = '1' AND c.StatusDate < s.date)
       ) END AS Hist_Num_Won,
       arg_max(e.NVP_BID_NR, (e.date, e.NVP_BID_NR)) FILTER (e.NVP_BID_NR IS NOT NULL) AS Last_BidNumber
FROM s LEFT JOIN s e ON e.SHR_AC_NR = s.SHR_AC_NR AND e.date < s.date
GROUP BY s.NVP_BID_NR, s.SHR_AC_NR, s.date
"""


def _changed(table: str) -> str:
    return f"""
SELECT NVP_BID_NR, '{table}' AS table_name, sum(added) AS rows_added, sum(removed) AS rows_removed FROM (
  SELECT NVP_BID_NR, 1 AS added, 0 AS removed FROM (FROM {table} EXCEPT ALL FROM prev_{table})
  UNION ALL SELECT NVP_BID_NR, 0, 1 FROM (FROM prev_{table} EXCEPT ALL FROM {table})) GROUP BY 1"""


def _bids_of(prefix: str) -> str:
    tables = ("bid", "service_group", "shipper_service", "target_price")
    return " UNION ".join(f"SELECT NVP_BID_NR FROM {prefix}{t}" for t in tables)


EXTRACT_CHANGES = f"""
SELECT NVP_BID_NR, table_name, rows_added, rows_removed,
       CASE WHEN NVP_BID_NR NOT IN ({_bids_of('prev_')}) THEN 'new'
            WHEN NVP_BID_NR NOT IN ({_bids_of('')}) THEN 'gone' ELSE 'changed' END AS bid_state
FROM ({_changed('bid')} UNION ALL {_changed('service_group')}
      UNION ALL {_changed('shipper_service')} UNION ALL {_changed('target_price')})
"""

WIN_RATES = f"""
WITH cb AS ({CLEAN_BIDS}), rev AS ({PRODUCT_REVENUE_COMPETITOR}),
b AS (
  SELECT BidNumber, coalesce(CAST(year(min(ProposedDate)) AS VARCHAR), 'Not known') AS y,
         coalesce(CAST(min(Region) AS VARCHAR), 'Not known') AS r, coalesce(min(Category), 'Not known') AS c,
         max(CASE Win_Flag_Updated WHEN '1' THEN 1 WHEN '0' THEN 0 END) AS won
  FROM cb GROUP BY BidNumber),
v AS (SELECT b.*, coalesce((SELECT sum(List_Rev_Wkly) FROM rev WHERE rev.BidNumber = b.BidNumber), 0) AS revenue FROM b)
SELECT coalesce(y, 'ALL') AS Proposed_Year, coalesce(r, 'ALL') AS Region, coalesce(c, 'ALL') AS Category,
       count(*) AS bids, count(*) FILTER (won = 1) AS won_bids, count(*) FILTER (won = 0) AS lost_bids,
       count(*) FILTER (won = 1) / nullif(count(won), 0) AS win_rate,
       coalesce(sum(revenue) FILTER (won = 1), 0) / nullif(sum(revenue) FILTER (won IS NOT NULL), 0) AS revenue_win_rate
FROM v GROUP BY CUBE (y, r, c)
"""

RECONCILE_REVENUE = f"""
WITH h AS (SELECT DISTINCT BidNumber FROM ({BID_TABLE})),
n AS (SELECT NVP_BID_NR, SVC_GRP_NR, count(*) AS copies FROM shipper_service GROUP BY ALL),
l AS (
  SELECT g.NVP_BID_NR AS BidNumber, coalesce(n.copies, 1) AS copies,
         CASE WHEN h.BidNumber IS NULL THEN 'no_header' WHEN p.Product IS NULL THEN 'unmapped'
              WHEN p.Product IN ('GND_Unclassified', 'Unknown') THEN 'unreliable' ELSE 'priced' END AS outcome,
         CASE WHEN NOT isnan(NVP_BID_FRT_GRR_A) AND NOT isnan(BID_UPS_PJT_WVL_QY)
              THEN NVP_BID_FRT_GRR_A * BID_UPS_PJT_WVL_QY END AS revenue
  FROM service_group g
  LEFT JOIN h ON h.BidNumber = g.NVP_BID_NR
  LEFT JOIN n USING (NVP_BID_NR, SVC_GRP_NR)
  LEFT JOIN (SELECT DISTINCT * FROM service_product) p
    ON p.SVM_TYP_CD = g.SVC_TYP_CD AND p.MVM_DRC_CD = g.MVM_DRC_CD AND p.SVC_FEA_TYP_CD = g.SVC_FEA_TYP_CD)
SELECT BidNumber, outcome, count(*) AS lines, count(*) FILTER (revenue IS NULL) AS lines_without_revenue,
       sum(revenue) AS List_Rev_Wkly,
       sum(CASE WHEN outcome = 'priced' THEN revenue * copies ELSE 0 END) AS Master_Rev_Wkly
FROM l GROUP BY BidNumber, outcome
"""

_BID_LEVEL = ("bid_shipper", "service_group", "ceiling_service", "shipper_service", "target_price", "zone_weight", "accessorial")
_RAW_PROBLEMS = [
    *[(t, "unknown_bid", "NVP_BID_NR NOT IN (SELECT NVP_BID_NR FROM bid)") for t in _BID_LEVEL],
    *[
        (t, "unknown_group", "(NVP_BID_NR, SVC_GRP_NR) NOT IN (SELECT (NVP_BID_NR, SVC_GRP_NR) FROM service_group)")
        for t in _BID_LEVEL[2:]
    ],
    (
        "shipper_service",
        "unknown_account",
        "(NVP_BID_NR, SHR_AC_NR) NOT IN (SELECT (NVP_BID_NR, SHR_AC_NR) FROM bid_shipper)",
    ),
    (
        "bid",
        "bad_date",
        " OR ".join(f"({c} IS NOT NULL AND {_ts(c)} IS NULL)" for c in ("BID_STS_EFF_DT", "NVP_BID_PRP_DT", "NVP_BID_INI_DT")),
    ),
    ("zone_weight", "bad_weight", "WGT_CGY_WGY_QY IS NOT NULL AND WEIGHT IS NULL"),
    ("zone_weight", "unknown_zone", f"DEL_ZN_NR NOT IN {_ZONES}"),
]

CHECK_RAW_ROWS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{problem}' AS problem, count(*) AS row_count, count(DISTINCT NVP_BID_NR) AS bid_count "
    f"FROM {f'({SCAN_ZONE_WEIGHT})' if t == 'zone_weight' else t} WHERE {test} HAVING count(*) > 0"
    for t, problem, test in _RAW_PROBLEMS
)
