"""One bid worked by hand: five priced lines after the product lookup, the
product features and the bid summary computed from them. The expected values
follow from the feature formulas."""

from __future__ import annotations

import pytest

from bidlens.operators import bids as bid_ops
from bidlens.operators import cleaning, products

LINE_SCHEMA = (
    "BidNumber string, SVC_GRP_NR string, Product string, Competitor string, Volume double, Prior_Volume double, "
    "List_Rev_PP double, List_Rev_PP_Freight double, Marginal_Cost_PP double, Comp_Net_Rev_PP double, "
    "Target_High_Rev_PP double, Target_Low_Rev_PP double, PriorNetRevenue double, PriorGrossRevenue double, "
    "Comp_Keyed_Rev_PP double, Comp_Est_Rev_PP double, True_Density double, Billing_Tier int"
)

# (Product, Competitor, Volume, Prior_Volume, List_Rev_PP, Billing_Tier)
LINES = [
    ("GND_Com", "FedEx", 10.0, 5.0, 10.0, 2),
    ("GND_Com", "Other", 15.0, 15.0, 4.0, 1),
    ("1DA", "Other", 2.0, 0.0, 45.0, 1),
    ("GND_CWT", "FedEx", 0.0, 3.0, 20.0, 3),
    ("GND_Unclassified", "Other", 9.0, 9.0, 9.0, 1),
]


@pytest.fixture(scope="module")
def features(spark):
    rows = [
        ("B1", f"G{i}", p, c, v, pv, rev, rev, None, None, None, None, None, None, None, None, None, tier)
        for i, (p, c, v, pv, rev, tier) in enumerate(LINES)
    ]
    lines = cleaning.drop_unreliable_products(spark.createDataFrame(rows, LINE_SCHEMA))
    return products.product_features(products.line_measures(lines))


def test_product_rows(features):
    got = {r.Product: r for r in features.collect()}
    assert set(got) == {"GND_Com", "1DA", "GND_CWT"}
    com, air, cwt = got["GND_Com"], got["1DA"], got["GND_CWT"]
    assert (com.List_Rev_Wkly, air.List_Rev_Wkly, cwt.List_Rev_Wkly) == (160.0, 90.0, 0.01)
    assert (com.Pct_FedEx, air.Pct_FedEx, cwt.Pct_FedEx) == (0.625, 0.0, 1.0)
    assert (com.Major_Competitor, air.Major_Competitor, cwt.Major_Competitor) == ("FedEx", "Other", "FedEx")
    assert (com.Billing_Tier, air.Billing_Tier, cwt.Billing_Tier) == (1, 1, 3)
    assert com.Pct_New_Vol == pytest.approx(0.2) and air.Pct_New_Vol == 1.0 and cwt.Pct_New_Vol == 0.0
    assert com.Pct_Product_Rev == pytest.approx(160 / 250.01)
    assert air.Pct_Product_Rev == pytest.approx(90 / 250.01)
    assert cwt.Pct_Product_Rev == pytest.approx(0.01 / 250.01)
    assert com.Mode_Weight == 1.0 and air.Mode_Weight == 1.0 and cwt.Mode_Weight is None


def test_bid_summary(features):
    bid = bid_ops.bid_summary(features).first()
    assert bid.List_Rev_Wkly == pytest.approx(250.01)
    assert bid.Pct_FedEx == pytest.approx(100.01 / 250.01)
    assert bid.Pct_New_Vol == pytest.approx(1 - 23 / 27)
    assert bid.Product_ReqReason_Desc == "RETENTION_Prod"
    assert bid.Product_Concentration == pytest.approx((160 / 250.01) ** 2 + (90 / 250.01) ** 2 + (0.01 / 250.01) ** 2)
    assert bid.Major_Competitor == "FedEx"
