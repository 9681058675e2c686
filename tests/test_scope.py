"""Maxima and means over all bids together, against the plain reading of each rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidlens.functions import parse_timestamp_text
from bidlens.operators.targets import collapse_target_prices
from bidlens.plans.build import BidData


@pytest.mark.parametrize("source", ["sf0001", "odd_dir"])
def test_whole_input_is_the_scope(spark, source, request):
    folder = request.getfixturevalue(source)
    own, whole = BidData(spark, folder), BidData(spark, folder, scope="all")
    highest = own.target_price.agg(F.max("TRG_PSE_FCR_NR")).first()[0]
    expected = own.target_price.where(F.col("TRG_PSE_FCR_NR") == highest).select("NVP_BID_NR", "SVC_GRP_NR").distinct()
    got = collapse_target_prices(own.target_price, "all")
    assert got.count() == expected.count() and got.join(expected, expected.columns, "left_anti").isEmpty()
    assert got.where(F.col("TRG_PSE_FCR_NR") != highest).isEmpty()

    latest = own.bid.agg(F.max(parse_timestamp_text("BID_STS_EFF_DT"))).first()[0]
    bids = whole.clean_bids.where("ProposedDate is not null").collect()
    assert bids and all(row["Proposed_Lag"] == (latest - row["ProposedDate"]).days for row in bids)

    rows = whole.product_features.select("Pct_Rev_Freight", "Pct_Rev_Freight_Centered").toPandas()
    ratio = rows.Pct_Rev_Freight
    assert (ratio - ratio.mean() - rows.Pct_Rev_Freight_Centered).abs().max() < 1e-9
    assert rows.Pct_Rev_Freight_Centered.isna().equals(ratio.isna())


def test_one_bid_alone_gives_the_same_in_both_scopes(spark, sf0001):
    bid = BidData(spark, sf0001).service_group.first()["NVP_BID_NR"]
    own, whole = (BidData(spark, sf0001, bids=[bid], scope=scope) for scope in ("bid", "all"))
    for name in ("clean_bids", "clean_services", "product_features"):
        a, b = (sorted(map(str, getattr(data, name).collect())) for data in (own, whole))
        assert a and a == b


def test_other_scopes_are_refused(spark, sf0001):
    with pytest.raises(ValueError):
        BidData(spark, sf0001, scope="region")
