"""Invariants of the feature tables and of the plans, on the regular and the
odd tables: product shares add up to 1 per bid, (bid, product) is a key,
cleaning twice equals cleaning once, the product lookup is broadcast and
no window runs on a single partition."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidlens.operators import cleaning
from bidlens.operators.inferred import BID_TYPE_LIST, conform_types
from bidlens.plans import build
from bidlens.plans.build import BidData

from compare import assert_same_frames


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data(request, spark):
    return BidData(spark, request.getfixturevalue(request.param))


def test_product_shares_add_up_to_one_per_bid(data):
    per_bid = data.product_features.groupBy("BidNumber").agg(
        F.sum("Pct_Product_Rev").alias("share"), F.sum("List_Rev_Wkly").alias("rev")
    )
    checked = per_bid.filter(F.col("rev").isNotNull() & (F.col("rev") != 0))
    assert checked.count() > 0
    assert checked.filter(F.abs(F.col("share") - 1.0) > 1e-9).count() == 0


def test_bid_and_product_is_a_key_of_the_product_features(data):
    features = data.product_features
    assert features.count() == features.select("BidNumber", "Product").distinct().count()
    assert features.filter(F.col("BidNumber").isNull() | F.col("Product").isNull()).count() == 0


def test_cleaning_twice_equals_cleaning_once(data):
    once = data.clean_services
    assert assert_same_frames(cleaning.clean_services(once, data.table("service_product")), once) > 0
    bids_once = data.clean_bids
    assert assert_same_frames(cleaning.clean_bids(bids_once), bids_once) > 0


def _ancestors(lines: list[str], index: int) -> list[str]:
    """Lines of the plan tree above ``index`` that are its ancestors."""
    def depth(line: str) -> int:
        at = line.find("+- ")
        return at if at >= 0 else len(line) - len(line.lstrip())

    out, level = [], depth(lines[index])
    for line in reversed(lines[:index]):
        if depth(line) < level:
            out.append(line)
            level = depth(line)
    return out


def test_master_plan_broadcasts_the_lookup_and_has_no_single_partition_window(spark, sf001):
    df = build.master_table(BidData(spark, sf001))
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    lookup_scans = [i for i, line in enumerate(lines) if "service_product.parquet" in line]
    assert lookup_scans
    for i in lookup_scans:
        assert any("BroadcastExchange" in a for a in _ancestors(lines, i)), lines[i]
    assert not any("SinglePartition" in line for line in lines)


def test_conforming_types_twice_equals_conforming_once(data):
    once = conform_types(data.table("bid"))
    assert assert_same_frames(conform_types(once), once) > 0
    types = {f.name: f.dataType.simpleString() for f in once.schema.fields}
    assert {n: types[n] for n, _ in BID_TYPE_LIST} == {
        n: {"text": "string"}.get(t, t) for n, t in BID_TYPE_LIST
    }
