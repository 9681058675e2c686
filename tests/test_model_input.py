"""The pricing model's input holds every feature as the feature jobs give it, and
averages only where one is missing."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from bidlens.plans import queries as q

PRODUCT_JOBS = (
    q.product_rollup, q.product_weighted_means, q.product_revenue_share, q.mode_weight, q.product_revenue_ratios,
    q.target_incentives, q.product_competitor_flags, q.zone_weight_mix, q.impute_prior_incentive,
)
BID_JOBS = (q.bid_rollup, q.bid_product_mix, q.bid_concentration, q.bid_revenue_ratios)


def values(df, keys, prefix=""):
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    return {(tuple(r[k] for k in keys), prefix + n): r[n] for r in df.collect() for n in names}


@pytest.mark.parametrize("source", ["sf0001", "odd_dir"])
def test_features_are_those_of_the_feature_jobs(spark, source, request, tmp_path):
    folder = request.getfixturevalue(source)
    got = q.model_input_table(spark, folder, str(tmp_path / "input"))
    rows = got.collect()
    expected = {}
    for job in PRODUCT_JOBS:
        expected |= values(job(spark, folder).drop("Bid_Prior_Incentive"), ("BidNumber", "Product"))
    by_bid = {}
    for job in BID_JOBS:
        by_bid |= values(job(spark, folder), ("BidNumber",), "Bid_")
    pairs = {(r["BidNumber"], r["Product"]) for r in q.product_rollup(spark, folder).collect()}
    features = {name for _, name in expected} | {name for _, name in by_bid}
    assert len(rows) == len(pairs) * len(features)
    assert {r["feature"] for r in rows} == features
    present = {name: [] for name in features}
    for r in rows:
        key = (r["BidNumber"], r["Product"]), r["feature"]
        known = expected.get(key) if key in expected else by_bid.get((key[0][:1], r["feature"]))
        if known is not None:
            assert not r["filled"] and math.isclose(r["value"], known, rel_tol=1e-9, abs_tol=1e-9), key
            present[r["feature"]].append(r["value"])
        else:
            assert r["filled"] or r["value"] is None
    for r in rows:
        if r["filled"]:
            numbers = present[r["feature"]]
            assert math.isclose(r["value"], math.fsum(numbers) / len(numbers), rel_tol=1e-9, abs_tol=1e-9)
        elif r["value"] is None:
            assert not present[r["feature"]]


def test_wide_table_has_one_row_for_each_product_of_a_bid(spark, sf0001, tmp_path):
    long = q.model_input_table(spark, sf0001, str(tmp_path / "input"))
    wide = spark.read.parquet(str(tmp_path / "input/features"))
    assert wide.count() == long.select("BidNumber", "Product").distinct().count()
    assert set(wide.columns[2:]) == {r[0] for r in long.select("feature").distinct().collect()}
    one = long.where("feature = 'Pct_FedEx'").join(wide, ["BidNumber", "Product"])
    assert one.where(~F.col("value").eqNullSafe(F.col("Pct_FedEx"))).isEmpty()
