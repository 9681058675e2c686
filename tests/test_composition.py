"""The one-pass builds agree with the plain compositions they replace.

The product features aggregate one line per service-group row, weighted by
its number of shipper copies, with the tier mode from per-group tier counts;
the master table takes the bid-level columns as windows over each bid's
product rows. Each is checked here against the straightforward version:
aggregating the service lines with every shipper copy built, per-competitor
sums then an arg-max, and a join of the product rows with the bid feature
table.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidlens.operators import bids as bid_ops
from bidlens.operators import cleaning
from bidlens.operators import products
from bidlens.plans import build
from bidlens.operators.services import LINE_COPIES
from bidlens.plans.build import BidData

from compare import assert_same_frames

KEYS = ["BidNumber", "Product"]


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data(request, spark):
    return BidData(spark, request.getfixturevalue(request.param))


def test_product_winner_and_tier_match_separate_aggregates(data):
    one_pass = data.product_features.select(*KEYS, "Major_Competitor", "Billing_Tier")
    winner = products.product_major_competitor(data.line_measures)
    tier = products.product_billing_tier(data.line_measures)
    separate = winner.join(tier, on=KEYS, how="full").select(*KEYS, "Major_Competitor", "Billing_Tier")
    assert assert_same_frames(one_pass, separate) > 0


def test_weighted_product_features_equal_features_of_all_copies(data):
    from_copies = products.product_features(data.line_measures)
    assert assert_same_frames(data.product_features, from_copies) > 0


def test_weighted_rollup_equals_rollup_of_all_copies(data):
    weighted = products.product_rollup(data.weighted_measures, weight=LINE_COPIES)
    assert assert_same_frames(weighted, products.product_rollup(data.line_measures)) > 0


def test_weighted_lines_stand_for_every_service_line(data):
    copies = data.weighted_measures.agg(F.sum(LINE_COPIES)).first()[0]
    assert copies == data.line_measures.count()


def test_bid_winner_matches_two_level_aggregate(data):
    summary = bid_ops.bid_summary(data.product_features).select("BidNumber", "Major_Competitor")
    two_level = bid_ops.bid_major_competitor(data.product_features).select("BidNumber", "Major_Competitor")
    assert assert_same_frames(summary, two_level) > 0


def test_master_equals_product_rows_joined_to_bid_features(data):
    master = build.master_table(data)
    product_rows = build.product_master(data.product_features)
    joined = product_rows.join(data.bid_features, on="BidNumber", how="inner")
    expected = build.impute_prior_incentive_column(joined)
    assert master.columns == expected.columns
    assert assert_same_frames(master, expected) > 0


def test_master_has_one_row_per_product_and_header_row(data):
    master = build.master_table(data)
    header_rows = data.clean_bids.groupBy("BidNumber").agg(F.count(F.lit(1)).alias("n"))
    expected = (
        data.product_features.join(header_rows, on="BidNumber", how="left")
        .select(F.sum(F.coalesce(F.col("n"), F.lit(1))))
        .first()[0]
    )
    assert master.count() == expected


def test_clean_bids_latest_status_from_raw_view_matches_header_rows(data):
    from_raw = cleaning.clean_bids(
        data.bid_table, latest_status=cleaning.latest_status_dates(data.table("bid"))
    )
    from_headers = cleaning.clean_bids(data.bid_table)
    assert assert_same_frames(from_raw, from_headers) > 0
