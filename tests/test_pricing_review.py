"""The jobs that compare extracts, prepare bids for pricing and review prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bidlens.operators import history, publish
from bidlens.plans import build
from bidlens.plans import queries as q
from bidlens.plans.build import BidData

from compare import assert_same_frames

BID_JOBS = (
    q.bid_rollup,
    q.bid_product_mix,
    q.bid_concentration,
    q.bid_major_competitor,
    q.bid_revenue_ratios,
    q.bid_competitor_flags,
    q.keyed_revenue_flags,
)


def test_listed_bids_get_the_rows_of_a_run_over_all_bids(spark, sf0001, tmp_path):
    whole = build.pricing_rows(BidData(spark, sf0001))
    bids = [r.BidNumber for r in whole.select("BidNumber").distinct().orderBy("BidNumber").limit(3).collect()]
    for _ in range(2):  # the second run replaces the snapshot of the first
        got = q.prepare_open_bids(spark, sf0001, [*bids, bids[0], "unknown"], str(tmp_path / "snapshot"))
        assert_same_frames(got.drop("empty_tables"), whole.where(F.col("BidNumber").isin(bids)))


def test_history_counts_only_bids_proposed_and_won_before(spark):
    day = lambda n: dt.datetime(2018, 1, n)
    clean = spark.createDataFrame(
        [("B1", day(1), "1", day(5)), ("B2", day(2), "1", day(9)), ("B3", day(6), "0", day(7)), ("B4", day(6), "1", day(6)), ("B5", None, "1", day(1))],
        "BidNumber string, ProposedDate timestamp, Win_Flag string, StatusDate timestamp",
    )
    shippers = spark.createDataFrame([(f"B{i}", "X") for i in (1, 2, 3, 4, 5, 5)], "NVP_BID_NR string, SHR_AC_NR string")
    got = {r[0]: tuple(r)[2:] for r in history.account_bid_history(shippers, clean).collect()}
    assert got == {
        "B1": (0, 0, None),
        "B2": (1, 0, "B1"),
        "B3": (2, 1, "B2"),
        "B4": (2, 1, "B2"),
        "B5": (None, None, None),
    }


def test_write_back_follows_the_rollout_table(spark, sf0001):
    rollout = spark.createDataFrame([(1, False), (2, True), (3, True)], "Digit int, On boolean")
    d = BidData(spark, sf0001)
    updates = publish.incentive_updates(d.response, d.accessorial, rollout)
    assert {r[0][-1] for r in updates.select("NVP_BID_NR").collect()} == {"2", "3"}
    impact = q.rollout_impact(spark, sf0001, rollout).where("switched_on").agg(F.sum("changed_cells")).first()[0]
    assert publish.write_back_changes(d.incentive_cell, updates).count() == impact > 0
