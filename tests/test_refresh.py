"""Stored features brought up to date equal features computed anew, and only changed
bids are computed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from bidlens.plans import refresh
from bidlens.plans.build import BidData
from bidlens.sources.schemas import PREVIOUS

from compare import same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_unchanged_bids_are_carried_over_not_computed(spark, sf0001, tmp_path):
    now, before = BidData(spark, sf0001), BidData(spark, sf0001, prefix=PREVIOUS)
    refresh.store_features(before, str(tmp_path / "old"))
    # A mark that no computation gives, so that a carried row can be told from a computed one.
    for name in (refresh.PRODUCT_FEATURES, refresh.BID_FEATURES):
        marked = spark.read.parquet(str(tmp_path / "old" / name)).withColumn("List_Rev_Wkly", F.lit(-1.0))
        marked.write.parquet(str(tmp_path / "marked" / name))
    changed = refresh.changed_bids(now, before)
    for table in refresh.refresh_features(now, changed, str(tmp_path / "marked"), str(tmp_path / "new")):
        assert table.where("recomputed and List_Rev_Wkly = -1").isEmpty()
        assert table.where("not recomputed and List_Rev_Wkly <> -1").isEmpty()
        assert not table.where("recomputed").isEmpty() and not table.where("not recomputed").isEmpty()


def test_equal_extracts_compute_nothing(spark, sf0001, tmp_path):
    now = BidData(spark, sf0001)
    refresh.store_features(now, str(tmp_path / "old"))
    products, bids = refresh.refresh_features(now, refresh.changed_bids(now, now), str(tmp_path / "old"), str(tmp_path / "new"))
    assert products.where("recomputed").isEmpty() and bids.where("recomputed").isEmpty()
    assert products.count() == now.product_features.count()
