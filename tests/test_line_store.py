"""Joins of the line tables stored in buckets: same rows, no shuffle by group."""

from __future__ import annotations

import re

import pytest

from bidlens.plans.build import BidData
from bidlens.sources import line_store, snapshot, storage


@pytest.fixture
def without_broadcasts(spark):
    """Small tables would be broadcast, which hides the shuffles of large ones."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def shuffles_by_group(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Exchange hashpartitioning\(NVP_BID_NR#\d+, SVC_GRP_NR#\d+", plan))


def test_service_table_joins_stored_buckets_without_a_shuffle(spark, odd_dir, without_broadcasts):
    store = storage.run_folder(spark, "line-store")
    plain = BidData(spark, odd_dir)
    line_store.write_line_store({n: plain.table(n) for n in line_store.LINE_TABLES}, store, 5)
    stored = BidData(spark, odd_dir, tables=line_store.read_line_store(spark, store))
    assert snapshot.same_multiset(plain.service_table, stored.service_table)
    assert shuffles_by_group(plain.service_table) >= 4
    # What is left moves the target prices after the factor in force is found per bid.
    assert shuffles_by_group(stored.service_table) == 1


def test_stored_tables_keep_every_row_and_can_be_narrowed(spark, odd_dir):
    store = storage.run_folder(spark, "line-store")
    plain = BidData(spark, odd_dir)
    line_store.write_line_store({n: plain.table(n) for n in line_store.LINE_TABLES}, store, 3)
    tables = line_store.read_line_store(spark, store)
    for name, df in tables.items():
        assert snapshot.same_multiset(plain.table(name), df), name
    bid = plain.table("service_group").first()["NVP_BID_NR"]
    narrow = BidData(spark, odd_dir, bids=[bid], tables=tables)
    assert snapshot.same_multiset(BidData(spark, odd_dir, bids=[bid]).service_table, narrow.service_table)
