"""Plan properties that matter at scale: results do not depend on the join
strategy Spark picks, bid filters and column pruning reach the Parquet scan,
no Python UDF runs in the hot path, and the line tables are read a bounded
number of times."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from bidlens.operators import products
from bidlens.plans import build, queries, reference_sql
from bidlens.plans.build import BidData
from bidlens.sources import storage
from bidlens.sources.schemas import BID, GRP

from compare import TABLES, assert_same_frames, assert_same_rows, same_rows

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "16",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skew_settings(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.fixture
def default_master(spark, odd_dir):
    return [tuple(r) for r in build.master_table(BidData(spark, odd_dir)).collect()]


def test_master_is_the_same_with_shuffle_joins_and_split_skewed_partitions(spark, odd_dir, default_master, skew_settings):
    forced = build.master_table(BidData(spark, odd_dir))
    got = [tuple(r) for r in forced.collect()]
    assert "SortMergeJoin" in _plan(forced)
    ok, only_got, only_expected = same_rows(got, default_master)
    assert ok, (only_got, only_expected)


def test_bid_list_and_columns_reach_the_scan(spark, sf001):
    data = BidData(spark, sf001, bids=["P070000001", "P070000002"])
    df = data.table("service_group").select(BID, GRP)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*In\(NVP_BID_NR", plan), plan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in read_schema.split(",")) == sorted([BID, GRP])


def test_master_plan_has_no_python_udf(spark, sf001):
    plan = _plan(build.master_table(BidData(spark, sf001)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_master_reads_each_line_table_a_bounded_number_of_times(spark, sf001):
    df = build.master_table(BidData(spark, sf001))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    scans = re.findall(r"FileScan parquet [^\[]*\[[^\]]*\][^\n]*?Location: [^\[]*\[[^\]]*/(\w+)\.parquet", plan)
    counts = {t: scans.count(t) for t in set(scans)}
    assert len(scans) >= 6, plan
    assert counts.get("service_group", 0) <= 2, counts
    assert counts.get("shipper_service", 0) <= 3, counts
    assert counts.get("target_price", 0) <= 2, counts


def test_product_features_equal_under_skew_settings(spark, odd_dir, skew_settings):
    data = BidData(spark, odd_dir)
    assert assert_same_frames(data.product_features, products.product_features(data.line_measures)) > 0


def test_a_run_over_some_bids_equals_the_full_run_restricted_to_them(spark, odd_dir):
    full = build.master_table(BidData(spark, odd_dir))
    bids = [r[0] for r in full.select("BidNumber").distinct().orderBy("BidNumber").limit(3).collect()]
    hot = full.groupBy("BidNumber").count().orderBy(F.desc("count"), "BidNumber").first()[0]
    chosen = sorted(set(bids + [hot]))
    expected = full.filter(F.col("BidNumber").isin(chosen))
    by_list = build.master_table(BidData(spark, odd_dir, bids=chosen))
    by_frame = build.master_table(BidData(spark, odd_dir, bids=spark.createDataFrame([(b,) for b in chosen], [BID])))
    assert assert_same_frames(by_list, expected) > 0
    assert assert_same_frames(by_frame, expected) > 0


# Tables whose rows are copied under new group numbers for the hot bid.
GROUP_TABLES = ("service_group", "shipper_service", "target_price", "zone_weight", "incentive_cell", "ceiling_service")

SKEW_CASES = (
    ("product_rollup", "PRODUCT_ROLLUP"),
    ("product_billing_tier", "PRODUCT_BILLING_TIER"),
    ("bid_major_competitor", "BID_MAJOR_COMPETITOR"),
    ("zone_weight_mix", "ZONE_WEIGHT_MIX"),
    ("top_accounts", "TOP_ACCOUNTS"),
    ("ceiling_incentives", "CEILING_INCENTIVES"),
)


@pytest.fixture(scope="module")
def skewed_dir(spark, odd_dir):
    """The odd tables with the busiest bid's groups copied under 30 new group
    numbers, so that one bid holds most of the line rows. Derived with Spark."""
    out = storage.run_folder(spark, "skewed-tables")
    groups = spark.read.parquet(f"{odd_dir}/service_group.parquet")
    hot = groups.groupBy(BID).count().orderBy(F.desc("count"), BID).first()[0]
    for table in TABLES:
        df = spark.read.parquet(f"{odd_dir}/{table}.parquet")
        if table in GROUP_TABLES:
            copies = (
                df.filter(F.col(BID) == hot)
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(30))))
                .withColumn(GRP, F.concat(F.col(GRP), F.lit("-"), F.col("_copy").cast("string")))
                .drop("_copy")
            )
            df = df.unionByName(copies)
        df.write.parquet(f"{out}/{table}.parquet")
    return out


@pytest.mark.parametrize("name,sql", SKEW_CASES, ids=[c[0] for c in SKEW_CASES])
def test_jobs_hold_when_one_bid_holds_most_rows(spark, skewed_dir, skew_settings, name, sql):
    assert_same_rows(getattr(queries, name)(spark, skewed_dir), skewed_dir, getattr(reference_sql, sql))


def test_top_accounts_limit_each_bid_before_the_shuffle(spark, sf001):
    df = queries.top_accounts(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    assert "WindowGroupLimit" in _plan(df)


def test_clean_bids_has_no_window_over_header_rows(spark, sf001):
    df = queries.clean_bids(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    assert "Window" not in _plan(df)
