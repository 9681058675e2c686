"""Inputs are read whole and exactly: tables of many files, quoted CSV text,
large weights and texts that end in a line break."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bidlens.functions import parse_decimal_text, parse_timestamp_text
from bidlens.plans import queries as q
from bidlens.plans.build import BidData
from bidlens.sources.readers import csv_reader, weight_in_pounds

from compare import assert_same_frames


def test_stream_reads_a_response_table_of_many_files_and_resumes(spark, sf0001, tmp_path):
    folder, work = str(tmp_path / "tables"), str(tmp_path / "work")
    os.makedirs(folder)
    for name in ("incentive_cell", "accessorial"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
    spark.read.parquet(f"{sf0001}/response.parquet").repartition(3).write.parquet(f"{folder}/response.parquet")
    expected = q.publish_incentives(spark, sf0001)
    assert_same_frames(q.publish_incentives_stream(spark, folder, work), expected)
    batches = os.listdir(f"{work}/checkpoint/commits")
    assert_same_frames(q.publish_incentives_stream(spark, folder, work), expected)
    assert sorted(os.listdir(f"{work}/checkpoint/commits")) == sorted(batches)


def test_snapshot_is_replaced_and_later_stages_start_from_it(spark, sf0001, tmp_path):
    target = str(tmp_path / "snapshot")
    first = q.extract_bid_tables(spark, sf0001, target).collect()
    assert sorted(q.extract_bid_tables(spark, sf0001, target).collect()) == sorted(first)
    assert BidData(spark, target).table("bid").count() == BidData(spark, sf0001).table("bid").count()
    assert_same_frames(q.bid_table(spark, target), q.bid_table(spark, sf0001))


def test_numbers_and_dates_are_read_exactly(spark):
    df = spark.createDataFrame([("12345678", "2018-03-11 02:30:00"), ("7\n", "2018-03-11\n")], "n string, d string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select(
            weight_in_pounds("n", F.lit("LB")), parse_decimal_text("n"), parse_timestamp_text("d").cast("string")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert list(map(tuple, rows)) == [(12345678.0, 12345678.0, "2018-03-11 02:30:00"), (None, None, None)]


def test_quoted_csv_text_is_read_unchanged(spark, tmp_path):
    path = tmp_path / "quoted.csv"
    path.write_text('a,b\n"a ""b"", c","two\nlines"\n')
    assert [tuple(r) for r in csv_reader(spark).csv(str(path)).collect()] == [('a "b", c', "two\nlines")]


def test_plans_without_target_columns_do_not_read_target_prices(spark, sf0001):
    for job in (q.product_mode, q.bid_concentration, q.product_revenue_share, q.bid_product_mix):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert "SVC_TRG_LOW_RNG_A" not in plan and "TRG_PSE_FCR_NR" not in plan
