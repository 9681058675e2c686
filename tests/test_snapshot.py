"""The snapshot is an exact round trip of the extracted views, and the
extract validation counts every bid's rows in every view."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidlens.sources import snapshot, storage
from bidlens.sources.schemas import BID, EXTRACT_TABLES


def test_snapshot_round_trip_is_exact(spark, odd_dir):
    tables = snapshot.extract_tables(spark, odd_dir)
    report = snapshot.snapshot_roundtrip(spark, tables, storage.run_folder(spark, "snapshot-test"))
    rows = {r.table_name: (r.row_count, r.same_rows) for r in report.collect()}
    assert set(rows) == set(EXTRACT_TABLES)
    for name, (count, same) in rows.items():
        assert same, name
        assert count == tables[name].count(), name


def test_validation_counts_every_bid_in_every_view(spark, odd_dir):
    tables = snapshot.extract_tables(spark, odd_dir)
    report = snapshot.validate_extract(tables)
    bids = tables["bid"].select(BID).distinct()
    assert report.count() == bids.count() * len(tables)
    for name, df in tables.items():
        got = {r[BID]: r.row_count for r in report.filter(F.col("table_name") == name).collect()}
        expected = {r[BID]: r["count"] for r in df.join(bids, on=BID, how="left_semi").groupBy(BID).count().collect()}
        assert {b: n for b, n in got.items() if n} == expected, name
        assert all((n == 0) == empty for n, empty in report.filter(F.col("table_name") == name).select("row_count", "is_empty").collect())


def test_same_multiset_counts_repeats_and_treats_null_and_nan_as_values(spark):
    rows = [("a", 1.0), ("a", 1.0), ("b", None), ("c", float("nan"))]
    df = spark.createDataFrame(rows, "k string, v double")
    assert snapshot.same_multiset(df, spark.createDataFrame(list(reversed(rows)), "k string, v double"))
    assert not snapshot.same_multiset(df, spark.createDataFrame(rows[1:], "k string, v double"))
    assert not snapshot.same_multiset(df, spark.createDataFrame(rows + [("a", 1.0)], "k string, v double"))
    assert not snapshot.same_multiset(df, spark.createDataFrame(rows[:3] + [("c", 2.0)], "k string, v double"))
    assert not snapshot.same_multiset(df, df.withColumn("v", F.col("v").cast("float")))


def test_same_multiset_tells_values_apart_that_look_alike(spark):
    schema = "a string, b string, c array<string>, d map<string,int>"
    rows = [("x,y", None, ["p", None], {"k": 1, "m": 2}), ("", "-", [], None)]
    df = spark.createDataFrame(rows, schema)
    assert snapshot.same_multiset(df, spark.createDataFrame([rows[1], (*rows[0][:3], {"m": 2, "k": 1})], schema))
    for other in (("x", "y", *rows[0][2:]), (None, "x,y", *rows[0][2:]), (*rows[0][:2], [None, "p"], rows[0][3])):
        assert not snapshot.same_multiset(df, spark.createDataFrame([other, rows[1]], schema))
    assert not snapshot.same_multiset(df, spark.createDataFrame([rows[0], (None, *rows[1][1:])], schema))
    zeros = [spark.createDataFrame([(v, [v])], "v double, w array<double>") for v in (0.0, -0.0)]
    assert snapshot.same_multiset(*zeros)
    # Two texts made up for the test, of bytes that are not valid UTF-8.
    broken = spark.sql("select cast(X'61FF' as string) as t"), spark.sql("select cast(X'61FE' as string) as t")
    assert snapshot.same_multiset(broken[0], broken[0]) and not snapshot.same_multiset(*broken)


def test_comparing_tables_shuffles_no_rows(spark, capsys):
    snapshot.checksum(spark.createDataFrame([("a", 1.0), ("b", None)], "k string, v double")).explain()
    plan = capsys.readouterr().out
    assert "Exchange SinglePartition" in plan and "hashpartitioning" not in plan
