"""Versions of an extract: complete or absent, and never changed. The small tables are
made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidlens.plans import queries as q
from bidlens.sources import ranges, snapshot, versions
from bidlens.sources.schemas import BID, PREVIOUS, PREVIOUS_TABLES
from bidlens.sources.readers import read_table


def tables(spark, *values):
    rows = spark.createDataFrame([(v, " text\n", None) for v in values], f"{BID} string, a string, b double")
    return {"bid": rows, "service_group": rows.unionByName(rows)}


def bids(spark, root, version=None):
    folder = versions.version_folder(spark, root, version)
    return sorted(r[0] for r in snapshot.read_snapshot(spark, folder, ["bid"])["bid"].collect())


def test_saves_add_versions_and_change_none(spark, tmp_path):
    root = str(tmp_path / "extracts")
    assert versions.versions(spark, root) == []
    with pytest.raises(LookupError):
        versions.version_folder(spark, root)
    assert versions.save_version(tables(spark, "a"), root) == 1
    reader = snapshot.read_snapshot(spark, versions.version_folder(spark, root), ["bid"])["bid"]
    assert versions.save_version(tables(spark, "b", "b"), root) == 2
    assert bids(spark, root) == ["b", "b"] and bids(spark, root, 1) == ["a"]
    assert [r[0] for r in reader.collect()] == ["a"]
    with pytest.raises(LookupError):
        versions.version_folder(spark, root, 3)


def test_a_save_that_stops_midway_leaves_no_version(spark, tmp_path):
    root = str(tmp_path / "extracts")
    versions.save_version(tables(spark, "a"), root)
    broken = tables(spark, "b")
    broken["service_group"] = broken["service_group"].withColumn("a", F.raise_error(F.lit("stopped for the test")))
    with pytest.raises(Exception, match="stopped for the test"):
        versions.save_version(broken, root)
    assert versions.versions(spark, root) == [1] and bids(spark, root) == ["a"]
    assert versions.save_version(tables(spark, "c"), root) == 2
    assert bids(spark, root) == ["c"]


@pytest.mark.parametrize("source", ["sf0001", "odd_dir"])
def test_saved_extracts_come_back_unchanged(spark, source, request, tmp_path):
    folder, root = request.getfixturevalue(source), str(tmp_path / "extracts")
    report = {(r["version"], r["table_name"]): r for r in q.snapshot_versions(spark, folder, root).collect()}
    assert len(report) == 8
    for version, prefix in ((1, PREVIOUS), (2, "")):
        saved = snapshot.read_snapshot(spark, versions.version_folder(spark, root, version), PREVIOUS_TABLES)
        for name in PREVIOUS_TABLES:
            table = read_table(spark, folder, prefix + name)
            assert snapshot.same_multiset(table, saved[name])
            row = report[version, name]
            assert (row["row_count"], row["bid_count"]) == (table.count(), table.select(BID).distinct().count())
            assert row["is_current"] == (version == 2)


@pytest.mark.parametrize("source", ["sf0001", "sf001", "odd_dir"])
def test_ranges_hold_each_bid_once_in_similar_numbers_of_rows(spark, source, request):
    extract = snapshot.extract_tables(spark, request.getfixturevalue(source))
    found = ranges.extract_ranges(extract)
    counts = {r[BID]: r["row_count"] for r in ranges.rows_by_bid(extract).collect()}
    rows, total, last = found.orderBy("range_nr").collect(), sum(counts.values()), ""
    assert [r["range_nr"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= ranges.RANGES
    for r in rows:
        inside = [b for b in counts if r["first_bid"] <= b <= r["last_bid"]]
        assert last < r["first_bid"] == min(inside) and r["last_bid"] == max(inside)
        assert (r["bid_count"], r["row_count"]) == (len(inside), sum(counts[b] for b in inside))
        assert len(inside) == 1 or r["row_count"] <= 2 * total / ranges.RANGES
        last = r["last_bid"]
    assert sum(r["row_count"] for r in rows) == total
    table = extract["zone_weight"]
    parts = [table.where(condition) for condition in ranges.range_conditions(found)]
    assert sum(part.count() for part in parts) == table.count()


def test_ranges_of_single_large_bids_and_of_no_rows(spark):
    def extract(*sizes):
        rows = [(f"it's {i:03}",) for i, size in enumerate(sizes) for _ in range(size)]
        return {"bid": spark.createDataFrame(rows, f"{BID} string")}

    large = ranges.extract_ranges(extract(1, 1, 500, 1, 400, 1, 1)).collect()
    assert [r["row_count"] for r in large] == [2, 500, 1, 400, 2]
    assert ranges.extract_ranges(extract()).count() == 0
    bids = extract(3, 4)
    conditions = ranges.range_conditions(ranges.extract_ranges(bids, 2))
    assert sum(bids["bid"].where(c).count() for c in conditions) == 7
